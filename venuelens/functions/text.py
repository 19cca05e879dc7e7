"""Cleaning tip text for word analysis.

Cleaning lower-cases the text, deletes every character other than ``a``-``z``
and whitespace, splits at whitespace runs, drops stop words and joins the
rest with single spaces.  Characters are deleted rather than replaced, so
words fuse across removed signs ("crème/soup" gives "crmesoup") and
contractions survive without their apostrophe ("dont").  Null text stays
null; a text with no words left becomes the empty string.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters, as a regex character-class body: the same set as
# Python's str.isspace (tab to carriage return, the file/group/record/unit
# separators, space, next-line, no-break space and the Unicode space separators).
WHITESPACE_CLASS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# Stop words removed from cleaned text (157 words): the English list of common
# function words without apostrophes, then contraction fragments left after
# apostrophes are deleted, then four extra words.
STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his
himself she her hers herself it its itself they them their theirs themselves what
which who whom this that these those am is are was were be been being have has had
having do does did doing a an the and but if or because as until while of at by for
with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how
all any both each few more most other some such no nor not only own same so than too
very s t can will just don should now
ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mustn needn o re shan
shouldn ve wasn weren won wouldn y
give add says hasnt
""".split())


def text_words(text: Column, stop_words=STOP_WORDS) -> Column:
    """The words that cleaning leaves of ``text``, in order; null for null text.

    Nearly all characters are letters or spaces, so the long list of whitespace
    is only searched for the others; stop words are looked up word by word.
    """
    letters = F.regexp_replace(F.lower(text), f"[^a-z ](?<![{WHITESPACE_CLASS}])", "")
    return F.filter(F.split(letters, "[^a-z]+"), lambda w: ~w.isin("", *stop_words))


def clean_text(text: Column, stop_words=STOP_WORDS) -> Column:
    """The cleaned form of ``text`` as described in the module docstring."""
    return F.array_join(text_words(text, stop_words), " ")


def words(clean: Column) -> Column:
    """The words of cleaned text: non-empty pieces between single spaces."""
    return F.filter(F.split(clean, " "), lambda w: w != "")


# Korean syllables are numbered by first sound, vowel and last sound; these are the letters of each.
HANGUL_SYLLABLES = ("\uAC00", "\uD7A3")
FIRST_SOUNDS = "".join(map(chr, range(0x1100, 0x1113)))
VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
LAST_SOUNDS = "".join(map(chr, range(0x11A8, 0x11C3)))


def _plain_letters() -> dict[str, str]:
    """Letters that decompose, without accents (U+0300 to U+036F); Korean syllables are left out."""
    plain = {}
    for letter in map(chr, range(0xC0, sys.maxunicode + 1)):
        parts = unicodedata.decomposition(letter)
        if parts and not parts.startswith("<"):
            plain[letter] = "".join(c for c in unicodedata.normalize("NFD", letter) if not 0x300 <= ord(c) <= 0x36F)
    return plain


def _split_letters(text: Column, several: dict[str, str]) -> Column:
    """``text`` with Korean syllables and the letters of ``several`` replaced by their parts."""
    parts = F.create_map(*[F.lit(t) for pair in several.items() for t in pair])

    def letter(c: Column) -> Column:
        number = F.ascii(c) - ord(HANGUL_SYLLABLES[0])
        last = number % (len(LAST_SOUNDS) + 1)
        rest = F.floor(number / (len(LAST_SOUNDS) + 1))
        syllable = F.concat(F.substr(F.lit(FIRST_SOUNDS), (F.floor(rest / len(VOWELS)) + 1).cast("int"), F.lit(1)),
                            F.substr(F.lit(VOWELS), (rest % len(VOWELS) + 1).cast("int"), F.lit(1)),
                            F.when(last > 0, F.substr(F.lit(LAST_SOUNDS), last, F.lit(1))).otherwise(""))
        return F.when(c.between(*HANGUL_SYLLABLES), syllable).otherwise(F.coalesce(parts[c], c))

    affected = f"[{'-'.join(HANGUL_SYLLABLES)}{''.join(several)}]"
    return F.when(text.rlike(affected), F.array_join(F.transform(F.split(text, ""), letter), "")).otherwise(text)


def fold_letters(text: Column) -> Column:
    """``text`` in lower case, decomposed and without accents, for comparing names."""
    bare = F.regexp_replace(F.lower(text), r"[\x{300}-\x{36F}]", "")
    plain = _plain_letters()
    single = {letter: parts for letter, parts in plain.items() if len(parts) == 1}
    several = {letter: parts for letter, parts in plain.items() if len(parts) != 1}
    return F.translate(_split_letters(bare, several), "".join(single), "".join(single.values()))
