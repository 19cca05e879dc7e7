"""Tip cleaning agrees with a plain-Python statement of the same rule."""

from __future__ import annotations

import re
import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuelens.functions.text import STOP_WORDS, clean_text, fold_letters

STOP = set(STOP_WORDS)
# Letters, signs, accents, emoji and every kind of whitespace, including the
# Unicode spaces that Java's \s would miss.
ALPHABET = ("abcXYZ éÜçñ'’-/.,!?0123456789😀\t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"
            "        　") + "".join(STOP_WORDS[:20])


def python_clean(text):
    if text is None:
        return None
    letters = re.sub(r"[^a-z\s]", "", text.lower())
    return " ".join(w for w in letters.split() if w not in STOP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=60)),
                min_size=50, max_size=200))
def test_clean_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.c for r in df.select(clean_text(F.col("text")).alias("c")).collect()]
    assert got == [python_clean(t) for t in texts]
    again = spark.createDataFrame([(g,) for g in got], "text string")
    assert [r.c for r in again.select(clean_text(F.col("text")).alias("c")).collect()] == got


def test_folded_letters_are_decomposed_without_accents(spark):
    letters = [chr(c) for c in range(0xA0, sys.maxunicode + 1)
               if unicodedata.normalize("NFD", chr(c)) != chr(c) and not 0x300 <= c <= 0x36F]
    texts = ["서울", unicodedata.normalize("NFD", "서울"), "São Paulo 😀", "", None, *[f"a{c}b" for c in letters]]
    rows = spark.createDataFrame([(t, t and t.lower()) for t in texts], "text string, lower string")
    for row in rows.select("lower", fold_letters(F.col("text")).alias("folded")).collect():
        expected = row["lower"] and re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", row["lower"]))
        assert row["folded"] == expected
