"""Tests and splits over the packed ``categories`` text.

``categories`` joins category names with the two characters ", ".  Two notions
of "restaurant" coexist and are kept apart on purpose:

* catering (``has_any_category``): a whole piece equals one of the names;
* restaurant (``contains_any``): the text contains one of the names anywhere,
  so "Fast Food" counts.

Both are case-sensitive and treat null as "no".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "

# Category names that make a business "catering".
CATERING_NAMES = ("Food", "Restaurants", "Nightlife")

# Substrings that make a business a "restaurant".
RESTAURANT_NEEDLES = ("Restaurants", "Food")

# Umbrella names left out of category popularity counts.
UMBRELLA_NAMES = ("Restaurants", "Food")


def pieces(col: Column) -> Column:
    """Split at every exact ", "; null stays null, empty pieces are kept."""
    return F.split(col, SEPARATOR)


def nonempty_pieces(col: Column) -> Column:
    """The non-empty pieces, untrimmed and in order (repeats kept)."""
    return F.filter(pieces(col), lambda p: p != "")


def has_any_category(col: Column, wanted=CATERING_NAMES) -> Column:
    """True when some piece equals one of ``wanted`` exactly; null never matches."""
    return F.coalesce(F.arrays_overlap(pieces(col), F.array(*[F.lit(w) for w in wanted])),
                      F.lit(False))


def contains_any(col: Column, needles=RESTAURANT_NEEDLES) -> Column:
    """True when the text contains one of ``needles``; null never matches."""
    cond = None
    for needle in needles:
        term = col.contains(needle)
        cond = term if cond is None else cond | term
    return F.coalesce(cond, F.lit(False))
