"""Finding the few values that a large share of all rows has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values returned, and values that the sketch tracks to find them.
FREQUENT, TRACKED = 1000, 4096


def frequent_values(rows: DataFrame, column: str) -> list:
    """The values of ``column`` that most rows have, about the 1,000 most frequent ones without null.

    Any other value is in a few thousandths of the rows at most, so a plan that sends all
    rows of one value to one task only needs another way for these.  There are never more
    of them, however large the table.  They are a list, as a sketch that was made twice
    could differ in the rarest of them.
    """
    top = rows.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k({column}, {FREQUENT}, {TRACKED})").alias("_top"))
    return [row["item"] for row in top.select(F.inline("_top")).collect()]
