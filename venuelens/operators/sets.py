"""Set operators: concatenating parts and appending rows, duplicates kept."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Concatenate DataFrames by column name, keeping duplicates.

    Part files of one table are better read with a single multi-path or
    glob scan; this is for results computed separately.
    """
    frames = list(parts)
    if not frames:
        raise ValueError("union_all needs at least one part")
    return reduce(lambda left, right: left.unionByName(right), frames)


def append_row(top: DataFrame, remainder: DataFrame) -> DataFrame:
    """Rows of ``top`` followed by the rows of ``remainder`` (e.g. an 'other' row)."""
    return top.unionByName(remainder)
