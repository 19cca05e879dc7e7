"""Removing delivered copies.

The delivered tables repeat some rows verbatim; rows equal in their id are
identical copies.  Callers name the columns they need: the rows are projected
first and then made distinct, so the scan reads only those columns and the
de-duplication is a hash aggregation keyed on them, with copies dropped
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows over ``columns`` (all columns when none are named)."""
    return (df.select(*columns) if columns else df).distinct()


def _with_key(key: str, columns: tuple[str, ...]) -> tuple[str, ...]:
    return (key, *[c for c in columns if c != key]) if columns else ()


def distinct_businesses(business: DataFrame, *columns: str) -> DataFrame:
    """One row per business, with ``columns`` (all when none are named)."""
    return distinct_rows(business, *_with_key("business_id", columns))


def distinct_users(reviewer: DataFrame, *columns: str) -> DataFrame:
    """One row per user, with ``columns`` (all when none are named)."""
    return distinct_rows(reviewer, *_with_key("user_id", columns))
