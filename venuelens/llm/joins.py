"""Joins that keep texts where they are when the other side is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_IDS = 1_000_000


def small_side(ids: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """``ids``, computed once, and marked for broadcast if it has at most ``most`` rows.

    Beyond that Spark shuffles both sides of the join.
    """
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= most else ids


def document_key() -> Column:
    """A key that rows share only if they repeat a ``doc_id`` and ``text``; it is never null."""
    return F.xxhash64("doc_id", "text")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``rows`` has such a column."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_row(rows: DataFrame) -> Column:
    """All columns of ``rows`` as one, out of the way of columns that are added beside it."""
    return F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row")


def columns_of(names: list[str]) -> list[Column]:
    """The named columns of a ``whole_row``."""
    return [F.col(f"_row.`{c}`").alias(c) for c in names]


def without_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose ``document_key`` is not in the only column of ``keys``, with their own columns."""
    name = free_name(documents, "_dropped")
    dropped = small_side(keys.toDF(name).distinct())
    return documents.join(dropped, document_key() == F.col(name), "left_anti")
