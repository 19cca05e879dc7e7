"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold number from 0 for a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def drawn_share(key: str) -> Column:
    """A number from 0 to 1 for a key, the same in every run; a share s of all keys is below s."""
    return F.xxhash64(F.lit("sample"), key) / F.lit(2.0 ** 64) + 0.5


def sample_share(total: int, most: int) -> float:
    """The share that gives at most ``most`` rows.

    Hashes spread rows as evenly as chance does, so a tenth is left as a margin.
    """
    return 1.0 if total <= most else 0.9 * most / total


def sample_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows and hardly ever more, the same in every run: those with a small hashed key."""
    share = sample_share(rows.count(), most)
    return rows if share >= 1 else rows.where(drawn_share(key) < share)


def sample_rows_per_group(rows: DataFrame, key: str, group: str, most: int, least: int) -> DataFrame:
    """As ``sample_rows``, with an equal part of ``most`` for each value of ``group``, and ``least`` at least.

    Groups with fewer rows give all of them.
    """
    sizes = rows.groupBy(group).count().collect()
    part = max(least, most // max(1, len(sizes)))
    shares = rows.sparkSession.createDataFrame(
        [(size[group], sample_share(size["count"], part)) for size in sizes], f"{group} string, _share double")
    return (rows.join(F.broadcast(shares), group)
            .where((F.col("_share") >= 1) | (drawn_share(key) < F.col("_share"))).drop("_share"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents, joined without moving texts."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    return documents.select("doc_id", "text").join(F.broadcast(sample_rows(known, "doc_id", most)), "doc_id")
