"""Pairs of rows that share a key, without a task that holds all pairs of a large group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2_000


def pairs_in_groups(rows: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """Every pair of ``rows`` with the same ``group``, the smaller ``item`` first.

    Each column but ``group`` comes back twice, ending in ``_a`` and ``_b``.  Items
    must not repeat within a group.  A group is cut into parts of about ``block``
    rows, and each two parts are joined under a key of their own, so the pairs of a
    large group are spread over many tasks.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_parts"))
    cut = (rows.join(parts, group).withColumn("_part", F.pmod(F.hash(item), F.col("_parts")))
           .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
           .withColumn("_block", F.struct(F.least("_part", "_other"), F.greatest("_part", "_other")))
           .drop("_parts", "_other"))
    names = [c for c in rows.columns if c != group]
    left = cut.select(group, "_block", F.col("_part").alias("_part_a"), *[F.col(c).alias(f"{c}_a") for c in names])
    right = cut.select(group, "_block", F.col("_part").alias("_part_b"), *[F.col(c).alias(f"{c}_b") for c in names])
    # Two rows of one part meet in each of its blocks; they count in the one that it has for itself.
    once = (F.col("_part_a") != F.col("_part_b")) | (F.col("_block.col1") == F.col("_block.col2"))
    return (left.join(right, [group, "_block"]).where((F.col(f"{item}_a") < F.col(f"{item}_b")) & once)
            .drop("_block", "_part_a", "_part_b"))
