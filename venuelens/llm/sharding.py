"""Spread documents over shards of near equal size; equal texts stay together.

Longest-processing-time scheduling: groups go, largest first, to the shard with
the least bytes so far, kept in a heap.  Scheduling all groups one by one would
pass the whole corpus through one process.  Only groups above a fixed share of
all bytes need that care, and their number is bounded by that share; the small
groups are first packed into as many parcels as stay below it.  Large groups
and parcels are scheduled together.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.joins import columns_of, whole_row
from venuelens.session import checkpoint_root

SHARDS = 24
PARCELS_PER_SHARD = 400
SLOT_RANGES = 256  # parts of a shard that are numbered side by side


def least_loaded(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Item to shard for (item, size): largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        placed[item] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus 8.  Documents with equal texts, and
    all without a text, share a shard.  ``slot`` numbers the documents of a
    shard from 0 without gaps.  Rows that repeat a document get slots of their
    own.  Columns of the input that bear one of the new names are replaced.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    parcels = shards * PARCELS_PER_SHARD
    # Documents without an id are spread by their texts.
    spread = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    made = documents.select(
        whole_row(documents), "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.xxhash64("text").alias("_group"), F.pmod(spread, F.lit(SLOT_RANGES)).alias("_range"))
    parcel = F.pmod("_group", F.lit(parcels))

    groups = made.groupBy("_group").agg(F.sum("size").alias("_bytes")).checkpoint()
    whole = groups.agg(F.sum("_bytes")).first()[0] or 0
    is_large = F.col("_bytes") * parcels > F.lit(whole)
    large = groups.where(is_large).select("_group", "_bytes").collect()  # fewer than parcels
    packed = (groups.where(~is_large).groupBy(parcel.alias("_parcel"))
              .agg(F.sum("_bytes").alias("_bytes")).collect())
    placed = least_loaded([(("group", r["_group"]), r["_bytes"]) for r in large]
                          + [(("parcel", r["_parcel"]), r["_bytes"]) for r in packed], shards)

    def table(kind: str, key: str, shard: str) -> DataFrame:
        rows = [(item, to) for (of, item), to in placed.items() if of == kind]
        return F.broadcast(spark.createDataFrame(rows, f"{key} long, {shard} int"))

    sharded = (made.withColumn("_parcel", parcel)
               .join(table("group", "_group", "_own"), "_group", "left")
               .join(table("parcel", "_parcel", "_shared"), "_parcel", "left")
               .withColumn("shard", F.coalesce("_own", "_shared")))
    ranges = sharded.groupBy("shard", "_range").count()
    earlier = (Window.partitionBy("shard").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("shard", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_range").orderBy("doc_id", "text_crc32")
    names = [c for c in documents.columns if c not in ("size", "text_crc32", "shard", "slot")]
    return (sharded.withColumn("_place", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), ["shard", "_range"])  # shards x SLOT_RANGES rows
            .select(*columns_of(names), "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_place")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every delivered document, balanced by bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
