"""Continuous ingestion of the raw tip feed, and running counts over it.

Two streaming queries read the feed files as they arrive:

* the quarantine query validates every line and appends the invalid ones,
  with the first rule each breaks, to a quarantine table;
* the ingest query validates every line, keys each valid line by a hash of
  its exact text and keeps, in checkpointed streaming state, which lines
  were already ingested.  The first time a line is seen its earliest
  copy in the batch is appended to the tips table; later re-deliveries are
  dropped.  The state holds one small entry per distinct line, so each
  batch costs lookups for its own lines only, however long the feed runs.

Both write through Spark's Parquet file sink, whose commit log together with
the checkpoint makes every batch land exactly once across stops and restarts.

The two counting jobs read the ingested tips table as a stream and keep
their aggregates in checkpointed streaming state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from venuelens.plans.feed import PARSED_COLUMNS, validate
from venuelens.sources.schemas import TIP_FEED
from venuelens.sources.sinks import table_exists
from venuelens.streaming import interval

INGESTED = T.StructType([
    T.StructField("line_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("compliment_count", T.IntegerType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
REJECTED = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
COMPLETE_EVERY = 100  # batches from one with all businesses to the next


def feed_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files in folder ``source`` (those matching ``file_glob``) as a
    stream, oldest files first."""
    reader = spark.readStream.schema(TIP_FEED).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(frame: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (frame.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval(frame.sparkSession))
    return writer.start()


def start_quarantine(spark: SparkSession, source: str, rejects_path: str, checkpoint: str,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append every invalid feed line, with its reason, to the quarantine table."""
    checked = validate(feed_stream(spark, source, file_glob, max_files_per_trigger))
    rejects = checked.where(F.col("reason").isNotNull()).select(*REJECTED.fieldNames())
    return _start(rejects, rejects_path, checkpoint, available_now)


def first_copy_function():
    """The function that keeps the earliest copy of each line among the rows of one task.

    It is built inside this factory so Spark ships it to the Python workers
    by value: the workers then need pandas only, not this package.
    """
    def first_copies(batches):
        chunks = list(batches)
        if chunks:
            rows = pd.concat(chunks, ignore_index=True)
            yield rows.sort_values("received_at", kind="stable").drop_duplicates("line_id")

    return first_copies


def start_ingest(spark: SparkSession, source: str, tips_path: str, checkpoint: str,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append each distinct valid feed line once, with its earliest arrival."""
    checked = validate(feed_stream(spark, source, file_glob, max_files_per_trigger))
    valid = checked.where(F.col("reason").isNull()).select(
        F.sha2(F.col("value"), 256).alias("line_id"), *PARSED_COLUMNS)
    # All copies of a line in a batch meet in one task.  The streaming state then drops later re-deliveries.
    first = (valid.select(*INGESTED.fieldNames()).repartition("line_id")
             .mapInPandas(first_copy_function(), INGESTED).dropDuplicates(["line_id"]))
    return _start(first, tips_path, checkpoint, available_now)


def ingested_tips(spark: SparkSession, tips_path: str) -> DataFrame:
    """The ingested tips table, one row per distinct valid feed line."""
    return spark.read.schema(INGESTED).parquet(tips_path).select(*PARSED_COLUMNS)


def quarantined_lines(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.schema(REJECTED).parquet(rejects_path)


def tips_stream(spark: SparkSession, tips_path: str) -> DataFrame:
    return spark.readStream.schema(INGESTED).parquet(tips_path)


def start_daily_counts(spark: SparkSession, tips_path: str, result_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep tips per written day up to date; late tips update their own day.

    There is no watermark on purpose: a tip written months before it arrives
    must still count for its day, and a watermark would drop it.  The state
    stays small anyway, one count per calendar day.  Each batch writes the whole
    (small) aggregate as a snapshot under its batch id, so a replayed batch
    rewrites its own snapshot and readers always see a complete one
    (``daily_counts`` takes the latest).
    """
    counts = tips_stream(spark, tips_path).groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("tips"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(result_path))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval(spark))
    return writer.start()


def start_business_counts(spark: SparkSession, tips_path: str, result_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep tips and latest arrival per business up to date.

    Each batch emits only the businesses it changed, with their running totals, which
    are written under the batch id.  Every ``COMPLETE_EVERY``-th batch writes the totals
    of all businesses, so readers (``business_counts``) never need older batches.
    """
    counts = tips_stream(spark, tips_path).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"), F.max("received_at").alias("last_received_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPLETE_EVERY == 0:
            before = _count_batches(batch.sparkSession, result_path).where(
                F.col("batch_id").between(batch_id - COMPLETE_EVERY, batch_id - 1))
            batch = _latest_counts(before.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("long"))))
        batch.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval(spark))
    return writer.start()


def start_reject_counts(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the number of invalid lines per arrival day (UTC) and reason up to date.

    Every arrival counts.  As with the daily counts, each batch writes the whole small
    table under its batch id.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    counts = (validate(feed_stream(spark, source, file_glob, max_files_per_trigger))
              .where(F.col("reason").isNotNull()).groupBy(day.alias("day"), "reason")
              .agg(F.count(F.lit(1)).alias("rejects")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval(spark))
    return writer.start()


def reject_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest complete table of invalid lines per day and reason."""
    schema = "day date, reason string, rejects long"
    if not table_exists(spark, result_path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(result_path)
    latest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == latest).select("day", "reason", "rejects")


def daily_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest complete snapshot of tips per day."""
    schema = "day date, tips bigint, batch_id bigint"
    try:
        rows = spark.read.schema(schema).parquet(result_path)
        latest = rows.agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        latest = None
    if latest is None:
        return spark.createDataFrame([], "day date, tips bigint")
    return rows.where(F.col("batch_id") == latest).select("day", "tips")


def _count_batches(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.schema(
        "business_id string, tips bigint, last_received_at timestamp, batch_id bigint"
    ).parquet(result_path)


def _latest_counts(batches: DataFrame) -> DataFrame:
    latest = batches.groupBy("business_id").agg(
        F.max_by(F.struct("tips", "last_received_at"), "batch_id").alias("_r"))
    return latest.select("business_id", "_r.tips", "_r.last_received_at")


def business_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """Latest running totals per business, read from the last complete batch on."""
    batches = _count_batches(spark, result_path)
    newest = batches.agg(F.max("batch_id")).first()[0] or 0
    return _latest_counts(batches.where(F.col("batch_id") >= newest - newest % COMPLETE_EVERY))
