"""Outings of tip authors, kept right as late tips arrive.

A session is a run of one user's tips with less than a given gap between them.
Sessions can be merged like numbers can be added: a tip is a session of its own,
and sessions that lie close enough become one.  So a batch of new tips is merged
with the stored sessions of the users it speaks of, whatever order tips come in.
A late tip may lengthen a session or join two.

Every batch writes the sessions of its users in a folder of its own, and readers
take each user's latest.  A batch that runs again reads only what earlier batches
wrote and replaces its own folder, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuelens.functions.checkins import is_real_time
from venuelens.plans.feed import utc_seconds
from venuelens.sources.schemas import TIP
from venuelens.sources.sinks import table_exists
from venuelens.streaming import interval

GAP_SECONDS = 24 * 3600
_HOUR = 3600
_STORED = "user_id string, first_tip string, last_tip string, tips long, businesses array<string>, batch_id long"


def hourly_sessions(tip: DataFrame) -> DataFrame:
    """Tips with an author and a real time, those of one user and clock hour as one short session.

    This leaves few rows of a user who writes very many tips.
    """
    return (tip.where(F.col("user_id").isNotNull() & is_real_time(F.col("date")))
            .groupBy("user_id", F.substring("date", 1, 13).alias("_hour"))
            .agg(F.min("date").alias("first_tip"), F.max("date").alias("last_tip"),
                 F.count(F.lit(1)).alias("tips"), F.collect_set("business_id").alias("businesses")).drop("_hour"))


def merge_sessions(sessions: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Join each user's sessions that are less than ``gap`` seconds apart."""
    if gap < _HOUR:
        raise ValueError("sessions are kept apart by an hour at least")
    in_time = Window.partitionBy("user_id").orderBy("first_tip", "last_tip")
    latest = F.max("last_tip").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(utc_seconds(F.col("first_tip")) - utc_seconds(F.col("_latest")) >= gap, F.lit(True))
    number = F.sum(F.col("_begins").cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sessions.withColumn("_latest", latest).withColumn("_begins", begins).withColumn("_session", number)
            .groupBy("user_id", "_session").agg(
                F.min("first_tip").alias("first_tip"), F.max("last_tip").alias("last_tip"), F.sum("tips").alias("tips"),
                F.array_distinct(F.flatten(F.collect_list("businesses"))).alias("businesses")).drop("_session"))


def _shown(sessions: DataFrame) -> DataFrame:
    return sessions.select("user_id", "first_tip", "last_tip", "tips", F.size("businesses").cast("long").alias("businesses"))


def sessions_of(tip: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """The sessions of a whole table of tips; identical rows count once."""
    return _shown(merge_sessions(hourly_sessions(tip.distinct()), gap))


def _stored(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Each user's sessions from the latest batch that wrote any, or the latest one ``before`` a batch."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], _STORED)
    rows = spark.read.schema(_STORED).parquet(table)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    latest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["user_id", "batch_id"], "left_semi")


def start_sessions(spark: SparkSession, source: str, table: str, checkpoint: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   gap: int = GAP_SECONDS) -> StreamingQuery:
    """Keep the sessions at ``table`` up to date with the tip files that arrive in ``source``.

    Which tips were seen before is kept as one hash each in the stream's state.
    """
    reader = spark.readStream.schema(TIP)
    for option, value in (("pathGlobFilter", file_glob), ("maxFilesPerTrigger", max_files_per_trigger)):
        reader = reader.option(option, value) if value else reader
    tips = (reader.parquet(source).withColumn("_tip", F.sha2(F.to_json(F.struct(*TIP.fieldNames())), 256))
            .dropDuplicates(["_tip"]).select("user_id", "business_id", "date"))

    def update(batch: DataFrame, batch_id: int) -> None:
        new = hourly_sessions(batch).persist()
        known = _stored(batch.sparkSession, table, before=batch_id).drop("batch_id").join(
            new.select("user_id"), "user_id", "left_semi")
        merge_sessions(new.unionByName(known), gap).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        new.unpersist()

    writer = tips.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval(spark))
    return writer.start()


def current_sessions(spark: SparkSession, table: str) -> DataFrame:
    """One row per session: user, first and last tip, number of tips and of businesses."""
    return _shown(_stored(spark, table))
