"""Streaming check-in records: unpack check-in rows as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from venuelens.plans.checkins import RECORD_COLUMNS, unpack_visits
from venuelens.sources.schemas import CHECKIN
from venuelens.streaming import interval


def start_checkin_records(spark: SparkSession, source: str, business: DataFrame, out_path: str,
                          checkpoint: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append the visit records of each arriving batch of check-in rows.

    ``source`` is a folder of check-in files (those matching ``file_glob``).

    Rows are kept when their business id is in ``business`` (a static table;
    a semi-join, so repeated business rows do not matter) and unpacked as in
    ``plans.checkins.checkin_records``.  The Parquet file sink commits each
    batch once, recorded in the checkpoint, so a restart neither loses nor
    repeats records.
    """
    reader = spark.readStream.schema(CHECKIN)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    known = stream.join(business.select("business_id"), on="business_id", how="left_semi")
    writer = (unpack_visits(known).writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval(spark))
    return writer.start()


def streamed_records(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*RECORD_COLUMNS)
