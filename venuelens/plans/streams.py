"""Queries served by the streaming jobs.

Each function runs its stream over the delivered files until everything
available is processed (``availableNow``), in a fresh folder below the
session's checkpoint folder, and returns the resulting table.  Rerunning a
job against the same folders (see ``venuelens.streaming``) resumes instead
of starting over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from venuelens.session import work_path
from venuelens.sources.tables import load, table_files
from venuelens.streaming import checkins as checkin_streams
from venuelens.streaming import sessions, tip_feed


def _run_folder(spark: SparkSession, job: str) -> str:
    return work_path(spark, "streams", f"{job}-{uuid.uuid4().hex[:12]}")


def _ingest(spark: SparkSession, data_dir: str, root: str, quarantine: bool = True) -> str:
    """Run the ingest stream (and the quarantine stream) over the delivered feed."""
    feed, tips = table_files(data_dir, "tip_feed"), f"{root}/tips"
    queries = [tip_feed.start_ingest(spark, feed, tips, f"{root}/_checkpoints/ingest")]
    if quarantine:
        queries.append(tip_feed.start_quarantine(
            spark, feed, f"{root}/rejects", f"{root}/_checkpoints/quarantine"))
    for query in queries:
        query.awaitTermination()
    return tips


def tip_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines ingested as a stream: valid, each distinct line once."""
    root = _run_folder(spark, "tip-feed")
    return tip_feed.ingested_tips(spark, _ingest(spark, data_dir, root))


def tip_feed_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tips per written day over the ingested feed."""
    root = _run_folder(spark, "tip-feed-daily")
    tips = _ingest(spark, data_dir, root, quarantine=False)
    query = tip_feed.start_daily_counts(spark, tips, f"{root}/daily_counts",
                                        f"{root}/_checkpoints/daily")
    query.awaitTermination()
    return tip_feed.daily_counts(spark, f"{root}/daily_counts")


def tip_feed_stream_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tips and latest arrival per business over the ingested feed."""
    root = _run_folder(spark, "tip-feed-business")
    tips = _ingest(spark, data_dir, root, quarantine=False)
    query = tip_feed.start_business_counts(spark, tips, f"{root}/business_counts",
                                           f"{root}/_checkpoints/business")
    query.awaitTermination()
    return tip_feed.business_counts(spark, f"{root}/business_counts")


def checkin_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in rows unpacked into visit records by a stream."""
    root = _run_folder(spark, "checkin-records")
    business = load(spark, data_dir, "business")
    query = checkin_streams.start_checkin_records(
        spark, table_files(data_dir, "checkin"), business, f"{root}/records", f"{root}/_checkpoints/records")
    query.awaitTermination()
    return checkin_streams.streamed_records(spark, f"{root}/records")


def tip_feed_stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of invalid feed lines per arrival day and reason."""
    root = _run_folder(spark, "tip-feed-rejects")
    query = tip_feed.start_reject_counts(spark, table_files(data_dir, "tip_feed"), f"{root}/reject_counts",
                                         f"{root}/_checkpoints/rejects")
    query.awaitTermination()
    return tip_feed.reject_counts(spark, f"{root}/reject_counts")


def tip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outings of each tip author: runs of tips less than a day apart."""
    root = _run_folder(spark, "tip-sessions")
    query = sessions.start_sessions(spark, table_files(data_dir, "tip"), f"{root}/sessions",
                                    f"{root}/_checkpoints/sessions")
    query.awaitTermination()
    return sessions.current_sessions(spark, f"{root}/sessions")
