"""Structured Streaming jobs.

Every job checkpoints its progress (and any aggregation state) in a folder
the caller names, normally below the session's ``spark.checkpoint.dir``, and
writes idempotently, so stopping at any point and starting again with the
same folders gives the same final tables: nothing lost, nothing doubled.
"""

INTERVAL_SETTING = "venuelens.stream.interval"


def interval(spark) -> str:
    """Micro-batch pace for jobs that keep running (session setting, 30 seconds by default)."""
    return spark.conf.get(INTERVAL_SETTING, "30 seconds")
