"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes (including skewed join partitions),
# and timestamps are shown in UTC so visit texts are never shifted.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs write checkpoints each round; those no longer used are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(app_name: str = "venuelens", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults applied.

    ``master`` is only set when given, so a cluster submission keeps the
    master chosen by ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The folder comes from the session setting ``spark.checkpoint.dir``.  When that
    is unset, a folder below the warehouse, which all executors share as well, is
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_venuelens_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, e.g. for a stream's checkpoint."""
    return "/".join([checkpoint_root(spark), *parts])
