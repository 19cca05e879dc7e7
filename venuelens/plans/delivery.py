"""Loading a whole delivery, with an account of every delivered row.

Each row has one outcome:

* ``rejected``: a feed line that is no valid tip;
* ``repeated``: a row equal to an earlier one of its table, or a feed tip that the
  tips or an earlier line hold already;
* ``orphan``: a check-in or tip of an unknown business;
* ``loaded``: any other row.

Loaded rows go to the tables ``business``, ``reviewer``, ``checkin`` and ``tip``.
Rejected and orphan rows go to ``quarantine`` as JSON text, with their outcome.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.operators.skew import frequent_values
from venuelens.plans.feed import TIP_COLUMNS, validate
from venuelens.session import checkpoint_root, work_path
from venuelens.sources.schemas import SCHEMAS
from venuelens.sources.sinks import append_new_rows
from venuelens.sources.tables import load

TARGETS = ("business", "reviewer", "checkin", "tip")
QUARANTINE = ("table_name", "outcome", "row", "copies")
# Over how many parts the rows of a busy business are dealt out.
PARTS = 100


def _copies(table: DataFrame) -> DataFrame:
    """Each distinct row of a table with ``_copies``, how often it was delivered."""
    return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _with_orphans(rows: DataFrame, business: DataFrame, *counts: str) -> DataFrame:
    """Each distinct row once, with sums of ``counts`` over its copies and whether its business is unknown.

    Rows meet both their copies and their business in one shuffle by business, and one sort.
    The rows of the busiest businesses, or of none, are dealt out over parts by their
    values, and each part gets the id of the business.
    """
    columns = [c for c in rows.columns if c not in counts]
    busy = F.col("business_id").isNull() | F.col("business_id").isin(frequent_values(rows, "business_id"))
    part = F.when(busy, F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(busy, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    known = business.select("business_id", F.explode(parts).alias("_part")).distinct().withColumn("_known", F.lit(True))
    keys = ["business_id", "_part"]
    copies = Window.partitionBy(*keys, *[c for c in columns if c not in keys]).orderBy("_part")
    every = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    once = (rows.withColumn("_part", part).repartition(*keys)
            .select(*columns, "_part", *[F.sum(c).over(every).alias(c) for c in counts], F.row_number().over(copies).alias("_copy"))
            .where("_copy = 1"))
    return once.join(known, keys, "left").select(*columns, *counts, F.col("_known").isNull().alias("_orphan"))


def judged_rows(delivery: dict[str, DataFrame], lines: DataFrame) -> dict[str, DataFrame]:
    """The distinct rows of each target table, with ``_orphan`` and how often they came.

    ``lines`` are the validated feed lines.  Tips have ``_copies`` from the tip table and
    ``_lines`` from valid feed lines.
    """
    valid = lines.where("reason is null").select(*TIP_COLUMNS)
    tips = (delivery["tip"].select(*TIP_COLUMNS, F.lit(1).alias("_copies"), F.lit(0).alias("_lines"))
            .unionByName(valid.select("*", F.lit(0).alias("_copies"), F.lit(1).alias("_lines"))))
    business, checkin = delivery["business"], delivery["checkin"].withColumn("_copies", F.lit(1))
    return {"business": _copies(business).withColumn("_orphan", F.lit(False)),
            "reviewer": _copies(delivery["reviewer"]).withColumn("_orphan", F.lit(False)),
            "checkin": _with_orphans(checkin, business, "_copies"),
            "tip": _with_orphans(tips, business, "_copies", "_lines")}


def _account(name: str, rows: DataFrame, copies: Column, first: Column) -> DataFrame:
    """Outcomes of one table: ``first`` says whether a row's first copy came from it."""
    once = F.when(first, 1).otherwise(0)
    sums = rows.agg(F.sum(F.when(F.col("_orphan"), 0).otherwise(once)).alias("loaded"),
                    F.sum(F.when(F.col("_orphan"), once).otherwise(0)).alias("orphan"),
                    F.sum(copies - once).alias("repeated"))
    outcomes = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("row_count")) for o in sums.columns])
    return sums.select(F.lit(name).alias("table_name"), F.inline(outcomes))


def account(judged: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Delivered rows per table and outcome; outcomes that did not occur are absent."""
    parts = [_account(name, judged[name], F.col("_copies"), F.col("_copies") > 0) for name in TARGETS]
    parts.append(_account("tip_feed", judged["tip"], F.col("_lines"), F.col("_copies") == 0))
    rejected = lines.where("reason is not null").agg(F.count(F.lit(1)).alias("row_count"))
    parts.append(rejected.select(F.lit("tip_feed").alias("table_name"), F.lit("rejected").alias("outcome"), "row_count"))
    return reduce(DataFrame.unionByName, parts).where("row_count > 0")


def quarantined(judged: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Rejected lines and orphan rows as JSON text, each once with its number of copies.

    A tip is listed under the table that its first copy came from.
    """
    def as_text(columns: list[str]) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row")

    orphan = F.lit("orphan").alias("outcome")
    checkins = judged["checkin"].where("_orphan").select(
        F.lit("checkin").alias("table_name"), orphan, as_text(SCHEMAS["checkin"].fieldNames()), F.col("_copies").alias("copies"))
    tips = judged["tip"].where("_orphan").select(
        F.when(F.col("_copies") > 0, "tip").otherwise("tip_feed").alias("table_name"), orphan, as_text(TIP_COLUMNS),
        (F.col("_copies") + F.col("_lines")).alias("copies"))
    rejected = (lines.where("reason is not null").groupBy("value", "received_at", "reason")
                .agg(F.count(F.lit(1)).alias("copies"))
                .select(F.lit("tip_feed").alias("table_name"), F.lit("rejected").alias("outcome"),
                        as_text(["value", "received_at", "reason"]), "copies"))
    return checkins.unionByName(tips).unionByName(rejected)


def load_delivery(spark: SparkSession, delivery: dict[str, DataFrame], target: str) -> DataFrame:
    """Load a delivery into the Parquet tables below ``target`` and account for its rows.

    ``delivery`` has the five delivered tables by name.  Only rows that a target table
    lacks are appended, so a load that broke off can simply be run again.
    """
    checkpoint_root(spark)
    lines = validate(delivery["tip_feed"]).checkpoint()
    judged = {name: rows.checkpoint() for name, rows in judged_rows(delivery, lines).items()}
    for name in TARGETS:
        append_new_rows(spark, judged[name].where("not _orphan"), f"{target}/{name}", SCHEMAS[name].fieldNames(), distinct=True)
    append_new_rows(spark, quarantined(judged, lines), f"{target}/quarantine", list(QUARANTINE))
    return account(judged, lines)


def delivery_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the delivered tables and count their rows per outcome.

    ``target`` is the folder of the loaded tables, by default a new one below the work folder.
    """
    delivery = {name: load(spark, data_dir, name) for name in (*TARGETS, "tip_feed")}
    return load_delivery(spark, delivery, target or work_path(spark, "delivery_load", uuid.uuid4().hex))
