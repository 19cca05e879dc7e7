"""Monthly activity of each business, the table behind time charts, and breaks in its visits.

The table is partitioned by month.  Loading it again rewrites only the months whose
rows have changed, so a late delivery touches the months it speaks of.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.checkins import visit_pieces
from venuelens.plans.feed import merge_tip_feed
from venuelens.session import work_path
from venuelens.sources.sinks import replace_changed_partitions
from venuelens.sources.tables import load

MEASURES = ("visits", "tips", "likes", "tippers")
TIE = 1e-9


def month_of(time: Column) -> Column:
    """First day of the month that a time starts with; null unless it starts with a real date."""
    day = F.substring(time, 1, 10)
    return F.trunc(F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date")), "month")


def visits_by_month(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Visits of each known business and month; identical check-in rows count once."""
    rows = (checkin.select("business_id", "date").distinct()
            .join(business.select("business_id"), "business_id", "left_semi"))
    return (rows.select("business_id", F.explode(visit_pieces(F.col("date"))).alias("_visit"))
            .select("business_id", month_of(F.col("_visit")).alias("month")).where("month is not null")
            .groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("visits")))


def tips_by_month(tips: DataFrame, business: DataFrame) -> DataFrame:
    """Tips, likes and authors of each known business and month; identical tips count once.

    Tips are added up per author first, which leaves little to move of a business
    that gets most of them.
    """
    rows = tips.distinct().join(business.select("business_id"), "business_id", "left_semi")
    by_author = (rows.withColumn("month", month_of(F.col("date"))).where("month is not null")
                 .groupBy("business_id", "month", "user_id")
                 .agg(F.count(F.lit(1)).alias("tips"), F.sum("compliment_count").alias("likes")))
    return by_author.groupBy("business_id", "month").agg(
        F.sum("tips").alias("tips"), F.sum("likes").alias("likes"), F.count("user_id").alias("tippers"))


def monthly_activity(checkin: DataFrame, tips: DataFrame, business: DataFrame) -> DataFrame:
    """One row per business and month with a visit or a tip."""
    rows = visits_by_month(checkin, business).unionByName(tips_by_month(tips, business), allowMissingColumns=True)
    return rows.groupBy("business_id", "month").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES])


def update_monthly_activity(spark: SparkSession, data_dir: str, table: str) -> list:
    """Bring the table at ``table`` up to date with a delivery; returns the months rewritten."""
    activity = monthly_activity(load(spark, data_dir, "checkin"), merge_tip_feed(spark, data_dir),
                                load(spark, data_dir, "business"))
    return replace_changed_partitions(spark, activity, table, "month")


def business_activity_by_month(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Visits, tips, likes and tippers per business and month, as written to the activity table.

    ``table`` is where it lies, by default a new folder below the work folder.
    """
    table = table or work_path(spark, "business_activity_by_month", uuid.uuid4().hex)
    update_monthly_activity(spark, data_dir, table)
    return (spark.read.schema(f"business_id string, month date, {', '.join(f'{m} long' for m in MEASURES)}")
            .parquet(table).select("business_id", "month", *MEASURES))


def steady_periods(counts: list[int], threshold: float) -> list[tuple[int, int]]:
    """Cut monthly counts into periods (first, one after the last) of steady level.

    A cut scores twice the gain in log-likelihood of two Poisson rates over one.  The
    best cut is made while it reaches ``threshold``, then both parts are cut likewise.
    """
    sums = [0]
    for count in counts:
        sums.append(sums[-1] + count)
    open_, done = [(0, len(counts))], []
    while open_:
        start, end = open_.pop()
        whole, best, at = (sums[end] - sums[start]) / (end - start), threshold - TIE, None
        for cut in range(start + 1, end):
            score = 0.0
            for a, b in ((start, cut), (cut, end)):
                if visits := sums[b] - sums[a]:
                    score += 2 * visits * math.log(visits / (b - a) / whole)
            if score > best + (TIE if at else 0):
                best, at = score, cut
        if at:
            open_ += [(at, end), (start, at)]
        else:
            done.append((start, end))
    return done


def visit_periods(visits: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Steady periods of each business over all months that ``visits`` covers.

    ``visits`` has ``business_id``, ``month`` and ``visits``.  A business is one row of a
    few hundred numbers at most, so each is cut by itself.
    """
    first, last = visits.agg(F.min("month"), F.max("month")).first()
    months = [m.date() for m in pd.date_range(first, last, freq="MS")] if first else []
    place = F.months_between("month", F.lit(first).cast("date")).cast("int")
    rows = visits.groupBy("business_id").agg(
        F.collect_list(F.struct(place.alias("place"), "visits")).alias("counted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for business_id, counted in zip(batch["business_id"], batch["counted"]):
                counts = [0] * len(months)
                for month in counted:
                    counts[month["place"]] = int(month["visits"])
                for start, end in steady_periods(counts, threshold):
                    total = sum(counts[start:end])
                    found.append((business_id, months[start], months[end - 1], total, total / (end - start)))
            yield pd.DataFrame(found, columns=["business_id", "first_month", "last_month", "visits", "monthly_visits"])

    return rows.mapInPandas(cut, "business_id string, first_month date, last_month date, visits long, monthly_visits double")


def checkin_breaks(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """The steady periods in each business's history of visits; a new one starts where they rose or fell for good."""
    visits = visits_by_month(load(spark, data_dir, "checkin"), load(spark, data_dir, "business"))
    return visit_periods(visits, threshold)
