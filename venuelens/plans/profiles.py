"""Profile documents: everything that a page about one business shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.categories import nonempty_pieces
from venuelens.functions.checkins import visit_count
from venuelens.operators.dedup import distinct_businesses, distinct_rows, distinct_users
from venuelens.sources.tables import load

COPIED = ("name", "address", "city", "state", "stars", "review_count", "is_open")


def visits_per_business(checkin: DataFrame) -> DataFrame:
    """Visits of each business; identical check-in rows count once.

    Copies are found by a digest, so the long visit texts stay where they were read.
    """
    rows = checkin.groupBy("business_id", F.unhex(F.sha2("date", 256)).alias("_text")).agg(F.first(visit_count(F.col("date"))).alias("n"))
    return rows.groupBy("business_id").agg(F.sum("n").alias("visits"))


def tips_per_business(tip: DataFrame) -> DataFrame:
    """Tips of each business; identical rows count once.

    Copies are found by a digest of the whole row, so the texts stay where they were read.
    """
    # Each value follows its length, or a dash for null, so that different rows give different texts.
    values = [F.concat(F.coalesce(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit("-")), F.lit(" "),
                       F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in tip.columns]
    rows = distinct_rows(tip.select("business_id", F.unhex(F.sha2(F.concat(*values), 256)).alias("_row")))
    return rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))


def latest_tips(tip: DataFrame, reviewer: DataFrame, k: int = 5) -> DataFrame:
    """The k latest tips with a text of each business, in one list, with their authors' names.

    Equal dates are ordered by text, then by author.  Identical rows share a place and
    are listed once, so only rows that can be among the k latest are shuffled.
    """
    order = Window.partitionBy("business_id").orderBy(
        F.desc_nulls_last("date"), "text", F.asc_nulls_last("user_id"), "compliment_count")
    placed = tip.where("text <> ''").withColumn("_place", F.dense_rank().over(order)).where(F.col("_place") <= k)
    latest = distinct_rows(placed, "business_id", "user_id", "date", "text", "_place")
    named = latest.join(distinct_users(reviewer, "name"), "user_id", "left")
    shown = F.struct("date", "text", F.col("name").alias("author"))
    lists = named.groupBy("business_id").agg(F.sort_array(F.collect_list(F.struct("_place", shown.alias("_tip")))).alias("_tips"))
    return lists.select("business_id", F.col("_tips._tip").alias("latest_tips"))


def profiles(business: DataFrame, checkin: DataFrame, tip: DataFrame, reviewer: DataFrame, k: int = 5) -> DataFrame:
    """One row per business with its details, categories, visits, tips and k latest tips.

    Rows that were delivered again change nothing.  A business without categories or
    tips has empty lists, one without visits or tips has zeros.
    """
    latest = latest_tips(tip, reviewer, k)
    return (distinct_businesses(business, *COPIED, "categories")
            .join(visits_per_business(checkin), "business_id", "left").join(tips_per_business(tip), "business_id", "left")
            .join(latest, "business_id", "left")
            .select("business_id", *COPIED,
                    F.coalesce(F.array_distinct(nonempty_pieces(F.col("categories"))), F.array().cast("array<string>")).alias("categories"),
                    F.coalesce("visits", F.lit(0)).alias("visits"), F.coalesce("tips", F.lit(0)).alias("tips"),
                    F.coalesce("latest_tips", F.array().cast(latest.schema["latest_tips"].dataType)).alias("latest_tips")))


def business_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """One profile per business, with its categories, visits and k latest tips, for a search page."""
    return profiles(*[load(spark, data_dir, name) for name in ("business", "checkin", "tip", "reviewer")], k)
