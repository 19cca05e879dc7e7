"""Tip queries: cleaned text, tip studies of named businesses, word counts,
per-business and per-author activity, validation reports and sketches.

One business receives about a tenth of all tips, so plans that join tips to
businesses aggregate per business first wherever the result allows; the join
then sees one row per business and the hot business is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.checkins import FULL_VISIT_PATTERN, is_real_time, visit_pieces, whole_number
from venuelens.functions.text import clean_text, words
from venuelens.operators.dedup import distinct_businesses, distinct_users
from venuelens.operators.skew import frequent_values
from venuelens.plans.business import top_rated, top_rated_rows
from venuelens.plans.feed import utc_seconds
from venuelens.sources.schemas import TIP
from venuelens.sources.tables import load

# Precision of the distinct-count sketches: 2^14 buckets, about 0.8% error.
SKETCH_LG_K = 14
# Items tracked by the frequent-words sketch; its count error stays below
# 3.5 / (2 * items) of all words, i.e. about 1e-4 of the total.
TOP_TERMS_TRACKED = 16384


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "tip"), load(spark, data_dir, "business")


# --- cleaned text ---------------------------------------------------------------------

def cleaned(tip: DataFrame) -> DataFrame:
    """Every tip row with business, author, date and cleaned text."""
    return tip.select("business_id", "user_id", "date",
                      clean_text(F.col("text")).alias("clean_text"))


def clean_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tip with business, author, date and its cleaned text."""
    return cleaned(load(spark, data_dir, "tip"))


def tips_about(tip: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cleaned text of every tip about one of the ``chosen`` businesses.

    Every tip row counts, so repeated tips stay repeated; repeated business
    rows do not matter (a semi-join).
    """
    about = tip.join(chosen.select("business_id"), on="business_id", how="left_semi")
    return about.select(clean_text(F.col("text")).alias("text"))


def tips_of_names(tip: DataFrame, business: DataFrame, names: DataFrame) -> DataFrame:
    """Cleaned tips about businesses with non-null categories bearing one of ``names``."""
    chosen = business.where(F.col("categories").isNotNull()).join(names, on="name",
                                                                  how="left_semi")
    return tips_about(tip, chosen)


def top_restaurant_tips(spark: SparkSession, data_dir: str, k: int = 10, on: str = "name") -> DataFrame:
    """Cleaned tips about businesses sharing a name with a top-rated restaurant.

    With ``on="business_id"``, only about those restaurants themselves.
    """
    tip, business = _tables(spark, data_dir)
    if on == "business_id":
        return tips_about(tip, F.broadcast(top_rated_rows(business, k=k)))
    # At most k names: a broadcast whose size is bounded by k.
    names = F.broadcast(top_rated(business, k=k).select("name"))
    return tips_of_names(tip, business, names)


def named_business_tips(spark: SparkSession, data_dir: str,
                        name: str = "Copper Kettle") -> DataFrame:
    """Cleaned tips about the businesses bearing exactly ``name``."""
    tip, business = _tables(spark, data_dir)
    chosen = business.where(F.col("categories").isNotNull() & (F.col("name") == name))
    return tips_about(tip, chosen)


def term_counts(texts: DataFrame, column: str = "text", *by: str) -> DataFrame:
    """Occurrences of each word of cleaned text, per group of ``by``."""
    terms = texts.select(*by, F.explode(words(F.col(column))).alias("term"))
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("count"))


def tip_term_frequencies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Word counts over the cleaned tips of the top-rated restaurants' names."""
    return term_counts(top_restaurant_tips(spark, data_dir, k)).orderBy(
        F.col("count").desc(), "term")


def named_business_term_frequencies(spark: SparkSession, data_dir: str,
                                    name: str = "Copper Kettle") -> DataFrame:
    """Word counts over the cleaned tips of the businesses bearing ``name``, for its word cloud."""
    return term_counts(named_business_tips(spark, data_dir, name)).orderBy(F.col("count").desc(), "term")


def tip_terms_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in the cleaned tips of each business."""
    return term_counts(clean_tips(spark, data_dir), "clean_text", "business_id")


def tip_terms_by_city(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tip words of each (city, state), ties by word."""
    tip, business = _tables(spark, data_dir)
    per_business = term_counts(cleaned(tip), "clean_text", "business_id")
    places = distinct_businesses(business, "city", "state")
    per_city = (per_business.join(places, on="business_id", how="inner")
                .groupBy("city", "state", "term").agg(F.sum("count").alias("count")))
    order = Window.partitionBy("city", "state").orderBy(F.col("count").desc(), F.col("term"))
    ranked = per_city.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("city", "state", "term", F.col("count").cast("long"),
                         F.col("rank").cast("int"))


def characteristic_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k words of each business that its tips use more than those of others do.

    ``counts`` has ``business_id``, ``term`` and ``count``.  A word scores its count
    times ln(businesses / businesses that have it), so one that all have scores 0.
    """
    # All three readings of the counts use the same columns, so Spark counts words once.
    counted = F.col("count") > 0
    businesses = counts.where(counted).select(F.count_distinct("business_id")).scalar()
    spread = counts.where(counted).groupBy("term").agg(F.count("business_id").alias("_having"))
    score = F.round(F.col("count") * F.log(businesses / F.col("_having")), 6)
    order = Window.partitionBy("business_id").orderBy(F.desc("score"), "term")
    return (counts.join(spread, "term").withColumn("score", score)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("business_id", "rank", "term", "count", "score"))


def business_characteristic_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words that set each business's tips apart from those of other businesses."""
    return characteristic_terms(tip_terms_per_business(spark, data_dir), k)


# --- activity ----------------------------------------------------------------------------

def tips_per_business_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips and tip likes per business and year written."""
    tip = load(spark, data_dir, "tip")
    typed = tip.select("business_id", whole_number(F.substring("date", 1, 4)).alias("year"),
                       "compliment_count")
    return typed.where(F.col("year").isNotNull()).groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("tips"),
        F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("long").alias("likes"))


def tips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips written in each hour of the day, for tips with a full timestamp."""
    tip = load(spark, data_dir, "tip")
    full = tip.where(F.col("date").rlike(FULL_VISIT_PATTERN))
    return full.groupBy(F.substring("date", 12, 2).cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("tips"))


def user_tip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tip author: tips, distinct businesses, first and last tip, name."""
    tip = load(spark, data_dir, "tip").where(F.col("user_id").isNotNull())
    activity = tip.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tips"),
        F.count_distinct("business_id").alias("businesses"),
        F.min("date").alias("first_tip"), F.max("date").alias("last_tip"))
    names = distinct_users(load(spark, data_dir, "reviewer"), "name")
    joined = activity.join(names, on="user_id", how="left")
    return joined.select("user_id", "name", "tips", "businesses", "first_tip", "last_tip")


def top_tippers_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k users with most tips about each (city, state), ties kept."""
    tip, business = _tables(spark, data_dir)
    per_business = (tip.where(F.col("user_id").isNotNull())
                    .groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("tips")))
    places = distinct_businesses(business, "city", "state")
    per_city = (per_business.join(places, on="business_id", how="inner")
                .groupBy("city", "state", "user_id").agg(F.sum("tips").alias("tips")))
    order = Window.partitionBy("city", "state").orderBy(F.col("tips").desc())
    ranked = per_city.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)
    return ranked.select("city", "state", "user_id", F.col("tips").cast("long"),
                         F.col("rank").cast("int"))


# --- validation ------------------------------------------------------------------------------

def orphan_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips whose business id matches no business, counted per id."""
    tip, business = _tables(spark, data_dir)
    orphans = tip.join(business.select("business_id"), on="business_id", how="left_anti")
    return orphans.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))


def duplicate_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rows delivered more than once (all columns equal, null equal to null)."""
    tip = load(spark, data_dir, "tip")
    groups = tip.groupBy(*TIP.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1)


# --- sketches -----------------------------------------------------------------------------------

def approx_distinct_tip_users_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per business from mergeable HLL sketches."""
    tip = load(spark, data_dir, "tip")
    sketches = tip.groupBy("business_id").agg(
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("_sketch"))
    return sketches.select("business_id",
                           F.hll_sketch_estimate("_sketch").cast("double").alias("users"))


def approx_distinct_reviewers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tip authors per (city, state).

    One sketch per business is built before the join, then sketches of a
    city are merged, so neither the hot business nor a large city ever
    gathers its raw authors in one task.
    """
    tip, business = _tables(spark, data_dir)
    sketches = tip.groupBy("business_id").agg(
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("_sketch"))
    places = distinct_businesses(business, "city", "state")
    merged = (sketches.join(places, on="business_id", how="inner")
              .groupBy("city", "state").agg(F.hll_union_agg("_sketch").alias("_sketch")))
    return merged.select("city", "state",
                         F.hll_sketch_estimate("_sketch").cast("double").alias("users"))


def approx_top_tip_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """About the k most frequent cleaned tip words, from one frequent-items sketch.

    The sketch is built per partition and merged, so memory stays bounded by
    the number of tracked items however many distinct words there are.
    """
    terms = cleaned(load(spark, data_dir, "tip")).select(
        F.explode(words(F.col("clean_text"))).alias("term"))
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {TOP_TERMS_TRACKED})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("term"),
                                               F.col("count").cast("double"))


# --- tips and visits ------------------------------------------------------------------

def latest_visits(tip: DataFrame, checkin: DataFrame) -> DataFrame:
    """Every tip row with the latest visit of its business at or before it.

    The tips and visits of a business are lined up by time, where the latest visit so
    far is carried along.  The busiest businesses are lined up month by month, so that
    one with a tenth of all tips is spread over months; there a tip before the month's
    first visit takes the last one of an earlier month.  Rows without a business, which
    may be many, are spread likewise.
    """
    columns = ["business_id", "user_id", "date"]
    pieces = checkin.select("business_id", F.explode(visit_pieces(F.col("date"))).alias("date"))
    events = (tip.select(*columns, F.lit(1).alias("_is_tip"))
              .unionByName(pieces.where(is_real_time(F.col("date"))).withColumn("_is_tip", F.lit(0)), allowMissingColumns=True))
    busy = F.col("business_id").isin(frequent_values(tip.select("business_id").unionByName(pieces.select("business_id")), "business_id"))
    events = events.withColumn("_month", F.when(busy | F.col("business_id").isNull(), F.substring("date", 1, 7)).otherwise(""))
    visit = F.when(F.col("_is_tip") == 0, F.col("date"))
    earlier = Window.partitionBy("business_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (events.where(busy).groupBy("business_id", "_month").agg(F.max(visit).alias("_latest"))
              .select("business_id", "_month", F.last("_latest", ignorenulls=True).over(earlier).alias("_before")))
    so_far = (Window.partitionBy("business_id", "_month").orderBy("date", "_is_tip")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("_visit", F.last(visit, ignorenulls=True).over(so_far)).where("_is_tip = 1")
            .join(months, ["business_id", "_month"], "left")
            .select(*columns, F.when(is_real_time(F.col("date")), F.coalesce("_visit", "_before")).alias("last_visit")))


def tips_after_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tip row, the latest check-in at its business before it, and the seconds between them."""
    found = latest_visits(load(spark, data_dir, "tip"), load(spark, data_dir, "checkin"))
    # Texts are read as UTC times, so that no clock change comes between them.
    seconds = F.when(F.col("last_visit").isNotNull(), utc_seconds(F.col("date")) - utc_seconds(F.col("last_visit")))
    return found.withColumn("seconds_since", seconds)
