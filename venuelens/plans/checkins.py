"""Check-in queries: visits attached to businesses, unpacked visit records,
visit profiles by time and place, pie-chart shares and validation reports.

Two habits keep these plans cheap at scale:

* visits are counted from the packed string's length where the count is all
  that is needed, and only unpacked (exploded) where a time part is used;
* per-business sums are taken before joining the business table, so the join
  sees one row per business instead of one per check-in row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.checkins import (FULL_VISIT_PATTERN, VISIT_FORMAT, checkin_count,
                                          record_parts, visit_count, visit_pieces, whole_number)
from venuelens.operators.dedup import distinct_businesses
from venuelens.operators.ranking import global_row_number, top_k, top_k_with_remainder
from venuelens.sources.schemas import BUSINESS
from venuelens.sources.tables import load

RECORD_COLUMNS = ["business_id", "date", "time", "year", "month", "hour"]


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "checkin"), load(spark, data_dir, "business")


# --- joined rows and unpacked records ------------------------------------------------

def attach_business(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Check-in rows of known businesses with business details and visit count."""
    details = distinct_businesses(business)
    joined = checkin.join(details, on="business_id", how="inner")
    other = [c for c in BUSINESS.fieldNames() if c != "business_id"]
    return joined.select("business_id", "date", *other,
                         checkin_count(F.col("date")).alias("checkin_count"))


def business_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check-in row of a known business, with its details and visit count."""
    return attach_business(*_tables(spark, data_dir))


def unpack_visits(checkin: DataFrame) -> DataFrame:
    """One row per non-empty visit text, with date, time and calendar parts."""
    visits = checkin.select("business_id", F.explode(visit_pieces(F.col("date"))).alias("_piece"))
    parts = record_parts(F.col("_piece"))
    return visits.select("business_id", *[parts[c].alias(c) for c in RECORD_COLUMNS[1:]])


def visit_records(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Unpacked visits of known businesses; repeated check-in rows count again.

    Knowing a business needs only its id, so this is a semi-join, which is
    insensitive to repeated business rows and runs before the explode.
    """
    known = checkin.join(business.select("business_id"), on="business_id", how="left_semi")
    return unpack_visits(known)


def checkin_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit of a known business as its own row, parts as text."""
    return visit_records(*_tables(spark, data_dir))


# The time zone of each state that deliveries cover.
STATE_ZONES = {
    "CA": "America/Los_Angeles", "NV": "America/Los_Angeles", "WA": "America/Los_Angeles",
    "AZ": "America/Phoenix", "AB": "America/Edmonton", "IL": "America/Chicago", "WI": "America/Chicago",
    "NC": "America/New_York", "OH": "America/New_York", "PA": "America/New_York", "SC": "America/New_York",
    "ON": "America/Toronto", "QC": "America/Toronto",
}


def visits_by_local_hour(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Visits per state and hour of its own time zone; the hour is null for other states.

    Visits are counted per business and UTC hour before they meet the business table.
    """
    records = unpack_visits(checkin).select("business_id", F.concat_ws(" ", "date", "time").alias("_at"))
    real = records.where(F.col("_at").rlike(FULL_VISIT_PATTERN)
                         & F.try_to_timestamp("_at", F.lit(VISIT_FORMAT)).isNotNull())
    hourly = (real.groupBy("business_id", F.substring("_at", 1, 13).alias("_hour"))
              .agg(F.count(F.lit(1)).alias("visits")))
    places = distinct_businesses(business, "state").select("business_id", F.upper("state").alias("state"))
    zone = F.create_map(*[F.lit(x) for pair in STATE_ZONES.items() for x in pair])[F.col("state")]
    # Texts without a zone are read and shown in the session's zone, so this moves UTC to local time.
    utc = F.to_timestamp_ntz(F.concat("_hour", F.lit(":00:00")), F.lit(VISIT_FORMAT))
    local = F.convert_timezone(F.lit("UTC"), zone, utc)
    counts = (hourly.join(places, on="business_id").groupBy("state", F.hour(local).alias("hour"))
              .agg(F.sum("visits").alias("visits")))
    total = F.sum("visits").over(Window.partitionBy("state"))  # at most 25 rows per state
    return counts.withColumn("share", F.col("visits") / total)


def checkin_visits_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per state and local hour, as counts and shares, to compare evenings across regions."""
    return visits_by_local_hour(*_tables(spark, data_dir))


# --- profiles by time ----------------------------------------------------------------

def _count_by(records: DataFrame, *units: str) -> DataFrame:
    numbers = [whole_number(F.col(u)).alias(u) for u in units]
    typed = records.select(*numbers)
    for u in units:
        typed = typed.where(F.col(u).isNotNull())
    return typed.groupBy(*units).agg(F.count(F.lit(1)).alias("checkin_count"))


def checkins_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per calendar year, ascending."""
    return _count_by(checkin_records(spark, data_dir), "year").orderBy("year")


def checkins_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per month of the year over all years, December first."""
    return _count_by(checkin_records(spark, data_dir), "month").orderBy(F.col("month").desc())


def checkins_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per hour of the day as written, ascending."""
    return _count_by(checkin_records(spark, data_dir), "hour").orderBy("hour")


def checkins_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per calendar month, as a monthly time series."""
    return _count_by(checkin_records(spark, data_dir), "year", "month")


def checkins_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per weekday name and hour, times taken as written."""
    records = checkin_records(spark, data_dir)
    day = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                 F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    typed = records.select(F.date_format(day, "EEEE").alias("weekday"),
                           whole_number(F.col("hour")).alias("hour"))
    kept = typed.where(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
    return kept.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("checkin_count"))


def checkins_per_business_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per business and calendar year."""
    records = checkin_records(spark, data_dir)
    typed = records.select("business_id", whole_number(F.col("year")).alias("year"))
    return typed.where(F.col("year").isNotNull()).groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("checkin_count"))


def business_checkin_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last full visit time, visits and active days per business."""
    checkin, business = _tables(spark, data_dir)
    known = checkin.join(business.select("business_id"), on="business_id", how="left_semi")
    visits = known.select("business_id", F.explode(visit_pieces(F.col("date"))).alias("visit"))
    full = visits.where(F.col("visit").rlike(FULL_VISIT_PATTERN)
                        & F.try_to_timestamp(F.col("visit"), F.lit(VISIT_FORMAT)).isNotNull())
    # For this fixed-width format, text order is time order.
    return full.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("visit").alias("first_visit"),
        F.max("visit").alias("last_visit"),
        F.count_distinct(F.substring("visit", 1, 10)).alias("active_days"))


# --- profiles by place -------------------------------------------------------------------

def visits_per_business(checkin: DataFrame) -> DataFrame:
    """Sum of the length-derived visit counts of each business's check-in rows."""
    return checkin.groupBy("business_id").agg(
        F.sum(checkin_count(F.col("date"))).alias("checkin_count"))


def visits_by_place(checkin: DataFrame, business: DataFrame, key: str) -> DataFrame:
    """Total visits per non-null ``key`` of the business (state or city)."""
    places = distinct_businesses(business, key)
    joined = visits_per_business(checkin).join(places, on="business_id", how="inner")
    return (joined.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("checkin_count").cast("long").alias("checkin_count")))


def checkins_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total visits per state, largest first."""
    return visits_by_place(*_tables(spark, data_dir), "state").orderBy(
        F.col("checkin_count").desc(), "state")


def checkins_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total visits per city name (equal names in different states merge), largest first."""
    return visits_by_place(*_tables(spark, data_dir), "city").orderBy(
        F.col("checkin_count").desc(), "city")


def checkin_share_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k leading states and an 'other states' row, with shares of all visits."""
    by_state = visits_by_place(*_tables(spark, data_dir), "state")
    return top_k_with_remainder(by_state, "state", "checkin_count", "other states", k)


def checkin_share_by_city(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k leading cities and an 'other cities' row, with shares of all visits."""
    by_city = visits_by_place(*_tables(spark, data_dir), "city")
    return top_k_with_remainder(by_city, "city", "checkin_count", "other cities", k)


def checkin_other_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The cities folded into the remainder slice: every city ranked below k."""
    by_city = visits_by_place(*_tables(spark, data_dir), "city")
    ranked = global_row_number(by_city, [F.col("checkin_count").desc(), F.col("city").asc()],
                               "rank")
    return ranked.where(F.col("rank") > k).select("city", "checkin_count",
                                                  F.col("rank").cast("int"))


def totals_by_level(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Visit counts of all businesses together, and of each state, city and business.

    Rows are added up per business first; the levels are then grouped in one pass.
    ``level`` tells a null place from a subtotal.
    """
    per_business = visits_per_business(checkin).join(
        distinct_businesses(business, "state", "city"), "business_id")
    levels = per_business.groupingSets(
        [[], ["state"], ["state", "city"], ["state", "city", "business_id"]], "state", "city", "business_id").agg(
        F.grouping_id().alias("_left_out"), F.coalesce(F.sum("checkin_count"), F.lit(0)).cast("long").alias("checkin_count"))
    # The three lowest bits say which of the columns a level leaves out.
    level = F.element_at(F.create_map(*[F.lit(v) for v in (7, "all", 3, "state", 1, "city", 0, "business")]),
                         F.col("_left_out").cast("int"))
    return levels.select(level.alias("level"), "state", "city", "business_id", "checkin_count")


def checkin_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in totals for drilling down from all places to state, city and business."""
    return totals_by_level(*_tables(spark, data_dir))


def top_checkin_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with most visits, listed smallest first; chains stay split."""
    checkin, business = _tables(spark, data_dir)
    names = distinct_businesses(business, "name")
    totals = visits_per_business(checkin).join(names, on="business_id", how="inner")
    best = top_k(totals, [F.col("checkin_count").desc(), F.col("business_id").asc()], k)
    ascending = best.orderBy(F.col("checkin_count").asc(), F.col("business_id").desc())
    return ascending.select("name", F.col("checkin_count").cast("long"))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per (city, state): businesses, open ones, rating, reviews, visits."""
    checkin, business = _tables(spark, data_dir)
    b = distinct_businesses(business, "city", "state", "is_open", "stars", "review_count")
    with_visits = b.join(visits_per_business(checkin), on="business_id", how="left")
    return with_visits.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
        F.avg("stars").alias("avg_stars"),
        F.sum("review_count").cast("long").alias("total_reviews"),
        F.coalesce(F.sum("checkin_count"), F.lit(0)).cast("long").alias("checkins"))


# --- validation -------------------------------------------------------------------------

def checkin_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose length-derived visit count differs from the unpacked count."""
    checkin = load(spark, data_dir, "checkin")
    sums = checkin.groupBy("business_id").agg(
        F.sum(F.coalesce(checkin_count(F.col("date")), F.lit(0))).cast("long")
        .alias("formula_count"),
        F.sum(visit_count(F.col("date"))).cast("long").alias("record_count"))
    return sums.where(F.col("formula_count") != F.col("record_count"))


def orphan_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in rows whose business id matches no business, per id."""
    checkin, business = _tables(spark, data_dir)
    orphans = checkin.join(business.select("business_id"), on="business_id", how="left_anti")
    return orphans.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("checkin_rows"),
        F.sum(visit_count(F.col("date"))).cast("long").alias("visits"))
