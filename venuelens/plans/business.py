"""Queries over the business table: catering and restaurant rankings, city
extracts, category statistics, attribute and opening-hour unpacking, and a
column quality report.

Identical repeated business rows count once everywhere except in the quality
report, which describes the delivery as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.functions.categories import (UMBRELLA_NAMES, contains_any, has_any_category,
                                            nonempty_pieces, pieces)
from venuelens.functions.json import object_entries
from venuelens.functions.text import WHITESPACE_CLASS, fold_letters
from venuelens.operators.dedup import distinct_businesses
from venuelens.operators.ranking import (rank_in_group, rows_at_group_max, top_k_distinct,
                                         top_n_per_group)
from venuelens.sources.schemas import BUSINESS
from venuelens.sources.tables import load

RESTAURANT_OUTPUT = ["name", "categories", "review_count", "state", "stars", "latitude",
                     "longitude", "city", "max_review"]
CITY_OUTPUT = ["name", "stars", "review_count", "latitude", "longitude", "city"]


def _business(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "business")


# --- catering and its rankings -------------------------------------------------

def catering(business: DataFrame) -> DataFrame:
    """Businesses with a category piece equal to Food, Restaurants or Nightlife."""
    return distinct_businesses(business.where(has_any_category(F.col("categories"))))


def catering_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catering business with all its columns."""
    return catering(_business(spark, data_dir))


def top_reviewed(business: DataFrame, n: int = 3) -> DataFrame:
    """Catering businesses ranked by review count within (city, state), rank <= n."""
    ranked = top_n_per_group(catering(business), ["city", "state"], "review_count", n)
    return ranked.withColumn("rank", F.col("rank").cast("long")).orderBy(
        "city", "state", "rank", "business_id")


def top_reviewed_per_city(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most-reviewed catering businesses of each city and state, ties kept."""
    return top_reviewed(_business(spark, data_dir), n)


# --- restaurants ---------------------------------------------------------------

def restaurants(business: DataFrame) -> DataFrame:
    """Businesses whose categories contain 'Restaurants' or 'Food' anywhere."""
    return business.where(contains_any(F.col("categories")))


def top_rated(business: DataFrame, min_reviews: int = 100, k: int = 10) -> DataFrame:
    """The k best-rated restaurants with at least ``min_reviews`` reviews."""
    return top_rated_rows(business, min_reviews, k).select("name", "categories", "review_count", "stars")


def top_rated_rows(business: DataFrame, min_reviews: int = 100, k: int = 10) -> DataFrame:
    """The same with their ids."""
    candidates = restaurants(business).where(F.col("review_count") >= min_reviews).select(
        "business_id", "name", "categories", "review_count", "stars")
    return top_k_distinct(candidates, [F.col("stars").desc(), F.col("review_count").desc(),
                                       F.col("business_id").asc()], k)


def top_rated_restaurants(spark: SparkSession, data_dir: str, min_reviews: int = 100,
                          k: int = 10) -> DataFrame:
    """The k best-rated restaurants with at least ``min_reviews`` reviews: name, categories,
    review count, stars."""
    return top_rated(_business(spark, data_dir), min_reviews, k)


def most_reviewed(business: DataFrame, keys: tuple[str, ...] = ("city",)) -> DataFrame:
    """Restaurants whose review count equals the maximum of their group.

    Groups are the city name alone by default, so equal names in different
    states merge.  Null keys and null review counts are dropped.
    """
    columns = ["business_id", *[c for c in RESTAURANT_OUTPUT if c != "max_review"]]
    candidates = distinct_businesses(restaurants(business), *columns)
    winners = rows_at_group_max(candidates, list(keys), "review_count")
    # Ties in review count are listed by city, then name and place.
    return (winners.withColumn("max_review", F.col("review_count"))
            .orderBy(F.col("review_count").desc(), "city", "name", "business_id")
            .select(*RESTAURANT_OUTPUT))


def most_reviewed_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each city, the restaurants holding the city's highest review count."""
    return most_reviewed(_business(spark, data_dir))


def winner_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct states among the per-city winners."""
    return most_reviewed(_business(spark, data_dir)).select("state").distinct()


def winners_in_state(spark: SparkSession, data_dir: str, state: str = "NV") -> DataFrame:
    """Per-city winners located in ``state``; winners are chosen over all states first."""
    return most_reviewed(_business(spark, data_dir)).where(F.col("state") == state)


# --- category counts -------------------------------------------------------------

def category_popularity(business: DataFrame) -> DataFrame:
    """Occurrences of each category piece among catering businesses.

    Umbrella names and empty pieces are left out; a piece repeated within a
    row counts twice.
    """
    names = catering(business).select(F.explode(pieces(F.col("categories"))).alias("name"))
    kept = names.where((F.col("name") != "") & ~F.col("name").isin(list(UMBRELLA_NAMES)))
    return kept.groupBy("name").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), "name")


def popular_categories(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """How often each category name occurs among catering businesses, umbrella names left out,
    largest first; only the first ``k`` if that is given."""
    counts = category_popularity(_business(spark, data_dir))
    return counts if k is None else counts.limit(k)


def business_categories(business: DataFrame, *extra: str) -> DataFrame:
    """One row per distinct business and distinct non-empty category piece."""
    return distinct_businesses(business, "categories", *extra).select(
        "business_id", *extra,
        F.explode(F.array_distinct(nonempty_pieces(F.col("categories")))).alias("category"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of businesses listed under each category name."""
    rows = business_categories(_business(spark, data_dir))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"))


def category_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of businesses per category in each city and state."""
    rows = business_categories(_business(spark, data_dir), "city", "state")
    return rows.groupBy("city", "state", "category").agg(F.count(F.lit(1)).alias("businesses"))


def top_categories_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most common categories of each non-null state, ties by name."""
    rows = business_categories(_business(spark, data_dir).where(F.col("state").isNotNull()),
                               "state")
    counts = rows.groupBy("state", "category").agg(F.count(F.lit(1)).alias("businesses"))
    order = Window.partitionBy("state").orderBy(F.col("businesses").desc(), F.col("category"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("state", "category", "businesses", F.col("rank").cast("int"))


def average_stars_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and review-weighted mean rating per category."""
    rows = business_categories(_business(spark, data_dir), "stars", "review_count")
    both = F.col("stars").isNotNull() & F.col("review_count").isNotNull()
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("stars").alias("avg_stars"),
        F.try_divide(F.sum(F.when(both, F.col("stars") * F.col("review_count"))),
                     F.sum(F.when(both, F.col("review_count"))).cast("double"))
        .alias("weighted_stars"))


# --- chains, cities, grids --------------------------------------------------------

def chain_branches(spark: SparkSession, data_dir: str, min_branches: int = 5) -> DataFrame:
    """Names held by at least ``min_branches`` businesses, with their footprint."""
    b = distinct_businesses(_business(spark, data_dir), "name", "city", "state", "stars",
                            "review_count")
    chains = b.groupBy("name").agg(
        F.count(F.lit(1)).alias("branches"),
        F.count_distinct("city", "state").alias("cities"),
        F.count_distinct("state").alias("states"),
        F.avg("stars").alias("avg_stars"),
        F.sum("review_count").cast("long").alias("total_reviews"))
    return chains.where(F.col("branches") >= min_branches).orderBy(
        F.col("branches").desc(), F.col("name"))


def chain_presence(business: DataFrame, min_branches: int = 5) -> DataFrame:
    """Branches and mean rating of each chain in each of its places; null places count."""
    places = distinct_businesses(business, "name", "city", "state", "stars").where(
        F.col("name").isNotNull()).groupBy("name", "city", "state").agg(
        F.count(F.lit(1)).alias("branches"), F.avg("stars").alias("avg_stars"))
    chains = places.groupBy("name").agg(F.sum("branches").alias("_all")).where(
        F.col("_all") >= min_branches).select("name")
    return places.join(chains, on="name", how="left_semi")


def chain_city_presence(spark: SparkSession, data_dir: str, min_branches: int = 5) -> DataFrame:
    """The cities each chain is present in, for expansion maps."""
    return chain_presence(_business(spark, data_dir), min_branches)


def city_variants(business: DataFrame) -> DataFrame:
    """Every city and state as written, with the canonical spelling.

    Spellings that differ in case, accents or spaces only are variants of one
    city; the one that most businesses use is canonical, ties going to the
    smallest.  The windows run over one row per spelling, not per business.
    """
    spaces = f"[{WHITESPACE_CLASS}]+"
    tidy = F.trim(F.regexp_replace("city", spaces, " "))
    written = (distinct_businesses(business, "city", "state").groupBy("city", "state")
               .agg(F.count(F.lit(1)).alias("businesses"))
               .withColumn("_tidy", F.when(tidy != "", tidy))
               .withColumn("canonical_state", F.upper("state"))
               .withColumn("_key", fold_letters(F.col("_tidy"))))
    spelling = Window.partitionBy("canonical_state", "_key", "_tidy")
    variants = Window.partitionBy("canonical_state", "_key")
    best = F.min(F.struct(-F.col("_uses"), F.col("_tidy"))).over(variants)["_tidy"]
    return written.withColumn("_uses", F.sum("businesses").over(spelling)).select(
        "city", "state", best.alias("canonical_city"), "canonical_state", "businesses")


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a city mapped to one name per state, so rankings stop splitting cities."""
    return city_variants(_business(spark, data_dir))


def stars_distribution_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per star rating in each city and state."""
    b = distinct_businesses(_business(spark, data_dir), "city", "state", "stars")
    return b.groupBy("city", "state", "stars").agg(F.count(F.lit(1)).alias("businesses"))


def business_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per tenth-of-a-degree cell, with their mean rating."""
    b = distinct_businesses(_business(spark, data_dir), "latitude", "longitude", "stars").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return b.groupBy(F.floor(F.col("latitude") * 10).alias("lat_cell"),
                     F.floor(F.col("longitude") * 10).alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("businesses"), F.avg("stars").alias("avg_stars"))


def business_review_share_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's share of its city's reviews and its review rank there."""
    b = distinct_businesses(_business(spark, data_dir), "city", "state", "review_count").where(
        F.col("review_count").isNotNull())
    ranked = rank_in_group(b, ["city", "state"], "review_count", "rank", "_total")
    return ranked.select("business_id", "city", "state", "review_count",
                         F.try_divide(F.col("review_count").cast("double"),
                                      F.col("_total")).alias("share"),
                         "rank")


def city_extract(business: DataFrame, city: str = "Las Vegas") -> DataFrame:
    """Businesses of one exactly-named city, for a map; no other filter."""
    return distinct_businesses(business.where(F.col("city") == city), *CITY_OUTPUT).select(
        *CITY_OUTPUT)


def city_businesses(spark: SparkSession, data_dir: str, city: str = "Las Vegas") -> DataFrame:
    """Businesses of one exactly-named city with rating, reviews and coordinates, for a city
    map."""
    return city_extract(_business(spark, data_dir), city)


def city_popular(spark: SparkSession, data_dir: str, city: str = "Las Vegas",
                 reviews_above: int = 500) -> DataFrame:
    """Businesses of one city with more than ``reviews_above`` reviews."""
    return city_extract(_business(spark, data_dir), city).where(
        F.col("review_count") > reviews_above)


def city_popular_high_rated(spark: SparkSession, data_dir: str, city: str = "Las Vegas",
                            reviews_above: int = 500, stars_above: float = 4) -> DataFrame:
    """Businesses of one city with more than ``reviews_above`` reviews and more than
    ``stars_above`` stars."""
    return city_extract(_business(spark, data_dir), city).where(
        (F.col("review_count") > reviews_above) & (F.col("stars") > stars_above))


# --- loading and quality -----------------------------------------------------------

def business_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered business rows, one per business id."""
    return distinct_businesses(_business(spark, data_dir))


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: row count, nulls, empty strings (text only) and distinct values.

    Rows are turned into narrow (column, value) pairs, which are counted before
    they are shuffled, so a value that most rows share costs no more than others.
    """
    fields = df.schema.fields
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]

    def as_text(field) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # 0.0 and -0.0 are one value
        return value.cast("string")

    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value")) for f in fields])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empties"), F.count("value").alias("distinct_values"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f.name) for f in fields])).alias("column_name"))

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return names.join(found, on="column_name", how="left").select(
        "column_name", number("total_rows").alias("total_rows"), number("nulls").alias("nulls"),
        F.when(F.col("column_name").isin(texts), number("empties")).alias("empties"),
        number("distinct_values").alias("distinct_values"))


def business_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty and distinct counts for every business column, repeats included."""
    return quality_report(_business(spark, data_dir).select(*BUSINESS.fieldNames()))


# --- attributes and opening hours -----------------------------------------------------

_HOURS_PATTERN = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"


def attribute_rows(business: DataFrame) -> DataFrame:
    """One row per top-level key of each business's attributes object."""
    parsed = distinct_businesses(business, "attributes").select(
        "business_id", F.inline(object_entries(F.col("attributes"))))
    return parsed.toDF("business_id", "attribute", "value")


def business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level attribute of each business, values as text."""
    return attribute_rows(_business(spark, data_dir))


def hours_rows(business: DataFrame, *extra: str) -> DataFrame:
    """One row per weekday key of each business's opening hours, as minutes."""
    days = business.select("business_id", *extra, F.inline(object_entries(F.col("hours")))).toDF(
        "business_id", *extra, "day", "_range")

    def minute(hour_group: int, minute_group: int):
        h = F.regexp_extract("_range", _HOURS_PATTERN, hour_group)
        m = F.regexp_extract("_range", _HOURS_PATTERN, minute_group)
        return F.when(F.col("_range").rlike(_HOURS_PATTERN),
                      (h.cast("int") * 60 + m.cast("int")))

    return days.select("business_id", *extra, "day", minute(1, 2).alias("opens_minute"),
                       minute(3, 4).alias("closes_minute"))


def business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weekday of each business's opening hours, as opening and closing minute."""
    return hours_rows(distinct_businesses(_business(spark, data_dir), "hours"))


def open_at(business: DataFrame, day: str = "Friday", minute: int = 23 * 60) -> DataFrame:
    """Restaurants open on ``day`` at ``minute`` past midnight.

    A range that closes at or before it opens runs past midnight; hours
    spilling over from the previous day are not considered.
    """
    rows = hours_rows(distinct_businesses(restaurants(business), "name", "city", "state", "hours"),
                      "name", "city", "state")
    opens, closes = F.col("opens_minute"), F.col("closes_minute")
    same_day = (opens < closes) & (opens <= minute) & (F.lit(minute) < closes)
    overnight = (closes <= opens) & ((F.lit(minute) >= opens) | (F.lit(minute) < closes))
    kept = rows.where((F.col("day") == day) & opens.isNotNull() & closes.isNotNull()
                      & (same_day | overnight))
    return kept.select("business_id", "name", "city", "state")


def open_late_restaurants(spark: SparkSession, data_dir: str, day: str = "Friday",
                          minute: int = 23 * 60) -> DataFrame:
    """Restaurants open on ``day`` at ``minute`` past midnight (late on Friday by default)."""
    return open_at(_business(spark, data_dir), day, minute)


# --- sketches ------------------------------------------------------------------------------

def approx_review_count_quantiles_by_city(spark: SparkSession, data_dir: str,
                                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of review counts per (city, state).

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a
    large city never gathers its rows in one task; rank error is at most
    1/accuracy of the group size.
    """
    b = distinct_businesses(_business(spark, data_dir), "city", "state", "review_count").where(
        F.col("review_count").isNotNull())
    q = F.percentile_approx("review_count", [0.5, 0.9], accuracy)
    return b.groupBy("city", "state").agg(F.count(F.lit(1)).alias("businesses"),
                                          q.alias("_q")).select(
        "city", "state", "businesses", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"))
