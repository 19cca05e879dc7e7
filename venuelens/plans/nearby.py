"""Businesses that lie close together: rivals, and listings of one venue.

Positions are points in space on the surface of the earth, so that the poles and
the date line need no care: two places are within a radius when the straight line
between them is short enough.  Space is cut into cubes of twice the radius.  A
place can only have neighbours in the cubes that its own surroundings touch.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.text import WHITESPACE_CLASS
from venuelens.operators.graph import connected_components
from venuelens.plans.business import catering
from venuelens.sources.tables import load

EARTH_RADIUS_KM = 6371.0
CROWD = 2_000  # places of one cube that meet in one task
CHARACTERS_PER_EDIT = 10  # of the shorter name
RUN = 5  # characters in a row that two names have in common if they match
AXES = ("x", "y", "z")


def has_position(latitude: Column, longitude: Column) -> Column:
    """Whether a position is known: no null, and not the point that unset coordinates give."""
    return latitude.isNotNull() & longitude.isNotNull() & ~((latitude == 0) & (longitude == 0))


def point_in_space(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Kilometres from the centre of the earth along three axes."""
    up, around = F.radians(latitude), F.radians(longitude)
    return {"x": EARTH_RADIUS_KM * F.cos(up) * F.cos(around),
            "y": EARTH_RADIUS_KM * F.cos(up) * F.sin(around),
            "z": EARTH_RADIUS_KM * F.sin(up)}


def _touched_cubes(radius: float) -> Column:
    """The cubes that hold something within ``radius`` of a point: one to eight."""
    sides = [F.array_distinct(F.array(*[F.floor((F.col(axis) + shift) / (2 * radius)) for shift in (-radius, radius)]))
             for axis in AXES]
    return F.flatten(F.transform(sides[0], lambda x: F.flatten(F.transform(
        sides[1], lambda y: F.transform(sides[2], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))


def _within(radius: float) -> Column:
    """Whether the points ``x, y, z`` and ``near_x, near_y, near_z`` are at most ``radius`` apart on the ground."""
    line = 2 * EARTH_RADIUS_KM * math.sin(radius / (2 * EARTH_RADIUS_KM))
    apart = reduce(Column.__add__, [(F.col(a) - F.col(f"near_{a}")) * (F.col(a) - F.col(f"near_{a}")) for a in AXES])
    return apart <= line * line


def rivals_around(places: DataFrame, radius: float = 1.0) -> DataFrame:
    """What lies within ``radius`` kilometres of each place.

    ``places`` has ``latitude``, ``longitude`` and ``stars``, all known.  Returns one row
    per distinct combination of them: ``rivals``, ``better_rivals`` (more stars) and
    ``rival_stars`` (their sum), the place's own businesses but one included.

    Businesses of one spot and rating are counted together first.  A crowded cube is
    cut into parts, and each two parts meet under a key of their own.
    """
    spots = places.groupBy("latitude", "longitude", "stars").agg(F.count(F.lit(1)).alias("n")).withColumns(
        point_in_space(F.col("latitude"), F.col("longitude")))
    own = spots.withColumn("cube", F.struct(*[F.floor(F.col(a) / (2 * radius)).alias(a) for a in AXES]))
    parts = own.groupBy("cube").agg(F.ceil(F.count(F.lit(1)) / CROWD).cast("int").alias("parts"))
    part = F.pmod(F.hash("latitude", "longitude", "stars"), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    near = own.join(parts, "cube").select("cube", part.alias("near_part"), every.alias("part"), F.col("n").alias("near_n"),
                                          F.col("stars").alias("near_stars"), *[F.col(a).alias(f"near_{a}") for a in AXES])
    around = (spots.withColumn("cube", F.explode(_touched_cubes(radius))).join(parts, "cube")
              .withColumn("part", part).withColumn("near_part", every))
    return (around.join(near, ["cube", "part", "near_part"]).where(_within(radius))
            .groupBy("latitude", "longitude", "stars").agg(
                (F.sum("near_n") - 1).alias("rivals"),
                F.sum(F.when(F.col("near_stars") > F.col("stars"), F.col("near_n")).otherwise(0)).alias("better_rivals"),
                (F.sum(F.col("near_n") * F.col("near_stars")) - F.first("stars")).alias("rival_stars")))


def competition(business: DataFrame, radius: float = 1.0) -> DataFrame:
    """Each open catering business with its open rivals within ``radius`` kilometres."""
    open_now = (catering(business).where("is_open = 1").select("business_id", "latitude", "longitude", "stars")
                .withColumn("known", F.coalesce(has_position(F.col("latitude"), F.col("longitude")), F.lit(False))))
    around = rivals_around(open_now.where("known"), radius)
    return (open_now.join(around, ["latitude", "longitude", "stars"], "left")
            .select("business_id", "rivals", "better_rivals",
                    F.when(F.col("rivals") > 0, F.col("rival_stars") / F.col("rivals")).alias("avg_rival_stars")))


def catering_competition(spark: SparkSession, data_dir: str, radius: float = 1.0) -> DataFrame:
    """For each open catering business, its open rivals within a kilometre and their ratings.

    A business of unknown position has nulls and is nobody's rival.
    """
    return competition(load(spark, data_dir, "business"), radius)


def plain_name(name: Column) -> Column:
    """A name in lower case, with single spaces inside and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), f"[{WHITESPACE_CLASS}]+", " "))


def _shared_runs(name: Column) -> Column:
    """Hashes of which two matching names have at least one in common.

    With one edit per ten characters, some five characters in a row stay as they are.
    Names under ten characters allow no edit and are taken whole.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - RUN + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.substr(name, i, F.lit(RUN))))
    return F.when(F.length(name) < CHARACTERS_PER_EDIT, F.array(F.xxhash64(name))).otherwise(F.array_distinct(runs))


def matching_listings(spots: DataFrame, radius: float = 0.1) -> DataFrame:
    """Pairs (src, dst) of ``spots`` close together whose names differ by few edits.

    ``spots`` has ``business_id``, ``name``, ``latitude`` and ``longitude``, all known.
    Only listings that share a cube and a run of characters are compared.  An edit
    changes at most five runs of a name.  So two matching names also share one of their
    rarest runs, five per edit and one more, and words such as "restaurant" make no pairs.
    Names are looked up for the pairs found, so that long ones aren't copied for every run.
    """
    runs = spots.select("business_id", F.floor(F.length("name") / CHARACTERS_PER_EDIT).alias("edits"),
                        F.explode(_shared_runs(F.col("name"))).alias("run"))
    counts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.row_number().over(Window.partitionBy("business_id").orderBy("n", "run"))
    kept = (runs.join(counts, "run").withColumn("place", rarest).where(F.col("place") <= RUN * F.col("edits") + 1)
            .select("business_id", "run"))
    keyed = (spots.withColumns(point_in_space(F.col("latitude"), F.col("longitude"))).select("business_id", *AXES)
             .join(kept, "business_id"))
    own = keyed.select("run", F.struct(*[F.floor(F.col(a) / (2 * radius)).alias(a) for a in AXES]).alias("cube"),
                       F.col("business_id").alias("dst"), *[F.col(a).alias(f"near_{a}") for a in AXES])
    around = keyed.withColumn("cube", F.explode(_touched_cubes(radius))).withColumnRenamed("business_id", "src")
    close = around.join(own, ["cube", "run"]).where((F.col("src") < F.col("dst")) & _within(radius)).select("src", "dst").distinct()
    names = spots.select("business_id", "name")
    named = (close.join(names.toDF("src", "src_name"), "src").join(names.toDF("dst", "dst_name"), "dst")
             .withColumn("edits", F.floor(F.least(F.length("src_name"), F.length("dst_name")) / CHARACTERS_PER_EDIT)))
    return named.where((F.col("src_name") == F.col("dst_name"))
                       | (F.levenshtein("src_name", "dst_name") <= F.col("edits"))).select("src", "dst")


def venues(business: DataFrame, radius: float = 0.1) -> DataFrame:
    """Each business with the smallest id among all listings of its venue.

    Listings of one name at one spot hang on the smallest of them; only that one is
    compared with others.  A business of unknown position is a venue of its own.
    """
    listings = business.select("business_id", plain_name(F.col("name")).alias("name"), "latitude", "longitude").distinct()
    placed = listings.where(has_position(F.col("latitude"), F.col("longitude")))
    spots = placed.groupBy("name", "latitude", "longitude").agg(F.min("business_id").alias("first"))
    same_spot = placed.join(spots, ["name", "latitude", "longitude"]).select(F.col("business_id").alias("src"), F.col("first").alias("dst"))
    matches = matching_listings(spots.withColumnRenamed("first", "business_id"), radius)
    found = connected_components(listings.select(F.col("business_id").alias("id")), same_spot.unionByName(matches))
    return found.select(F.col("id").alias("business_id"), F.col("component").alias("venue_id"))


def duplicate_listings(spark: SparkSession, data_dir: str, radius: float = 0.1) -> DataFrame:
    """The venue of each business: listings within 100 metres under nearly the same name are one venue."""
    return venues(load(spark, data_dir, "business"), radius)
