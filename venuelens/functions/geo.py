"""GeoJSON values as Spark structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_PROPERTIES = ("business_id", "name", "categories", "state", "city", "review_count",
                      "rank", "stars")


def point_feature(properties: dict[str, Column], longitude: Column, latitude: Column) -> Column:
    """A GeoJSON Feature with a Point; coordinates are [longitude, latitude]."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[value.alias(name) for name, value in properties.items()]).alias("properties"),
        F.struct(F.array(longitude.cast("double"), latitude.cast("double")).alias("coordinates"),
                 F.lit("Point").alias("type")).alias("geometry"))
