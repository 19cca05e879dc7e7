"""Map exports: the top-reviewed catering businesses as GeoJSON.

``geojson_features`` gives one Feature per row, the form to export at scale
(JSON lines).  ``geojson_collection`` gathers features into FeatureCollection
documents, one per group of ``by`` (by state and city unless told otherwise).  A
document is a single value built in one task.  That of a city holds its few ranked
businesses, however many cities there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.geo import FEATURE_PROPERTIES, point_feature
from venuelens.plans.business import top_reviewed
from venuelens.sources.tables import load


def features(ranked: DataFrame) -> DataFrame:
    """``type, properties, geometry`` for each ranked business row."""
    props = {name: F.col(name) for name in FEATURE_PROPERTIES}
    props["rank"] = F.col("rank").cast("int")
    feature = point_feature(props, F.col("longitude"), F.col("latitude"))
    return ranked.select(feature.alias("_f")).select("_f.*")


def geojson_features(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """One GeoJSON point feature per top-reviewed catering business."""
    return features(top_reviewed(load(spark, data_dir, "business"), n))


def feature_collections(feats: DataFrame, by: tuple[str, ...] = ("state", "city")) -> DataFrame:
    """FeatureCollection JSON text per group, features ordered by business id."""
    keyed = feats.select(*[F.col(f"properties.{k}").alias(k) for k in by],
                         F.col("properties.business_id").alias("_id"),
                         F.struct("type", "properties", "geometry").alias("_f"))
    grouped = keyed.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_id", "_f")))
                                     .alias("_items"))
    document = F.struct(F.transform("_items", lambda item: item["_f"]).alias("features"),
                        F.lit("FeatureCollection").alias("type"))
    return grouped.select(*by, F.size("_items").alias("features"),
                          F.to_json(document).alias("geojson"))


def geojson_collection(spark: SparkSession, data_dir: str, n: int = 3,
                       by: tuple[str, ...] = ("state", "city")) -> DataFrame:
    """A FeatureCollection document per city of the top-reviewed businesses."""
    return feature_collections(geojson_features(spark, data_dir, n), by)
