"""Building small delivered tables for tests.

Rows are given as dicts; missing columns are null.  Every value here is made
up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from venuelens.sources.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` (empty tables for the rest)."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def biz(business_id: str, **fields) -> dict:
    row = {"business_id": business_id, "name": f"Place {business_id}", "city": "Springfield",
           "state": "ZZ", "postal_code": "", "latitude": 1.0, "longitude": 2.0, "stars": 3.0,
           "review_count": 10, "is_open": 1, "categories": "Restaurants"}
    row.update(fields)
    return row
