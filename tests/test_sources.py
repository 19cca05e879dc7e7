"""Readers and writers round-trip awkward values; loads are idempotent."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from venuelens.sources import sinks, tables
from venuelens.sources.schemas import BUSINESS, TIP

# Values made up for the tests: commas, quotes, accents, newlines and nulls.
ROWS = [("a,b", 'say "hi"', 1.5), ("Zoë's café", None, None), ("line\nbreak", "", -0.0)]
SCHEMA = "name string, note string, score double"


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "out_csv")
    sinks.write_csv(df, path, header=True, mode="overwrite", single_file=True)
    back = tables.read_csv(spark, path, schema=df.schema, header=True, multi_line=True)
    assert len(os.listdir(path)) >= 1
    got = _sorted(back.collect())
    expected = _sorted(df.collect())
    # CSV cannot tell an empty string from null; everything else survives.
    assert [tuple(v if v != "" else None for v in r) for r in got] == \
        [tuple(v if v != "" else None for v in r) for r in expected]


def test_csv_refuses_existing_target(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "once")
    sinks.write_csv(df, path)
    try:
        sinks.write_csv(df, path)
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("second write should fail")


def test_json_round_trip_and_raw_lines(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "out_json")
    sinks.write_json(df, path)
    back = tables.read_json(spark, path, schema=df.schema)
    assert _sorted(back.collect()) == _sorted(df.collect())
    raw = tables.read_lines(spark, path).select(*tables.json_fields(F.col("value"), df.schema))
    assert _sorted(raw.collect()) == _sorted(df.collect())


def test_text_lines_keep_blank_rows(spark, scratch):
    df = spark.createDataFrame([("one",), ("",), (None,), ("two",)], "text string")
    path = os.path.join(scratch, "out_text")
    sinks.write_text(df, path, single_file=True)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(path, parts[0]), encoding="utf-8").read().split("\n")
    assert sorted(lines[:-1]) == ["", "", "one", "two"]


def test_table_in_json_and_parquet_agree(spark, data_dirs, scratch):
    business = tables.load(spark, data_dirs["sf0.001"], "business")
    folder = os.path.join(scratch, "json_tables")
    business.write.json(os.path.join(folder, "business.json"))
    back = tables.load(spark, folder, "business", fmt="json")
    assert back.schema == BUSINESS
    assert _sorted(back.collect()) == _sorted(business.collect())
    raw = tables.read_raw_table(spark, os.path.join(folder, "business.json"), "business")
    assert _sorted(raw.collect()) == _sorted(business.collect())


def test_geojson_documents(spark, data_dirs, scratch):
    from venuelens.plans import geo
    docs = geo.geojson_collection(spark, data_dirs["sf0.001"])
    path = os.path.join(scratch, "maps")
    sinks.write_geojson(docs, path, by=("state",))
    total = 0
    for root, _, files in os.walk(path):
        for name in files:
            if name.startswith("part-"):
                for line in open(os.path.join(root, name), encoding="utf-8"):
                    doc = json.loads(line)
                    assert doc["type"] == "FeatureCollection"
                    total += len(doc["features"])
    assert total == geo.geojson_features(spark, data_dirs["sf0.001"]).count()


def test_upsert_is_idempotent(spark, data_dirs, scratch):
    business = tables.load(spark, data_dirs["odd"], "business")
    table = os.path.join(scratch, "business_table")
    added = sinks.upsert_by_key(spark, business, table, ["business_id"])
    again = sinks.upsert_by_key(spark, business, table, ["business_id"])
    stored = spark.read.parquet(table)
    assert added == stored.count() == business.select("business_id").distinct().count()
    assert again == 0


def test_rows_known_to_be_distinct_are_not_shuffled_into_a_new_table(spark, data_dirs, scratch, monkeypatch):
    tip = tables.load(spark, data_dirs["sf0.001"], "tip").distinct().checkpoint()
    plans, checkpoint = [], type(tip).checkpoint
    monkeypatch.setattr(type(tip), "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpoint(df))
    assert sinks.append_new_rows(spark, tip, f"{scratch}/tips", TIP.fieldNames(), distinct=True) == tip.count()
    assert sinks.append_new_rows(spark, tip, f"{scratch}/tips", TIP.fieldNames(), distinct=True) == 0
    assert len(plans) == 2 and "Exchange" not in plans[0]


def test_append_new_rows_keeps_existing_repeats(spark, data_dirs, scratch):
    tip = tables.load(spark, data_dirs["odd"], "tip")
    table = os.path.join(scratch, "tip_table")
    tip.write.parquet(table)
    added = sinks.append_new_rows(spark, tip.limit(50), table, TIP.fieldNames())
    assert added == 0
    fresh = spark.createDataFrame([("brand new", None, None, "b", None)], TIP)
    assert sinks.append_new_rows(spark, fresh, table, TIP.fieldNames()) == 1
    assert spark.read.parquet(table).count() == tip.count() + 1


def test_inferred_reads_and_conform(spark, scratch):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("a", 1, 2.5), ("b", None, None)], "k string, n int, x double")
    json_path, csv_path = os.path.join(scratch, "j"), os.path.join(scratch, "c")
    sinks.write_json(df, json_path)
    sinks.write_csv(df, csv_path, header=True, mode="overwrite")
    inferred = tables.read_json(spark, json_path, infer=True)
    assert set(inferred.columns) == {"k", "n", "x"} and inferred.count() == 2
    from_csv = tables.read_csv(spark, csv_path, header=True, infer=True)
    assert dict(from_csv.dtypes)["x"] == "double"
    typed = tables.conform(inferred, T.StructType([T.StructField("x", T.DoubleType()),
                                                  T.StructField("k", T.StringType())]))
    assert typed.columns == ["x", "k"] and typed.schema["x"].dataType == T.DoubleType()
    assert len(sinks.preview(df, 1)) == 1
    try:
        tables.read_json(spark, json_path)
    except ValueError:
        pass
    else:
        raise AssertionError("reading JSON without a schema must be asked for")
