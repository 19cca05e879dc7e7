"""The command-line runner: inputs in every format, outputs in each query's format."""

from __future__ import annotations

import glob
import os

import pytest

from oracle_support import compare, spark_rows
from venuelens import catalog, jobs
from venuelens.sources.tables import INPUT_FORMAT_SETTING, load


@pytest.fixture()
def json_tables(spark, data_dirs, scratch):
    folder = os.path.join(scratch, "json_tables")
    for name in ("business", "tip", "reviewer", "checkin"):
        load(spark, data_dirs["sf0.001"], name).write.json(os.path.join(folder, f"{name}.json"))
    return folder


@pytest.mark.parametrize("fmt", ["json", "raw_json"])
@pytest.mark.parametrize("name", ["popular_categories", "top_restaurant_tips", "top_users"])
def test_json_inputs_give_the_same_answer(spark, data_dirs, json_tables, fmt, name):
    expected = spark_rows(catalog.queries()[name](spark, data_dirs["sf0.001"]))
    spark.conf.set(INPUT_FORMAT_SETTING, fmt)
    try:
        got = spark_rows(catalog.queries()[name](spark, json_tables))
    finally:
        spark.conf.unset(INPUT_FORMAT_SETTING)
    assert compare(got, expected) == []


def test_outputs(spark, data_dirs, scratch):
    data = data_dirs["sf0.001"]
    out = os.path.join(scratch, "top10")
    jobs.main(["top_rated_restaurants", "--data", data, "--out", out])
    with pytest.raises(Exception):
        jobs.main(["top_rated_restaurants", "--data", data, "--out", out])
    lines = [line for f in glob.glob(f"{out}/part-*") for line in open(f, encoding="utf-8")]
    assert len(lines) == catalog.queries()["top_rated_restaurants"](spark, data).count()

    tips_out = os.path.join(scratch, "tips")
    jobs.main(["named_business_tips", "--data", data, "--out", tips_out,
               "--param", "name=Copper Kettle"])
    parts = glob.glob(os.path.join(tips_out, "Copper Kettle", "part-*"))
    assert len(parts) == 1

    table = os.path.join(scratch, "business_table")
    jobs.main(["business_dedup", "--data", data, "--out", table])
    jobs.main(["business_dedup", "--data", data, "--out", table])
    assert spark.read.parquet(table).count() == \
        catalog.queries()["business_dedup"](spark, data).count()
