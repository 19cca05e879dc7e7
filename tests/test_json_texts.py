"""Texts count as JSON objects only if they are exactly one.  All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import biz, frame
from venuelens.plans.business import attribute_rows
from venuelens.sources.schemas import SCHEMAS
from venuelens.sources.tables import json_fields


@pytest.mark.parametrize("text, value", [
    ('{"a":"x"}', "x"), ('{"a":1.50}', "1.5"), ('{"a":true} ', "true"), ('{"a":{"b":1}}', '{"b":1}'),
    ("{'a':'x'}", None), ('{"a":NaN}', None), ('{"a":"x"} {}', None), ('["a"]', None), ('{"a":', None), ("", None)])
def test_attributes_and_lines(spark, text, value):
    rows = attribute_rows(frame(spark, "business", [biz("b", attributes=text)])).collect()
    assert [r["value"] for r in rows] == ([] if value is None else [value])


def test_line_with_more_than_one_object_gives_nulls(spark):
    lines = ['{"business_id":"a","text":"t"}', '{"business_id":"a"} {"business_id":"b"}', "{'business_id':'a'}"]
    found = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string").select(
        "i", *json_fields(F.col("value"), SCHEMAS["tip"])).orderBy("i").collect()
    assert [r["business_id"] for r in found] == ["a", None, None]
