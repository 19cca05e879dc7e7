"""Filters and orders hand on every input column, whatever its name.  All texts are made up."""

from __future__ import annotations

from venuelens.llm.decontamination import without_benchmark_text
from venuelens.llm.mixing import training_order
from venuelens.llm.shingle_join import one_of_each_group

NAMES = ["_key", "_copy", "_position", "_places", "_dropped", "_row", "_stays", "a.b"]


def test_all_columns_come_back(spark):
    text = "one two three four five six {} seven eight nine ten eleven twelve"
    rows = [(i, text.format(i), "s", *range(i, i + len(NAMES))) for i in range(30)]
    rows += rows[:3]  # delivered twice
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    benchmark = spark.createDataFrame([("q", " ".join(text.format(4).split()[:12]))], "item_id string, text string")
    for made in (training_order(table), one_of_each_group(table), without_benchmark_text(table, benchmark)):
        assert made.columns == table.columns
        found = made.collect()
        assert found and set(map(tuple, found)) <= set(map(tuple, rows))


def test_documents_without_ids_are_spread(spark):
    table = spark.createDataFrame([(None, f"made up text {i}", "s") for i in range(200)], "doc_id long, text string, source string")
    order = [r["text"] for r in training_order(table, budget=1.0).collect()]
    assert len(set(order)) > 190 and order != sorted(order)
