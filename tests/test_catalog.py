"""The catalog: every query documents itself, every statement names a query."""

from __future__ import annotations

import inspect

from venuelens import catalog


def test_every_query_says_what_it_returns():
    undocumented = [name for name, fn in catalog.queries().items() if not inspect.getdoc(fn)]
    assert undocumented == []


def test_statements_belong_to_queries():
    assert set(catalog.duckdb_sql()) <= set(catalog.queries())


def test_queries_take_spark_and_a_data_folder():
    for name, fn in catalog.queries().items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name
