"""Every query with a DuckDB statement gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from oracle_support import compare, duckdb_connection, duckdb_rows, spark_rows
from venuelens import catalog

NAMES = sorted(catalog.duckdb_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_answer(spark, data_dirs, folder, name):
    data_dir = data_dirs[folder]
    result = catalog.queries()[name](spark, data_dir)
    expected = duckdb_rows(duckdb_connection(data_dir), catalog.duckdb_sql()[name])
    assert compare(spark_rows(result), expected) == []
