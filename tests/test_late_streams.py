"""Streams over files in any order, stopped and started again, equal the batch answer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from oracle_support import compare, spark_rows
from tables import frame
from venuelens.sources.tables import load
from venuelens.streaming import sessions


def split(path: str, folder: str, parts: int, first: int, last: int) -> None:
    """Deliver some of every n-th row of a table, so that each file holds late rows for the others."""
    table = pq.read_table(path)
    os.makedirs(folder, exist_ok=True)
    for part in range(first, last):
        pq.write_table(table.take(list(range(part, table.num_rows, parts))), f"{folder}/part-{part}.parquet")


def test_sessions_with_late_and_repeated_tips(spark, data_dirs, scratch):
    path = os.path.join(data_dirs["odd"], "tip.parquet")
    run = lambda: sessions.start_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt",
                                          max_files_per_trigger=1).awaitTermination()
    split(path, f"{scratch}/in", 3, 0, 2)
    run()
    split(path, f"{scratch}/in", 3, 2, 3)
    pq.write_table(pq.read_table(path).slice(0, 200), f"{scratch}/in/again.parquet")
    run()
    expected = sessions.sessions_of(load(spark, data_dirs["odd"], "tip"))
    assert compare(spark_rows(sessions.current_sessions(spark, f"{scratch}/out")), spark_rows(expected)) == []


def test_a_late_tip_joins_two_sessions_and_a_full_gap_does_not(spark):
    """Made-up tips of one user: a day apart to the second, and one that comes between."""
    rows = [{"user_id": "u", "business_id": b, "date": d} for b, d in [
        ("a", "2019-03-30 12:00:00"), ("b", "2019-03-31 12:00:00"), ("b", "2019-04-01 11:59:59")]]
    rows += [rows[0], {"user_id": None, "date": "2019-03-30 12:00:00"}, {"user_id": "u", "date": "2019-02-30 12:00:00"}]
    tip = frame(spark, "tip", rows)
    apart = sorted(map(tuple, sessions.sessions_of(tip).collect()))
    assert apart == [("u", "2019-03-30 12:00:00", "2019-03-30 12:00:00", 1, 1), ("u", "2019-03-31 12:00:00", "2019-04-01 11:59:59", 2, 1)]
    late = frame(spark, "tip", [{"user_id": "u", "business_id": "a", "date": "2019-03-30 13:00:00"}])
    assert [tuple(r) for r in sessions.sessions_of(tip.union(late)).collect()] == [("u", "2019-03-30 12:00:00", "2019-04-01 11:59:59", 4, 2)]
    with pytest.raises(ValueError):
        sessions.sessions_of(tip, gap=60)
