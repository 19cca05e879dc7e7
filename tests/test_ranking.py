"""Ranking operators against brute force on data spread over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from venuelens.operators.ranking import global_row_number, rank_in_group, top_k_distinct


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    return [(f"k{i:05d}", rng.choice(["a", "b", "c", None]), rng.randint(0, 40)) for i in range(n)]


def test_global_row_number_across_partitions(spark):
    rows = _rows(1, 3000)
    df = spark.createDataFrame(rows, "id string, grp string, value int").repartition(13)
    numbered = global_row_number(df, [F.col("value").desc(), F.col("id").asc()], "n")
    got = {r.id: r.n for r in numbered.collect()}
    expected = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_rank_in_group_matches_counting(spark):
    rows = _rows(2, 2000)
    df = spark.createDataFrame(rows, "id string, grp string, value int").repartition(9)
    got = {r.id: (r["rank"], r.total) for r in
           rank_in_group(df, ["grp"], "value", "rank", "total").collect()}
    for rid, grp, value in rows:
        peers = [v for _, g, v in rows if g == grp]
        assert got[rid] == (1 + sum(v > value for v in peers), sum(peers))


def test_top_k_distinct_ignores_copies(spark):
    rows = _rows(3, 500)
    copies = rows + rows[:200] + rows[:50]
    df = spark.createDataFrame(copies, "id string, grp string, value int").repartition(11)
    got = [tuple(r) for r in top_k_distinct(df, [F.col("value").desc(), F.col("id")], 25).collect()]
    assert got == sorted(rows, key=lambda r: (-r[2], r[0]))[:25]


def test_group_max_window_and_join_agree(spark):
    rows = _rows(4, 1500) + [("n1", None, 99), ("n2", "a", None)]
    df = spark.createDataFrame(rows, "id string, grp string, value int").repartition(7)
    from venuelens.operators.ranking import rows_at_group_max, rows_at_group_max_by_join
    by_window = sorted(tuple(r) for r in rows_at_group_max(df, ["grp"], "value").collect())
    by_join = sorted(tuple(r) for r in rows_at_group_max_by_join(df, ["grp"], "value").collect())
    assert by_window == by_join
    assert {r[1] for r in by_window} == {"a", "b", "c"}


def test_sql_over_named_frames(spark):
    from venuelens.sources.tables import sql
    df = spark.createDataFrame(_rows(5, 100), "id string, grp string, value int")
    got = sql(spark, "SELECT count(*) AS n FROM t WHERE value > 20", t=df).first().n
    assert got == df.where("value > 20").count()


def test_union_all_keeps_duplicates(spark):
    from venuelens.operators.sets import append_row, union_all
    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, v int")
    b = spark.createDataFrame([(2, "y")], "v int, k string")
    assert sorted(tuple(r) for r in union_all([a, b, a]).collect()) == \
        [("x", 1)] * 4 + [("y", 2)]
    assert append_row(a, b).count() == 3
