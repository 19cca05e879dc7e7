"""The monthly activity table and breaks in visits.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random

from tables import biz, write_tables
from venuelens.plans.activity import (business_activity_by_month, checkin_breaks, steady_periods,
                                      update_monthly_activity)


def files(table: str) -> dict[str, float]:
    return {name: os.path.getmtime(name) for name in glob.glob(f"{table}/month=*/*.parquet")}


def test_late_rows_rewrite_only_their_months(spark, scratch):
    tip = {"business_id": "a", "user_id": "u", "date": "2019-03-31 23:59:59", "compliment_count": 2, "text": "x"}
    checkins = [{"business_id": "a", "date": "2019-01-05 10:00:00, 2019-03-01, 2019-02-30 10:00:00"},
                {"business_id": "gone", "date": "2019-01-05 10:00:00"}]
    tables = {"business": [biz("a"), biz("a")], "tip": [tip, tip, {**tip, "compliment_count": None, "user_id": None}]}
    write_tables(spark, f"{scratch}/1", **tables, checkin=checkins * 2)
    january, february, march = (dt.date(2019, month, 1) for month in (1, 2, 3))
    table = f"{scratch}/activity"
    assert update_monthly_activity(spark, f"{scratch}/1", table) == [january, march]
    first = files(table)
    assert update_monthly_activity(spark, f"{scratch}/1", table) == []
    assert files(table) == first

    late = {"business_id": "a", "date": "2019-02-07 08:00:00, 2019-03-09 08:00:00"}
    write_tables(spark, f"{scratch}/2", **tables, checkin=checkins + [late])
    assert update_monthly_activity(spark, f"{scratch}/2", table) == [february, march]
    kept = {name for name in first if "month=2019-01-01" in name}
    assert kept and {name: files(table)[name] for name in kept} == {name: first[name] for name in kept}
    rows = business_activity_by_month(spark, f"{scratch}/2", table).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [("a", january, 1, 0, 0, 0), ("a", february, 1, 0, 0, 0), ("a", march, 2, 2, 2, 1)]


def test_planted_breaks_are_found_and_steady_series_stay_whole():
    rng = random.Random(3)
    busy = [sum(rng.random() < 0.5 for _ in range(80)) for _ in range(100)]
    assert steady_periods(busy, 30) == [(0, 100)]
    assert steady_periods([5] * 30 + [25] * 40 + [0] * 20, 30) == [(0, 30), (30, 70), (70, 90)]
    assert steady_periods([7], 30) == [(0, 1)] and steady_periods([0] * 9, 30) == [(0, 9)]


def test_cuts_follow_the_score():
    """One cut of three months: 2 (A ln(a/c) + B ln(b/c)) decides against the threshold."""
    score = 2 * (10 * math.log(10 / 14) + 32 * math.log(16 / 14))
    assert steady_periods([10, 16, 16], score + 1e-6) == [(0, 3)]
    assert steady_periods([10, 16, 16], score - 1e-6)[0] == (0, 1)
    assert steady_periods([0, 9, 0, 9, 0], 1.0)[0] == (0, 1)  # equal scores: the earliest cut


def test_periods_cover_all_months_once(spark, scratch):
    visits = lambda year, number: ", ".join([f"{year}-06-15 10:00:00"] * number)
    write_tables(spark, scratch, business=[biz("a"), biz("b"), biz("quiet")], checkin=[
        {"business_id": "a", "date": visits(2018, 40)}, {"business_id": "b", "date": visits(2019, 1)}, {"business_id": "b", "date": ""}])
    rows = checkin_breaks(spark, scratch).orderBy("business_id", "first_month").collect()
    june, after, end = dt.date(2018, 6, 1), dt.date(2018, 7, 1), dt.date(2019, 6, 1)
    assert [tuple(r) for r in rows] == [("a", june, june, 40, 40.0), ("a", after, end, 0, 0.0), ("b", june, end, 1, 1 / 13)]
    assert checkin_breaks(spark, write_tables(spark, f"{scratch}/none")).collect() == []


def test_empty_delivery_gives_an_empty_table(spark, scratch):
    data = write_tables(spark, f"{scratch}/none")
    assert business_activity_by_month(spark, data).collect() == []
