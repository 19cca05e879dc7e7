"""Tips beside visits, words that set a business apart, category sets and totals by level.  All rows are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tables import biz, frame, write_tables
from venuelens.operators.skew import frequent_values
from venuelens.plans import tips
from venuelens.plans.checkins import checkin_totals_by_level
from venuelens.plans.tips import characteristic_terms, tips_after_visits


@pytest.mark.parametrize("busiest", ["a b", "a", ""])
def test_latest_visit_at_or_before_each_tip(spark, scratch, monkeypatch, busiest):
    monkeypatch.setattr(tips, "frequent_values", lambda rows, column: busiest.split())
    times = ["2018-12-31 23:59:59", "2019-01-01 00:00:00", "2019-01-01 00:00:01", "2019-05-01 12:00:00"]
    odd = [None, "", "2019-02-30 10:00:00", "2019-01-01"]
    write_tables(spark, scratch, tip=[{"business_id": b, "user_id": "u", "date": d} for b in "ab" for d in times + odd] * 2,
                 checkin=[{"business_id": "a", "date": "2019-01-01 00:00:00, 2019-04-31 10:00:00, , soon"},
                          {"business_id": "a", "date": "2019-01-01 00:00:00"}, {"business_id": "a", "date": None},
                          {"business_id": "other", "date": "2010-01-01 00:00:00"}])
    rows = tips_after_visits(spark, scratch).collect()
    found = Counter((r["business_id"], r["date"], r["last_visit"], r["seconds_since"]) for r in rows)
    visit = times[1]
    expected = {("a", times[0], None, None), ("a", visit, visit, 0), ("a", times[2], visit, 1), ("a", times[3], visit, 120 * 86_400 + 43_200)}
    expected |= {("a", d, None, None) for d in odd} | {("b", d, None, None) for d in times + odd}
    assert found == {row: 2 for row in expected}


def test_rows_without_a_business_only_meet_within_a_month(spark):
    given = [{"business_id": None, "date": d} for d in ("2019-01-31 10:00:00", "2019-02-01 10:00:00", "2019-02-01 10:00:00", None)]
    visits = [{"business_id": None, "date": "2019-01-01 10:00:00, 2019-01-31 10:00:00"}] * 2
    found = tips.latest_visits(frame(spark, "tip", given), frame(spark, "checkin", visits)).collect()
    assert Counter(map(tuple, found)) == {(None, None, "2019-01-31 10:00:00", "2019-01-31 10:00:00"): 1,
                                          (None, None, "2019-02-01 10:00:00", None): 2, (None, None, None, None): 1}


def test_frequent_values_hold_every_large_share(spark):
    rows = spark.range(100_000).selectExpr("CASE WHEN id % 5 = 0 THEN 'hot' WHEN id % 100 = 1 THEN 'warm' WHEN id % 100 = 2 THEN NULL ELSE string(id) END AS k")
    found = frequent_values(rows, "k")
    assert {"hot", "warm"} <= set(found) and None not in found and len(found) == len(set(found)) <= 1000
    assert frequent_values(rows.where("false"), "k") == []


def test_words_that_every_business_has_score_nothing(spark):
    counts = [("a", "great", 9), ("b", "great", 1), ("c", "great", 5), ("a", "ramen", 2), ("b", "tacos", 1), ("b", "ramen", 4)]
    rows = characteristic_terms(spark.createDataFrame(counts, "business_id string, term string, count long"), k=2)
    assert sorted(map(tuple, rows.collect())) == [
        ("a", 1, "ramen", 2, round(2 * math.log(1.5), 6)), ("a", 2, "great", 9, 0.0),
        ("b", 1, "ramen", 4, round(4 * math.log(1.5), 6)), ("b", 2, "tacos", 1, round(math.log(3), 6)), ("c", 1, "great", 5, 0.0)]


def test_levels_add_up_and_null_places_differ_from_subtotals(spark, scratch):
    visit = "2019-01-01 00:00:00"
    write_tables(spark, scratch, business=[biz("a", state=None, city=None), biz("b"), biz("c", city="Shelbyville"), biz("unvisited")],
                 checkin=[{"business_id": b, "date": d} for b, d in [("a", visit), ("a", visit), ("b", f"{visit}, {visit}"), ("c", None), ("gone", visit)]])
    found = sorted(map(tuple, checkin_totals_by_level(spark, scratch).collect()), key=repr)
    assert found == sorted([
        ("all", None, None, None, 4), ("state", None, None, None, 2), ("state", "ZZ", None, None, 2),
        ("city", None, None, None, 2), ("city", "ZZ", "Springfield", None, 2), ("city", "ZZ", "Shelbyville", None, 0),
        ("business", None, None, "a", 2), ("business", "ZZ", "Springfield", "b", 2), ("business", "ZZ", "Shelbyville", "c", 0)], key=repr)
