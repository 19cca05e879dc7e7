"""Loading whole deliveries and building profiles from them.  All rows are made up."""

from __future__ import annotations

import glob
import json

import pytest

from tables import biz, frame
from test_plans import plan_text
from venuelens.plans import delivery, profiles
from venuelens.sources.schemas import SCHEMAS


def line(**fields) -> dict:
    return {"value": json.dumps({"business_id": "a", "user_id": "u", "date": "2019-08-01 10:00:00", "text": "fine", **fields})}


def tables(spark, **rows) -> dict:
    return {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}


def test_every_row_has_one_outcome_and_a_second_load_changes_nothing(spark, scratch):
    written = {"business_id": "a", "user_id": "u", "date": "2019-08-01 10:00:00", "text": "fine"}
    delivered = tables(
        spark, business=[biz("a"), biz("a"), biz("b")],
        checkin=[{"business_id": "a", "date": None}] * 3 + [{"business_id": "gone", "date": ""}] * 2,
        tip=[written, {**written, "text": None}, {**written, "text": None}, {**written, "business_id": "gone"}],
        # One line repeats a tip, two give the same new tip, one is an orphan, two are broken.
        tip_feed=[line(), line(text="new"), line(text="new", source="app"), line(business_id="lost"),
                  {"value": "{broken"}, {"value": "{broken"}])
    expected = {("business", "loaded"): 2, ("business", "repeated"): 1,
                ("checkin", "loaded"): 1, ("checkin", "orphan"): 1, ("checkin", "repeated"): 3,
                ("tip", "loaded"): 2, ("tip", "repeated"): 1, ("tip", "orphan"): 1,
                ("tip_feed", "loaded"): 1, ("tip_feed", "repeated"): 2, ("tip_feed", "orphan"): 1, ("tip_feed", "rejected"): 2}
    files = None
    for _ in range(2):
        counted = delivery.load_delivery(spark, delivered, scratch).collect()
        assert {(r["table_name"], r["outcome"]): r["row_count"] for r in counted} == expected
        assert files in (None, sorted(glob.glob(f"{scratch}/*/*.parquet")))
        files = sorted(glob.glob(f"{scratch}/*/*.parquet"))
    loaded = {name: spark.read.parquet(f"{scratch}/{name}").collect() for name in delivery.TARGETS}
    assert {name: len(rows) for name, rows in loaded.items()} == {"business": 2, "reviewer": 0, "checkin": 1, "tip": 3}
    assert {r["text"] for r in loaded["tip"]} == {"fine", None, "new"}
    aside = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert sorted((r["table_name"], r["outcome"], r["copies"]) for r in aside) == [
        ("checkin", "orphan", 2), ("tip", "orphan", 1), ("tip_feed", "orphan", 1), ("tip_feed", "rejected", 2)]
    assert {json.loads(r["row"])["value"] for r in aside if r["outcome"] == "rejected"} == {"{broken"}


def test_rows_without_or_with_a_shared_id_are_loaded_once_each(spark, scratch):
    undated = {"business_id": None, "date": None}
    delivered = tables(spark, business=[biz("a"), biz("a", stars=1.0), biz("a"), biz(None)], checkin=[undated, undated],
                       reviewer=[{"user_id": None}, {"user_id": None}, {"user_id": "u"}, {"user_id": "u", "name": "Uma"}], tip=[undated, undated])
    counted = {(r["table_name"], r["outcome"]): r["row_count"] for r in delivery.load_delivery(spark, delivered, scratch).collect()}
    assert counted == {("business", "loaded"): 3, ("business", "repeated"): 1, ("reviewer", "loaded"): 3, ("reviewer", "repeated"): 1,
                       ("checkin", "orphan"): 1, ("checkin", "repeated"): 1, ("tip", "orphan"): 1, ("tip", "repeated"): 1}
    loaded = {name: spark.read.parquet(f"{scratch}/{name}").count() for name in (*delivery.TARGETS, "quarantine")}
    assert loaded == {"business": 3, "reviewer": 3, "checkin": 0, "tip": 0, "quarantine": 2}


@pytest.mark.parametrize("busiest", [[], ["a", "gone"]])
def test_rows_meet_their_copies_and_business_in_one_shuffle(spark, monkeypatch, busiest):
    monkeypatch.setattr(delivery, "frequent_values", lambda rows, column: busiest)
    tips = [{"business_id": b, "text": t} for b in ("a", "b", "gone", "lost", None) for t in ("one", "one", "two", None)]
    delivered = tables(spark, business=[biz("a"), biz("a"), biz("b"), biz(None)], tip=tips, tip_feed=[line(), line()])
    judged = delivery.judged_rows(delivered, delivery.validate(delivered["tip_feed"]))["tip"]
    assert plan_text(judged).count("Exchange hashpartitioning") == 2
    found = {(r["business_id"], r["text"]): (r["_orphan"], r["_copies"], r["_lines"]) for r in judged.collect()}
    expected = {(b, t): (b not in ("a", "b"), 1 + (t == "one"), 0) for b in ("a", "b", "gone", "lost", None) for t in ("one", "two", None)}
    assert found == {**expected, ("a", "fine"): (False, 0, 2)}


def test_profiles_list_latest_tips_with_authors(spark):
    tip = {"business_id": "a", "user_id": "u", "date": "2019-01-01", "text": "old", "compliment_count": 0}
    rows = [tip, tip, {**tip, "date": "2019-03-01", "text": "b"}, {**tip, "date": "2019-03-01", "text": "a", "user_id": None},
            {**tip, "date": "2019-04-01", "text": ""}, {**tip, "date": "2019-04-02", "text": None}, {**tip, "date": None, "text": "undated"}]
    visits = [{"business_id": "a", "date": "2019-01-01 10:00:00, 2019-01-02 10:00:00, "}] * 2 + [{"business_id": "a", "date": None}]
    given = tables(spark, business=[biz("a", categories="Food, Bars, , Food")] * 2 + [biz("z", categories=None)],
                   checkin=visits, tip=rows, reviewer=[{"user_id": "u", "name": "Uma"}] * 2)
    names = ("business", "checkin", "tip", "reviewer")
    found = {r["business_id"]: r for r in profiles.profiles(*[given[n] for n in names], k=3).collect()}
    assert len(found) == 2
    full, bare = found["a"], found["z"]
    assert (full["categories"], full["visits"], full["tips"]) == (["Food", "Bars"], 2, 6)
    assert [tuple(t) for t in full["latest_tips"]] == [("2019-03-01", "a", None), ("2019-03-01", "b", "Uma"), ("2019-01-01", "old", "Uma")]
    assert (bare["categories"], bare["visits"], bare["tips"], bare["latest_tips"]) == ([], 0, 0, [])


def test_profiles_count_and_list_copies_of_a_tip_once(spark):
    tip = {"business_id": "a", "user_id": "u", "date": "2019-01-01", "text": "fine", "compliment_count": 0}
    # Liked tips differ from unliked ones; an empty text differs from none, and a text from the same value in another column.
    differing = [tip, {**tip, "compliment_count": 1}, {**tip, "compliment_count": None}, {**tip, "text": ""}, {**tip, "text": None},
                 {**tip, "text": None, "date": "u", "user_id": None}, {**tip, "text": "u", "date": None, "user_id": None}]
    given = tables(spark, business=[biz("a"), biz("a", stars=1.0), biz(None)], tip=differing * 3 + [{**tip, "business_id": None}],
                   reviewer=[{"user_id": "u", "name": "Uma"}, {"user_id": "u", "name": None}, {"user_id": None, "name": "Nobody"}])
    found = profiles.profiles(*[given[n] for n in ("business", "checkin", "tip", "reviewer")], k=2).collect()
    shown = [("2019-01-01", "fine", None), ("2019-01-01", "fine", "Uma")] * 2
    assert sorted((r["business_id"] or "", r["stars"], r["tips"], [tuple(t) for t in r["latest_tips"]]) for r in found) == [
        ("", 3.0, 0, []), ("a", 1.0, 7, shown), ("a", 3.0, 7, shown)]
