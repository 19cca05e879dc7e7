"""Small hand-built inputs that pin down the semantics of each query."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import biz, write_tables
from venuelens.functions.categories import contains_any, has_any_category
from venuelens.functions.checkins import checkin_count
from venuelens.functions.text import clean_text
from venuelens.operators.ranking import top_k_with_remainder
from venuelens.plans import business, checkins, geo, tips


@pytest.mark.parametrize("categories, catering, restaurant", [
    ("Fast Food", False, True),
    ("Nightlife, Bars", True, False),
    ("Pizza,Restaurants", False, True),
    ("restaurants, Bars", False, False),
    ("Seafood", False, False),
    ("", False, False),
    (None, False, False),
    ("Bars, Food", True, True),
    ("Restaurants, ", True, True),
])
def test_category_tests(spark, categories, catering, restaurant):
    df = spark.createDataFrame([(categories,)], "categories string")
    row = df.select(has_any_category(F.col("categories")).alias("c"),
                    contains_any(F.col("categories")).alias("r")).first()
    assert (row.c, row.r) == (catering, restaurant)


def test_ties_share_rank_and_leave_gaps(spark, scratch):
    rows = [biz(f"b{i}", review_count=n, categories="Food") for i, n in enumerate([9, 9, 7, 7, 5])]
    rows.append(biz("other", city="Elsewhere", review_count=1, categories="Food"))
    rows.append(rows[0])  # a delivered copy counts once
    folder = write_tables(spark, scratch, business=rows)
    ranked = business.top_reviewed_per_city(spark, folder).collect()
    springfield = sorted(r["rank"] for r in ranked if r.city == "Springfield")
    assert springfield == [1, 1, 3, 3]
    assert [r["rank"] for r in ranked if r.city == "Elsewhere"] == [1]


def test_null_city_is_its_own_group(spark, scratch):
    rows = [biz("a", city=None, review_count=5, categories="Food"),
            biz("b", city=None, review_count=7, categories="Food"),
            biz("c", city="X", review_count=1, categories="Food")]
    folder = write_tables(spark, scratch, business=rows)
    ranked = {r.business_id: r["rank"] for r in
              business.top_reviewed_per_city(spark, folder, n=1).collect()}
    assert ranked == {"b": 1, "c": 1}


def test_city_winner_merges_states_and_drops_null_city(spark, scratch):
    rows = [biz("a", city="Twin", state="AA", review_count=8),
            biz("b", city="Twin", state="BB", review_count=6),
            biz("c", city=None, review_count=99)]
    folder = write_tables(spark, scratch, business=rows)
    winners = business.most_reviewed_per_city(spark, folder).collect()
    assert [(w.review_count, w.state, w.max_review) for w in winners] == [(8, "AA", 8)]
    assert business.winners_in_state(spark, folder, state="BB").count() == 0


def test_review_bounds(spark, scratch):
    rows = [biz("a", review_count=100, stars=5.0),
            biz("b", review_count=99, stars=5.0),
            biz("c", city="Las Vegas", review_count=500, stars=4.5, categories="Spas"),
            biz("d", city="Las Vegas", review_count=501, stars=4.0, categories="Spas"),
            biz("e", city="Las Vegas", review_count=501, stars=4.5, categories=None)]
    folder = write_tables(spark, scratch, business=rows)
    assert [r.review_count for r in business.top_rated_restaurants(spark, folder).collect()] == [100]
    assert sorted(r.stars for r in business.city_popular(spark, folder).collect()) == [4.0, 4.5]
    assert [r.stars for r in business.city_popular_high_rated(spark, folder).collect()] == [4.5]


def test_top_rated_breaks_ties_by_id(spark, scratch):
    rows = [biz(f"id{i:02d}", name=f"N{i:02d}", review_count=200, stars=4.0) for i in range(12)]
    folder = write_tables(spark, scratch, business=rows)
    names = [r.name for r in business.top_rated_restaurants(spark, folder).collect()]
    assert names == [f"N{i:02d}" for i in range(10)]


def test_checkin_count_formula(spark):
    df = spark.createDataFrame([("2020-01-01 10:00:00, 2020-01-02 11:00:00",), ("",), (None,)],
                               "date string")
    assert [r.n for r in df.select(checkin_count(F.col("date")).alias("n")).collect()] == [2, 0, None]


def test_visit_records(spark, scratch):
    folder = write_tables(
        spark, scratch, business=[biz("a"), biz("b")],
        checkin=[{"business_id": "a", "date": "2020-03-08 02:30:00, 2020-03-08"},
                 {"business_id": "b", "date": ""},
                 {"business_id": "b", "date": None},
                 {"business_id": "a", "date": "2019-12-31 23:59:59, "},
                 {"business_id": "ghost", "date": "2020-01-01 00:00:00"}])
    records = checkins.checkin_records(spark, folder).collect()
    assert sorted(((r.date, r.time, r.year, r.month, r.hour) for r in records), key=str) == [
        ("2019-12-31", "23:59:59", "2019", "12", "23"),
        ("2020-03-08", "02:30:00", "2020", "03", "02"),
        ("2020-03-08", None, "2020", "03", None),
    ]
    joined = checkins.business_checkins(spark, folder).collect()
    assert sorted((r.business_id, r.checkin_count) for r in joined if r.checkin_count is not None) \
        == [("a", 1), ("a", 1), ("b", 0)]
    assert {r.business_id for r in joined} == {"a", "b"}
    orphans = checkins.orphan_checkins(spark, folder).collect()
    assert [(o.business_id, o.checkin_rows, o.visits) for o in orphans] == [("ghost", 1, 1)]
    mismatched = {r.business_id for r in checkins.checkin_count_consistency(spark, folder).collect()}
    assert mismatched == {"a"}
    hours = {r.hour: r.checkin_count for r in checkins.checkins_by_hour(spark, folder).collect()}
    assert hours == {2: 1, 23: 1}


@pytest.mark.parametrize("k, remainder", [(2, 2), (5, 0)])
def test_remainder_row(spark, k, remainder):
    df = spark.createDataFrame([("x", 5), ("y", 3), ("z", 2)], "state string, checkin_count long")
    rows = top_k_with_remainder(df, "state", "checkin_count", "other states", k).collect()
    other = [r for r in rows if r.is_other]
    assert [(o.state, o.checkin_count) for o in other] == [("other states", remainder)]
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    assert sum(r.checkin_count for r in rows) == 10


def test_remainder_share_is_null_for_zero_total(spark):
    df = spark.createDataFrame([("x", 0)], "city string, checkin_count long")
    rows = top_k_with_remainder(df, "city", "checkin_count", "other cities", 5).collect()
    assert all(r.share is None for r in rows) and len(rows) == 2


def test_popular_categories_counts_repeats(spark, scratch):
    folder = write_tables(spark, scratch, business=[
        biz("a", categories="Food, Bars, Bars, Fast Food"),
        biz("b", categories="Restaurants, bars"),
        biz("c", categories="Bars")])  # not catering
    counts = {r.name: r["count"] for r in business.popular_categories(spark, folder).collect()}
    assert counts == {"Bars": 2, "Fast Food": 1, "bars": 1}


@pytest.mark.parametrize("text, cleaned", [
    ("Don't MISS the crème/soup, 10/10!", "dont miss crmesoup"),
    ("good\u00a0good", "good good"),
    ("It is 5!", ""),
    (None, None),
    ("  tabs\tand\nnewlines here ", "tabs newlines"),
    ("Ünïcode ǅ café", "ncode caf"),
])
def test_clean_text(spark, text, cleaned):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(clean_text(F.col("text")).alias("t")).first().t == cleaned


def test_named_tips_keep_repeats_and_skip_null_categories(spark, scratch):
    folder = write_tables(
        spark, scratch,
        business=[biz("a", name="Kettle"), biz("b", name="Kettle", categories=None),
                  biz("c", name="Other")],
        tip=[{"business_id": "a", "text": "Great Soup"}, {"business_id": "a", "text": "Great Soup"},
             {"business_id": "a", "text": None}, {"business_id": "b", "text": "hidden"},
             {"business_id": "c", "text": "elsewhere"}])
    rows = sorted((r.text or "<null>") for r in tips.named_business_tips(spark, folder, "Kettle")
                  .collect())
    assert rows == ["<null>", "great soup", "great soup"]
    assert tips.named_business_tips(spark, folder, "Nobody").count() == 0


def test_geojson_longitude_first(spark, scratch):
    folder = write_tables(spark, scratch, business=[
        biz("a", latitude=10.5, longitude=-20.25, categories="Food")])
    feature = geo.geojson_features(spark, folder).first()
    assert feature.type == "Feature" and feature.geometry.type == "Point"
    assert feature.geometry.coordinates == [-20.25, 10.5]
    doc = geo.geojson_collection(spark, folder).first()
    import json
    parsed = json.loads(doc.geojson)
    assert parsed["type"] == "FeatureCollection"
    assert parsed["features"][0]["geometry"]["coordinates"] == [-20.25, 10.5]


def test_open_late(spark, scratch):
    hours = ('{"Friday": "18:0-2:0", "Saturday": "9:0-17:0"}', '{"Friday": "9:0-23:0"}',
             '{"Friday": "0:0-0:0"}', '{"Friday": "22:30-23:30"}', "not json")
    rows = [biz(f"b{i}", hours=h) for i, h in enumerate(hours)]
    rows.append(biz("shop", hours='{"Friday": "0:0-0:0"}', categories="Shopping"))
    folder = write_tables(spark, scratch, business=rows)
    open_ids = {r.business_id for r in business.open_late_restaurants(spark, folder).collect()}
    assert open_ids == {"b0", "b2", "b3"}


def test_attributes_keep_text_values(spark, scratch):
    attrs = '{"WiFi": "u\'free\'", "Parking": "{\'garage\': False}", "Open": null, "N": 3}'
    folder = write_tables(spark, scratch, business=[biz("a", attributes=attrs),
                                                    biz("b", attributes="{broken")])
    rows = {r.attribute: r.value for r in business.business_attributes(spark, folder).collect()}
    assert rows == {"WiFi": "u'free'", "Parking": "{'garage': False}", "Open": None, "N": "3"}


def test_review_share_and_rank(spark, scratch):
    rows = [biz("a", review_count=6), biz("b", review_count=3), biz("c", review_count=3),
            biz("z", city="Empty", review_count=0)]
    folder = write_tables(spark, scratch, business=rows)
    got = {r.business_id: (r.share, r["rank"]) for r in
           business.business_review_share_in_city(spark, folder).collect()}
    assert got == {"a": (0.5, 1), "b": (0.25, 2), "c": (0.25, 2), "z": (None, 1)}


def test_other_cities_numbering(spark, scratch):
    rows = [biz(c, city=c) for c in "abcdefgh"]
    visits = {"a": 9, "b": 8, "c": 7, "d": 6, "e": 5, "f": 4, "g": 4, "h": 1}
    checkin = [{"business_id": c, "date": ", ".join(["2020-01-01 00:00:00"] * n)}
               for c, n in visits.items()]
    folder = write_tables(spark, scratch, business=rows, checkin=checkin)
    others = [(r.city, r.checkin_count, r["rank"]) for r in
              checkins.checkin_other_cities(spark, folder).orderBy("rank").collect()]
    assert others == [("f", 4, 6), ("g", 4, 7), ("h", 1, 8)]
    remainder = [r for r in checkins.checkin_share_by_city(spark, folder).collect() if r.is_other]
    assert remainder[0].checkin_count == 9


def test_top_checkin_businesses_smallest_first(spark, scratch):
    rows = [biz(f"b{i:02d}", name="Chain") for i in range(12)]
    checkin = [{"business_id": f"b{i:02d}", "date": ", ".join(["2020-01-01 00:00:00"] * (i + 1))}
               for i in range(12)]
    folder = write_tables(spark, scratch, business=rows, checkin=checkin)
    counts = [r.checkin_count for r in checkins.top_checkin_businesses(spark, folder).collect()]
    assert counts == list(range(3, 13))
