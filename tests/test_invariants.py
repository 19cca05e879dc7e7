"""Laws that tie queries together, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle_support import compare, spark_rows
from venuelens.plans import business, checkins, users


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_checkin_totals_agree(spark, data_dirs):
    d = data_dirs["sf0.01"]
    by_year = _total(checkins.checkins_by_year(spark, d), "checkin_count")
    assert _total(checkins.checkins_per_business_year(spark, d), "checkin_count") == by_year
    by_state = _total(checkins.checkins_by_state(spark, d), "checkin_count")
    shares = checkins.checkin_share_by_state(spark, d).collect()
    assert sum(r.checkin_count for r in shares) == by_state
    assert sum(r.share for r in shares) == pytest.approx(1.0)
    other = [r.checkin_count for r in checkins.checkin_share_by_city(spark, d).collect()
             if r.is_other][0]
    assert _total(checkins.checkin_other_cities(spark, d), "checkin_count") == other
    joined = _total(checkins.business_checkins(spark, d), "checkin_count")
    assert _total(checkins.city_summary(spark, d), "checkins") == joined


def test_review_shares_add_up_per_city(spark, data_dirs):
    shares = business.business_review_share_in_city(spark, data_dirs["odd"])
    sums = shares.groupBy("city", "state").agg(F.sum("share").alias("s")).collect()
    assert all(r.s is None or r.s == pytest.approx(1.0) for r in sums)


def test_degree_distribution_adds_up(spark, data_dirs):
    d = data_dirs["sf0.01"]
    assert _total(users.friend_degree_distribution(spark, d), "users") == \
        users.reviewer_dedup(spark, d).count()


@pytest.mark.parametrize("query", [business.top_reviewed_per_city, checkins.checkins_by_city,
                                   business.category_counts])
def test_results_do_not_depend_on_partitions(spark, data_dirs, query):
    d = data_dirs["odd"]
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        results.append(spark_rows(query(spark, d)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert compare(*results) == []


def test_well_formed_visits_agree_everywhere(spark, scratch):
    import random

    from tables import biz, write_tables
    rng = random.Random(11)
    businesses = [biz(f"b{i:03d}", city=f"C{i % 7}", state=f"S{i % 3}") for i in range(40)]
    checkin = []
    for i in range(40):
        visits = sorted(f"20{rng.randint(10, 19)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d} "
                        f"{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"
                        for _ in range(rng.randint(1, 30)))
        checkin.append({"business_id": f"b{i:03d}", "date": ", ".join(visits)})
    folder = write_tables(spark, scratch, business=businesses + businesses[:5], checkin=checkin)
    total = _total(checkins.business_checkins(spark, folder), "checkin_count")
    assert checkins.checkin_records(spark, folder).count() == total
    for query, column in ((checkins.checkins_by_year, "checkin_count"),
                          (checkins.checkins_by_month, "checkin_count"),
                          (checkins.checkins_by_hour, "checkin_count"),
                          (checkins.checkins_by_weekday_hour, "checkin_count"),
                          (checkins.checkins_by_state, "checkin_count"),
                          (checkins.checkins_by_city, "checkin_count"),
                          (checkins.checkin_share_by_state, "checkin_count"),
                          (checkins.city_summary, "checkins")):
        assert _total(query(spark, folder), column) == total, query.__name__
    assert checkins.checkin_count_consistency(spark, folder).count() == 0
