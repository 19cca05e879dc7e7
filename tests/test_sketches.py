"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from venuelens.functions.text import words
from venuelens.operators.dedup import distinct_businesses
from venuelens.plans import business, tips
from venuelens.sources.tables import load


def test_distinct_authors_per_business(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    exact = {r.business_id: r.n for r in load(spark, data_dir, "tip").groupBy("business_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.business_id: r.users for r in
              tips.approx_distinct_tip_users_per_business(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_distinct_authors_per_city(spark, data_dirs):
    data_dir = data_dirs["odd"]
    tip, biz = load(spark, data_dir, "tip"), distinct_businesses(load(spark, data_dir, "business"))
    exact = {(r.city, r.state): r.n for r in tip.join(biz, "business_id").groupBy("city", "state")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {(r.city, r.state): r.users for r in
              tips.approx_distinct_reviewers_per_city(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_review_count_quantiles(spark, data_dirs):
    data_dir = data_dirs["odd"]
    b = distinct_businesses(load(spark, data_dir, "business")).where(
        F.col("review_count").isNotNull())
    groups = {}
    for r in b.select("city", "state", "review_count").collect():
        groups.setdefault((r.city, r.state), []).append(r.review_count)
    got = {(r.city, r.state): r for r in
           business.approx_review_count_quantiles_by_city(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.businesses == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


def test_top_terms(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    terms = tips.cleaned(load(spark, data_dir, "tip")).select(
        F.explode(words(F.col("clean_text"))).alias("term"))
    exact = {r.term: r.c for r in terms.groupBy("term").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    got = tips.approx_top_tip_terms(spark, data_dir).collect()
    assert len(got) == min(100, len(exact))
    for r in got:
        assert abs(r["count"] - exact[r.term]) <= 0.001 * total
        assert exact[r.term] >= kth - 0.002 * total
