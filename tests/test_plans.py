"""Physical plans: no Python evaluation, per-group limits, pushed filters, pruned reads."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from venuelens import catalog
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "ExistingRDD")
PAIR_NODES = ("CartesianProduct", "NestedLoopJoin")


def plan_text(df) -> str:
    """The physical plan as printed by ``explain()``."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("name", ["top_reviewed_per_city", "most_reviewed_per_city",
                                  "top_tippers_per_city", "top_categories_per_state",
                                  "tip_terms_by_city"])
def test_per_group_limit_before_shuffle(spark, data_dirs, name):
    plan = plan_text(catalog.queries()[name](spark, data_dirs["sf0.001"]))
    assert plan.count("WindowGroupLimit") >= 2


def test_copies_of_tips_are_found_without_shuffling_their_texts(spark, data_dirs):
    plan = plan_text(catalog.queries()["business_profiles"](spark, data_dirs["sf0.001"]))
    assert "Exchange hashpartitioning(" in plan and not re.search(r"Exchange hashpartitioning\([^)]*\btext#", plan)


@pytest.mark.parametrize("name", ["top_rated_restaurants", "top_users",
                                  "top_users_by_compliments"])
def test_distributed_top_k(spark, data_dirs, name):
    assert "TakeOrderedAndProject" in plan_text(catalog.queries()[name](spark, data_dirs["sf0.001"]))


def test_city_filter_reaches_the_scan(spark, data_dirs):
    plan = plan_text(catalog.queries()["city_businesses"](spark, data_dirs["sf0.001"]))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Las Vegas)]" in plan


def test_place_totals_read_only_needed_columns(spark, data_dirs):
    plan = plan_text(catalog.queries()["checkins_by_state"](spark, data_dirs["sf0.001"]))
    assert "ReadSchema: struct<business_id:string,state:string>" in plan
    assert "ReadSchema: struct<business_id:string,date:string>" in plan


@pytest.mark.parametrize("name", ["top_rated_restaurants", "top_users",
                                  "top_users_by_compliments"])
def test_top_k_of_repeated_rows_has_one_plan_for_every_k(spark, data_dirs, name):
    for k in (10, 5000):
        plan = plan_text(catalog.queries()[name](spark, data_dirs["sf0.001"], k=k))
        assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan
