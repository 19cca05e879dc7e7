"""Answers worked out by hand for a handful of made-up rows."""

from __future__ import annotations

import pytest

from tables import biz, write_tables
from venuelens import catalog

ANN = {"user_id": "u1", "name": "Ann", "elite": "2015,2016,2015", "member_since": "2010-01-01 00:00:00", "review_count": 10,
       "compliment_hot": 1, "compliment_photos": 2}
BOB = {"user_id": "u2", "name": "Bob", "elite": "", "member_since": "2010-06-01 00:00:00", "review_count": 20}
CY = {"user_id": "u3", "name": "Cy", "elite": "2016", "member_since": "soon", "review_count": 5, "compliment_cool": 3}
PHOENIX = {"city": "Phoenix", "state": "AZ"}
CAFE = biz("a", **PHOENIX, stars=4.0, review_count=10, categories="Food, Bars, Food", latitude=33.45, longitude=-112.05)
DINER = biz("b", **PHOENIX, stars=2.0, review_count=30, categories="Food", latitude=33.41, longitude=-112.01)
BAR = biz("c", city=None, state="AZ", stars=5.0, review_count=0, categories="Bars, ", latitude=None)
TIP = {"business_id": "a", "user_id": "u1", "date": "2019-01-01 10:00:00", "text": "hi", "compliment_count": 1}

ANSWERS = {
    "stars_distribution_by_city": [("Phoenix", "AZ", 4.0, 1), ("Phoenix", "AZ", 2.0, 1), (None, "AZ", 5.0, 1)],
    "average_stars_by_category": [("Food", 2, 3.0, 2.5), ("Bars", 2, 4.5, 4.0)],
    "business_density_grid": [(334, -1121, 2, 3.0)],
    "category_counts_by_city": [("Phoenix", "AZ", "Food", 2), ("Phoenix", "AZ", "Bars", 1), (None, "AZ", "Bars", 1)],
    "business_checkin_span": [("a", 3, "2018-12-31 23:59:59", "2019-01-01 12:00:00", 2)],
    "orphan_tips": [("gone", 1)],
    "duplicate_tips": [("hi", "2019-01-01 10:00:00", 1, "a", "u1", 2)],
    "tips_by_hour": [(10, 3), (9, 1)],
    "tips_per_business_year": [("a", 2019, 4, 2), ("gone", 2018, 1, 2)],
    "elite_year_counts": [("2015", 1), ("2016", 2)],
    "users_by_signup_year": [(2010, 2, 15.0)],
    "top_users_by_compliments": [("u1", "Ann", 3), ("u3", "Cy", 3), ("u2", "Bob", 0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, str(tmp_path_factory.mktemp("small")), business=[CAFE, CAFE, DINER, BAR], reviewer=[ANN, ANN, BOB, CY],
        checkin=[{"business_id": "a", "date": "2019-01-01 10:00:00, 2019-01-01 12:00:00, 2019-02-03"},
                 {"business_id": "a", "date": "2018-12-31 23:59:59"}, {"business_id": "b", "date": ""}],
        tip=[TIP, TIP, {**TIP, "user_id": "u2", "date": "2019-05-01 10:30:00", "text": None, "compliment_count": None},
             {**TIP, "business_id": "gone", "date": "2018-05-01 09:00:00", "compliment_count": 2},
             {**TIP, "date": "2019", "compliment_count": 0}])


@pytest.mark.parametrize("name", sorted(ANSWERS))
def test_answer(spark, folder, name):
    found = [tuple(row) for row in catalog.queries()[name](spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(ANSWERS[name], key=repr)
