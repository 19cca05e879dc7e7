"""Results that are lists for a reader or a chart come in their stated order."""

from __future__ import annotations

from itertools import pairwise

import pytest

from venuelens import catalog

# Columns that a result is ordered by; those after a minus sign descend.
ORDERS = {
    "chain_branches": ("-branches", "name"),
    "checkin_other_cities": ("-checkin_count", "city"),
    "checkins_by_city": ("-checkin_count",),
    "checkins_by_hour": ("hour",),
    "checkins_by_month": ("-month",),
    "checkins_by_state": ("-checkin_count",),
    "checkins_by_year": ("year",),
    "most_reviewed_per_city": ("-review_count",),
    "named_business_term_frequencies": ("-count",),
    "popular_categories": ("-count",),
    "tip_term_frequencies": ("-count",),
    "top_checkin_businesses": ("checkin_count",),
    "top_rated_restaurants": ("-stars", "-review_count", "business_id"),
    "top_reviewed_per_city": ("city", "state"),
    "top_users": ("-review_count", "user_id"),
    "top_users_by_compliments": ("-compliments", "user_id"),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_rows_come_in_order(spark, data_dirs, name):
    rows = catalog.queries()[name](spark, data_dirs["sf0.01"]).collect()
    steps = 0
    for before, after in pairwise(rows):
        for key in ORDERS[name]:
            column = key.lstrip("-")
            if before[column] is None or after[column] is None:
                break
            if before[column] != after[column]:
                assert (before[column] > after[column]) == key.startswith("-"), (before, after)
                steps += 1
                break
    assert steps > 1
