"""Businesses that share users, against counting every pair.  All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from venuelens.operators.pairs import pairs_in_groups


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_of_large_groups_come_once(spark, block):
    rows = [("big", i, i * 2) for i in range(40)] + [("small", 1, 0), ("small", 2, 0), ("single", 1, 0)]
    pairs = pairs_in_groups(spark.createDataFrame(rows, "g string, i int, v int"), "g", "i", block)
    assert pairs.columns == ["g", "i_a", "v_a", "i_b", "v_b"]
    found = sorted((r["g"], r["i_a"], r["i_b"]) for r in pairs.collect())
    assert found == sorted([("big", a, b) for a, b in combinations(range(40), 2)] + [("small", 1, 2)])


def by_counting(authors: list[tuple[str, str]], k: int, min_shared: int) -> list[tuple]:
    users = defaultdict(set)
    for business, user in authors:
        users[business].add(user)
    rows = []
    for business, own in users.items():
        others = [(-len(own & other) / len(own | other), name, len(own & other)) for name, other in users.items()
                  if name != business and len(own & other) >= min_shared]
        rows += [(business, rank, name, shared, -negative) for rank, (negative, name, shared) in enumerate(sorted(others)[:k], 1)]
    return sorted(rows)
