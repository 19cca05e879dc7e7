"""Rivals and listings of one venue, against measuring every distance.  All places are made up."""

from __future__ import annotations

import math
import random

import pytest

from tables import biz, frame
from venuelens.plans import nearby


def kilometres(a: dict, b: dict) -> float:
    up = [math.radians(p["latitude"]) for p in (a, b)]
    across = math.radians(b["longitude"] - a["longitude"])
    half = math.sin((up[1] - up[0]) / 2) ** 2 + math.cos(up[0]) * math.cos(up[1]) * math.sin(across / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


@pytest.mark.parametrize("crowd", [5, 2000])
def test_matches_all_distances_at_poles_date_line_and_in_crowds(spark, monkeypatch, crowd):
    monkeypatch.setattr(nearby, "CROWD", crowd)
    rng = random.Random(8)
    rows = []
    for latitude, longitude in [(36.1, -115.2), (0.001, 180.0), (0.0, 0.02), (89.999, 10.0), (-89.995, 0.0)]:
        for _ in range(40):
            around = (longitude + rng.gauss(0, 0.012 if abs(latitude) < 80 else 90) + 180) % 360 - 180
            up = max(-90.0, min(90.0, latitude + rng.gauss(0, 0.008)))
            rows.append(biz(f"b{len(rows):03}", latitude=up, longitude=around, stars=rng.randrange(2, 11) / 2))
    rows += [{**rows[3], "business_id": f"chain{i}", "stars": i / 2 + 1} for i in range(6)]  # one spot
    found = {r["business_id"]: r for r in nearby.competition(frame(spark, "business", rows + rows[:9])).collect()}
    assert len(found) == len(rows)
    for own in rows:
        rivals = [r for r in rows if r is not own and kilometres(own, r) <= 1]
        got = found[own["business_id"]]
        assert got["rivals"] == len(rivals)
        assert got["better_rivals"] == sum(r["stars"] > own["stars"] for r in rivals)
        expected = sum(r["stars"] for r in rivals) / len(rivals) if rivals else None
        assert got["avg_rival_stars"] == (None if expected is None else pytest.approx(expected))


def test_unknown_positions_closed_and_other_businesses_are_no_rivals(spark):
    here = {"latitude": 10.0, "longitude": 10.0}
    rows = [biz("a", **here), biz("closed", is_open=0, **here), biz("bank", categories="Banks", **here),
            biz("unset", latitude=0.0, longitude=0.0), biz("null", latitude=None, longitude=10.0),
            biz("equator", latitude=0.0, longitude=10.0)]
    found = {r["business_id"]: tuple(r)[1:] for r in nearby.competition(frame(spark, "business", rows)).collect()}
    assert found == {"a": (0, 0, None), "equator": (0, 0, None), "unset": (None, None, None), "null": (None, None, None)}


def edits(a: str, b: str) -> int:
    """Characters to insert, delete or replace to turn one text into the other."""
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        row, before = [i], row
        for j, right in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (left != right)))
    return row[-1]


def test_listings_of_one_venue_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    names = ["Blue Door", "Copper Kettle", "Copper  Kettel", "La Crème Brûlée House", "Grand Union Restaurant and Bar",
             "Union Restaurant", "Šárka's 🍜 Noodle Corner", "Bar", "x" * 300]
    rows = []
    for latitude, longitude in [(36.1, -115.2), (0.0003, 180.0), (89.9999, 10.0)]:
        for _ in range(70):
            name = list(rng.choice(names))
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(name))
                name[at:at + rng.randrange(2)] = rng.choice(["", "e", "é", " ", "\t"])
            around = (longitude + rng.gauss(0, 0.001 if latitude < 80 else 90) + 180) % 360 - 180
            rows.append(biz(f"b{rng.randrange(10**6):06}", name=rng.choice([str.upper, str])("".join(name)),
                            latitude=min(90.0, latitude + rng.gauss(0, 0.0007)), longitude=around))
    rows = list({r["business_id"]: r for r in rows}.values())
    rows += [{**rows[4], "business_id": f"copy{i}"} for i in range(5)]

    plain = {r["business_id"]: " ".join(r["name"].lower().split()) for r in rows}
    venue = {r["business_id"]: r["business_id"] for r in rows}
    matches = [(a["business_id"], b["business_id"]) for i, a in enumerate(rows) for b in rows[:i]
               if kilometres(a, b) <= 0.1 and edits(plain[a["business_id"]], plain[b["business_id"]])
               <= min(len(plain[a["business_id"]]), len(plain[b["business_id"]])) // 10]
    for _ in rows:  # smallest ids spread along chains of matches
        for a, b in matches:
            venue[a] = venue[b] = min(venue[a], venue[b])
    found = nearby.venues(frame(spark, "business", rows + rows[:9])).collect()
    assert len(found) == len(rows)
    assert {r["business_id"]: r["venue_id"] for r in found} == venue
    assert len(set(venue.values())) < len(rows) - 40


def test_listings_without_position_or_name_stay_apart(spark):
    rows = [biz("a", name="Twin", latitude=0.0, longitude=0.0), biz("b", name="Twin", latitude=0.0, longitude=0.0),
            biz("c", name="Twin", latitude=None), biz("d", name="", latitude=5.0), biz("e", name=" ", latitude=5.0)]
    found = {r["business_id"]: r["venue_id"] for r in nearby.venues(frame(spark, "business", rows)).collect()}
    assert found == {"a": "a", "b": "b", "c": "c", "d": "d", "e": "d"}
    assert nearby.venues(frame(spark, "business", [])).collect() == []
