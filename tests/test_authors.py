"""Authors who keep writing and authors led by friends, on made-up tips."""

from __future__ import annotations

import datetime as dt
import random

from tables import frame
from venuelens.plans import authors


def tip(user, date, business="b", **fields) -> dict:
    return {"business_id": business, "user_id": user, "date": date, "text": "good", "compliment_count": 0, **fields}


def test_retention_counts_each_author_once_per_month(spark):
    rows = [tip("ann", "2018-12-31 23:00:00"), tip("ann", "2019-02-01 08:00:00"), tip("ann", "2019-02-03 08:00:00", "c"),
            tip("bob", "2018-12-01"), tip("cy", "2019-02-05 10:00:00"),
            tip("dee", "2019-02-30 10:00:00"), tip("eve", None), tip(None, "2018-12-02 10:00:00"), tip("fay", "soon")]
    found = sorted(tuple(r) for r in authors.retention(frame(spark, "tip", rows + rows)).collect())
    december, february = dt.date(2018, 12, 1), dt.date(2019, 2, 1)
    assert found == [(december, 0, 2, 1.0), (december, 2, 1, 0.5), (february, 0, 1, 1.0)]


def test_led_authors_match_looking_at_every_friend(spark):
    rng = random.Random(2)
    people = [f"u{i:02}" for i in range(40)]
    # The first user tips nearly everything and is everybody's friend.
    links = [(people[0], p) for p in people[1:]] + [tuple(rng.sample(people, 2)) for _ in range(60)]
    links += [(b, a) for a, b in links[:20]] + [(people[3], people[3])]
    rows = [tip(people[0] if rng.random() < 0.3 else rng.choice(people), f"2019-01-{rng.randrange(1, 9):02}", f"b{rng.randrange(12)}")
            for _ in range(400)] + [tip("stranger", "2019-01-01", "b1"), tip("ann", None), tip(None, "2019-01-01")]
    first: dict = {}
    for r in rows:
        if r["user_id"] and r["date"]:
            key = (r["business_id"], r["user_id"])
            first[key] = min(first.get(key, r["date"]), r["date"])
    friends = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    expected = {}
    for (business, user), date in first.items():
        led = any((user, p) in friends and first.get((business, p), date) < date for p in people)
        tippers, so_far = expected.get(business, (0, 0))
        expected[business] = (tippers + 1, so_far + led)
    found = authors.led_by_friends(frame(spark, "tip", rows + rows[:50]), spark.createDataFrame(links, "src string, dst string"))
    assert {r["business_id"]: (r["tippers"], r["led"]) for r in found.collect()} == expected
    assert all(r["share"] == r["led"] / r["tippers"] for r in found.collect())
