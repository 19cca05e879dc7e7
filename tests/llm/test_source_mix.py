"""The source mix against shares worked out source by source.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from venuelens.llm.mixing import mix_sources, source_mix, training_order

SCHEMA = "doc_id long, text string, source string, size int, target string"


def expected_targets(sizes: dict, budget: float = 1.5) -> dict:
    """Share by weight; whoever is above twice its size is set to that, until none is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    fixed: dict = {}
    while True:
        left = budget * sum(sizes.values()) - sum(fixed.values())
        free = [n for n in names if n not in fixed]
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if share[n] > 2 * sizes[n]]
        if not over:
            return {**fixed, **share}
        fixed.update({n: 2.0 * sizes[n] for n in over})


def documents(seed: int):
    rng = random.Random(seed)
    sources = [None, "", "b", "a", "Z", "é", "\U0001f600", "￮"]
    rows = []
    for i in range(1500):
        source = "b" if rng.random() < 0.4 else rng.choice(sources)
        text = rng.choice([None, "", " ", "one", "two words\n", "five\tor so words here", "word " * rng.randrange(300)])
        rows.append((i, text, source, 7, "x"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_taken_words(spark, seed):
    rows = documents(seed)
    table = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(table.repartition(6)).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    want = expected_targets(sizes)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert len(r["positions"]) * r["size"] == r["taken"] and all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"]] += r["taken"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    assert len(found) == len(rows)
    for source, words in taken.items():
        assert abs(words - want[source]) <= longest[source]
    again = mix_sources(table.repartition(3)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_order_follows_the_curriculum(spark):
    """The first source fades out and the third comes in late."""
    rows = [(i, "some words here", "abc"[i % 3], 0, "") for i in range(3000)]
    ordered = training_order(spark.createDataFrame(rows, SCHEMA))
    assert ordered.columns == ["doc_id", "text", "source", "size", "target"]
    sources = [r["source"] for r in ordered.collect()]
    third = len(sources) // 3
    early, late = Counter(sources[:third]), Counter(sources[-third:])
    assert early["a"] > late["a"] and early["c"] < late["c"]


def test_order_keeps_rows_without_id_and_repeated_rows(spark):
    rows = [(i, f"text number {i}", "abc"[i % 3], 0, "") for i in range(300)]
    rows += [(None, f"no id {i}", "abc"[i % 3], 0, "") for i in range(60)] + rows[:20] * 3
    table = spark.createDataFrame(rows, SCHEMA)
    wanted = Counter()
    for r in mix_sources(table).collect():
        wanted[r["doc_id"]] += len(r["positions"])
    assert wanted[None] > 0
    assert Counter(r["doc_id"] for r in training_order(table).collect()) == +wanted


def test_texts_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    found = mix_sources(spark.createDataFrame([(1, None, None, 0, ""), (2, "", "a", 0, "")], SCHEMA)).collect()
    assert [(r["size"], r["target"], r["taken"]) for r in found] == [(0, 0.0, 0), (0, 0.0, 0)]


def test_the_mix_is_one_order_without_gaps(spark, scratch):
    rows = documents(3)
    rows += [(None, f"no id {i}", "a", 7, "x") for i in range(40)] + rows[:30] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    table.write.parquet(f"{scratch}/documents.parquet")
    found = source_mix(spark, scratch).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((i, len((t or "").split())) for i, t, *_ in rows)
    plan = Counter((r["doc_id"], r["size"], r["taken"], tuple(r["positions"])) for r in mix_sources(table).collect())
    assert Counter((r["doc_id"], r["size"], r["taken"], tuple(r["positions"])) for r in found) == plan
    stretches = sorted((start, r["size"], r["doc_id"] or -1) for r in found for start in r["starts"])
    end = 0
    for start, size, _ in stretches:
        assert start == end
        end += size
    assert end == sum(r["taken"] for r in found) > 0
    texts = [r for r in training_order(table).collect() if (r["text"] or "").split()]
    assert [(len(r["text"].split()), r["doc_id"] or -1) for r in texts] == [s[1:] for s in stretches]
