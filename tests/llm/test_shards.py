"""Shards: near equal bytes, equal texts together, gapless slots.  All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from venuelens.llm.sharding import assign_shards, least_loaded


def test_largest_first_to_the_least_loaded():
    assert least_loaded([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(1)
    texts = ["x" * rng.randrange(2000) + str(i) for i in range(4000)] + ["copy é"] * 900 + [None] * 30 + [""] * 20
    rows = [(i, text, "mine", 3) for i, text in enumerate(texts)]
    made = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, _other string, shard int"), 6)
    assert made.columns == ["doc_id", "text", "_other", "size", "text_crc32", "shard", "slot"]
    found = made.collect()
    load, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        data = None if r["text"] is None else r["text"].encode()
        assert r["size"] == len(data or b"") + 8
        assert r["text_crc32"] == (None if data is None else zlib.crc32(data))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text"]].add(r["shard"])
    assert len(found) == len(rows) and set(load) == set(range(6))
    assert max(load.values()) <= 1.01 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sorted(map(repr, made.collect())) == sorted(map(repr, found))


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert len({(r["shard"], r["slot"]) for r in assign_shards(table).collect()}) == 3
    assert assign_shards(table.where("false")).collect() == []


def test_input_columns_survive_whatever_their_names(spark):
    names = ["_group", "_parcel", "_place", "_start", "_shared", "_row", "_range", "a.b"]
    table = spark.createDataFrame([(i, f"text {i % 7}", *range(i, i + 8)) for i in range(40)], ["doc_id", "text", *names])
    made = assign_shards(table)
    assert made.columns == ["doc_id", "text", *names, "size", "text_crc32", "shard", "slot"]
    assert sorted(tuple(r)[:10] for r in made.collect()) == sorted(map(tuple, table.collect()))
