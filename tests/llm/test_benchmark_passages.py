"""Benchmark passages against a search word by word.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from venuelens.llm.decontamination import find_benchmark_text, without_benchmark_text


def words(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def search(documents, items) -> dict[int, tuple]:
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 9, 1)) if own and item is not None else ():
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    found = {}
    for doc, text in documents:
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if named := windows.get(tuple(own[i:i + size])):
                    hit |= set(range(i, i + size))
                    names |= named
        found[doc] = (len(own), len(hit), sorted(names), bool(hit))
    return found


def tables(seed: int):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, rng.choices(vocabulary, k=rng.choice([1, 3, 7, 9, 10, 11, 12, 30]))) for i in range(25)]
    items[0] = (0, ["rareword"])
    documents = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.choice([0, 4, 50, 400]))
        for _ in range(rng.choice([0, 0, 1, 3])):
            item = rng.choice(items)[1]
            start = rng.randrange(len(item))
            text[rng.randrange(len(text) + 1):0] = item[start:start + rng.choice([5, 10, 14, 40])]
        documents.append((i, rng.choice([" ", ", ", "\n- "]).join(text).title()))
    documents += [(200, None), (201, ""), (202, "?!"), (203, "rareword " * 3000), (204, "RareWord's"), (205, "été " * 12)]
    items = [(i, " ".join(text)) for i, text in items] + [(90, None), (91, ""), (None, "w1 w2"), (92, "été " * 11),
                                                          (93, "été " * 11)]
    return documents, items


@pytest.mark.parametrize("seed", [1, 2])
def test_hits_equal_a_search_word_by_word(spark, seed):
    documents, items = tables(seed)
    found = find_benchmark_text(
        spark.createDataFrame([(*r, "x", 1) for r in documents], "doc_id long, text string, item_id string, size int"),
        spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found.collect()
            } == search(documents, items)


def test_clean_documents_keep_their_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame([(1, f"so {passage} it goes", 5), (2, "nothing here", 6), (3, None, None)],
                                      "doc_id long, text string, n_hit int")
    kept = without_benchmark_text(documents, spark.createDataFrame([("a", passage)], "item_id string, text string"))
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in find_benchmark_text(documents, items).collect()] == [(1, 2, 0, [], False)]
    assert find_benchmark_text(documents.where("false"), items).collect() == []


def test_passages_go_from_documents_without_id(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(None, f"see {passage}"), (None, "nothing of it"), (1, passage), (1, "a clean text")]
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    kept = without_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(r["text"] for r in kept) == ["a clean text", "nothing of it"]
