"""Near-duplicate groups against all pairs compared one by one.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from venuelens.llm.shingle_join import one_of_each_group, similar_documents

WORDS = [f"word{i}" for i in range(400)]


def shingles(text: str | None) -> frozenset:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def groups_by_all_pairs(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def changed(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Chains of edited copies, a passage that most texts share, and odd texts."""
    rng = random.Random(seed)
    passage = rng.choices(WORDS, k=30)
    texts = []
    for family in range(12):
        words = rng.choices(WORDS, k=rng.choice([8, 40, 120, 300]))
        for _ in range(rng.choice([1, 2, 8, 20])):
            texts.append(" ".join(words))
            words = changed(rng, words, rng.choice([0, 1, 2, 4]))
            if family % 3 == 0:
                texts.append(" ".join(words[:20] + passage + words[20:]))
    texts += [None, "", " \t\n", "One Two", "one\ttwo", "one two three", "É one two three four", "é one two three four",
              "a b c d e f g h i", "A b c d e f g h i", "a b c d e f g h i j", "x" * 100_000, "same word " * 5_000]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = corpus(seed)
    documents = spark.createDataFrame([(i, t, "x", 0, 0) for i, t in rows],
                                      "doc_id long, text string, id string, `column` int, `group` int")
    found = similar_documents(documents.repartition(5)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_all_pairs(rows)
    assert len(found) == len(rows)


def test_large_group_of_near_copies_is_whole(spark):
    rng = random.Random(4)
    words = rng.choices(WORDS, k=200)
    rows = [(i, " ".join(changed(rng, words, 2))) for i in range(1500)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    want = groups_by_all_pairs(rows[:60])
    assert {r["component_id"] for r in found} == {0}
    assert {g for _, g in want.values()} == {0}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, "other words", None), (4, None, "z"), (5, None, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 5]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(documents).collect() == []
    assert one_of_each_group(documents).collect() == []


def test_one_row_stays_of_repeated_documents(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, "a text of its own"), (1, "a text of its own"), (2, None), (2, None), (5, text), (3, text), (None, text),
            (5, "another text under a number that is taken"), (None, "no number here"), (None, "no number here")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted({rows[0], rows[2], (3, text), rows[7], rows[8]}, key=repr)
