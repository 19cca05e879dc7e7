"""The whole pipeline over a small made-up delivery."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_stages_take_effect(spark, scratch):
    rng = random.Random(6)
    letters = {"en": "abcdefgh", "de": "ijklmnop"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60))
    rows = [(i, text(lang := rng.choice(["en", "de"])), lang, rng.choice("abc"), 0) for i in range(300)]
    rows += [(300 + i, rows[5][1], "en", "a", 0) for i in range(50)]         # copies
    passage = rows[7][1].split()[10:30]
    rows += [(400, None, None, None, None), (401, "123 456", None, "a", 7)]  # no language
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", " ".join(passage))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = run(spark, scratch).collect()
    ids = {r["doc_id"] for r in found}
    assert [name for name, _ in STAGES][-1] == "training_shards"
    assert ids <= set(range(300)) - {7} and len(ids) > 200
    assert len({(r["shard"], r["slot"]) for r in found}) == len(found)
