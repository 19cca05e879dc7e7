"""Packed windows: every token once, no gaps, hardly any padding.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from venuelens.llm.packing import (fillings, nonnegative_least_squares, pack_documents, packed_documents,
                                   window_patterns)
from venuelens.llm.token_ids import TokenEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "a<|endoftext|>  b", "   x\r\n\n  y ", "'S 'll DON'T ١٢³ ½", "한국어 🇩🇪👩‍👩‍👧 é", "\x00\x1f\x85﻿", "z" * 70_000]


def test_ids_are_those_of_the_tokenizer_file():
    definition = open(PATH, encoding="utf-8").read()
    exact, encoder = Tokenizer.from_str(definition), TokenEncoder(definition)
    assert encoder.quick
    for text in [*ODD_TEXTS, " " * 1_200_000 + "a"]:
        assert encoder.ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids
    other = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    encoder = TokenEncoder(other)
    assert encoder.quick is None
    assert encoder.ids("Some Words").tolist() == Tokenizer.from_str(other).encode("Some Words", add_special_tokens=False).ids


def test_fillings_are_all_sums():
    assert sorted(fillings(6, 3)) == [(1, 1, 4), (1, 2, 3), (1, 5), (2, 2, 2), (2, 4), (3, 3), (6,)]


def test_least_squares_meet_their_conditions():
    rng = np.random.default_rng(3)
    for _ in range(20):
        columns, wanted = rng.integers(0, 3, (8, 25)).astype(float), rng.integers(0, 50, 8).astype(float)
        x = nonnegative_least_squares(columns, wanted)
        slope = columns.T @ (wanted - columns @ x)
        assert (x >= 0).all() and (slope < 1e-5).all() and np.abs(slope[x > 1e-9]).max(initial=0) < 1e-5


def test_patterns_use_no_document_twice():
    histogram = np.random.default_rng(1).integers(0, 40, 64)
    used = np.zeros(64, dtype=int)
    for way, number in window_patterns(histogram):
        assert sum(way) == 64
        np.add.at(used, list(way), number)
    assert (used <= histogram).all() and used[1:].sum() > 0.8 * histogram[1:].sum()
    assert window_patterns(np.zeros(64, dtype=int)) == []


def check(pieces: list, texts: list, window: int) -> None:
    """Every id once, sequences without gaps, and only full ones or powers of two."""
    exact = Tokenizer.from_file(PATH)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p["doc_id"]].append((p["start"], p["length"], bytes(p["ids"]), p["doc_tokens"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert sorted(by_document) == list(range(len(texts)))
    for doc_id, own in by_document.items():
        ids = np.frombuffer(b"".join(part for _, _, part, _ in sorted(own)), "<u4").tolist()
        assert ids == exact.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert {tokens for *_, tokens in own} == {len(ids)}
        assert all(4 * length == len(part) for _, length, part, _ in own)
    short = []
    for own in by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end and length > 0
            end += length
        assert end <= window and end & (end - 1) == 0
        short += [end] * (end < window)
    assert len(short) == len(set(short))


@pytest.mark.parametrize("window, step", [(2048, 32), (64, 4)])
def test_every_token_is_packed_once(spark, window, step):
    rng = random.Random(5)
    words = "the river house runs over small green stones while nobody looks".split()
    texts = [" ".join(rng.choices(words, k=int(rng.lognormvariate(4, 1.2)))) for _ in range(600)]
    texts += ["one text that many documents share"] * 300 + [None] * 5 + ODD_TEXTS
    rows = [(i, text, 1, "") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int, run string").repartition(7)
    pieces = pack_documents(table, PATH, window, step).collect()
    check(pieces, texts, window)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id int, text string")
    pieces = pack_documents(table, PATH).collect()
    assert sum(p["length"] for p in pieces) == 3 + 3 + 2
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == len(pieces)
    assert pack_documents(table.where("false"), PATH).collect() == []


def test_delivered_documents_get_checksums(spark, data_dirs):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(data_dirs["odd"], "documents.parquet")).collect()}
    rows = packed_documents(spark, data_dirs["odd"]).collect()
    exact = Tokenizer.from_file(PATH)
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows[::40]:
        ids = exact.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
        assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(part), len(ids))
