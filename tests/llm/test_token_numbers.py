"""Token counts against a tokenizer that builds every token.  All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from venuelens.llm.token_counts import (SPACE, TokenCounter, VOCABULARY_FILE, Vocabulary, count_tokens,
                                        read_tokenizer, read_vocabulary)

ODD = ["", " ", "  ", "a", " a", "a ", "a\n\nb", "\n", "   a   b", "É été \U0001f600!", "aaaa" * 500, "a b " * 3000, SPACE, "x\ty"]


def texts(letters: str, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)]


def reference(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.scores.items()], 0, False))


def wanted(tokenizer: Tokenizer, text: str) -> int:
    """Tokens of a text; neighbouring unknown characters, which the tokenizer joins, count one by one."""
    if not text:
        return 0
    tokens = tokenizer.encode(SPACE + text.replace(" ", SPACE)).tokens
    known = set(tokenizer.get_vocab()) - {"<unk>"}
    return sum(1 if token in known else len(token) for token in tokens)


def test_counts_equal_the_tokenizer(spark):
    rng = random.Random(8)
    pieces = {SPACE: -2.0, "a": -3.0, "b": -3.0}
    for _ in range(60):  # whole scores, so that ties abound
        pieces[rng.choice(["", SPACE]) + "".join(rng.choices("abc", k=rng.randrange(1, 5)))] = -float(rng.randrange(2, 8))
    vocabulary = Vocabulary(pieces, False)
    tokenizer, rows = reference(vocabulary), texts("abc  d\n")
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)] + [(-1, None, 0)], "doc_id long, text string, n_tokens int")
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table, vocabulary).collect()}
    assert found == {-1: 0, **{i: wanted(tokenizer, t) for i, t in enumerate(rows)}}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_many_pieces():
    """The pieces of a public model, with scores that are taken to add up."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    vocabulary = Vocabulary({model.id_to_piece(i): model.get_score(i) for i in pieces}, False)
    tokenizer, counter = reference(vocabulary), TokenCounter(vocabulary)
    for text in texts("the tion in  er.,\nABé"):
        assert counter.count(text) == wanted(tokenizer, text), repr(text[:80])


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_models_count_as_they_encode(spark, scratch, kind):
    rows = texts("the tion in  er.,\nABé漢") + ["information in the formation", "<s> </s>", "a\0b"]
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(texts("the tion in er", 5)[len(ODD):]), model_prefix=f"{scratch}/{kind}", model_type=kind,
        vocab_size=330, byte_fallback=True, normalization_rule_name="identity", remove_extra_whitespaces=False,
        hard_vocab_limit=False, minloglevel=2)
    paths = [f"{scratch}/{kind}.model"]
    if kind == "bpe":
        with pytest.raises(ValueError, match="unigram"):
            read_vocabulary(paths[0])
        if "TOKENIZER_DIR" in os.environ:
            paths.append(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for path in paths:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table, read_tokenizer(path)).collect()}
        assert found == {i: len(model.encode(text)) for i, text in enumerate(rows)}


def test_no_rows_and_no_pieces(spark):
    table = spark.createDataFrame([(1, "ab c")], "doc_id long, text string")
    assert [r["n_tokens"] for r in count_tokens(table, Vocabulary({}, False)).collect()] == [5]
    assert count_tokens(table.where("false"), Vocabulary({"a": -1.0}, False)).collect() == []
