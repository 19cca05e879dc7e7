"""Count the tokens of texts as a sentencepiece model cuts them.

The model's type says what its scores mean.  In a BPE model they rank merges, and
the library applies them to each text.  In a unigram model they add up, and texts
are counted here without building tokens.

A unigram model cuts a text into the pieces whose scores have the largest sum.
An Aho-Corasick automaton lists the pieces that end at each character, and
dynamic programming carries only the best score and its number of pieces.  Ties
go to the cut whose last piece starts first, as in the tokenizer library.

Pieces hold no space after their first letter, so each word with its spaces is
cut by itself, and a word met before is looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORDS_KEPT = 400_000
UNKNOWN_PENALTY = 10.0
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


@dataclass
class Vocabulary:
    """Pieces with their scores, and how characters outside all pieces count."""

    scores: dict[str, float]
    byte_fallback: bool


@dataclass
class MergeRules:
    """A BPE model in sentencepiece's own form."""

    model: bytes


def _model_type(model: sentencepiece.SentencePieceProcessor) -> int:
    return ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a unigram model that keeps texts as they are but for spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if _model_type(model) != TrainerSpec.UNIGRAM:
        raise ValueError(f"{path} is no unigram model: its scores don't add up")
    if model.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE}{SPACE}b{SPACE}":
        raise ValueError(f"{path} changes texts before cutting them")
    ids = range(model.get_piece_size())
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError(f"{path} has pieces that run over several words")
    return Vocabulary(scores, any(model.is_byte(i) for i in ids))


def read_tokenizer(path: str) -> Vocabulary | MergeRules:
    """What ``count_tokens`` needs of a BPE or unigram model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if _model_type(model) == TrainerSpec.BPE:
        return MergeRules(model.serialized_model_proto())
    return read_vocabulary(path)


class MergeCounter:
    """Number of tokens by the merges of a BPE model."""

    def __init__(self, rules: MergeRules) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=rules.model)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a null or empty text has none."""
        return len(self.model.encode(text)) if text else 0


class TokenCounter(dict):
    """Word to number of tokens; ``count`` adds them up for a text.

    A key is a word after a single space; other stretches have a line feed in front.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.unknown_score = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary.scores:
            self.automaton.make_automaton()
        self.lines_apart = not any("\n" in piece for piece in vocabulary.scores)

    def __missing__(self, key: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        number = self[key] = self.pieces(key[1:] if key[:1] == "\n" else SPACE + key)
        return number

    def pieces(self, stretch: str) -> int:
        """Tokens in the best cut of a stretch of text."""
        size = len(stretch)
        best, number = [None] * (size + 1), [0] * (size + 1)
        best[0], filled = 0.0, 0
        matches = self.automaton.iter(stretch) if self.vocabulary.scores else ()

        def unknown(end: int) -> None:
            score = best[end - 1] + self.unknown_score
            if best[end] is None or score > best[end]:
                best[end] = score
                width = len(stretch[end - 1].encode()) if self.vocabulary.byte_fallback else 1
                number[end] = number[end - 1] + width

        # Matches come by their last character, the longest piece first.
        single = False
        for last, (length, score) in matches:
            end = last + 1
            while filled < end:
                if filled and not single:
                    unknown(filled)
                filled, single = filled + 1, False
            start = end - length
            total = best[start] + score
            if best[end] is None or total > best[end]:
                best[end], number[end] = total, number[start] + 1
            single = single or length == 1
        while filled <= size:
            if filled and not single:
                unknown(filled)
            filled, single = filled + 1, False
        return number[size]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a null or empty text has none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if not self.lines_apart:
            return sum(self["\n" + word] for word in _WORD.findall(SPACE + text.replace(" ", SPACE)))
        total = -1
        for i, line in enumerate(text.split("\n")):
            total += 1  # a line feed is in no piece, so it stands alone
            if "  " in line or i == 0 and line[:1] == " ":
                line = line.replace(" ", SPACE)
                total += sum(self["\n" + word] for word in _WORD.findall(line if i else SPACE + line))
            else:
                first, *words = line.split(" ")
                total += self[first] if i == 0 else self["\n" + first] if first else 0
                total += sum(map(self.__getitem__, words))
        return total


def count_tokens(documents: DataFrame, vocabulary: Vocabulary | MergeRules) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``documents``; other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = shared.value
        counter = MergeCounter(rules) if isinstance(rules, MergeRules) else TokenCounter(rules)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every delivered document, by a file of the folder TOKENIZER_DIR unless a path is given."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(path))
