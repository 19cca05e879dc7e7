"""Toxicity by gradient-boosted trees over dense measures, with isotonic calibration.

The measures say how dense a text is in words of a learned lexicon, how near
those stand to a second-person word, how much is in capitals or punctuation, and
how often signs stand inside words, as in masked insults.  The lexicon holds
word beginnings, and whole short words, that occur in toxic texts and hardly in
others; it is counted on the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.bytetext import text_slices
from venuelens.llm.labelled import fold, labelled_texts
from venuelens.session import checkpoint_root

TRAINING_ROWS = 20_000
HOLD_OUT = 4
WHOLE_WORDS = (2, 3)       # bytes
BEGINNINGS = (4, 5, 6, 7)  # bytes
LONGEST = 7
NEAR_WORDS = 5

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine",
                 "ihr", "euch", "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
                 "ti", "tus", "usted", "ustedes", "vosotros")

CLEAR = np.log(50)  # strength of a beginning that hardly occurs in other texts

MEASURES = ("lexicon_density", "lexicon_words", "lexicon_strength", "clear_words", "near_second_person",
            "second_person", "capitals", "exclamations", "punctuation", "masked_words", "log_words")

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256))


def _letter_words(data: np.ndarray, offsets: np.ndarray):
    """Folded bytes, and where each run of letters starts and stops; runs end with their text."""
    folded = np.frombuffer(data.tobytes().translate(_LETTERS), dtype=np.uint8)
    inside = np.concatenate([[False], folded != 0, [False]])
    first = np.zeros(len(folded) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return folded, starts, stops


def _codes(folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, letters: int) -> np.ndarray:
    """The first ``letters`` (up to 7) bytes of each word, and their number, as one integer; 0 if too short."""
    padded = np.concatenate([folded, np.zeros(letters, np.uint8)])
    code = np.full(len(starts), letters, dtype=np.int64)
    for j in range(letters):
        code = code << 8 | padded[starts + j]
    return np.where(lengths >= letters, code, 0)


def _lexicon_codes(folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each word's possible lexicon entries, one row per kind: its beginnings, or itself if it is short."""
    whole = [np.where(lengths == n, _codes(folded, starts, lengths, n), 0) for n in WHOLE_WORDS]
    return np.stack(whole + [_codes(folded, starts, lengths, n) for n in BEGINNINGS])


def _code_of(word: str) -> int:
    """The code of a word's first LONGEST bytes."""
    start = word.encode()[:LONGEST]
    return int.from_bytes(bytes([len(start)]) + start)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each word beginning occurs."""
    for batch in batches:
        toxic = batch.column("label").to_numpy(zero_copy_only=False)
        found = {0: [np.zeros(0, np.int64)], 1: [np.zeros(0, np.int64)]}
        for start, end, data, offsets in text_slices(batch.column("text")):
            folded, starts, stops = _letter_words(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            codes = _lexicon_codes(folded, starts, stops - starts)
            for i in range(end - start):
                own = np.unique(codes[:, bounds[i]:bounds[i + 1]])
                found[int(toxic[start + i])].append(own[own > 0])
        for label, parts in found.items():
            code, texts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": code, "toxic": texts * label, "other": texts * (1 - label)})


def learn_lexicon(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lexicon's entries, ascending, with their strength.

    ``texts`` has ``text`` and ``label``.  An entry is in at least three toxic texts
    and at least 5 times likelier there than in other texts, so the number of
    training texts bounds the lexicon.
    """
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, other = (F.col("toxic") + 0.1) / (sizes.get(1, 0) + 1), (F.col("other") + 0.1) / (sizes.get(0, 0) + 1)
    rows = (texts.select("text", "label").mapInArrow(_beginnings, "code long, toxic long, other long")
            .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where("toxic >= 3").withColumn("strength", F.log(toxic / other)).where(F.col("strength") > np.log(5))
            .collect())
    rows = sorted((r["code"], r["strength"]) for r in rows)
    return np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float)


def toxicity_measures(column: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of MEASURES per text; null and empty texts give zeros."""
    codes, strengths = np.append(lexicon[0], np.iinfo(np.int64).max), np.append(lexicon[1], 0.0)
    pronouns = {n: np.array([_code_of(w) for w in SECOND_PERSON if len(w) == n]) for n in set(map(len, SECOND_PERSON))}
    parts = [np.zeros((0, len(MEASURES)))]
    for start, end, data, offsets in text_slices(column):
        rows = end - start
        folded, starts, stops = _letter_words(data, offsets)
        lengths = stops - starts
        owner = np.searchsorted(offsets, starts, side="right") - 1
        strength = np.zeros(len(starts))
        for own in _lexicon_codes(folded, starts, lengths):
            at = np.searchsorted(codes, own)
            strength = np.maximum(strength, np.where(codes[at] == own, strengths[at], 0.0))
        person = np.zeros(len(starts), dtype=bool)
        for n, words in pronouns.items():
            person |= (lengths == n) & np.isin(_codes(folded, starts, lengths, min(n, LONGEST)), words)
        hits, people = np.flatnonzero(strength > 0), np.flatnonzero(person)
        near = np.zeros(len(hits), dtype=bool)
        if len(people):
            right = np.minimum(np.searchsorted(people, hits), len(people) - 1)
            for other in (people[right], people[np.maximum(right - 1, 0)]):
                near |= (np.abs(other - hits) <= NEAR_WORDS) & (owner[other] == owner[hits])

        def per_text(places: np.ndarray, weights=None) -> np.ndarray:
            return np.bincount(np.searchsorted(offsets, places, side="right") - 1, weights, rows)[:rows]

        words = np.maximum(np.bincount(owner, minlength=rows), 1)
        # A sign between two letters masks a word, unless it is an apostrophe, a dash or a space.
        letter = folded != 0
        mask = ~letter[1:-1] & letter[:-2] & letter[2:] & ~np.isin(data[1:-1], np.frombuffer(b" '-\n\t\r", np.uint8))
        capitals, signs = (data >= 65) & (data <= 90), (data > 32) & ~letter
        bytes_ = np.maximum(np.diff(offsets), 1)
        density = np.bincount(owner[hits], minlength=rows)
        parts.append(np.column_stack([
            density / words, np.minimum(density, 20), np.bincount(owner[hits], strength[hits], rows) / words,
            np.bincount(owner[strength > CLEAR], minlength=rows),
            np.bincount(owner[hits], near, rows), np.bincount(owner[people], minlength=rows) / words,
            per_text(np.flatnonzero(capitals)) / bytes_, per_text(np.flatnonzero(data == 33)) / words,
            per_text(np.flatnonzero(signs)) / words, per_text(np.flatnonzero(mask) + 1) / words,
            np.log1p(np.bincount(owner, minlength=rows))]))
    return np.concatenate(parts)


class ToxicityModel:
    """A lexicon, boosted trees over its measures, and the curve from tree output to probability.

    Without trees, every text gets the share of toxic ones among the labelled texts.
    """

    def __init__(self, lexicon, share: float) -> None:
        self.lexicon, self.share = lexicon, share
        self.trees = self.curve = None

    def measured(self, texts: DataFrame, kept: list[str]) -> DataFrame:
        """The ``kept`` columns and ``features`` of each row of ``texts``."""
        lexicon = texts.sparkSession.sparkContext.broadcast(self.lexicon)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = toxicity_measures(batch.column("text"), lexicon.value)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(name) for name in kept], pa.array(list(rows), pa.list_(pa.float64()))],
                    names=[*kept, "measures"])

        types = dict(texts.dtypes)
        schema = ", ".join([*[f"{name} {types[name]}" for name in kept], "measures array<double>"])
        return (texts.select(*kept, "text").mapInArrow(measure, schema)
                .select(*kept, array_to_vector("measures").alias("features")))

    def score(self, documents: DataFrame) -> DataFrame:
        """(doc_id, score) for every row; score is the probability of label 1."""
        rows = self.measured(documents.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id"])
        if self.trees is None:
            return rows.select("doc_id", F.lit(self.share).alias("score"))
        rows = self.trees.transform(rows).select(
            "doc_id", vector_to_array("probability")[1].alias("raw"))
        return self.curve.transform(rows).select(
            "doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents; ``labels`` has ``doc_id`` and ``toxic``.

    The trees learn from four fifths of them and the curve from the rest, as the
    trees are surer on texts they know.  With one label only, that is every score;
    without any labels it is 0.  Rows that repeat a document count one by one.
    """
    checkpoint_root(documents.sparkSession)
    texts = labelled_texts(documents, labels, "toxic", most)
    texts = texts.withColumn("part", F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(5))).checkpoint()
    share = texts.agg(F.avg("label")).first()[0] or 0.0
    model = ToxicityModel(learn_lexicon(texts.where("part > 0")), float(share))
    rows = model.measured(texts, ["part", "label"]).checkpoint()
    if rows.where("part > 0").select("label").distinct().count() < 2:
        return model
    model.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=5).fit(rows.where("part > 0"))
    judged = model.trees.transform(rows).select("label", vector_to_array("probability")[1].alias("raw"), "part")
    held = judged.where("part = 0")
    if held.select("label").distinct().count() < 2:
        held = judged
    model.curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held.withColumn("label", F.col("label").cast("double")))
    return model


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered document; a quarter by id is held out of training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(documents, labels.where(fold(F.col("doc_id"), HOLD_OUT) != 2))
    return model.score(documents).select(
        "doc_id", (fold(F.col("doc_id"), HOLD_OUT) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
