"""Text quality by a generalised additive model with pairwise interactions.

Each measure of a text is cut into bins, and the model is one lookup table per
measure plus some tables over two measures.  Boosting visits the tables in turn
and adds a small shallow tree to each, so that no measure takes all the credit.
A score is a sum of table entries, which also shows why a text got it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.labelled import fold, labelled_texts
from venuelens.llm.measures import MEASURES, texts_measures

TRAINING_ROWS = 20_000
HOLD_OUT = 5
BINS, PAIR_BINS, PAIRS = 32, 12, 6


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _gain(gradient, weight):
    return gradient ** 2 / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin: a tree of at most ``depth`` levels over the order of the bins."""
    total_g, total_w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left_g, left_w) + _gain(total_g - left_g, total_w - left_w)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(total_g, total_w) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), _leaf(total_g, total_w))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-way table into four parts: its gain and the values."""
    def corners(x):
        s = x.cumsum(0).cumsum(1)
        a, top, left = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return a, top - a, left - a, s[-1, -1] - top - left + a
    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    parts = list(zip(corners(gradient), corners(weight)))
    gains = sum(_gain(g, w) for g, w in parts)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = [_leaf(g[i, j], w[i, j]) for g, w in parts]
    table = np.empty_like(gradient)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = values
    return float(gains[i, j]), table


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures, and over pairs of them."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(rows), self.start)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, rows[:, column], side="right")]
        if self.pairs:
            bins = [np.searchsorted(e, rows[:, c], side="right") for c, e in enumerate(self.pair_edges)]
            for (a, b), table in self.pairs.items():
                total += table[bins[a], bins[b]]
        return sigmoid(total)


def fit_additive_model(rows: np.ndarray, labels: np.ndarray, rounds: int = 150,
                       rate: float = 0.1) -> AdditiveModel:
    """Boost the tables in turn, first those of single measures, then the best pairs.

    Without rows, or with one label only, every score is the smoothed share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    width = rows.shape[1]
    edges = [_edges(rows[:, c], BINS) for c in range(width)]
    pair_edges = [_edges(rows[:, c], PAIR_BINS) for c in range(width)]
    model = AdditiveModel(start, edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, {})
    if len(np.unique(labels)) < 2:
        return model
    margin = np.full(len(rows), start)
    bins = [np.searchsorted(e, rows[:, c], side="right") for c, e in enumerate(edges)]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(margin)
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for column in range(width):
            gradient, weight = slopes()
            size = len(model.tables[column])
            step = rate * _tree(np.bincount(bins[column], gradient, size), np.bincount(bins[column], weight, size))
            model.tables[column] += step
            margin += step[bins[column]]

    bins = [np.searchsorted(e, rows[:, c], side="right") for c, e in enumerate(pair_edges)]

    def step_of(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        a, b = pair
        gradient, weight = slopes()
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        cell = bins[a] * shape[1] + bins[b]
        return _quadrants(np.bincount(cell, gradient, shape[0] * shape[1]).reshape(shape),
                          np.bincount(cell, weight, shape[0] * shape[1]).reshape(shape))

    ranked = sorted(combinations(range(width), 2), key=lambda pair: -step_of(pair)[0])
    for pair in ranked[:PAIRS]:
        model.pairs[pair] = np.zeros((len(pair_edges[pair[0]]) + 1, len(pair_edges[pair[1]]) + 1))
    for _ in range(rounds):
        for (a, b), table in model.pairs.items():
            step = rate * step_of((a, b))[1]
            table += step
            margin += step[bins[a], bins[b]]
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = texts_measures(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "measures"])


def train_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``most`` labelled documents; ``labels`` has ``doc_id`` and ``quality``."""
    rows = (labelled_texts(documents, labels, "quality", most).select("text", "label")
            .mapInArrow(_measured, "label int, measures array<double>").toArrow())
    found = np.array(rows.column("measures").to_pylist(), dtype=float).reshape(-1, len(MEASURES))
    return fit_additive_model(found, rows.column("label").to_numpy().astype(float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row; null and empty texts are scored by their zero measures."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(texts_measures(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered document; every fifth by id is held out of training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality(documents, labels.where(fold(F.col("doc_id"), HOLD_OUT) != 0))
    return score_quality(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), HOLD_OUT) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
