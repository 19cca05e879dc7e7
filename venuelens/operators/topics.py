"""Topics of short texts: latent Dirichlet allocation, learned from every text.

Each round of expectation maximisation settles every text's topics under the
present word weights, then adds up how often each word stood for each topic.  A
text's topics follow from its words and these weights alone, so rounds keep
nothing per text: they read the same cached word numbers, and only one row of
sums per word slot is shuffled and returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_SMOOTHING = 0.1
SETTLED = 1e-3
WORDS_AT_ONCE = 1 << 18


def topic_smoothing(k: int) -> float:
    """What every topic has in a text before its words count; few words then move its mix little."""
    return 50.0 / k


def _settler(weights: np.ndarray):
    """A function that finds the topics of each text of an Arrow column of word slots.

    It yields row numbers, word slots (row, word) and topic counts (row, topic),
    smoothing included, for texts of equal length.  Counts are repeated until none
    moves by more than SETTLED of itself; they have a single maximum to go to.
    """
    prior, settled, at_once = topic_smoothing(weights.shape[1]), SETTLED, WORDS_AT_ONCE

    def settle(column) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        lengths = column.value_lengths().to_numpy()
        begins = np.cumsum(lengths, dtype=np.int64) - lengths
        slots = column.flatten().to_numpy()
        by_length = np.argsort(lengths, kind="stable")
        for same in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
            length = int(lengths[same[0]]) if len(same) else 0
            step = max(1, at_once // max(1, length))
            for rows in (same[i:i + step] for i in range(0, len(same), step)):
                words = slots[begins[rows, None] + np.arange(length)]
                counts = np.full((len(rows), weights.shape[1]), prior)
                moving, likely = np.arange(len(rows)), weights[words]
                while len(moving):
                    old = counts[moving]
                    per_word = 1 / np.einsum("nlk,nk->nl", likely, old)
                    new = prior + old * np.einsum("nlk,nl->nk", likely, per_word)
                    counts[moving] = new
                    still = (np.abs(new - old) > settled * new).any(axis=1)
                    if not still.all():
                        moving, likely = moving[still], likely[still]
                yield rows, words, counts
    return settle


def _word_sums(weights: np.ndarray):
    """For each word slot, how often a task's texts use it for each topic."""
    settle, at_once = _settler(weights), WORDS_AT_ONCE

    def add(batches):
        import pyarrow as pa

        sums, waiting, n = np.zeros(weights.shape), [], 0

        def add_waiting():
            words, shares = (np.concatenate(parts) for parts in zip(*waiting))
            for topic in range(sums.shape[1]):
                sums[:, topic] += np.bincount(words, shares[:, topic], minlength=len(sums))

        for batch in batches:
            for _, words, counts in settle(batch.column(0)):
                shares = weights[words] * counts[:, None, :]
                shares /= shares.sum(axis=2, keepdims=True)
                waiting.append((words.ravel(), shares.reshape(-1, sums.shape[1])))
                n += words.size
                if n >= at_once:
                    add_waiting()
                    waiting, n = [], 0
        if waiting:
            add_waiting()
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *[pa.array(sums[used, t]) for t in range(sums.shape[1])]],
            names=["slot", *[f"topic_{t}" for t in range(sums.shape[1])]])
    return add


def _weights(sums: np.ndarray) -> np.ndarray:
    smooth = sums + WORD_SMOOTHING
    return smooth / smooth.sum(axis=0)


def learn_topics(texts: DataFrame, slots: int, k: int, rounds: int, seed: int) -> np.ndarray:
    """How often each word slot stands for each of k topics, learned from all ``texts``.

    ``texts`` has ``slots``, the word numbers (0 to ``slots`` - 1) of each text;
    it is read once a round and should be cached.
    """
    names = [f"topic_{t}" for t in range(k)]
    schema = ", ".join(["slot int", *[f"{name} double" for name in names]])
    sums = np.random.default_rng(seed).random((slots, k))
    for _ in range(rounds):
        found = (texts.select("slots").mapInArrow(_word_sums(_weights(sums)), schema)
                 .groupBy("slot").agg(*[F.sum(name).alias(name) for name in names]).toArrow())
        sums = np.zeros((slots, k))
        sums[found.column("slot").to_numpy()] = np.stack([found.column(name).to_numpy() for name in names], axis=1)
    return sums


def topic_shares(texts: DataFrame, key: str, sums: np.ndarray) -> DataFrame:
    """``key`` and ``mix``, the share of each topic, for every text."""
    settle = _settler(_weights(sums))
    k = sums.shape[1]

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            mixes = np.empty((batch.num_rows, k))
            for rows, _, counts in settle(batch.column(1)):
                mixes[rows] = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(mixes) + 1) * k, pa.int32()), pa.array(mixes.ravel()))],
                names=[key, "mix"])

    return texts.select(key, "slots").mapInArrow(score, f"{key} string, mix array<double>")
