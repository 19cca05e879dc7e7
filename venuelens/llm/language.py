"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, far from all others.  For each bit a
linear classifier over letter pairs predicts its value, and a text goes to the
language whose codeword costs least, where a bit counts by how reliably it was
learned.  A few wrong bits do no harm; a text that lies about as near to two
codewords is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.bytetext import text_slices
from venuelens.llm.labelled import fold, sample_rows_per_group

TRAINING_ROWS = 6_000
ROWS_PER_LANGUAGE = 50  # at least, if there are so many
HOLD_OUT = 3
UNKNOWN = "und"
SIGNS = 64
ROWS_AT_ONCE = 256


def _sign(byte: int) -> int:
    """One of 64 signs: 0 between words, a-z in either case, then bytes of other letters.

    The last bytes of a small and a capital accented letter share a sign.
    """
    folded = byte | 0x20
    if byte < 128:
        return folded - 96 if 97 <= folded <= 122 else 0
    return 27 + byte % 8 if byte >= 0xC0 else 35 + (byte & 0x1F) % 29


_SIGN_OF = bytes(_sign(b) for b in range(256))


def pair_profiles(column: pa.Array) -> Iterator[np.ndarray]:
    """A few rows at a time: how often each pair of signs occurs, as unit vectors of roots."""
    for start, end, data, offsets in text_slices(column):
        signs = np.frombuffer(data.tobytes().translate(_SIGN_OF), dtype=np.uint8).astype(np.int64)
        for first in range(0, end - start, ROWS_AT_ONCE):
            rows = np.zeros((min(ROWS_AT_ONCE, end - start - first), SIGNS * SIGNS), dtype=np.float32)
            for i in range(len(rows)):
                own = np.concatenate([[0], signs[offsets[first + i]:offsets[first + i + 1]], [0]])
                counts = np.bincount(own[:-1] * SIGNS + own[1:], minlength=SIGNS * SIGNS)
                counts[0] = 0
                rows[i] = np.sqrt(counts / max(counts.sum(), 1))
            yield rows


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """+1/-1 codewords, one row per language, as far apart as a fixed search finds them."""
    if languages < 2:
        return np.ones((languages, 1), dtype=np.float32)
    bits = max(15, 4 * int(np.ceil(np.log2(languages))))
    rng = np.random.default_rng(seed)
    best, widest = None, -1
    for _ in range(200):
        codes = rng.choice([-1.0, 1.0], (languages, bits)).astype(np.float32)
        same = codes.min(0) == codes.max(0)
        codes[rng.integers(languages), same] *= -1  # every bit must tell some languages apart
        apart = (bits - codes @ codes.T) / 2 + np.eye(languages) * bits
        if apart.min() > widest:
            best, widest = codes, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray     # language x bit
    trust: np.ndarray     # language x bit; each row sums to 1
    weights: np.ndarray   # sign pair x bit
    offsets: np.ndarray   # bit

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each profile: the language's number, its probability, and whether it is ambiguous."""
        margins = profiles @ self.weights + self.offsets
        costs = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) * self.trust[None]
        costs = costs.sum(-1)
        chances = np.exp(-8 * (costs - costs.min(1, keepdims=True)))
        chances /= chances.sum(1, keepdims=True)
        best = costs.argmin(1)
        score = chances[np.arange(len(best)), best]
        return best, score.astype(float), score < 0.6 if len(self.languages) > 1 else score < 0


def fit_language_model(profiles: np.ndarray, names: list[str], steps: int = 150) -> LanguageModel:
    """Logistic classifiers for all bits at once, by accelerated gradient steps."""
    languages = sorted(set(names))
    codes = codewords(len(languages))
    number = np.searchsorted(languages, names) if languages else np.zeros(0, int)
    wanted = codes[number]
    balance = (1 / np.bincount(number, minlength=len(languages)))[number] if languages else np.zeros(0)
    balance = (balance / max(balance.sum(), 1e-9)).astype(np.float32)[:, None]
    bits = codes.shape[1] if languages else 1
    weights = np.zeros((profiles.shape[1] + 1, bits), dtype=np.float32)
    ahead, rows = weights, np.column_stack([profiles, np.ones(len(profiles), np.float32)])
    for step in range(steps):
        missing = balance * wanted / (1 + np.exp(np.clip(wanted * (rows @ ahead), -30, 30)))
        moved = ahead + 2.0 * (rows.T @ missing - 1e-5 * ahead)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    right = (rows @ weights) * wanted > 0
    trust = np.array([right[number == i].mean(0) for i in range(len(languages))]).reshape(len(languages), bits)
    trust = (trust + 1e-3) / (trust + 1e-3).sum(1, keepdims=True)
    return LanguageModel(languages, codes.reshape(len(languages), bits), trust, weights[:-1], weights[-1])


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for rows in pair_profiles(batch.column("text")):
            packed = [np.rint(row * 255).astype(np.uint8).tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(at, len(rows)), pa.array(packed, pa.binary())], names=["lang", "profile"])
            at += len(rows)


def train_languages(documents: DataFrame, most: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on the texts of about ``most`` documents that have a ``lang``, of each language as many.

    Rare languages give ROWS_PER_LANGUAGE documents, or all that they have.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = (sample_rows_per_group(known, "doc_id", "lang", most, ROWS_PER_LANGUAGE).select("text", "lang")
            .mapInArrow(_profiled, "lang string, profile binary").toArrow())
    found = np.frombuffer(b"".join(rows.column("profile").to_pylist()), dtype=np.uint8).reshape(-1, SIGNS * SIGNS)
    seen = np.flatnonzero(found.any(0))  # most pairs of signs never occur
    model = fit_language_model(found[:, seen].astype(np.float32) / 255, rows.column("lang").to_pylist())
    weights = np.zeros((SIGNS * SIGNS, model.weights.shape[1]), dtype=np.float32)
    weights[seen] = model.weights
    return replace(model, weights=weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row.

    Null texts and texts without any letter are ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            parts = [model.decode(rows) for rows in pair_profiles(batch.column("text"))] if model.languages else []
            best, score, ambiguous = [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(len(batch))] * 3
            names = [model.languages[i] if model.languages else UNKNOWN for i in best.astype(int)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score.astype(float)),
                 pa.array(ambiguous.astype(bool)), batch.column("lettered")],
                names=["doc_id", "lang_pred", "score", "ambiguous", "lettered"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, ambiguous boolean, lettered boolean")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
                        (F.col("lettered") & F.col("ambiguous")).alias("ambiguous"))


def in_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, that have a language.

    Rows without a letter go, and those where no language is likelier than all
    the others together.  A model that knows no language rejects nothing else.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            kept = np.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], dtype=bool)
            if shared.value.languages and len(batch):
                kept &= np.concatenate([shared.value.decode(rows)[1] for rows in pair_profiles(texts)]) >= 0.5
            yield batch.filter(pa.array(kept))

    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every delivered document; a third by id is held out of training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_languages(documents.where(fold(F.col("doc_id"), HOLD_OUT) != 1))
    return identify_languages(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), HOLD_OUT) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")
