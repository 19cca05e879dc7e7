"""Compress vectors to short codes: each part of a vector becomes an entry of a codebook.

The codebooks are learned by repeated averaging.  Most parts keep their entry
from one round to the next, and bounds tell which ones surely do (Drake and
Hamerly's adaptive bounds).  With every part we keep

* its entry, and the ``b`` entries that were next closest, in order;
* a lower bound on the distance to each of these and all behind it, and one outer
  bound for all other entries.

When the entries have moved, the bounds shrink by the moves.  A part whose own
entry is nearer than every bound is settled.  Otherwise it is compared with its
``b`` listed entries or, if the outer bound fails too, with all of them.  These
comparisons use whole numbers, so the bounds save work but never change a result.
``b`` starts at a quarter of the entries and shrinks to what most parts needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.integer_vectors import SCALE, add_up, component_bits, whole_components
from venuelens.llm.joins import small_side
from venuelens.session import checkpoint_root

PARTS, ENTRIES, ROUNDS = 16, 64, 2
ROWS_AT_ONCE = 4096
SETTLED_SHARE = 0.95  # share of the parts for which the listed entries should suffice
ROUNDING = 1e-9


class Assignment(NamedTuple):
    """Entries and bounds of one part of many vectors."""

    entry: np.ndarray    # row
    closest: np.ndarray  # row x b: the next closest entries
    bounds: np.ndarray   # row x (b + 1): no entry from this place on is nearer


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; ``entries`` is one table, or a list of entries for each row."""
    total = 0
    for place in range(parts.shape[1]):
        step = parts[:, place, None] - entries[..., place]
        total = total + step * step
    return total


def _ordered(bounds: np.ndarray) -> np.ndarray:
    """Each bound also holds for all entries behind it."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]


def assign_all(parts: np.ndarray, entries: np.ndarray, kept: int) -> Assignment:
    """Compare every row with every entry; ties go to the smaller entry number."""
    away = squared_distances(parts, entries)
    order = np.argsort(away, axis=1, kind="stable")
    lengths = np.sqrt(np.take_along_axis(away, order[:, 1:kept + 2], axis=1))
    outer = np.full((len(parts), kept + 1 - lengths.shape[1]), np.inf)  # no entries are left outside
    return Assignment(order[:, 0], order[:, 1:kept + 1], np.hstack([lengths, outer]))


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, before: Assignment) -> tuple[Assignment, np.ndarray]:
    """The assignment after each entry ``moved`` so far, and how many bounds each row had to look behind."""
    kept = before.closest.shape[1]
    moved = moved * (1 + ROUNDING) + ROUNDING
    bounds = np.hstack([before.bounds[:, :kept] - moved[before.closest],
                        before.bounds[:, kept:] - moved.max(initial=0)])
    bounds = _ordered(bounds)
    own = squared_distances(parts, entries[before.entry][:, None])
    looked = (np.sqrt(own) * (1 + ROUNDING) >= bounds).sum(1)

    entry, closest = before.entry.copy(), before.closest.copy()
    some = np.flatnonzero((looked > 0) & (looked <= kept))
    if len(some):
        listed = np.column_stack([entry[some], closest[some]])
        away = squared_distances(parts[some], entries[listed])
        order = np.lexsort((listed, away))
        listed, away = np.take_along_axis(listed, order, 1), np.take_along_axis(away, order, 1)
        entry[some], closest[some] = listed[:, 0], listed[:, 1:]
        bounds[some, :kept] = np.sqrt(away[:, 1:])
        bounds[some] = _ordered(bounds[some])
    rest = np.flatnonzero(looked > kept)
    if len(rest):
        entry[rest], closest[rest], bounds[rest] = assign_all(parts[rest], entries, kept)
    return Assignment(entry, closest, bounds), looked


def _half_floats_below(lengths: np.ndarray) -> np.ndarray:
    """Bounds in two bytes each, rounded down; a negative bound says no more than 0."""
    lengths = np.maximum(lengths, 0)
    with np.errstate(over="ignore"):
        halves = lengths.astype(np.float16)
    return np.where(halves > lengths, np.nextafter(halves, np.float16(0)), halves)


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row's numbers as one binary value."""
    rows = np.ascontiguousarray(rows)
    width = rows[0].nbytes if len(rows) else 0
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32)), pa.py_buffer(rows)])


def _unpacked(column: pa.Array, kind, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), *shape)


class _Layout(NamedTuple):
    """How the kept table stores its numbers."""

    parts: int
    size: int       # components of a vector
    number: str     # type of a component
    entry: str      # type of an entry number

    def components(self, batch: pa.RecordBatch) -> np.ndarray:
        """part x row x component"""
        rows = _unpacked(batch.column("vector"), self.number, self.parts, self.size // self.parts)
        return rows.astype(np.int64).transpose(1, 0, 2)


def _as_integers(layout: _Layout):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting, components = whole_components(batch.column("embedding"), layout.size)
            kept = batch.select(["vec_id", "label"]).filter(pa.array(fitting))
            yield pa.RecordBatch.from_arrays([*kept.columns, _packed(components.astype(layout.number))],
                                             names=["vec_id", "label", "vector"])
    return convert


def _next_round(layout: _Layout, codebooks: np.ndarray, moved: np.ndarray | None, listed: int, kept: int):
    """Assign every part again.  ``listed`` entries are known of each part, ``kept`` stay known."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                parts = layout.components(batch)
                if moved is not None:
                    entry = _unpacked(batch.column("entry"), layout.entry, layout.parts)
                    closest = _unpacked(batch.column("closest"), layout.entry, layout.parts, listed)
                    bounds = _unpacked(batch.column("bounds"), np.float16, layout.parts, listed + 1).astype(float)
                found, looked, error = [], [], 0
                for p in range(layout.parts):
                    if moved is None:
                        own, needed = assign_all(parts[p], codebooks[p], kept), np.zeros(len(batch), np.int64)
                    else:
                        own, needed = reassign(parts[p], codebooks[p], moved[p],
                                               Assignment(entry[:, p], closest[:, p], bounds[:, p]))
                    found.append(own)
                    looked.append(needed)
                    error = error + np.square(parts[p] - codebooks[p][own.entry]).sum(1)
                # A bound also holds for all entries behind it, so the list can end anywhere.
                columns = [np.stack([own.entry for own in found], 1).astype(layout.entry),
                           np.stack([own.closest[:, :kept] for own in found], 1).astype(layout.entry),
                           _half_floats_below(np.stack([_ordered(own.bounds)[:, :kept + 1] for own in found], 1)),
                           np.stack(looked, 1).astype(layout.entry)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["vec_id", "label", "vector"]).columns, *map(_packed, columns), pa.array(error)],
                    names=["vec_id", "label", "vector", "entry", "closest", "bounds", "looked", "error"])
    return step


def _entry_sums(layout: _Layout, entries: int):
    """For each part position and entry, the number and sums of a task's parts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = layout.size // layout.parts
        sizes = np.zeros(layout.parts * entries, dtype=np.int64)
        sums = np.zeros((len(sizes), width), dtype=np.int64)
        for batch in batches:
            place = _unpacked(batch.column("entry"), layout.entry, layout.parts).T + np.arange(layout.parts)[:, None] * entries
            np.add.at(sums, place.ravel(), layout.components(batch).reshape(-1, width))
            sizes += np.bincount(place.ravel(), minlength=len(sizes))
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({
            "part": (some // entries).astype(np.int32), "entry": (some % entries).astype(np.int32),
            "n": sizes[some], "sums": list(sums[some])})
    return add


def _needed_entries(rows: DataFrame, layout: _Layout, listed: int) -> int:
    """How many listed entries settle SETTLED_SHARE of the parts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(listed + 2, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(_unpacked(batch.column("looked"), layout.entry, layout.parts).ravel(), minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"looked": np.arange(len(counts)), "n": counts})

    found = rows.select("looked").mapInArrow(count, "looked long, n long").groupBy("looked").agg(F.sum("n")).collect()
    counts = np.array([n for _, n in sorted(found)])
    return int(np.searchsorted(np.cumsum(counts), SETTLED_SHARE * counts.sum()))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for vectors, and the codebooks that they refer to.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  Returns a table of ``vec_id``, ``label``, ``code`` (one entry number
    per part: a byte each, or two with over 256 entries) and ``error`` (squared
    distance to the vector that the code stands for), and an array of part position
    x entry x component.  Components are whole numbers floor(SCALE * x).

    Vectors that are null, empty, or hold null or non-finite numbers take no part,
    nor do those of another length than most; that length must be a multiple of
    ``parts``.  Each codebook starts as the parts of the vectors with the smallest
    ids, has fewer entries if there are fewer vectors, and is averaged ``rounds``
    times, rounding down.  Ties go to the smaller entry number; unused entries stay.
    Rows that repeat a ``vec_id`` count one by one, and null ids come last.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"))
    size = F.size("embedding")
    common = rows.where(size > 0).groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    bits = component_bits(rows, size)
    layout = _Layout(parts, size, f"<i{next(n for n in (2, 4, 8) if bits <= 8 * n)}", "u1" if entries <= 256 else "<u2")
    label = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, vector binary"
    rows = rows.mapInArrow(_as_integers(layout), label)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
    codebooks = layout.components(first.combine_chunks().to_batches()[0]) if len(first) else np.zeros(
        (parts, 0, size // parts), np.int64)
    entries = codebooks.shape[1]
    if not entries:
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), codebooks

    schema = f"{label}, entry binary, closest binary, bounds binary, looked binary, error long"
    kept = listed = min(entries - 1, max(1, entries // 4))
    moved = None
    for turn in range(rounds + 1):
        rows = rows.mapInArrow(_next_round(layout, codebooks, moved, listed, kept), schema)
        if turn == rounds:
            break
        rows = rows.checkpoint()
        listed = kept
        if turn:
            kept = min(kept, max(entries // 8, _needed_entries(rows, layout, listed)))
        means = codebooks.copy()
        sums = rows.mapInArrow(_entry_sums(layout, entries), "part int, entry int, n long, sums array<long>")
        for part, entry, n, totals in add_up(sums, ["part", "entry"], size // parts):
            means[part, entry] = [total // n for total in totals]
        moved = np.sqrt(np.square(means - codebooks).sum(-1))
        codebooks = means
    return rows.select("vec_id", "label", F.col("entry").alias("code"), "error").checkpoint(), codebooks


def restore_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, embedding) that ``codes`` stand for, each component in the middle of its step."""
    kind = "u1" if codebooks.shape[1] <= 256 else "<u2"

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = _unpacked(batch.column("code"), kind, len(codebooks))
            found = np.concatenate([book[code[:, p]] for p, book in enumerate(codebooks)], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list((found + 0.5) / SCALE))],
                                             names=["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(restore, "vec_id long, embedding array<double>")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every delivered vector, its error, and the error of all vectors with its label."""
    found, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    by_label = small_side(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, found["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
