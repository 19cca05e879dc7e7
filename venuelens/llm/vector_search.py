"""Nearest vectors by inner product, along several shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, so
that near vectors tend to get near keys.  Each further curve uses another
projection and shift, as neighbours that one curve parts often meet on the next.
Along every curve, range-partitioned by key, each query is compared with the
vectors in the windows around it; the finds are merged and ranked.

High-dimensional vectors without clusters have no order in which near ones stay
together.  So the finds are then completed: the vectors of the first curve are
passed once more in runs of neighbouring keys, and a run is skipped if its centre
and radius show that it has nothing nearer than what a query has already.  What
is left is compared, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.session import checkpoint_root

CURVES = 3
AXES, AXIS_BITS = 8, 7
RUN = 2048          # vectors compared at once
QUERIES_AT_ONCE = 4096
ROUNDING = 1e-9
_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer grid cells, one row each."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of the curve, from the coarsest level on
        low = bit - 1
        for axis in range(len(x)):
            set_ = (x[axis] & bit) != 0
            swapped = np.where(set_, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_, low, swapped)
            if axis:
                x[axis] ^= swapped
        bit >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _with_keys(size: int):
    """Adds the keys of all curves."""
    rng = np.random.default_rng(11)
    axes = [rng.normal(size=(size, AXES)) for _ in range(CURVES)]
    shifts = [rng.uniform(0, 0.25, AXES) for _ in range(CURVES)]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("embedding"), size)
            rows = rows / np.abs(rows).max(1, keepdims=True)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            keys = []
            for axis, shift in zip(axes, shifts):
                place = (rows @ axis + 3) / 8 + shift  # a projected unit vector is about normal
                keys.append(hilbert_keys((np.clip(place, 0, 0.999) * (1 << AXIS_BITS)).astype(int)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, keys)],
                                             names=[*batch.schema.names, *(f"key{i}" for i in range(CURVES))])
    return keyed


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
          k: int, least: np.ndarray) -> pa.RecordBatch:
    """Up to ``k`` nearest rows per query that reach its ``least`` score; ties by id."""
    scores = queries @ rows.T
    scores[query_ids[:, None] == ids[None]] = -np.inf
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    q, r = np.nonzero((scores >= least[:, None] - ROUNDING) & (scores > -np.inf))
    # One fixed way of adding up, so that equal vectors get equal scores.
    exact = (queries[q] * rows[r]).sum(1)
    order = np.lexsort((ids[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    first = np.searchsorted(q, q)
    kept = np.arange(len(q)) - first < k
    return pa.RecordBatch.from_pydict({"query_id": query_ids[q[kept]], "vec_id": ids[r[kept]], "score": exact[kept]})


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, whether each is a query) of at most RUN rows in order."""
    for batch in batches:
        for at in range(0, len(batch), RUN):
            part = batch.slice(at, RUN)
            yield (part.column("vec_id").to_numpy(), _matrix(part.column("embedding"), size),
                   part.column("is_query").to_numpy(zero_copy_only=False))


def _along_curve(size: int, k: int):
    """Each query against its own run and the ones before and after."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for ids, rows, asked in _runs(batches, size):
            windows = [(ids, rows, asked, ids, rows)]
            if before:
                windows += [(*before, ids, rows), (ids, rows, asked, *before[:2])]
            for own_ids, own, is_query, other_ids, others in windows:
                if is_query.any():
                    yield _best(own[is_query], own_ids[is_query], others, other_ids, k,
                                np.full(is_query.sum(), -np.inf))
            before = ids, rows, asked
    return search


def _completed(size: int, k: int, queries):
    """What the runs of a curve hold that is nearer than a query's finds so far."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors, least = queries.value
        lengths = np.linalg.norm(vectors, axis=1)
        for ids, rows, _ in _runs(batches, size):
            centre = rows.mean(0)
            radius = np.linalg.norm(rows - centre, axis=1).max()
            open_ = vectors @ centre + lengths * radius >= least - ROUNDING
            if open_.any():
                yield _best(vectors[open_], query_ids[open_], rows, ids, k, least[open_])
    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding`` (numbers); ``is_query`` is a
    condition on its rows.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` in double precision; ties go to the smaller id, and a query's own id
    is no answer.  Rows without an id, and vectors that are null, empty or zero,
    hold null or non-finite numbers, or have another length than most, take no
    part.  An id that occurs again counts with its best vector as an answer and
    with one of its vectors as a query.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    embedding = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(usable)
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["n"]
    keys = ", ".join(f"key{i} long" for i in range(CURVES))
    rows = rows.where(F.size("embedding") == size).mapInArrow(
        _with_keys(size), f"vec_id long, embedding array<double>, is_query boolean, {keys}").checkpoint()

    curves = [rows.repartitionByRange(f"key{i}", "vec_id").sortWithinPartitions(f"key{i}", "vec_id")
              .select("vec_id", "embedding", "is_query") for i in range(CURVES)]
    first = curves[0] = curves[0].checkpoint()
    found = curves[0].mapInArrow(_along_curve(size, k), _FOUND)
    for curve in curves[1:]:
        found = found.union(curve.mapInArrow(_along_curve(size, k), _FOUND))
    found = _ranked(found, k).checkpoint()

    reached = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
    queries = (first.where("is_query").dropDuplicates(["vec_id"])
               .join(reached.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
               .select("vec_id", "embedding", F.when(F.col("n") >= k, F.col("least")).alias("least")).checkpoint())
    groups = -(-queries.count() // QUERIES_AT_ONCE)
    result = found.select("query_id", "vec_id", "score")
    for group in range(groups):  # about QUERIES_AT_ONCE queries each
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        if not len(part):
            continue
        least = part.column("least").fill_null(-np.inf).to_numpy()
        part = spark.sparkContext.broadcast(
            (part.column("vec_id").to_numpy(), _matrix(part.column("embedding").combine_chunks(), size), least))
        result = result.union(first.mapInArrow(_completed(size, k, part), _FOUND))
    return _ranked(result, k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all delivered vectors for every twentieth by id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.pmod("vec_id", F.lit(20)) == 0).orderBy("query_id", "rank")
