"""Cluster vectors around centroids, with exact distances from bit planes.

The components become whole numbers, and each of their binary digits is a plane:
one 64-bit word that holds this digit of all 64 components.  A dot product is
then a weighted sum of set bits,

    x . c = sum over planes i, j of  w_i w_j popcount(x_i AND c_j)

where a plane weighs its power of two, and the sign plane minus that.  Distances
follow from dot products without any rounding, so equal inputs give equal
clusters however the rows are spread.

The planes are computed once and kept; they take about a quarter of the space of
the vectors.  Each round reads them and returns one sum per cluster and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.integer_vectors import add_up, component_bits, whole_components
from venuelens.session import checkpoint_root

COMPONENTS = 64
CLUSTERS, ROUNDS, SEED = 40, 5, 2
ROWS_AT_ONCE = 2048


def plane_weights(bits: int) -> np.ndarray:
    """What a set bit of each plane adds to its component (two's complement)."""
    weights = np.left_shift(np.int64(1), np.arange(bits))
    weights[-1] *= -1
    return weights


def to_planes(components: np.ndarray, bits: int) -> np.ndarray:
    """One row of ``bits`` 64-bit words for each row of 64 whole numbers."""
    digits = (components.astype(np.int64)[:, None] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(digits.astype(np.uint8), axis=-1, bitorder="little").view("<u8")[..., 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``planes`` hold."""
    digits = np.unpackbits(np.ascontiguousarray(planes)[..., None].view(np.uint8), axis=-1, bitorder="little")
    return np.einsum("rbc,b->rc", digits, plane_weights(planes.shape[1]), dtype=np.int64)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows of ``left`` with all rows of ``right``, both as planes."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for i, own in enumerate(weights):
        for j, other in enumerate(weights):
            total += np.bitwise_count(left[:, i, None] & right[None, :, j]) * (own * other)
    return total


def nearest_centroids(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its squared distance; ties go to the first centroid."""
    own = np.square(from_planes(centroids)).sum(1)
    clusters, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(planes), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        away = squares[part, None] + own[None] - 2 * dot_products(planes[part], centroids)
        clusters.append(away.argmin(1))
        distances.append(away.min(1))
    return np.concatenate(clusters), np.concatenate(distances)


def _planes_of(batch: pa.RecordBatch, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return (batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, bits),
            batch.column("square").to_numpy())


def _kept_as_planes(bits: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting, components = whole_components(batch.column("embedding"), COMPONENTS)
            planes = to_planes(components, bits).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(fitting)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(planes) + 1) * bits, pa.int32()), planes.ravel()),
                 pa.array(np.square(components.astype(np.int64)).sum(1))], names=["vec_id", "planes", "square"])
    return convert


def _cluster_sums(bits: int, centroids: np.ndarray):
    """For each cluster, the number and component sums of a task's rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), COMPONENTS), dtype=np.int64)
        sizes = np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            planes, squares = _planes_of(batch, bits)
            clusters, _ = nearest_centroids(planes, squares, centroids)
            np.add.at(sums, clusters, from_planes(planes))
            sizes += np.bincount(clusters, minlength=len(sizes))
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": some.astype(np.int32), "n": sizes[some], "sums": list(sums[some])})
    return add


def _assigned(bits: int, centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances = nearest_centroids(*_planes_of(batch, bits), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(clusters.astype(np.int32)), pa.array(distances)],
                names=["vec_id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Group vectors by their nearest centroid after ``rounds`` rounds of averaging.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Only
    embeddings of exactly 64 finite numbers take part, each number x as
    floor(256 x).  Returns a table of ``vec_id``, ``cluster`` and ``distance``
    (squared, in those units) and the final centroids, one row each.

    The first centroids are the vectors whose ids have the smallest SHA-256 hashes
    together with ``seed``; with fewer vectors there are fewer clusters.  Ties go
    to the smaller cluster number, a centroid without vectors stays where it is,
    and means are rounded down.  Rows that repeat a ``vec_id`` count one by one; a
    null ``vec_id`` is a start only if there are too few others.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    bits = component_bits(rows, COMPONENTS)
    rows = rows.mapInArrow(_kept_as_planes(bits), "vec_id long, planes array<long>, square long").checkpoint()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "planes").select("planes").limit(clusters).collect()
    centroids = np.array([r["planes"] for r in first], dtype=np.int64).view(np.uint64).reshape(-1, bits)
    for _ in range(rounds if len(centroids) else 0):
        means = from_planes(centroids)
        sums = rows.mapInArrow(_cluster_sums(bits, centroids), "cluster int, n long, sums array<long>")
        for cluster, n, totals in add_up(sums, ["cluster"], COMPONENTS):
            means[cluster] = [total // n for total in totals]
        centroids = to_planes(means, bits)
    found = rows.mapInArrow(_assigned(bits, centroids), "vec_id long, cluster int, distance long")
    return found, from_planes(centroids)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every delivered vector, with the spread of its cluster and of all."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = found.checkpoint()
    spread = found.groupBy("cluster").agg(F.sum("distance")).collect()  # one row per cluster
    about = [(cluster, own, sum(inertia for _, inertia in spread),
              hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
             for cluster, own in spread]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
