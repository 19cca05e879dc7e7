"""Vectors as whole numbers, so that distances and means are exact on every machine."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_components(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have exactly ``size`` finite components, and floor(SCALE * x) of those rows."""
    fitting = pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == size
    values = column.filter(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(-1, size)
    finite = np.isfinite(values).all(1)
    fitting[np.flatnonzero(fitting)] = finite
    return fitting, np.floor(values[finite] * SCALE)


def component_bits(vectors: DataFrame, size: int) -> int:
    """Bits, sign included, that hold every component of the rows with ``size`` finite ones.

    Squared distances have to fit 64 bits.  Beyond that this raises a ValueError,
    as no exact result could be given.
    """
    def largest(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            values = whole_components(batch.column("embedding"), size)[1]
            # -8 needs as many bits as 7.
            needed = np.maximum(values, -values - 1).max(initial=0)
            yield pa.RecordBatch.from_pydict({"largest": [float(needed)]})

    found = (vectors.select(F.col("embedding").cast("array<double>").alias("embedding"))
             .mapInArrow(largest, "largest double").agg(F.max("largest")).first()[0] or 0.0)
    bits = int(found).bit_length() + 1
    if 2 * (bits + 1) + size.bit_length() > 63:
        raise ValueError(f"a component of {found / SCALE:g} is too large for exact 64-bit distances")
    return bits


def add_up(rows: DataFrame, keys: list[str], width: int) -> list[tuple]:
    """(keys..., n, [totals]) over rows with ``n`` and an array ``sums`` of ``width`` numbers.

    The result goes to the driver, so the keys must have few values.
    """
    totals = [F.sum(F.get("sums", F.lit(i))).alias(f"_{i}") for i in range(width)]
    found = rows.groupBy(*keys).agg(F.sum("n").alias("n"), *totals).collect()
    return [(*row[:len(keys) + 1], list(row[len(keys) + 1:])) for row in found]
