"""Pack tokenized documents into training windows of one length, without padding.

Long documents fill whole windows by themselves; what is left of each is shorter
than a window.  These remainders are sorted into length steps, and every way to
fill a window with a few steps is a pattern.  Non-negative least squares finds how
often to repeat each pattern so that together they use up the histogram of steps.
The repeats are rounded, and each pattern's places are dealt to documents of the
right steps.  Lengths are rounded down to steps, so a window is at least full, and
the end of its longest document is cut off where the window ends.

Documents that no pattern takes, and the ends cut off, are packed greedily: one
after the other, cut where a window is full.

Only the histogram and the patterns pass through the driver.  Their size depends on
the window and the step alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.token_ids import TokenEncoder
from venuelens.session import checkpoint_root

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW = 2048
STEP = 32     # tokens
MOST_PER_WINDOW = 4
END_ID = 1
SLICES = 512  # parts of a group that are numbered side by side


def _token_runs(definition, window: int, end_id: int):
    """Each text's ids in runs of ``window``; the last one is shorter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(definition.value)
        kinds = {"doc_id": pa.int64(), "doc_tokens": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds.values())), names=list(kinds))

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    run = ids[start:start + window]
                    rows.append((doc_id, len(ids), start, len(run), run.tobytes()))
                size += len(ids)
                if size > 1 << 20:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)
    return cut


def fillings(steps: int, most: int, least: int = 1) -> list[tuple[int, ...]]:
    """All ways to write ``steps`` as a sum of at most ``most`` ascending numbers."""
    ways = [(steps,)] if least <= steps else []
    if most > 1:
        ways += [(first, *rest) for first in range(least, steps // 2 + 1)
                 for rest in fillings(steps - first, most - 1, first)]
    return ways


def nonnegative_least_squares(columns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``columns @ x`` closest to ``wanted`` (active sets)."""
    x = np.zeros(columns.shape[1])
    used = np.zeros(len(x), dtype=bool)
    close = 1e-9 * max(1.0, np.abs(wanted).max(initial=0))
    for _ in range(3 * len(x)):
        gain = np.where(used, -np.inf, columns.T @ (wanted - columns @ x))
        if gain.max(initial=-np.inf) <= close:
            break
        used[gain.argmax()] = True
        while used.any():
            trial = np.zeros(len(x))
            trial[used] = np.linalg.lstsq(columns[:, used], wanted, rcond=None)[0]
            below = used & (trial <= 0)
            if not below.any():
                x = trial
                break
            # Go towards the trial until the first number reaches zero, and leave that one out.
            ways = x[below] / np.maximum(x[below] - trial[below], 1e-300)
            x = np.maximum(x + ways.min() * (trial - x), 0)
            used[np.flatnonzero(below)[ways <= ways.min()]] = False
            x[~used] = 0
    return x


def window_patterns(histogram: np.ndarray, most: int = MOST_PER_WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """(steps of a window's documents, number of such windows); ``histogram[s]`` documents have s steps.

    No step is used more often than there are documents.
    """
    steps = len(histogram)
    ways = fillings(steps, most)
    ways = [way for way in ways if max(way) < steps and histogram[list(way)].all()]
    if not ways:
        return []
    uses = np.zeros((steps, len(ways)))
    for column, way in enumerate(ways):
        np.add.at(uses[:, column], list(way), 1)
    repeats = nonnegative_least_squares(uses, histogram * (np.arange(steps) > 0).astype(float))
    left, found = histogram.astype(np.int64), []
    for i in np.argsort(-repeats, kind="stable"):
        places = np.flatnonzero(uses[:, i])
        number = min(int(repeats[i] + 0.5), *(left[places] // uses[places, i].astype(np.int64)))
        if number > 0:
            left[places] -= number * uses[places, i].astype(np.int64)
            found.append((ways[i], int(number)))
    return found


def _before(rows: DataFrame, group: list[str], amount: Column, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over the rows that come before in the same group.

    Rows are ordered by a hash of ``run`` and summed in slices, so a group with most
    of the rows is spread over many tasks.
    """
    rows = rows.withColumn("_amount", amount).withColumn("_slice", F.pmod(F.xxhash64("run"), F.lit(SLICES)))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*group, "_slice").agg(F.sum("_amount").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    inside = (Window.partitionBy(*group, "_slice").orderBy("run", "skipped")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(F.broadcast(slices), [*group, "_slice"])  # SLICES rows for each group
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_amount", "_slice", "_start", "_inside"))


def _in_patterns(rest: DataFrame, window: int, step: int) -> tuple[DataFrame, DataFrame, int]:
    """The pieces that patterns place, what they leave over, and their number of windows."""
    spark = rest.sparkSession
    rest = rest.withColumn("steps", F.floor(F.col("length") / step).cast("int"))
    histogram = np.zeros(-(-window // step), dtype=np.int64)
    for steps, number in rest.groupBy("steps").count().collect():
        histogram[steps] = number
    windows, taken, places = 0, np.zeros_like(histogram), []
    for way, number in window_patterns(histogram):
        for slot, steps in enumerate(way):
            places.append((steps, int(taken[steps]), int(taken[steps] + number), windows, slot))
            taken[steps] += number
        windows += number
    places = spark.createDataFrame(places, "_steps int, _from long, _to long, _window long, slot int")
    dealt = (_before(rest, ["steps"], F.lit(1), "_rank")
             .join(F.broadcast(places), (F.col("steps") == F.col("_steps")) & (F.col("_rank") >= F.col("_from"))
                   & (F.col("_rank") < F.col("_to")), "left")
             .select("run", "skipped", "length", "slot",
                     (F.col("_window") + F.col("_rank") - F.col("_from")).alias("sequence_id")).checkpoint())
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.where("sequence_id is not null")
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
              .withColumn("fits", F.least("length", window - F.col("offset"))).checkpoint())
    ends = placed.where("fits < length").select(
        "run", F.col("fits").alias("skipped"), (F.col("length") - F.col("fits")).alias("length"))
    left = dealt.where("sequence_id is null").select("run", "skipped", "length").union(ends)
    return placed.select("run", "skipped", F.col("fits").alias("length"), "sequence_id", "offset"), left, windows


def _one_after_the_other(left: DataFrame, window: int, first_id: int) -> tuple[DataFrame, int]:
    """Pieces of ``left`` in windows without gaps, and the number of sequences.

    What remains for the last window is cut into sequences of powers of two, which
    need no padding.
    """
    left = _before(left.withColumn("_all", F.lit(0)), ["_all"], F.col("length"), "begin").checkpoint()
    total = left.agg(F.sum("length")).first()[0] or 0
    full = total // window
    bounds = [full * window]
    for power in reversed(range(window.bit_length())):
        if (total - bounds[0]) >> power & 1:
            bounds.append(bounds[-1] + (1 << power))
    late = F.array(*[F.lit(b).cast("long") for b in bounds])  # the last sequences begin here
    end = F.col("begin") + F.col("length")
    regular = (F.floor(F.col("begin") / window) + 1) * window
    cuts = F.array_distinct(F.filter(F.concat(F.array(regular), late), lambda c: (c > F.col("begin")) & (c < end) & (c <= bounds[-1])))
    cuts = F.array_sort(F.filter(cuts, lambda c: (c <= bounds[0]) | F.array_contains(late, c)))
    pieces = left.withColumn("_cuts", cuts).withColumn("_piece", F.explode(F.arrays_zip(
        F.concat(F.array("begin"), F.col("_cuts")).alias("a"), F.concat(F.col("_cuts"), F.array(end)).alias("b"))))
    a, b = F.col("_piece.a"), F.col("_piece.b")
    turn = F.size(F.filter(late, lambda c: c <= a)) - 1
    sequence = F.when(a < bounds[0], F.floor(a / window)).otherwise(full + turn)
    start = F.when(a < bounds[0], F.floor(a / window) * window).otherwise(F.get(late, turn))
    return pieces.select(
        "run", (F.col("skipped") + a - F.col("begin")).alias("skipped"), (b - a).alias("length"),
        (first_id + sequence).cast("long").alias("sequence_id"), (a - start).alias("offset")), full + len(bounds) - 1


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, step: int = STEP,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of documents that together fill training sequences of ``window`` tokens.

    ``documents`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  A document is its text's token ids, then ``end_id``; a null text is
    empty.  Every id is in exactly one piece.  One row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (four bytes
    each, little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in
    the sequence).  Sequence ids are unique, but not gapless.

    All sequences are full, except for a few at the end, whose lengths are powers
    of two.  Rows that repeat a document are packed one by one.  Only ids of
    documents shorter than a window, and ends of longer ones, are moved.
    """
    if MOST_PER_WINDOW ** 2 * step > window:
        raise ValueError(f"steps of {step} are too coarse for windows of {window}")
    spark = documents.sparkSession
    checkpoint_root(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    runs = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_token_runs(definition, window, end_id),
                        "doc_id long, doc_tokens long, start long, length long, ids binary")
            .withColumn("run", F.monotonically_increasing_id()).checkpoint())
    rest = runs.where(F.col("length") < window)
    placed, left, windows = _in_patterns(rest.select("run", F.lit(0).cast("long").alias("skipped"), "length"), window, step)
    packed, sequences = _one_after_the_other(left, window, windows)
    pieces = placed.union(packed).join(rest.drop("length"), "run")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    ids = F.expr("substring(ids, cast(4 * skipped + 1 as int), cast(4 * length as int))")
    whole = runs.where(F.col("length") == window).withColumns({
        "sequence_id": F.col("run") + windows + sequences, "offset": F.lit(0).cast("long")})
    return pieces.withColumns({"start": F.col("start") + F.col("skipped"), "ids": ids}).select(*columns).union(
        whole.select(*columns))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where the tokens of every delivered document go, with a checksum of each piece.

    The tokenizer is a file of the folder TOKENIZER_DIR unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
