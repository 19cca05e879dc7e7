"""Mix sources into one training order that follows a time-varying curriculum.

Every source has a weight that changes linearly over training.  The integral of
that schedule is the source's share of the mix; its running integral says how
many of the source's words training has asked for at any time.  A document that
begins at word c of its source is due when that demand reaches c, so inverting
the demand gives its training position, and sorting by position gives the order.

The running word count of a source is built in two steps, over slices of the
source and within each slice, so a source with most of the rows is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.joins import columns_of, whole_row
from venuelens.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"

# (weight at the start, weight at the end) of the sources in name order,
# repeating.  The means are 5, 2 and 1: the first kind fades out, the second
# keeps its weight, the third comes in late.
SCHEDULES = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))
SLICES = 4096


def source_targets(sizes: DataFrame, schedules=SCHEDULES, budget: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """How many words the mix takes of each source.

    ``sizes`` has ``source`` and ``source_size``.  The mix holds ``budget`` times
    all words, shared by the mean weights.  No source gives more than
    ``most_repeats`` times its size; what it can't give is shared among the
    others by weight, until none is above.  Sources are taken in code point
    order with null last.  One row per source is numbered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedules)
    starts = F.array(*[F.lit(float(a)) for a, _ in schedules])
    ends = F.array(*[F.lit(float(b)) for _, b in schedules])
    weighted = (sizes.withColumn("_turn", turn.cast("int"))
                .withColumn("first_weight", F.get(starts, F.col("_turn")))
                .withColumn("last_weight", F.get(ends, F.col("_turn")))
                .withColumn("_weight", (F.col("first_weight") + F.col("last_weight")) / 2)
                .withColumn("_most", F.col("source_size") * F.lit(float(most_repeats))))
    # Sources reach their limit in the order of limit / weight.  If the first k
    # are at theirs, the others share the rest; the right k is the first at
    # which the next source stays within its own limit.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rate = ((F.sum("source_size").over(everything) * F.lit(float(budget))
             - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
            / (F.sum("_weight").over(everything)
               - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    within = F.when(F.col("_rate") * F.col("_weight") <= F.col("_most"), F.struct("_at", "_rate"))
    return (weighted.withColumn("_rate", rate).withColumn("_at", F.row_number().over(filling))
            .withColumn("_level", F.min(within).over(everything)["_rate"])
            .withColumn("target", F.when(F.col("_level").isNull(), F.col("_most")).otherwise(
                F.least("_most", F.col("_level") * F.col("_weight"))))
            .select("source", "source_size", "target", "first_weight", "last_weight"))


def training_time(done: Column, first_weight: Column, last_weight: Column) -> Column:
    """When (0 to 1) the demand for a source has reached the share ``done`` of its target.

    With a weight going from a to b, demand is (a t + (b - a) t^2 / 2) / ((a + b) / 2);
    this is its inverse in the form that also holds for a = b.
    """
    wanted = done * (first_weight + last_weight)
    slope = last_weight - first_weight
    root = F.sqrt(F.greatest(first_weight * first_weight + slope * wanted, F.lit(0.0)))
    return F.when(wanted <= 0, F.lit(0.0)).otherwise(
        F.least(wanted / (first_weight + root), F.lit(1.0)))


def mix_sources(documents: DataFrame, schedules=SCHEDULES, budget: float = 1.5,
                most_repeats: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with what the mix takes of it, and when.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored, but those named in ``keep`` are returned too.  Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``positions``, one
    training time from 0 to 1 for each time the document is taken.

    Each source is read in a fixed shuffled order, up to ``most_repeats`` times.
    A reading of a document is taken if its middle word lies within the target,
    so a source misses its target by at most half a document.  Null, empty and
    blank texts have size 0 and change no sum.  A null source is a source of its
    own.  Rows that repeat a document count and are placed one by one.
    """
    checkpoint_root(documents.sparkSession)
    # Documents without an id are shuffled by their texts.
    shuffled = F.xxhash64(F.lit("mix"), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    sized = documents.select(
        *keep, "doc_id", "source", shuffled.alias("_order"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn(
        "_slice", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(SLICES))).checkpoint()
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = (Window.partitionBy("source").orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             schedules, budget, most_repeats)
    places = (slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("s.source", "s._slice", "s._before", "t.source_size", "t.target",
                      "t.first_weight", "t.last_weight"))
    within = (Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size", *keep)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
              .join(places.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                    & (F.col("d._slice") == F.col("p._slice")))
              .select(*[f"d.{c}" for c in keep], "d.doc_id", "d.size", "d.source", "p.source_size", "p.target", "p.first_weight",
                      "p.last_weight", (F.col("p._before") + F.col("d._inside")).alias("_begin")))
    readings = F.array(*[F.lit(i) for i in range(int(most_repeats))])
    begins = F.transform(readings, lambda i: F.col("_begin") + i * F.col("source_size"))
    begins = F.filter(begins, lambda b: b + F.col("size") / 2 <= F.col("target"))
    return (placed.withColumn("_begins", begins)
            .withColumn("taken", F.col("size") * F.size("_begins"))
            .withColumn("positions", F.transform("_begins", lambda b: training_time(
                F.when(F.col("target") > 0, b / F.col("target")).otherwise(F.lit(0.0)),
                F.col("first_weight"), F.col("last_weight"))))
            .select(*keep, "doc_id", "size", "source", "source_size", "target", "taken", "positions"))


def taken_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, in no order: one row for each time a document is taken.

    ``_position`` is its training time.  A document that the mix leaves out has
    one row without it.  ``_row`` holds all columns of ``documents``; ``_key``
    and ``_copy`` together stand for one row of them.
    """
    # Rows with one key are alike to the mix, so the n-th takes the n-th row's places.
    keyed = documents.select(whole_row(documents), "doc_id", "source", "text",
                             F.xxhash64("doc_id", "source", "text").alias("_key"))
    due = (mix_sources(keyed.drop("_row"), keep=("_key",), **options).groupBy("_key")
           .agg(F.sort_array(F.collect_list("positions")).alias("_places"),
                *[F.max(c).alias(c) for c in ("size", "source_size", "target")]))
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key")) - 1
    return (keyed.select("_row", "doc_id", "text", "_key", copy.alias("_copy")).join(due, "_key")
            .withColumn("_position", F.explode_outer(F.get("_places", F.col("_copy")))))


def training_order(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, sorted by training position.

    A document that the mix takes twice stands there twice, one that it leaves
    out is gone; columns are those of ``documents``.  Rows that repeat a
    document have places of their own, and ``doc_id`` may be null.
    """
    return (taken_documents(documents, **options).where(F.col("_position").isNotNull())
            .orderBy("_position", "doc_id").select(*columns_of(documents.columns)))


def places_in_order(documents: DataFrame, **options) -> DataFrame:
    """Where the training order holds each document, and how many words of it.

    One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``positions`` as in ``mix_sources``; ``taken``, counted in the texts of the
    mix; and ``starts``, how many words of the mix come before the document each
    time it is taken.  Texts without words have no start.
    """
    words = F.when(F.col("_position").isNotNull(), F.regexp_count("text", F.lit(WORD)))
    taken = taken_documents(documents, **options).select(
        "doc_id", "_key", "_copy", "size", "source_size", "target", "_position",
        F.coalesce(words, F.lit(0)).cast("long").alias("_words"))
    # As within a source, words are summed over slices of the order and inside each.
    # Rows without words change no sum and are spread over slices before the first.
    part = F.when(F.col("_words") > 0, F.floor(F.col("_position") * SLICES)).otherwise(
        -1 - F.pmod("_key", F.lit(SLICES)))
    taken = taken.withColumn("_slice", part).checkpoint()
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (taken.groupBy("_slice").agg(F.sum("_words").alias("_sum"))
              .select("_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy("_slice").orderBy("_position", "doc_id", "_key", "_copy")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("_before") + F.coalesce(F.col("_inside"), F.lit(0))
    return (taken.withColumn("_inside", F.sum("_words").over(inside)).join(F.broadcast(slices), "_slice")
            .groupBy("_key", "_copy", "doc_id", "size", "source_size", "target")
            .agg(F.sum("_words").alias("taken"),
                 F.sort_array(F.collect_list("_position")).alias("positions"),
                 F.sort_array(F.collect_list(F.when(F.col("_words") > 0, start))).alias("starts"))
            .drop("_key", "_copy"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the production mix takes of every delivered document, and where it stands in the training order."""
    placed = places_in_order(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "source_size", "target", "taken", "positions", "starts")
