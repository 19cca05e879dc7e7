"""Ranking, top-k and per-group ranking operators.

Per-group ranks come in two forms chosen by what the caller keeps:

* ``top_n_per_group`` keeps ranks up to n.  The rank filter sits directly on
  the window, so Spark plans a ``WindowGroupLimit`` on both sides of the
  shuffle and a large group only ships its leading rows.
* ``rank_in_group`` ranks every row.  It ranks the distinct measure values of
  each group instead of the rows, then joins the ranks back on
  (group, value), so even a group holding a third of all rows never sorts in
  one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.session import checkpoint_root


def top_n_per_group(df: DataFrame, keys: Sequence[str], measure: str, n: int = 3,
                    rank_name: str = "rank") -> DataFrame:
    """Rows whose competition rank of ``measure`` (descending) is at most n.

    Ties share a rank and leave gaps (9, 9, 7 -> 1, 1, 3), so a group can
    return more than n rows.  Null keys form their own group.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    ranked = df.withColumn(rank_name, F.rank().over(window))
    return ranked.where(F.col(rank_name) <= n)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose measure equals the maximum of their group, ties all kept.

    Rows with a null key or measure are dropped.  Planned as a rank-1 filter,
    so each partition forwards only its own group leaders to the shuffle.
    """
    kept = df.where(F.col(measure).isNotNull())
    for key in keys:
        kept = kept.where(F.col(key).isNotNull())
    return top_n_per_group(kept, keys, measure, 1, "_rank").drop("_rank")


def rows_at_group_max_by_join(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """The same rows through a group maximum joined back on (keys, maximum)."""
    maxima = df.groupBy(*keys).agg(F.max(measure).alias("_max"))
    joined = df.join(maxima.withColumnRenamed("_max", measure), on=[*keys, measure], how="inner")
    return joined.select(*df.columns)


def rank_in_group(df: DataFrame, keys: Sequence[str], measure: str,
                  rank_name: str = "rank", total_name: str | None = None) -> DataFrame:
    """Every row with 1 + the number of rows of its group with a larger measure.

    With ``total_name`` the group's sum of ``measure`` is attached as well.
    Rows with a null measure get a null rank.  Group keys compare null-safe.
    """
    keys = list(keys)
    values = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = Window.partitionBy(*keys).orderBy(F.col(measure).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = values.where(F.col(measure).isNotNull()).withColumn(
        rank_name, (F.coalesce(F.sum("_rows").over(ordered), F.lit(0)) + 1).cast("int"))
    if total_name:
        whole = Window.partitionBy(*keys)
        ranks = ranks.withColumn(total_name, F.sum(F.col(measure) * F.col("_rows")).over(whole))
    ranks = ranks.drop("_rows")
    return join_on_keys(df, ranks, [*keys, measure])


def join_on_keys(df: DataFrame, extra: DataFrame, keys: Sequence[str],
                 how: str = "left") -> DataFrame:
    """Attach the non-key columns of ``extra`` to ``df``, keys compared null-safe.

    ``extra`` may be derived from ``df``; its key columns are renamed first so
    the two sides never share column identities.
    """
    keys = list(keys)
    renamed = extra.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                           *[c for c in extra.columns if c not in keys])
    cond = None
    for i, key in enumerate(keys):
        term = df[key].eqNullSafe(renamed[f"_key{i}"])
        cond = term if cond is None else cond & term
    joined = df.join(renamed, on=cond, how=how)
    return joined.drop(*[f"_key{i}" for i in range(len(keys))])


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first k rows of an ordering; Spark runs it as a distributed top-k.

    The ordering should end with a unique key so ties cannot change the rows.
    """
    return df.orderBy(*order).limit(k)


def top_k_distinct(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first k distinct rows of an ordering, for tables that repeat rows.

    Copies are dropped before and after one shuffle, then each partition keeps
    its first k rows; the plan is the same for every k.
    """
    return top_k(df.distinct(), order, k)


def top_k_with_remainder(df: DataFrame, key: str, measure: str, label: str,
                         k: int = 5, share_name: str = "share",
                         flag_name: str = "is_other") -> DataFrame:
    """The k largest groups plus one remainder row, each with its share.

    ``df`` holds one row per non-null ``key``.  Ties are broken by key
    ascending.  The remainder row carries ``label`` as its key, ``flag_name``
    true and the total of all other groups (0 when there are at most k).
    The share is the row's measure over the total, null when the total is 0.
    Only the k leading keys are broadcast, so nothing grows with the data.
    """
    leaders = top_k(df.select(key, measure), [F.col(measure).desc(), F.col(key).asc()], k)
    flagged = df.join(F.broadcast(leaders.select(key).withColumn("_lead", F.lit(True))),
                      on=key, how="left")
    is_other = F.col("_lead").isNull()
    folded = flagged.select(F.when(is_other, F.lit(label)).otherwise(F.col(key)).alias(key),
                            F.col(measure), is_other.alias(flag_name))
    empty_remainder = df.sparkSession.range(1).select(
        F.lit(label).alias(key), F.lit(0).cast(df.schema[measure].dataType).alias(measure),
        F.lit(True).alias(flag_name))
    rows = (folded.unionByName(empty_remainder)
            .groupBy(key, flag_name).agg(F.sum(measure).alias(measure)))
    # At most k + 1 rows remain, so a window over all of them is cheap.
    total = F.sum(measure).over(Window.partitionBy(F.lit(1)))
    shares = rows.select(key, F.col(measure).cast("long").alias(measure),
                         F.try_divide(F.col(measure).cast("double"), total).alias(share_name),
                         flag_name)
    # Leading groups largest first, the remainder last: the order of the slices.
    return shares.orderBy(flag_name, F.col(measure).desc(), key)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... along ``order`` without moving them to one task.

    The rows are range-partitioned and sorted by Spark, materialised with a
    checkpoint so partition contents stay fixed, and each partition's rows are
    offset by the row counts of the partitions before it.  Only one count per
    partition travels to a small broadcast table.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id())
                   .checkpoint())
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the position within the partition in the lower 33 bits.
    position = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), on="_part")
    return numbered.select(*df.columns, (F.col("_offset") + position + 1).alias(name))
