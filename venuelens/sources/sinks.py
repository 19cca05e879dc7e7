"""Writers for the exchange formats, and idempotent loads into tables.

Writers refuse an existing target unless ``mode="overwrite"`` is passed, in
which case Spark replaces the target folder.

``single_file=True`` narrows the output to one part file.  It routes every
row through one task, so it is only meant for results whose size is bounded
(top-k lists, per-city summaries); large results keep their partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from venuelens.session import checkpoint_root


def _narrow(df: DataFrame, single_file: bool, shuffle: bool = False) -> DataFrame:
    if not single_file:
        return df
    return df.repartition(1) if shuffle else df.coalesce(1)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              single_file: bool = False, sep: str = ",") -> None:
    """CSV parts; maps and arrays must be turned into text first."""
    (_narrow(df, single_file).write.mode(mode)
     .option("header", header).option("sep", sep).csv(path))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists",
               single_file: bool = False) -> None:
    """JSON lines; null fields are left out of each object."""
    _narrow(df, single_file).write.mode(mode).json(path)


def write_text(df: DataFrame, path: str, column: str | None = None,
               mode: str = "errorifexists", single_file: bool = False) -> None:
    """One string per line; an empty string becomes a blank line, null an empty line."""
    col = column or df.columns[0]
    out = df.select(F.coalesce(F.col(col), F.lit("")).alias("value"))
    _narrow(out, single_file, shuffle=True).write.mode(mode).text(path)


def write_geojson(collections: DataFrame, path: str, by: tuple[str, ...] = (),
                  mode: str = "errorifexists") -> None:
    """Write FeatureCollection documents, one per group of ``by``.

    ``collections`` carries a ``geojson`` text column as built by
    ``plans.geo.geojson_collection``; with ``by`` the documents land in one
    folder per group value.
    """
    writer = collections.select(*by, "geojson").write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def preview(df: DataFrame, n: int = 20):
    """The first rows as a pandas frame, for a notebook."""
    return df.limit(n).toPandas()


def _read_existing(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet table at ``path``; any error but a missing path is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _lacking(incoming: DataFrame, existing: DataFrame | None, keys: list[str], distinct: bool) -> DataFrame:
    """The incoming rows, one per key, whose key ``existing`` lacks."""
    fresh = incoming if distinct else incoming.dropDuplicates(keys)
    if existing is None:
        return fresh
    # Semi-join the stored keys against the incoming ones (the side Spark
    # can broadcast when a delivery is small), then drop those matches.
    probe = fresh.select(*[F.col(k).alias(f"_in_{k}") for k in keys])
    stored = existing.select(*keys)
    held = stored.join(probe, on=_null_safe(keys, stored, probe, "_in_"), how="left_semi")
    held = held.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    return fresh.join(held, on=_null_safe(keys, fresh, held, "_held_"), how="left_anti")


def upsert_by_key(spark: SparkSession, incoming: DataFrame, table: str, keys: list[str],
                  distinct: bool = False) -> int:
    """Load ``incoming`` into the Parquet table at ``table``, one row per key.

    Rows whose key is already in the table are skipped and repeated incoming
    keys are loaded once, so loading the same delivery again changes nothing.
    New rows are appended as new files; existing files are never rewritten.
    ``distinct`` says that no incoming key is repeated, which saves shuffling
    the rows to look for copies.  Returns the number of rows added.
    """
    existing = _read_existing(spark, table, incoming)
    checkpoint_root(spark)
    fresh = _lacking(incoming, existing, keys, distinct).checkpoint()
    added = fresh.count()
    if added or existing is None:
        fresh.write.mode("append").parquet(table)
    return added


def _null_safe(keys: list[str], left: DataFrame, right: DataFrame, prefix: str) -> Column:
    cond = None
    for key in keys:
        term = left[key].eqNullSafe(right[f"{prefix}{key}"])
        cond = term if cond is None else cond & term
    return cond


def append_new_rows(spark: SparkSession, incoming: DataFrame, table: str,
                    columns: list[str], distinct: bool = False) -> int:
    """Append the distinct incoming rows that the table at ``table`` lacks.

    Two rows are the same when all ``columns`` are equal, null equal to null.
    Rows already in the table (including its own repeats) are untouched, so a
    second merge of the same input adds nothing.  ``distinct`` says that no
    incoming row is repeated.  Returns the rows added.
    """
    return upsert_by_key(spark, incoming.select(*columns), table, columns, distinct)


def replace_changed_partitions(spark: SparkSession, rows: DataFrame, table: str, by: str) -> list:
    """Bring the Parquet table at ``table``, partitioned by ``by``, in line with ``rows``.

    Only partitions whose rows differ are written, each as a whole, so writing the
    same rows again changes no file.  ``by`` must have a bounded number of values; a
    partition without any new rows stays as it is.  Returns the values rewritten.
    """
    checkpoint_root(spark)
    rows = rows.checkpoint()
    columns = [c for c in rows.columns if c != by]

    def digests(df: DataFrame, name: str) -> DataFrame:
        # Sums of hashes do not depend on the order of rows, and repeated rows count.
        row = F.xxhash64(*columns).cast("decimal(38,0)")
        return df.groupBy(by).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(name))

    changed = digests(rows, "_new")
    existing = _read_existing(spark, table, rows)
    if existing is not None:
        changed = changed.join(digests(existing, "_old"), by, "left").where(~F.col("_new").eqNullSafe(F.col("_old")))
    values = [row[0] for row in changed.select(by).orderBy(by).collect()]
    if values or existing is None:
        (rows.where(F.col(by).isin(values)).repartition(by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(table))
    return values
