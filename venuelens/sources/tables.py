"""Readers for the delivered tables and for files in the formats jobs exchange.

Tables live in one folder as ``<table>.parquet`` (the default) or as JSON
lines ``<table>.json``.  All readers take a declared schema so no job pays an
inference pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.functions.json import STRICT, is_one_object
from venuelens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "json": "json"}[fmt]
    return f"{data_dir.rstrip('/')}/{name}.{ext}"


def table_files(data_dir: str, name: str) -> str:
    """A pattern for streams that matches a delivered Parquet table, be it one file or a folder of files.

    Spark streams a single file only if it is found by a pattern.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


INPUT_FORMAT_SETTING = "venuelens.input.format"


def load(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None,
         partitions: int | None = None) -> DataFrame:
    """Read one delivered table with its declared schema.

    The format is ``fmt`` or else the session setting ``venuelens.input.format``
    (``parquet`` by default).  ``json`` reads JSON lines with the declared
    schema (absent fields become null); ``raw_json`` reads the lines as text
    and picks the declared fields from each one.  ``partitions`` redistributes
    the rows evenly over that many, for tables stored as a few unsplittable files.
    """
    df = _read(spark, data_dir, name, fmt or spark.conf.get(INPUT_FORMAT_SETTING, "parquet"))
    return df.repartition(partitions) if partitions else df


def _read(spark: SparkSession, data_dir: str, name: str, fmt: str) -> DataFrame:
    schema = SCHEMAS[name]
    if fmt == "raw_json":
        return read_raw_table(spark, table_path(data_dir, name, "json"), name)
    path = table_path(data_dir, name, fmt)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              infer: bool = False) -> DataFrame:
    """JSON lines; a declared schema is required unless ``infer`` is set."""
    if schema is None and not infer:
        raise ValueError("pass a schema, or infer=True to pay for an inference pass")
    reader = spark.read.option("pathGlobFilter", "*.json") if infer else spark.read.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines in a single ``value`` column, to be parsed with ``json_fields``."""
    return spark.read.text(path)


def json_fields(line, schema: T.StructType) -> list:
    """Pick the named fields of a JSON line as typed columns.

    A field is null when it is absent, and all are when the line is not exactly one object.
    """
    parsed = F.when(is_one_object(line), F.from_json(line, schema, STRICT))
    return [parsed.getField(field.name).alias(field.name) for field in schema.fields]


def read_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table stored as raw JSON lines, parsed into its declared schema."""
    return read_lines(spark, path).select(*json_fields(F.col("value"), SCHEMAS[name]))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = False, sep: str = ",", infer: bool = False,
             multi_line: bool = False) -> DataFrame:
    """CSV with a declared schema (columns named by position when headerless).

    ``multi_line`` allows quoted values with line breaks; it keeps each file
    in one task, so it is off unless asked for.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    else:
        raise ValueError("pass a schema, or infer=True to pay for an inference pass")
    return reader.csv(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give computed rows a declared schema: names, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames named by keyword, e.g.
    ``sql(spark, "SELECT city, count(*) FROM b GROUP BY city", b=business)``.

    The names are session-scoped temporary views.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
