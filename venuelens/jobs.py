"""Command-line runner: run one query and write its result where it belongs.

    python -m venuelens.jobs QUERY --data DIR [--out PATH] [--input-format F]
                                   [--param key=value ...] [--show N]

Each query has a default output: JSON lines, CSV (with or without header,
one file or many, failing or replacing an existing target), one text file,
or an idempotent load into a table.  Without ``--out`` the first rows are
printed instead.  Examples::

    python -m venuelens.jobs top_reviewed_per_city --data /data/venues --out /out/top3
    python -m venuelens.jobs named_business_tips --data /data/venues --out /out/tips \\
        --param "name=Copper Kettle"
    python -m venuelens.jobs business_dedup --data /data/venues --out /tables/business
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from venuelens import catalog
from venuelens.session import get_spark
from venuelens.sources import sinks
from venuelens.sources.schemas import TIP
from venuelens.sources.tables import INPUT_FORMAT_SETTING, load

Writer = Callable[[SparkSession, DataFrame, str, dict], None]


def _json(spark, df, out, params):
    sinks.write_json(df, out, mode="overwrite")


def _csv_header(spark, df, out, params):
    sinks.write_csv(df, out, header=True, mode="overwrite")


def _csv_header_one_file(spark, df, out, params):
    sinks.write_csv(df, out, header=True, mode="overwrite", single_file=True)


def _csv_new(spark, df, out, params):
    sinks.write_csv(df, out, header=False, mode="errorifexists")


def _csv_one_file(spark, df, out, params):
    sinks.write_csv(df, out, header=False, mode="overwrite", single_file=True)


def _text_one_file(spark, df, out, params):
    sinks.write_text(df, out, mode="overwrite", single_file=True)


def _text_named(spark, df, out, params):
    name = params.get("name", "Copper Kettle")
    # One folder per name: a slash in it must not start another.
    sinks.write_text(df, os.path.join(out, quote(name, safe=" &',!()")), mode="overwrite", single_file=True)


def _upsert(keys):
    def write(spark, df, out, params):
        added = sinks.upsert_by_key(spark, df, out, keys)
        print(json.dumps({"table": out, "rows_added": added}))
    return write


def _merge_tips(spark, df, out, params):
    feed_rows = catalog.queries()["parse_tip_feed"](spark, params["data"])
    if not sinks.table_exists(spark, out):
        load(spark, params["data"], "tip").write.parquet(out)
    added = sinks.append_new_rows(spark, feed_rows, out, TIP.fieldNames())
    print(json.dumps({"table": out, "rows_added": added}))


def _geojson(spark, df, out, params):
    sinks.write_geojson(df, out, by=("state", "city"), mode="overwrite")


def _parquet(spark, df, out, params):
    df.write.mode("overwrite").parquet(out)


# Where each query's result goes by default; unlisted queries write Parquet,
# replacing the target folder.
OUTPUTS: dict[str, Writer] = {
    "catering_businesses": _json,
    "top_reviewed_per_city": _json,
    "geojson_features": _json,
    "business_profiles": _json,
    "geojson_collection": _geojson,
    "top_rated_restaurants": _csv_new,
    "most_reviewed_per_city": _csv_one_file,
    "popular_categories": _csv_header_one_file,
    "city_businesses": _csv_one_file,
    "top_restaurant_tips": _text_one_file,
    "named_business_tips": _text_named,
    "business_checkins": _csv_header,
    "checkin_records": _csv_header,
    "top_users": _csv_header,
    "business_dedup": _upsert(["business_id"]),
    "reviewer_dedup": _upsert(["user_id"]),
    "tip_feed_rejects": _parquet,
    "merge_tip_feed": _merge_tips,
}


def _value(query, name: str, text: str):
    """``text`` as the query's parameter declares it; names stay text even if they read as numbers."""
    declared = str(inspect.signature(query).parameters[name].annotation)
    return text if declared.startswith("str") else json.loads(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=sorted(catalog.queries()))
    parser.add_argument("--data", required=True, help="folder holding the delivered tables")
    parser.add_argument("--out", help="output path; omit to print rows")
    parser.add_argument("--input-format", choices=["parquet", "json", "raw_json"])
    parser.add_argument("--param", action="append", default=[], help="key=value query parameter")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = get_spark(f"venuelens-{args.query}")
    if args.input_format:
        spark.conf.set(INPUT_FORMAT_SETTING, args.input_format)
    params = dict(p.split("=", 1) for p in args.param)
    query = catalog.queries()[args.query]
    kwargs = {k: _value(query, k, v) for k, v in params.items()}
    result = query(spark, args.data, **kwargs)
    if args.out:
        OUTPUTS.get(args.query, _parquet)(spark, result, args.out, {**params, "data": args.data})
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
