"""Streaming jobs: results after a stop and restart equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from oracle_support import compare, spark_rows
from tables import biz, frame, write_tables
from venuelens.plans import checkins as checkin_plans
from venuelens.plans import streams as stream_plans
from venuelens.sources.tables import load
from venuelens.streaming import checkins as checkin_streams
from venuelens.streaming import tip_feed


def _split_files(table: pa.Table, folder: str, parts: int, prefix: str) -> list[str]:
    """Write ``table`` as ``parts`` files in order, a second apart; returns their paths.

    File streams take files in modification-time order, so the times are set
    apart explicitly rather than left to how fast the files are written.
    """
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    start = int(time.time()) - parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (start + i, start + i))
        paths.append(path)
    return paths


def _feed_with_redeliveries(data_dir: str) -> pa.Table:
    """The delivered feed plus copies of some lines arriving again later.

    Copies come a minute later (usually in the same file) or ten days later
    (in a later file); made-up re-deliveries for the test.
    """
    feed = pq.read_table(os.path.join(data_dir, "tip_feed.parquet")).to_pandas()
    soon = feed.iloc[::7].copy()
    soon["received_at"] = soon["received_at"] + pd.Timedelta(minutes=1)
    later = feed.iloc[::5].copy()
    later["received_at"] = later["received_at"] + pd.Timedelta(days=10)
    both = pd.concat([feed, soon, later]).sort_values("received_at", kind="stable")
    return pa.Table.from_pandas(both, schema=pq.read_schema(
        os.path.join(data_dir, "tip_feed.parquet")), preserve_index=False)


def test_business_counts_need_no_batch_before_a_complete_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(tip_feed, "COMPLETE_EVERY", 3)
    tips, counts = os.path.join(scratch, "tips"), os.path.join(scratch, "counts")
    expected: dict = {}
    for i in range(5):  # made-up tips; business b0 gets one only at the start
        names = ["b0", "b1"] if i == 0 else ["b1", f"b{i + 1}"]
        rows = [(f"{i}-{n}", "good", "2019-08-01 10:00:00", 0, n, "u", dt.datetime(2019, 8, i + 1)) for n in names]
        spark.createDataFrame(rows, tip_feed.INGESTED).write.mode("append").parquet(tips)
        tip_feed.start_business_counts(spark, tips, counts, os.path.join(scratch, "ckpt")).awaitTermination()
        for n in names:
            expected[n] = expected.get(n, 0) + 1
        assert {r["business_id"]: r["tips"] for r in tip_feed.business_counts(spark, counts).collect()} == expected
    complete = spark.read.parquet(f"{counts}/batch_id=3")
    assert {r["business_id"] for r in complete.collect()} == {"b0", "b1", "b2", "b3", "b4"}


def test_checkin_records_stream_survives_restart(spark, data_dirs, scratch):
    data_dir = data_dirs["sf0.001"]
    table = pq.read_table(os.path.join(data_dir, "checkin.parquet"))
    staged = _split_files(table, os.path.join(scratch, "staged"), 3, "checkin")
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "records"), os.path.join(scratch, "ckpt")
    business = load(spark, data_dir, "business")
    for i, path in enumerate(staged):
        os.link(path, os.path.join(source, os.path.basename(path)))
        checkin_streams.start_checkin_records(spark, source, business, out, ckpt,
                                              max_files_per_trigger=1).awaitTermination()
    expected = checkin_plans.checkin_records(spark, data_dir)
    got = checkin_streams.streamed_records(spark, out)
    assert compare(spark_rows(got), spark_rows(expected)) == []


def test_stream_queries_read_tables_of_one_file_and_of_many(spark, scratch):
    """Made-up check-ins, tips and feed lines, delivered as folders of several files and as single files."""
    checkins = [{"business_id": b, "date": "2019-03-01 10:00:00, 2019-03-02 11:30:00"} for b in ("a", "b", "gone")]
    tips = [{"user_id": u, "business_id": "a", "date": "2019-03-01 10:00:00", "text": "fine"} for u in ("u", "v", "w")]
    line = '{"text": "made up", "date": "2019-03-01 10:00:00", "compliment_count": 0, "business_id": "%s", "user_id": "u"}'
    arrived = dt.datetime(2019, 3, 4, tzinfo=dt.timezone.utc)
    feed = [{"value": line % b, "received_at": arrived} for b in ("a", "b", "a", "c")] + [
        {"value": "broken", "received_at": arrived}]
    many = write_tables(spark, os.path.join(scratch, "many"), business=[biz("a"), biz("b")])
    one = os.path.join(scratch, "one")
    os.makedirs(one)
    for name, rows in (("checkin", checkins), ("tip", tips), ("tip_feed", feed)):
        path = f"{many}/{name}.parquet"
        frame(spark, name, rows).repartition(3).write.mode("overwrite").parquet(path)
        pq.write_table(pq.read_table(path), f"{one}/{name}.parquet", coerce_timestamps="us")
    os.symlink(f"{many}/business.parquet", f"{one}/business.parquet")
    for folder in (many, one):
        assert stream_plans.checkin_records_stream(spark, folder).count() == 4
        counts = stream_plans.tip_feed_stream_business_counts(spark, folder).collect()
        assert sorted((r["business_id"], r["tips"]) for r in counts) == [("a", 1), ("b", 1), ("c", 1)]
        assert stream_plans.tip_feed_stream_ingest(spark, folder).count() == 3
        assert [r["tips"] for r in stream_plans.tip_feed_stream_daily_counts(spark, folder).collect()] == [3]
        assert [r["rejects"] for r in stream_plans.tip_feed_stream_rejects_by_reason(spark, folder).collect()] == [1]
        assert stream_plans.tip_sessions(spark, folder).count() == 3
