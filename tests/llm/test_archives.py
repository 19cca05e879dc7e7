"""Archives: what is written comes back, and writing again gives the same bytes.  All pages are made up."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from venuelens.llm.warc import read_archives, write_archives

LONG = "<p>é long page</p>" * 80
PAGES = [(1, "http://a.example/", "short"), (2, "http://a.example/é b", "short"), (3, None, LONG), (9, "http://b.example/", LONG),
         (5, "http://c.example/\r\nX: 1", LONG), (6, "", None), (7, "u", ""), (8, "u", "WARC/1.1\r\n\r\n" * 200), (-4, "u", "x" * 3_000_000)]


def archives(folder: str) -> dict[str, bytes]:
    return {name.rsplit("/", 1)[1]: open(name, "rb").read() for name in glob.glob(f"{folder}/*.warc.gz")}


def test_round_trip(spark, scratch):
    table = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, payload string")
    write_archives(table, f"file://{scratch}/one", roll_bytes=2000, shard_bytes=100_000)
    found = {r["page_id"]: r for r in read_archives(spark, f"file://{scratch}/one").collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        data, row = (html or "").encode(), found[page_id]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == hashlib.sha1(data).hexdigest()
        revisit = html == LONG and page_id != 9
        assert (row["record_type"], row["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert row["payload"] == (None if revisit else data)

    first = archives(f"{scratch}/one")
    assert len(first) > 1 and not glob.glob(f"{scratch}/one/.pages*")
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in first.values())
    write_archives(table.repartition(4), f"file://{scratch}/two", roll_bytes=2000, shard_bytes=100_000)
    assert archives(f"{scratch}/two") == first


def test_damage_is_noticed(spark, scratch):
    write_archives(spark.createDataFrame([(1, "u", "page text")], "page_id long, url string, html string"), f"file://{scratch}/a")
    (name, data), = archives(f"{scratch}/a").items()
    with open(f"{scratch}/a/{name}", "wb") as out:
        out.write(gzip.compress(gzip.decompress(data).replace(b"page text", b"page next")))
    with pytest.raises(Exception, match="damaged record"):
        read_archives(spark, f"file://{scratch}/a").collect()


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch}/a")
    assert read_archives(spark, f"file://{scratch}/a").collect() == []


def test_a_far_off_id_leaves_shards_even(spark, tmp_path):
    """Made-up pages: ids in a row, one far away, and some without any."""
    rows = [(i, "u", f"page {i} " * 20) for i in range(900)] + [(10**15, "u", "far")] + [(None, "u", f"lost {i} " * 20) for i in range(300)]
    folder = f"file://{tmp_path}/pages"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6), folder, shard_bytes=25_000)
    sizes = [r["n"] for r in spark.read.json(f"{folder}/manifest").groupBy("shard").agg(F.sum("records").alias("n")).collect()]
    assert sum(sizes) == len(rows) and len(sizes) >= 6
    assert max(sizes) < 2.5 * sum(sizes) / len(sizes)
