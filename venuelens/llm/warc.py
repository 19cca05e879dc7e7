"""Write web pages as WARC archives and read them back.

Pages are sorted by id and cut into shards of about as many pages each, wherever
their ids lie.  A shard is written in id order by one task, which starts a new file
whenever the compressed size passes a limit.  A task that runs twice writes the same
files, byte for byte, and does no harm: a file is written under a temporary name and
then renamed.  The manifest, written last, names the files that count; readers open
no others.  Payloads that occur again are stored once, the others refer to them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.session import checkpoint_root, work_path

SHARD_BYTES = 32 << 20
BROADCAST_ROWS = 100_000
_MANIFEST = "file string, shard long, records long, bytes long, sha1 string"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def _header(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None).encode()


def record_bytes(page: dict, date: str) -> bytes:
    """One page as an uncompressed WARC record; a revisit leaves its payload out."""
    revisit = page["record_type"] == "revisit"
    body = b"" if revisit else page["payload"]
    http = b"HTTP/1.1 200 OK\r\n" + _header([
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", page["payload_bytes"])]) + b"\r\n"
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    url = page["url"] and quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~")
    head = b"WARC/1.1\r\n" + _header([
        ("WARC-Type", page["record_type"]),
        ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url or None),
        ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + len(body))])
    return head + b"\r\n" + http + body + b"\r\n\r\n"


class _RollingFile:
    """Archives of one shard; each record is a gzip member of its own."""

    def __init__(self, folder: str, shard: int, roll_bytes: int) -> None:
        self.fs, self.folder = pafs.FileSystem.from_uri(folder)
        self.shard, self.roll_bytes, self.number = shard, roll_bytes, 0
        self.stream = None

    def write(self, record: bytes) -> dict | None:
        """Adds a record; the manifest entry of the file, if that filled it."""
        if self.stream is None:
            self.name = f"pages-{self.shard:05d}-{self.number:03d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.fs.open_output_stream(self.temporary, compression=None)
            self.records = self.size = 0
            self.sha1 = hashlib.sha1()
        packed = gzip.compress(record, 6, mtime=0)
        self.stream.write(packed)
        self.sha1.update(packed)
        self.records += 1
        self.size += len(packed)
        return self.close() if self.size >= self.roll_bytes else None

    def close(self) -> dict | None:
        if self.stream is None:
            return None
        self.stream.close()
        self.stream = None
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        self.number += 1
        return {"file": self.name, "shard": self.shard, "records": self.records,
                "bytes": self.size, "sha1": self.sha1.hexdigest()}


def _writer(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = _RollingFile(folder, TaskContext.get().partitionId(), roll_bytes)
        for batch in batches:
            done = []
            for i in range(len(batch)):
                page = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                done.append(current.write(record_bytes(page, date)))
            if done := [entry for entry in done if entry]:
                yield pa.RecordBatch.from_pylist(done)
        if entry := current.close():
            yield pa.RecordBatch.from_pylist([entry])
    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                   roll_bytes: int = 64 << 20, shard_bytes: int = SHARD_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``, a URI all executors reach.

    The payload is the html in UTF-8, empty for null.  Among equal payloads of at
    least ``min_revisit_bytes`` the page with the largest id is stored and the
    others are revisits of it.  Rows that repeat that page's id are stored as
    well; a payload that only pages without an id have is stored each time.  A
    null url is left out of the headers.  Other columns are ignored.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
             .withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                           "payload_digest": F.sha1("payload")}))
    shards = (pages.agg(F.sum("payload_bytes")).first()[0] or 0) // shard_bytes + 1
    originals = (pages.where(F.col("payload_bytes") >= min_revisit_bytes)
                 .groupBy("payload_digest", "payload_bytes")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("_n"))
                 .where("_n > 1").drop("_n").checkpoint())
    if originals.count() <= BROADCAST_ROWS:
        originals = F.broadcast(originals)
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    records = (pages.join(originals, ["payload_digest", "payload_bytes"], "left")
               .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
               .withColumn("refers_to", F.when(revisit, F.col("original")))
               .withColumn("payload", F.when(~revisit, F.col("payload")))
               .select("page_id", "url", "record_type", "refers_to", "payload_bytes",
                       "payload_digest", "payload"))
    filesystem, path = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(path, recursive=True)
    # Pages without an id are told apart by their digests.
    (records.repartitionByRange(shards, "page_id", "payload_digest").sortWithinPartitions("page_id", "url", "payload_digest")
     .mapInArrow(_writer(folder, roll_bytes, date), _MANIFEST)
     .write.json(f"{folder}/manifest"))


def _read_records(stream) -> Iterator[dict]:
    """The records of one archive; a payload that doesn't fit its digest is an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        http, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page = re.search(r"-?\d+", fields["WARC-Record-ID"])
        length = re.search(rb"Content-Length: (\d+)", http)
        yield {"page_id": int(page[0]) if page else None, "url": fields.get("WARC-Target-URI"),
               "record_type": fields["WARC-Type"],
               "refers_to": int(re.search(r"-?\d+", fields["WARC-Refers-To"])[0]) if revisit else None,
               "payload_bytes": int(length[1]), "payload_digest": digest,
               "payload": None if revisit else payload}


def _reader(folder: str, payloads: bool):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                held, size = [], 0
                with filesystem.open_input_file(f"{path}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for record in _read_records(stream):
                        size += len(record["payload"] or b"") if payloads else 100
                        held.append(record if payloads else {**record, "payload": None})
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)
    return read


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives that the manifest of ``folder`` names."""
    manifest = spark.read.schema(_MANIFEST).json(f"{folder}/manifest")
    files = max(1, manifest.count())
    return manifest.select("file").repartition(files, "file").mapInArrow(_reader(folder, payloads), _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every delivered page, then list the records as the archives hold them."""
    checkpoint_root(spark)
    folder = work_path(spark, "archives", uuid.uuid4().hex)
    if folder.startswith(("/", "file:/")):
        folder = "file:///" + folder.removeprefix("file:").lstrip("/")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
