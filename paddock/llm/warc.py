"""Web archives: pages written as WARC records, and read back through an index of byte ranges.

Each task writes its pages to an archive of its own, one gzip member per record, and returns an index
row for each: file, offset, length, URL and digest.  Only indexed records count, so what a failed or
repeated task attempt leaves behind is never read.  Readers pick rows of the index; ranges of one file
are sorted and neighbouring ones fetched with a single read.

Archives are read and written with ``pyarrow.fs``, which opens local paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import stored, work_path

ARCHIVE_BYTES = 1 << 30  # a task begins another archive beyond this size
GAP_BYTES = 1 << 16  # unwanted bytes between two records that are read rather than skipped
READ_BYTES = 8 << 20  # most bytes in one read, unless a record is longer
SHARE_BYTES = 64 << 20  # of an archive, read by one task
LEVEL = 4

INDEX = "file string, offset long, length long, id string, url string, digest string, type string"
RECORD = "id string, url string, type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
INDEX_SCHEMA = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("id", pa.string()),
                          ("url", pa.string()), ("digest", pa.string()), ("type", pa.string())])
RECORD_SCHEMA = pa.schema([("id", pa.string()), ("url", pa.string()), ("type", pa.string()), ("refers_to", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id: str, url: str | None, payload: bytes, sha1: str, refers_to: str | None, date: str) -> bytes:
    """A response record; or a revisit record, which has the response's HTTP headers but not its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{quote(id, '')}>"),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha1:{sha1}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{quote(refers_to, '')}>")]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of :data:`RECORD` of one record; fails if its payload does not have its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: unquote(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    sha1, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and digest(payload) != sha1:
        raise ValueError(f"the record of {fields['WARC-Record-ID']} is damaged")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "type": kind, "refers_to": page("WARC-Refers-To"),
            "payload_bytes": size, "payload_digest": sha1, "payload": payload if kind == "response" else None}


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    out, name, offset = None, "", 0
    try:
        for batch in batches:
            rows = []
            for row in zip(*batch.columns):
                id, url, html, keeper = (x.as_py() for x in row)
                payload = (html or "").encode("utf-8", "replace")
                sha1 = digest(payload)
                pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                member = pack.compress(record(str(id), url, payload, sha1, keeper, date)) + pack.flush()
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{root}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
                    out, offset = store.open_output_stream(name, compression=None), 0
                out.write(member)
                kind = "response" if keeper is None else "revisit"
                rows.append(dict(zip(INDEX_SCHEMA.names, (name, offset, len(member), str(id), url, sha1, kind))))
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)
    finally:
        if out:
            out.close()


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Writes a record for every page into archives in ``folder``, and returns their index.

    Of pages with the same payload of ``least_bytes`` or more, that with the largest id becomes the
    response; the others become revisits of it.  Rows that repeat the largest id are responses too.  A null
    page has an empty payload, a null id is written as ``None``, and other columns take no part.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    long = rows.where(F.octet_length("html") >= least_bytes)
    same = long.groupBy("sha1").agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    same = stored(same.select("sha1", "keeper"), "repeated-payloads")  # a small table, unless most pages are copies
    keeper = F.when(~F.col("id").eqNullSafe(F.col("keeper")), F.col("keeper").cast("string"))
    rows = rows.join(same, "sha1", "left").select("id", "url", "html", keeper.alias("keeper"))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(partial(_write, folder=folder, date=date), INDEX), "warc-index")


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of index rows, in order, that one read can fetch."""
    run: list[dict] = []
    for row in rows:
        end = run[-1]["offset"] + run[-1]["length"] if run else 0
        if run and (row["file"] != run[0]["file"] or row["offset"] - end > GAP_BYTES
                    or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _read(batches: Iterator[pa.RecordBatch], folder: str, payload: bool) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    name, archive = None, None
    for batch in batches:
        for run in _ranges(batch.to_pylist()):
            if run[0]["file"] != name:
                name, archive = run[0]["file"], store.open_input_file(run[0]["file"])
            base = run[0]["offset"]
            data = archive.read_at(max(r["offset"] + r["length"] for r in run) - base, base)
            found = [parsed(zlib.decompress(data[r["offset"] - base : r["offset"] - base + r["length"]], 31)) for r in run]
            if not payload:
                found = [x | {"payload": None} for x in found]
            yield pa.RecordBatch.from_pylist(found, RECORD_SCHEMA)


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records of the given index rows, with their payloads if asked for (null for revisits)."""
    share = F.expr(f"offset div {SHARE_BYTES}")
    rows = index.select("file", "offset", "length").repartition("file", share).sortWithinPartitions("file", "offset")
    return rows.mapInArrow(partial(_read, folder=folder, payload=payload), RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, reads all archives, and tells what was read of each page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = work_path(spark, "warc")
    kind = pages.schema["page_id"].dataType
    records = read_records(write_archives(pages, folder), folder, payload=False)
    return records.select(
        F.expr("nullif(id, 'None')").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast(kind).alias("refers_to"))
