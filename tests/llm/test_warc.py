"""Archives: every page comes back, repeated payloads are stored once, and files are valid WARC."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from paddock.llm import warc

PAGES = [(1, "http://a/1", "<p>é</p>\r\n\r\n"), (2, "http://a/2 x\n", "same"), (3, None, "same"), (4, "u", None), (5, "u", ""),
         (6, "u", "x" * 300_000), (3, None, "same"), (None, "u", "only"), (None, "u", "same"), (8, "u", "\x00￿")]


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumnRenamed("url", "link")
    folder = f"{tmp_path}/archives"
    index = warc.write_archives(df, folder, url="link")
    rows = warc.read_records(index, folder).collect()
    got = sorted((r.id, r.type, r.refers_to or "", r.payload_bytes, r.payload_digest) for r in rows)
    keeper = {"same": 3, "": 5}
    want = [(str(i), t, str(k) if t == "revisit" else "", len((h or "").encode()), sha(h)) for i, _, h in PAGES
            for k in [keeper.get(h or "", i)] for t in ["response" if i == k else "revisit"]]
    assert got == sorted(want)
    payloads = {r.id: bytes(r.payload).decode() for r in rows if r.type == "response"}
    assert payloads["6"] == "x" * 300_000 and payloads["1"] == PAGES[0][2] and payloads["8"] == PAGES[-1][2]
    some = warc.read_records(index.where("id in ('1', '6')"), folder).collect()
    assert sorted(r.id for r in some) == ["1", "6"]
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(PAGES) and whole.endswith(b"\r\n\r\n")
    long = warc.write_archives(df, folder, url="link", least_bytes=5)
    assert long.where("type = 'revisit'").count() == 0
    assert warc.write_archives(df.where("page_id > 99"), folder, url="link").count() == 0


def test_ranges_are_joined_up_to_a_gap_and_a_size():
    row = lambda file, offset, length: {"file": file, "offset": offset, "length": length}
    rows = [row("a", 0, 10), row("a", 10, 10), row("a", 100_000, 5), row("b", 100_005, 5), row("b", 100_010, warc.READ_BYTES)]
    assert [len(run) for run in warc._ranges(rows)] == [2, 1, 1, 1]


def test_stored_pages(spark, small):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    rows = warc.archived_pages(spark, small).collect()
    assert sorted((r.page_id, r.payload_digest) for r in rows) == sorted((i, sha(h)) for i, h in pages.items())
