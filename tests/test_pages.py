"""Decoding fetched pages.  All bytes and texts are made up for the test."""

from __future__ import annotations

import random
import tracemalloc

from paddock.sources import pages as p


def test_bytes_are_decoded_as_python_does(spark):
    draw = random.Random(1)
    some = b"Az\x80\xbf\xc0\xc2\xe0\xa0\xed\x9f\xef\xbb\xf0\x90\xf4\x8f\xf5\xff\xe3\x81\x82\x00"
    charsets = [None, "UTF-8", " utf-8 ", "utf8", "EUC-JP", "unknown"]
    rows = [(i, bytes(draw.choices(some, k=i % 5)), draw.choice(charsets)) for i in range(3000)]
    rows += [(3000, None, "UTF-8"), (3001, None, None)]
    found = p.decode_pages(spark.createDataFrame(rows, "fetch_id int, body binary, charset string")).collect()
    assert {r.fetch_id: (r.encoding, r.html, r.clean) for r in found} == {i: p._decode_one(body, charset) for i, body, charset in rows}


def test_few_pages_are_held_as_text_at_once(spark):
    body = "<html>ページ</html>".encode("euc_jp") * 1000
    tracemalloc.start()
    try:
        decoded = sum(p._decode.func(body, "EUC-JP")[2] for _ in range(3000))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded == 3000 and most < 3000 * len(body) / 4
    plan = p.decode_pages(spark.createDataFrame([(1, body, None)], "fetch_id int, body binary, charset string"))
    nodes = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in nodes and "ArrowEvalPython" not in nodes  # Arrow batches hold thousands of pages
