"""Benchmark passages, against a plain search for every window."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from paddock.llm.decontaminate import contamination, decontaminate, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    sizes = {len(w) for w in windows}
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for k in range(len(w)):
            for n in sizes:
                if (x := tuple(w[k : k + n])) in windows and len(x) == n:
                    hit |= set(range(k, k + n))
                    found |= windows[x]
        yield i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_counts_match_a_plain_search(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(25))
    items = [(1, passage), (2, "Über, ÉTÉ"), (3, None), (4, ""), (10, passage.upper() + " tail"), (5, "... !"), (6, passage)]
    docs = [(1, "x " + passage + " y"), (2, None), (3, ""), (4, "Über été"), (5, "Über ÉTÉ."), (5, "Über ÉTÉ."),
            (6, " ".join(f"w{i}" for i in range(9))), (7, passage[:40] + " z " + passage[30:] + " tail"),
            (8, "a " * 5000 + passage), (9, "Über\nÉTÉ " * 30), (None, passage), (11, "w0w1"), (12, passage + passage)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [tuple(r)[:6] for r in contamination(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(docs, items), key=str)


def test_blocks_give_the_same_as_one_search(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small}/benchmark.parquet")
    read = lambda df: sorted((r.doc_id, sorted(set(r["items"])), sorted(map(tuple, r.passages))) for r in df.collect())
    assert read(find_passages(docs, items)) == read(find_passages(docs, items, block_bytes=2500))


def test_stored_tables_match_a_plain_search(spark, small):
    rows = lambda n: [tuple(r) for r in spark.read.parquet(f"{small}/{n}.parquet").select(f"{'doc' if n == 'documents' else 'item'}_id", "text").collect()]
    got = [tuple(r)[:6] for r in contamination(spark, small).collect()]
    assert sorted(got, key=str) == sorted(expected(rows("documents"), rows("benchmark")), key=str)


def test_longest_match_and_removal(spark):
    passage = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame(
        [(1, "a b " + " ".join(passage[3:20]) + " c", "x"), (2, "Short item here", "y"), (3, None, "z")],
        "doc_id long, text string, items string")
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "short item")], "item_id long, text string")
    found = find_passages(docs, items, without=("text",)).where("doc_id = 1").first()
    assert [tuple(p) for p in found.passages] == [(2, 17, "7")]
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.select("doc_id", "items").collect()) == [(2, "y"), (3, "z")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_words for r in find_passages(docs, items).collect()] == [2]
    assert find_passages(docs.where(F.lit(False)), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
