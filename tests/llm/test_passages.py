"""Repeated passages, against a plain search for runs of fifty words."""

from __future__ import annotations

import random
import re

from paddock.llm.passages import LEAST, delete_repeated_passages, documents_without_repeats

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").lower())


def uncut(docs):
    """Words of each document in no run of LEAST words of an earlier one."""
    seen, out = {}, {}
    for i, text in sorted(docs):
        w, hit = words(text), set()
        grams = [tuple(w[k : k + LEAST]) for k in range(len(w) - LEAST + 1)]
        for k, g in enumerate(grams):
            if seen.get(g, i) != i:
                hit |= set(range(k, k + LEAST))
        for g in grams:
            seen.setdefault(g, i)
        out[i] = [x for k, x in enumerate(w) if k not in hit]
    return out


def test_passages_anywhere_in_a_line(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(500)}é" + rng.choice(["", "", ".", ",\n"]) for _ in range(n))
    shared, long, short = text(50), text(300), text(49)
    docs = [(1, text(30) + " " + shared + " " + text(40)), (2, text(3) + " " + shared + " " + text(7)), (3, shared), (4, long), (5, text(9) + " " + long),
            (6, short), (7, text(80) + " " + short), (8, long), (9, text(60) + "\n" + long[200:900] + "\n" + text(60)), (10, "x " * 300), (11, "X " * 200 + text(60)),
            (12, text(4000))]
    df = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, words_deleted string")
    got = delete_repeated_passages(df).collect()
    want = uncut(docs)
    assert {r.doc_id: words(r.text) for r in got} == want
    assert all(r.words_deleted == len(words(dict(docs)[r.doc_id])) - len(words(r.text)) for r in got)
    assert next(r.text for r in got if r.doc_id == 8) == "" and next(r.text for r in got if r.doc_id == 1) == docs[0][1]


def test_passages_with_a_part_in_an_earlier_document(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    docs = []
    for _ in range(60):
        whole = text(60)
        for part in (" ".join(whole.split()[10:50]), whole, whole):
            docs.append((len(docs), f"{text(40)} {part} {text(40)}"))
    got = delete_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: words(r.text) for r in got} == uncut(docs)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, long), (1, long), (None, long), (2, None), (3, ""), (4, "..."), (5, long + " tail"), (5, "another text under the same id")]
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, key int")
    got = sorted(((r.doc_id, r.text, r.key) for r in delete_repeated_passages(df).collect()), key=str)
    assert got == sorted(((i, "tail" if t == long + " tail" else t, 7) for i, t in rows), key=str)
    assert delete_repeated_passages(df.where("doc_id > 99")).count() == 0


def test_stored_documents(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    want = uncut(docs)
    got = {r.doc_id: words(r.text) for r in documents_without_repeats(spark, small).collect()}
    assert len(got) == len(docs)
    assert got == want
