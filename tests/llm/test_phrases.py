"""Phrases, against counting them all in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from paddock.llm import phrases
from paddock.llm.phrases import Subtree, collocations, document_phrases


def plain(docs, least=30, best=2000):
    counts, total = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts.setdefault(lang, Counter()).update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in chosen.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(a, inside.get(p[i : i + k], 0))
        rows = []
        for p, a in chosen.items():
            if 100 * inside.get(p, 0) >= 80 * a:
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best])]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def made_texts(seed=3):
    rng = random.Random(seed)
    common = ["Of the", "New York City", "a b c d", "é à", "x\x00y z", "on"]
    text = lambda: "".join(rng.choice(common + ["w%d" % rng.randrange(40)]) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(60))
    return [(rng.choice(["en", "en", "de", None, "und"]), text()) for _ in range(150)]


def test_counts_and_scores(spark):
    docs = made_texts() + [("en", None), ("en", ""), (None, None), ("fr", "!!"), ("en", "New York City " * 20_000)]
    df = spark.createDataFrame([(*d, 7) for d in docs], "lang string, text string, phrase int").repartition(5)
    assert found(collocations(df)) == plain(docs)
    assert found(collocations(df, best=7)) == plain(docs, best=7)
    assert collocations(df.limit(0)).count() == 0


def test_bursting_and_sorted_runs(spark, monkeypatch):
    for name, value in (("BURST", 5), ("ENTRIES", 40), ("SLICE_BYTES", 3000), ("FILTER_BITS", 6)):
        monkeypatch.setattr(phrases, name, value)
    docs = made_texts(9)
    df = spark.createDataFrame(docs, "lang string, text string")
    assert found(collocations(df, least=10)) == plain(docs, 10)


def test_trie_counts_all_phrases():
    rng = np.random.default_rng(1)
    trie, want = Subtree(), Counter()
    for size in (3, 4, 3, 4):
        rows = rng.integers(0, 40, (20_000, size)).astype(">u8")
        trie.add(rows)
        want.update(map(bytes, rows))
    assert dict(trie.entries()) == want and trie.size == len(want) and trie.counts is None


def test_stored_documents(spark, small):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert found(document_phrases(spark, small)) == plain(docs)


def test_entries_leave_before_they_fill_the_memory():
    # Made-up words that hardly repeat, so that every pair is a new entry.
    words = np.random.default_rng(1).integers(0, 1 << 40, 900_000)
    texts = [" ".join(map(str, words[k : k + 1000])) for k in range(0, len(words), 1000)]
    batches = iter(pa.table({"lang": ["en"] * len(texts), "text": texts}).to_batches(50))
    every = SimpleNamespace(value=np.full(1 << (phrases.FILTER_BITS - 6), -1, np.int64).view(np.uint64))
    next(phrases._phrases(batches, [2], 1, every, 0))
    assert sum(b.num_rows for b in batches) > 300
