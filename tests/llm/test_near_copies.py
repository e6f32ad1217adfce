"""Near copies, against comparing all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from paddock.llm.near_copies import aligned, components, document_groups, group_copies, one_of_each_group

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    w, seen, out = WORD.findall(text.lower()), {}, []
    for k in range(max(len(w) - 4, min(len(w), 1))):
        g = tuple(w[k : k + 5])
        seen[g] = seen.get(g, 0) + 1
        out.append((g, seen[g]))
    return out


def similarity(a, b):
    """Longest common subsequence over all shingles, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1] / max(len(a) + len(b) - row[-1], 1)


def grouped(links, ids):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_edited_copies(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    docs = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                k = rng.randrange(len(copy))
                copy[k : k + 1] = rng.choice([[], [word()], [copy[k], word()]])
            docs.append((len(docs) * 3, " ".join(copy)))
    docs += [(999, docs[0][1]), (1000, docs[0][1] + " !"), (1001, " ".join(docs[-1][1].split()[::-1]))]
    runs = {i: shingles(t) for i, t in docs}
    links = [(i, j) for i, _ in docs for j, _ in docs if i < j and similarity(runs[i], runs[j]) >= 0.8]
    got = {r.id: r.group_id for r in group_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == grouped(links, [i for i, _ in docs])


def test_copies_of_texts_with_a_common_template(spark):
    rng, new = random.Random(8), itertools.count()
    template, docs = [f"t{k}" for k in range(170)], []
    for _ in range(1500):
        base = template + [f"n{next(new)}" for _ in range(30)]
        copy = list(base)
        for k in range(4):
            copy[10 + 40 * k + rng.randrange(30)] = f"n{next(new)}"
        docs += [(len(docs), " ".join(base)), (len(docs) + 1, " ".join(copy))]
    got = {r.id: r.group_id for r in group_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i, _ in docs}


def test_alignment_follows_the_order():
    a = np.arange(100, dtype=np.uint32)
    assert aligned(a, a) == 1 and aligned(a, a[::-1]) < 0.8 and aligned(a, np.delete(a, [5, 50])) == 0.98
    assert aligned(a, np.r_[a[50:], a[:50]]) < 0.8 and aligned(a, a[:10]) == 0 and aligned(a, np.r_[a[:95], a[99:], a[95:99]]) == 99 / 101


def test_components(spark):
    rng = random.Random(2)
    links = [(k, k + 1) for k in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)] + [(500, k) for k in range(400, 480)]
    links = [(a, b) for a, b in links if a != b]
    ids = sorted({i for link in links for i in link})
    want = grouped(links, ids)
    for links_a_task in (20, 1_000_000):
        got = [(r.id, r.group) for r in components(spark.createDataFrame(links, "id long, other long"), links_a_task).collect()]
        assert sorted(got) == sorted((i, g) for i, g in want.items() if i != g)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "..."), (4, "one two"), (5, "One, two."), (6, "one"), (None, "one"), (7, "a " * 50_000), (8, "a " * 50_000 + "b"), (9, "one"), (9, "one")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int")
    got = {(r.id, r.group_id) for r in group_copies(df).collect()}
    assert got == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7), (8, 7), (9, 6)}
    assert sorted(r.doc_id or 0 for r in one_of_each_group(df).collect()) == [0, 1, 3, 4, 6, 7]
    assert group_copies(df.where("doc_id > 99")).count() == 0


def test_stored_documents(spark, small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    runs = {i: set(shingles(t)) for i, t in docs.items()}
    close = [(i, j) for i in docs for j in docs if i < j and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]) > 0]
    got = {r.doc_id: r.group_id for r in document_groups(spark, small).collect()}
    assert got == grouped(close, docs)
