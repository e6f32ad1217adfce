"""Merkle manifests, against a plain walk over the tree."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from paddock.llm.manifest import checked_copy, folded, inclusion_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves):
    """(root, proof of every leaf): each proof lists the digests before and after, level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, k in zip(proofs, at):
            run = level[k // 8 * 8 : k // 8 * 8 + 8]
            proof.append(("".join(run[: k % 8]), "".join(run[k % 8 + 1 :])))
        level, at = [digest("".join(level[k : k + 8])) for k in range(0, len(level), 8)], [k // 8 for k in at]
    return level[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, path) of every row."""
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0], leaf_of(row)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    climbed = [climb([leaf for *_, leaf in sorted(trees[lang])]) for lang in order]
    root, above = climb([subroot for subroot, _ in climbed])
    return [(key, leaf, subroot, root, proof + rest) for lang, (subroot, proofs), rest in zip(order, climbed, above)
            for (_, key, leaf), proof in zip(sorted(trees[lang]), proofs)]


def built(df):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in inclusion_proofs(df).collect()), key=repr)


def made(n):
    return [(k * 7 % n, f"s{k % 3}", ["en", "en", "en", "de", None][k % 5] if k % 97 else f"x{k}", k, f"Text {k}é") for k in range(n)]


def test_trees_of_many_sizes(spark):
    for rows in (made(700), made(9)[:1], [(k, None, "en", None, None) for k in range(65)], [(k, "s", f"l{k:03}", 1, "") for k in range(70)]):
        assert built(spark.createDataFrame(rows, SCHEMA)) == sorted(expected(rows), key=repr)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, "", "", 0, ""), (5, "a", "en", 1, "x"), (5, "a", "en", 1, "x"), (5, "b", "en", 1, "y"), (6, "a", "en", 1, "z" * 2_000_000)]
    df = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA + ", tree string, place int")
    assert built(df) == sorted(expected(rows), key=repr)
    assert inclusion_proofs(df.limit(0)).count() == 0


def test_changed_documents_are_found(spark):
    rows = made(100)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("copied", F.when(F.col("doc_id") % 10 == 3, "changed").otherwise(F.col("text")))
    got = checked_copy(df, {"text": "copied"}).collect()
    assert {r.doc_id for r in got if not r.verified} == {r[0] for r in rows if r[0] % 10 == 3}
    assert all((r.folded_root == r.root) == r.verified for r in got)
    proof = {r[0]: r[4] for r in expected(rows)}
    assert all(r.proof_sha256 == digest("".join(a + b for a, b in proof[r.doc_id])) for r in got)


def test_fold(spark):
    row = spark.sql("select 'b' as leaf, array(named_struct('before', 'a', 'after', 'c')) as path").select(folded("leaf", "path").alias("x")).first()
    assert row.x == digest("abc")
