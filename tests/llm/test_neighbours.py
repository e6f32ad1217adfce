"""Nearest neighbours, against all pairs."""

from __future__ import annotations

import numpy as np

from paddock.llm.neighbours import build_index, cosine, embedding_neighbours, nearest


def exact(ids, vectors, query, k=5):
    score = cosine(np.repeat(vectors[ids == query][:1], len(ids), 0), vectors)
    rows = sorted((-s, i) for i, s in zip(ids.tolist(), score.tolist()) if i != query)
    return [i for _, i in rows[:k]]


def recall(rows, ids, vectors):
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    return np.mean([len(set(found) & set(exact(ids, vectors, q))) / 5 for q, found in got.items()])


def test_stored_embeddings(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = embedding_neighbours(spark, root).collect()
    assert len(found) == 5 * sum(i % 50 == 0 for i in ids.tolist())
    assert recall(found, ids, vectors) >= 0.95
    for r in found[:50]:
        assert abs(r.score - cosine(vectors[ids == r.query_id], vectors[ids == r.vec_id])[0]) < 1e-12


def test_a_crowd_of_near_and_equal_vectors(spark):
    rng = np.random.default_rng(1)
    center = rng.normal(size=16)
    vectors = np.concatenate([rng.normal(size=(1500, 16)), center + 0.01 * rng.normal(size=(800, 16)), np.repeat(center[None], 700, 0)])
    ids = rng.permutation(len(vectors))
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    found = nearest(build_index(df, shard=1000), df.where("vec_id % 20 = 0")).collect()
    assert recall(found, ids, vectors) >= 0.95


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 9), (2, [2.0, 0.0], 9), (3, [0.0, 1.0], 9), (4, None, 9), (5, [0.0, 0.0], 9), (6, [None, 1.0], 9), (7, [float("nan"), 1.0], 9),
            (8, [float("inf"), 1.0], 9), (None, [1.0, 1.0], 9), (9, [1.0, 0.0, 0.0], 9), (2, [2.0, 0.0], 9), (10, [-1e300, 1e-300], 9), (11, [], 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest(build_index(df), df).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    assert {q: sorted(v) for q, v in got.items()} == {
        1: [(1, 2, 1.0), (2, 3, 0.0), (3, 10, -1.0)], 2: [(1, 1, 1.0), (2, 3, 0.0), (3, 10, -1.0)],
        3: [(1, 10, 0.0), (2, 1, 0.0), (3, 2, 0.0)] if cosine(np.array([[0.0, 1.0]]), np.array([[-1e300, 1e-300]]))[0] > 0 else [(1, 1, 0.0), (2, 2, 0.0), (3, 10, 0.0)],
        10: [(1, 3, 0.0), (2, 1, -1.0), (3, 2, -1.0)]}
    assert nearest(build_index(df.where("vec_id > 99")), df).count() == 0
