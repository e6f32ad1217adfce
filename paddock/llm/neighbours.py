"""Approximate nearest neighbours by cosine, with a navigable graph per shard.

Vectors are dealt into shards of a few thousand.  A shard's graph has layers: all vectors at the bottom, and
ever fewer above.  In each layer a vector has links to near vectors in different directions.  Layers are flat
arrays, stored as one row per shard.  A search enters at the top and walks to nearer vectors layer by layer;
many queries walk at the same time.  Each shard answers each block of queries, and the answers are merged.

Equal vectors would only link to each other, so a shard keeps each vector once, with the ids that have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import stored

SHARD = 4096  # vectors in a shard, about
QUERIES = 4096  # queries in a block, about
LINKS = 16  # of a vector in the upper layers; twice as many in the lowest
BEAM = 64  # candidates that a search keeps
SPARSER = 16  # each layer has one in so many of the vectors below it

GRAPH = "dims int, shard int, vectors binary, ids binary, first binary, layers array<struct<nodes:binary, links:binary>>"
ANSWER = "query_id long, vec_id long, score double"


def chosen_links(unit: np.ndarray, nodes: np.ndarray, links: int) -> np.ndarray:
    """(node, link) array of positions in ``nodes``, -1 where a node has fewer.

    Of its nearest vectors a node links to those that are nearer to it than to any link it has already, then to
    the nearest of the others; half of the places are for vectors that link to it, and one is a bridge to
    the next vector in a fixed order, so that every vector can be reached.
    """
    n = len(nodes)
    if n <= 1:
        return np.full((n, 1), -1, np.int32)
    x = unit[nodes]
    width = min(3 * links, n - 1)
    near = np.empty((n, width), np.int32)
    close = np.empty((n, width), np.float32)
    for a in range(0, n, 1024):
        sim = x[a : a + 1024] @ x.T
        sim[np.arange(len(sim)), np.arange(a, a + len(sim))] = -2
        part = np.argpartition(-sim, width - 1, axis=1)[:, :width]
        value = np.take_along_axis(sim, part, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        near[a : a + 1024], close[a : a + 1024] = np.take_along_axis(part, order, 1), np.take_along_axis(value, order, 1)
    half = max(links // 2, 1)
    kept = np.zeros((n, width), bool)
    for a in range(0, n, 512):
        rows = slice(a, min(a + 512, n))
        among = np.einsum("nid,njd->nij", x[near[rows]], x[near[rows]])
        for i in range(width):
            blocked = (kept[rows, :i] & (among[:, i, :i] > close[rows, i, None])).any(1)
            kept[rows, i] = ~blocked & (kept[rows].sum(1) < half)
    order = np.argsort(~kept, axis=1, kind="stable")[:, :half]
    out = np.full((n, links + 1), -1, np.int32)
    out[:, : order.shape[1]] = np.take_along_axis(near, order, 1)
    source, target = np.repeat(np.arange(n), order.shape[1]), out[:, : order.shape[1]].ravel()
    by = np.argsort(target, kind="stable")
    source, target = source[by], target[by]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank < links - half
    out[target[fits], half + rank[fits]] = source[fits]
    out[:, links] = (np.arange(n) + 1) % n
    return out


def search(unit: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, similarity) arrays of the ``beam`` best vectors found for each query, best first."""
    entry = np.repeat(layers[-1][0][:1, None], len(queries), 0)
    for depth in range(len(layers) - 1, -1, -1):
        nodes, links = layers[depth]
        entry, sim = _walk(unit, nodes, links, queries, entry, beam if depth == 0 else min(beam, 8))
    return entry, sim


def _walk(unit: np.ndarray, nodes: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
          beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walks one layer: again and again, each query looks at the links of its best few unvisited candidates."""
    q, beam = len(queries), min(beam, len(nodes))
    at = np.full(len(unit), -1, np.int64)
    at[nodes] = np.arange(len(nodes))
    best = np.full((q, beam), -1, np.int64)
    best[:, : entry.shape[1]] = np.where(entry >= 0, at[entry], -1)[:, :beam]
    x = unit[nodes]
    sim = np.where(best >= 0, np.einsum("qbd,qd->qb", x[best], queries), -3).astype(np.float32)
    seen = np.zeros((q, len(nodes)), bool)
    rows = np.arange(q)[:, None]
    seen[np.broadcast_to(rows, best.shape)[best >= 0], best[best >= 0]] = True
    done = best < 0
    active = np.arange(q)
    step = min(4, beam)
    while len(active):
        open_ = np.where(done[active], -4, sim[active])
        pick = np.argpartition(-open_, step - 1, axis=1)[:, :step]
        live = ~np.take_along_axis(done[active], pick, 1)
        go = live.any(1)
        active, pick, live = active[go], pick[go], live[go]
        if not len(active):
            break
        done[active[:, None], pick] = True
        found = np.where(live[:, :, None], links[best[active[:, None], pick]], -1).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = np.where((found >= 0) & ~seen[active[:, None], found], found, -1)
        new = found >= 0
        seen[np.broadcast_to(active[:, None], found.shape)[new], found[new]] = True
        value = np.full(found.shape, -3, np.float32)
        who = np.broadcast_to(active[:, None], found.shape)[new]
        value[new] = np.einsum("nd,nd->n", x[found[new]], queries[who])
        both = np.concatenate([sim[active], value], 1)
        top = np.argpartition(-both, beam - 1, axis=1)[:, :beam]
        best[active] = np.take_along_axis(np.concatenate([best[active], found], 1), top, 1)
        sim[active] = np.take_along_axis(both, top, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], 1), top, 1)
    order = np.argsort(-sim, axis=1, kind="stable")
    best, sim = np.take_along_axis(best, order, 1), np.take_along_axis(sim, order, 1)
    return np.where(best >= 0, nodes[best], -1), sim


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)  # so that no square overflows or vanishes
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def build_graph(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard's ``vec_id`` and ``vector`` rows, as one row of :data:`GRAPH`."""
    rows = rows.sort_values("vec_id")
    vectors, of = np.unique(np.stack(rows["vector"]), axis=0, return_inverse=True)
    order = np.argsort(of.ravel(), kind="stable")
    first = np.searchsorted(of.ravel()[order], np.arange(len(vectors) + 1))
    unit, rng, layers = _unit(vectors), np.random.default_rng(len(vectors)), []
    nodes = rng.permutation(len(vectors))
    while True:
        links = chosen_links(unit, nodes, 2 * LINKS if not layers else LINKS)
        layers.append({"nodes": nodes.astype(np.int32).tobytes(), "links": links.astype(np.int32).tobytes()})
        if len(nodes) <= SPARSER:
            break
        nodes = nodes[: -(-len(nodes) // SPARSER)]
    return pd.DataFrame([{
        "dims": rows["dims"].iloc[0], "shard": rows["shard"].iloc[0], "vectors": vectors.astype(np.float64).tobytes(),
        "ids": rows["vec_id"].to_numpy(np.int64)[order].tobytes(), "first": first.astype(np.int64).tobytes(), "layers": layers}])


def _answers(batches: Iterator[pa.RecordBatch], k: int, beam: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
            ids, first = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["first"], np.int64)
            layers = []
            for layer in row["layers"]:
                nodes = np.frombuffer(layer["nodes"], np.int32)
                layers.append((nodes, np.frombuffer(layer["links"], np.int32).reshape(len(nodes), -1)))
            asked, queries = np.frombuffer(row["asked"], np.int64), np.frombuffer(row["queries"]).reshape(-1, row["dims"])
            yield _nearest(vectors, ids, first, layers, asked, queries, k, beam)


def _nearest(vectors: np.ndarray, ids: np.ndarray, first: np.ndarray, layers: list, asked: np.ndarray, queries: np.ndarray,
             k: int, beam: int) -> pa.RecordBatch:
    """For each query the ``k`` nearest ids found in a shard, but its own, with their exact cosines."""
    unit, out = _unit(vectors), []
    for a in range(0, len(asked), 1024):
        found, _ = search(unit, layers, _unit(queries[a : a + 1024]), max(beam, k + 1))
        who, at = np.nonzero(found >= 0)
        vector = found[who, at]
        score = cosine(queries[a + who], vectors[vector])
        # every id of a vector scores the same: more than k + 1 of them are never needed
        many = np.minimum(np.diff(first)[vector], k + 1)
        rep = np.repeat(np.arange(len(many)), many)
        id_ = ids[first[vector][rep] + np.arange(len(rep)) - np.repeat(np.cumsum(many) - many, many)]
        who, score = a + who[rep], score[rep]
        fits = id_ != asked[who]
        who, id_, score = who[fits], id_[fits], score[fits]
        order = np.lexsort((id_, -score, who))
        who, id_, score = who[order], id_[order], score[order]
        top = np.arange(len(who)) - np.searchsorted(who, who) < k
        out.append((asked[who[top]], id_[top], score[top]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision."""
    top_a, top_b = np.abs(a).max(1, keepdims=True), np.abs(b).max(1, keepdims=True)
    a, b = a / top_a, b / top_b
    return np.einsum("nd,nd->n", a, b) / (np.sqrt(np.einsum("nd,nd->n", a, a)) * np.sqrt(np.einsum("nd,nd->n", b, b)))


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(vec_id, vector, dims) without rows that have no direction; one row for each id and vector."""
    wide = F.col(vector).cast("array<double>")
    whole = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), wide.alias("vector")).where("vec_id is not null")
    rows = rows.where(F.col("vector").isNotNull() & whole & F.exists("vector", lambda v: v != 0))
    return rows.distinct().withColumn("dims", F.size("vector"))


def build_index(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", shard: int = SHARD) -> DataFrame:
    """The graphs of all vectors, one row per shard.  Vectors of different lengths never share a shard."""
    rows = usable(vectors, id, vector)
    shards = -(-rows.count() // shard) or 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("dims", "shard").applyInPandas(build_graph, GRAPH), "vector-graphs")


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([{"dims": rows["dims"].iloc[0], "asked": rows["vec_id"].to_numpy(np.int64).tobytes(),
                          "queries": np.stack(rows["vector"]).astype(np.float64).tobytes()}])


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding",
            beam: int = BEAM, block: int = QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, but those of its own id.

    Equally near vectors come in order of their ids.  Vectors that are null or zero, or hold a null, a NaN or an
    infinity, have no direction: they are neither searched for nor found.  An id with several different
    vectors counts with its nearest.
    """
    rows = usable(queries, id, vector)
    blocks = -(-rows.count() // block) or 1
    dealt = rows.groupBy("dims", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).alias("block"))
    asked = stored(dealt.applyInPandas(_block, "dims int, asked binary, queries binary"), "query-blocks")
    width = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    pairs = index.join(asked, "dims").repartition(width)  # every shard answers every block of queries
    found = pairs.mapInArrow(partial(_answers, k=k, beam=beam), ANSWER)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(build_index(vectors), vectors.where("vec_id % 50 = 0"))
