"""A Merkle manifest of a dataset, with a proof for every document.

A document's leaf is the digest of its columns.  The leaves of a tree (one for each language, say) stand in the
order of their ids; every eight neighbours become one node, level by level, up to the tree's root.  The roots of
all trees are the leaves of one last tree, whose root stands for the whole dataset.  Whoever has that root can
check a single document with its proof: the digests beside the way from its leaf up to the root.

Proofs are made by pointer jumping.  Each node first knows its parent and the digests beside it.  Joining the nodes
with themselves gives each the proof of the node it points to, and that node's pointer: the distance doubles, so a
tree of eight levels takes three joins.  Leaves come last: each takes over the finished proof of its parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.joins import small
from paddock.session import stored

FAN = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<before string, after string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns: each as its length in UTF-8 bytes, a colon and its value, or ``-`` if it is null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``place`` (from 0, by ``key`` and digest) and ``n`` for the leaves of each ``tree``, without gathering any tree."""
    order = ["tree", "key", "digest"]
    parts = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    parts = stored(parts.select("*", F.spark_partition_id().alias("part"), at.alias("at")), "manifest-leaves")
    spans = parts.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("part")) - F.col("size")
    spans = stored(spans.select("part", "tree", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n")), "manifest-spans")
    return parts.join(small(spans, "length(tree)"), ["part", "tree"]).withColumn("place", F.col("at") + F.col("shift"))


def _runs(nodes: DataFrame, level: int, *kept: str) -> DataFrame:
    """The nodes above ``nodes``: each has the ``run`` of up to eight that it was made of.  A tree's only leaf is its own root."""
    place = F.floor(F.col("place") / FAN).alias("place")
    runs = nodes.groupBy("tree", place).agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "digest", *kept))).alias("run"))
    digest = F.when(F.col("n") == 1, F.col("run.digest")[0]).otherwise(F.sha2(F.array_join("run.digest", ""), 256))
    return runs.select("tree", F.lit(level).alias("level"), "place", F.ceil(F.col("n") / FAN).alias("n"), digest.alias("digest"), "run")


def _levels(leaves: DataFrame, *kept: str) -> list[DataFrame]:
    """All nodes above the leaves, by level; every tree ends in the level where its ``n`` is 1."""
    levels = [stored(_runs(_numbered(leaves), 1, *kept), "manifest-nodes")]
    most = levels[0].agg(F.max("n")).first()[0] or 1
    while most > 1:
        levels.append(stored(_runs(levels[-1].where("n > 1"), len(levels) + 1), "manifest-nodes"))
        most = -(-most // FAN)
    return levels


def _steps(runs: DataFrame) -> DataFrame:
    """Each member of each run, as ``child``, with the digests beside it; a lone leaf has nothing to go through."""
    step = F.struct(F.array_join(F.slice("run.digest", F.lit(1), F.col("i")), "").alias("before"),
                    F.array_join(F.slice("run.digest", F.col("i") + 2, FAN), "").alias("after"))
    lone = (F.col("n") == 1) & (F.size("run") == 1) & (F.col("level") == 1)
    path = F.when(lone, F.array().cast(STEP)).otherwise(F.array(step))
    return runs.select("*", F.posexplode("run").alias("i", "child")).withColumn("path", path).drop("run", "i")


def _node(tree: str = "tree", level: str = "level", place: str = "place") -> Column:
    return F.struct(F.col(tree).alias("tree"), F.expr(level).alias("level"), F.col(place).alias("place"))


def _paths(levels: list[DataFrame], top: list[DataFrame]) -> DataFrame:
    """(id, path, subroot, root) of every node in ``levels``: its finished proof."""
    nothing = F.lit(None).cast("string")
    columns = lambda id, up, path, subroot, root: [id.alias("id"), up.alias("up"), path.alias("path"), subroot.alias("subroot"), root.alias("root")]
    child = lambda: _node("tree", "level - 1", "child.place")
    nodes = _steps(top[0]).select(*columns(F.col("child.node"), _node(), F.col("path"), F.col("child.digest"), nothing))
    for runs in levels[1:] + top[1:]:
        nodes = nodes.union(_steps(runs).select(*columns(child(), _node(), F.col("path"), nothing, nothing)))
    nowhere = F.lit(None).cast("struct<tree string, level int, place bigint>")
    nodes = nodes.union(top[-1].select(*columns(_node(), nowhere, F.array().cast(STEP), nothing, F.col("digest"))))
    nodes, distance = stored(nodes, "manifest-paths"), 1
    while distance < len(levels) + len(top):
        ahead = nodes.where((F.col("id.level") > distance) | (F.col("id.tree") == ""))  # nobody points below
        ahead = ahead.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"), F.col("subroot").alias("s"), F.col("root").alias("r"))
        nodes = nodes.join(small(ahead, "1200 * (1 + size(rest))"), "up", "left").select(
            "id", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.array().cast(STEP))).alias("path"),
            F.coalesce("subroot", "s").alias("subroot"), F.coalesce("root", "r").alias("root"))
        nodes, distance = stored(nodes, "manifest-paths"), 2 * distance
    return nodes.drop("up")


def inclusion_proofs(docs: DataFrame, tree: str = "lang", key: str = "doc_id", columns: Sequence[str] = COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """(``key``, the columns to ``keep``, leaf, subroot, root, path) of every row of ``docs``.

    ``path`` goes from the leaf to the root; each step has the digests before and after the own one.  A null ``tree``
    is a tree of its own and comes first; null keys come first in theirs.  Rows with the same key stand in the order
    of their digests, and each has its proof.  An empty table has no rows and no root.  Other columns take no part.
    """
    kept = F.struct(F.col(key).alias("key"), *(F.col(c).alias(f"kept{k}") for k, c in enumerate(keep)))
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))
    leaves = docs.select(name.alias("tree"), F.col(key).alias("key"), leaf_digest(*columns).alias("digest"), kept.alias("kept"))
    levels = _levels(leaves, "kept")
    roots = levels[0].drop("run").where("n = 1")
    for nodes in levels[1:]:
        roots = roots.union(nodes.drop("run").where("n = 1"))
    top = _levels(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", _node().alias("node")), "node")
    bottom = _steps(levels[0]).withColumn("id", _node()).withColumnRenamed("path", "own")
    found = bottom.drop("digest").join(_paths(levels, top), "id")
    return found.select(
        F.col("child.kept.key").alias(key), *(F.col(f"child.kept.kept{k}").alias(c) for k, c in enumerate(keep)),
        F.col("child.digest").alias("leaf"), "subroot", "root", F.concat("own", "path").alias("path"))


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest leads to along a path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def checked_copy(docs: DataFrame, found: dict[str, str], tree: str = "lang", key: str = "doc_id", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Whether each document of a copy is the published one, by its proof.

    ``found`` names, for columns that may differ, the column with the copy's value.  Returns the key, ``leaf``,
    ``subroot`` and ``root`` as published, ``proof_sha256`` (a digest of the proof's digests), ``folded_root`` (what
    the copy's row leads to) and ``verified``.  Odd rows are treated as by :func:`inclusion_proofs`.
    """
    now = leaf_digest(*(found.get(c, c) for c in columns))
    proofs = inclusion_proofs(docs.withColumn("_now", now), tree, key, columns, ["_now"])
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        key, "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded("_now", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
