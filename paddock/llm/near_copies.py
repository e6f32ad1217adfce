"""Groups documents that are nearly the same text in the same order.

Each text becomes the sequence of its runs of five words.  A run that comes again is labelled with its
occurrence, so every labelled run is unique.  A sketch takes the three labelled runs that a hash function puts
first, and keeps them in the order of the text: texts share it only if they share all three and their order.
Texts with a common sketch are candidates, and each first meets one pivot of every sketch.  Each text also
has a parity: a bit for each of 256 classes of runs, set if it has an odd number of them.  Two parities differ in no
more bits than the texts have different runs, so pairs that differ in too many are passed over without any loss.
For the others, the two sequences are aligned inside the band that the wanted similarity leaves open.  Links that
hold are joined into groups.  Where a sketch still holds several groups, its texts are compared with all texts of
other groups that have one of their rarest runs.  Two texts without such a run in common cannot be similar enough,
so no link is left out, and texts that share only a template do not meet.

Equal texts are one class from the start, and only one of them is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.joins import small
from paddock.llm.words import BASE, Words, mixed, text_slices, words_of
from paddock.session import stored

RUN = 5  # words
SIMILARITY = 0.8
COUNTERS = 1 << 20  # runs are counted by the remainder of their hash
LINKS_A_TASK = 1_000_000
LEAST_RUNS = 3  # in a sketch; with fewer, a line that many texts share is often a sketch by itself
SKETCHES = 19  # of texts with similarity 0.8, one in a million pairs has no common sketch
PARITY = [f"parity{k}" for k in range(4)]  # 64 bits each


SKETCHED = "id long, size long, sketches array<long>, " + ", ".join(f"{c} long" for c in PARITY)


def labelled_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the labelled runs of all texts, in order; text k has those from first[k] to first[k + 1].

    A text of one to four words is a single run.
    """
    n = np.diff(words.first)
    count = np.where(n > 0, np.maximum(n - RUN + 1, 1), 0)
    first = np.append(0, np.cumsum(count))
    text = np.repeat(np.arange(len(n)), count)
    place = np.arange(first[-1]) - first[text] + words.first[text]
    end = words.first[1:][text]
    runs = np.zeros(len(place), np.uint64)
    for i in range(RUN):
        at = place + i
        runs = (runs + np.where(at < end, words.hash[np.minimum(at, len(words.hash) - 1)], 0)) * np.uint64(BASE)
    own = mixed(runs + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))  # the same run in another text is another value
    ordered = np.sort(own)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(again):
        spots = np.flatnonzero(again[np.minimum(np.searchsorted(again, own), len(again) - 1)] == own)
        order = spots[np.argsort(own[spots], kind="stable")]
        value = own[order]
        runs[order] += (np.arange(len(order)) - np.searchsorted(value, value)).astype(np.uint64)
    return mixed(runs), first


def sketches(runs: np.ndarray, first: np.ndarray, number: int = SKETCHES) -> np.ndarray:
    """(text, sketch) array for the texts that have runs."""
    some = np.flatnonzero(np.diff(first))
    start, count = first[some], np.diff(first)[some]
    out = np.zeros((len(some), number), np.int64)
    last = np.uint64(2**64 - 1)
    for j in range(number):
        value = (runs ^ np.uint64((j + 1) * BASE % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(32)
        places = []
        for _ in range(LEAST_RUNS):
            least = np.minimum.reduceat(value, start) if len(start) else value
            hit = np.flatnonzero(value == np.repeat(least, count))
            hit = hit[np.searchsorted(hit, start)]
            places.append(hit)
            value[hit] = last
        chosen = np.full(len(some), j, np.uint64)
        before = -1
        for place in np.sort(places, axis=0):
            chosen = np.where(place == before, chosen, (chosen + runs[place]) * np.uint64(BASE))
            before = place
        out[:, j] = mixed(chosen).view(np.int64)
    return out


def parities(runs: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The parity of each text that has runs, as one array for each 64 bits."""
    start = first[:-1][np.diff(first) > 0]
    part, bit = runs >> np.uint64(62), np.uint64(1) << (runs >> np.uint64(56) & np.uint64(63))
    bits = [np.where(part == k, bit, np.uint64(0)) for k in range(len(PARITY))]
    return [(np.bitwise_xor.reduceat(x, start) if len(start) else x).view(np.int64) for x in bits]


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """How much of two sequences of unique values aligns: shared values in common order, over all values.

    Values may be shifted by no more than ``similarity`` allows; beyond it the answer may be too low.
    """
    band = (len(a) + len(b)) * (1 - similarity) / (1 + similarity)
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    size = len(to)
    if size / max(len(a) + len(b) - size, 1) >= similarity and (np.diff(to) < 0).any():
        tails: list[int] = []  # longest increasing part
        for x in to.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        size = len(tails)
    return size / max(len(a) + len(b) - size, 1)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column("text")):
            runs, first = labelled_runs(words_of(data, at))
            some = np.flatnonzero(np.diff(first))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * SKETCHES, pa.int32()), pa.array(sketches(runs, first).ravel()))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").slice(row, last - row).take(pa.array(some)),
                "size": pa.array(np.diff(first)[some]), "sketches": lists} | dict(zip(PARITY, map(pa.array, parities(runs, first)))))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column("text")):
            runs, first = labelled_runs(words_of(data, at))
            short = (runs >> np.uint64(32)).astype(np.uint32)
            parts = [short[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(row, last - row), "runs": pa.array(parts, pa.binary())})


def _compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for k, (a, b) in enumerate(zip(batch.column("runs"), batch.column("other_runs"))):
            a, b = (np.frombuffer(x.as_py(), np.uint32) for x in (a, b))
            if aligned(a, b, similarity) >= similarity:
                keep.append(k)
        yield batch.select(["id", "other"]).take(pa.array(keep, pa.int64()))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each id of this task's links, beside the smallest one that these links connect it with."""
    parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    ids, ends = np.unique(np.concatenate([np.zeros(0, np.int64), *(x for part in parts for x in part)]), return_inverse=True)
    a, b, at = [], [], 0
    for x, y in parts:
        a.append(ends[at : at + len(x)])
        b.append(ends[at + len(x) : at + len(x) + len(y)])
        at += len(x) + len(y)
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, further := root[root]):
            root = further
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    hang = root != np.arange(len(ids))
    yield pa.RecordBatch.from_pydict({"a": pa.array(ids[hang]), "b": pa.array(ids[root[hang]])})


def components(links: DataFrame, links_a_task: int = LINKS_A_TASK) -> DataFrame:
    """(id, group): the smallest id that each linked id is connected with.  ``links`` has ``id`` and ``other``.

    Each task first joins the links that it has, about ``links_a_task`` of them.  What spreads over several tasks
    comes together in rounds: each ties the larger neighbours of an id to its smallest one, then the smaller; paths
    get shorter by a constant factor until every id hangs on the smallest of its group and on nothing else.
    """
    tasks = 1 + links.count() // links_a_task
    edges = links.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
    while True:
        edges = stored(edges.coalesce(tasks).mapInArrow(_stars, "a long, b long"), "links")
        ends = edges.selectExpr("a as id", "1 as up", "0 as down").union(edges.selectExpr("b", "0", "1"))
        ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if tasks == 1 or ends.where("up + down > 1 and up > 0").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        far = far.where("a > b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = near.union(least.select("a", F.col("m").alias("b"))).distinct()


def alike(similarity: float) -> Column:
    """Whether sizes and parities allow the similarity; true for every pair of texts that have it."""
    different = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in PARITY)
    most = (F.col("size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (different <= most) & (F.abs(F.col("size") - F.col("other_size")) <= most)


def pivot_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """(id, other): documents and the pivots of their sketches, the same for as many sketches as possible."""
    keyed = members.select("id", "size", *PARITY, F.explode("sketches").alias("key"))
    picks = [F.min_by(c, F.xxhash64("id")).alias(f"other_{c}") for c in ("id", "size", *PARITY)]
    pairs = keyed.join(keyed.groupBy("key").agg(*picks), "key").where((F.col("id") != F.col("other_id")) & alike(similarity))
    pairs = stored(pairs.select(F.greatest("id", "other_id").alias("id"), F.least("id", "other_id").alias("other")), "near-pairs")
    return pairs.distinct()


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        runs = np.frombuffer(b"".join(batch.column("runs").to_pylist()), np.uint32)
        total += np.bincount(runs % COUNTERS, minlength=COUNTERS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"counter": pa.array(some), "n": pa.array(total[some])})


def _rare_runs(batches: Iterator[pa.RecordBatch], counts: Broadcast, similarity: float) -> Iterator[pa.RecordBatch]:
    """The rarest runs of each text, as many as it takes to hold one of any text with the similarity."""
    for batch in batches:
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in batch.column("runs")]
        size = np.array([len(x) for x in parts], np.int64)
        runs, text = np.concatenate([np.zeros(0, np.uint32), *parts]), np.repeat(np.arange(len(parts)), size)
        order = np.lexsort((runs, counts.value[runs % COUNTERS], text))
        rank = np.arange(len(runs)) - np.repeat(np.cumsum(size) - size, size)
        keep = rank <= size[text] * (1 - similarity) + 1e-6
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id").take(pa.array(text[keep])), "run": pa.array(runs[order][keep].astype(np.int64)),
            "rank": pa.array(rank[keep])})


def rare_runs(members: DataFrame, groups: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """(id, run, rank, size and parity): the rarest runs of all texts that share a sketch with another group.

    In any one order of all runs, two similar texts have a common run among the first of each; with the rarest
    runs first, few other texts have it.
    """
    keyed = in_groups(members, groups).select("id", "group", F.explode("sketches").alias("key"))
    wanted = stored(in_several_groups(keyed, "key").select("id").distinct(), "open-texts")
    texts = runs.join(small(wanted), "id")
    counted = texts.select("runs").mapInArrow(_run_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    sent = members.sparkSession.sparkContext.broadcast(counts)
    rare = texts.select("id", "runs").mapInArrow(partial(_rare_runs, counts=sent, similarity=similarity), "id long, run long, rank long")
    return stored(rare.join(small(members.select("id", "size", *PARITY)), "id"), "rare-runs")


def in_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the ``group`` of their ``id``."""
    return rows.join(small(groups), "id", "left").withColumn("group", F.coalesce("group", "id"))


def in_several_groups(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in more than one group."""
    keys = rows.groupBy(key).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return rows.join(keys.select(key), key)


def rare_run_pairs(rare: DataFrame, groups: DataFrame, similarity: float, every: bool) -> DataFrame:
    """(id, other): documents of different groups that have a rare run in common and may be similar enough.

    Without ``every``, only pairs with one document of each run, which differs from run to run."""
    rare = stored(in_several_groups(in_groups(rare, groups), "run"), "shared-rare-runs")
    columns = [c for c in rare.columns if c != "run"]
    if every:
        other = rare.select("run", *(F.col(c).alias(f"other_{c}") for c in columns))
    else:
        other = rare.groupBy("run").agg(*(F.min_by(c, F.xxhash64("id", "run")).alias(f"other_{c}") for c in columns))
    least = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6  # common runs
    early = (F.col("rank") + least <= F.col("size")) & (F.col("other_rank") + least <= F.col("other_size"))
    once = F.col("id") > F.col("other_id") if every else F.lit(True)
    pairs = rare.join(other, "run").where(once & (F.col("group") != F.col("other_group")) & early & alike(similarity))
    return stored(pairs.select(F.greatest("id", "other_id").alias("id"), F.least("id", "other_id").alias("other")), "rare-pairs").distinct()


def similar_pairs(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The (id, other) in ``pairs`` whose sequences are similar enough.

    Only the sequences of texts in pairs move; they are shuffled and not broadcast, as they would fill the driver."""
    pairs = stored(pairs, "pairs-to-compare")
    ids = pairs.select("id").union(pairs.select("other")).distinct()
    own = runs.join(small(ids), "id")
    other = own.select(F.col("id").alias("other"), F.col("runs").alias("other_runs"))
    both = pairs.join(own, "id").join(other, "other").select("id", "other", "runs", "other_runs")
    return stored(both.mapInArrow(partial(_compared, similarity=similarity), "id long, other long"), "near-links")


def near_groups(texts: DataFrame, ids: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, group): the smallest id of the group of each text that has near copies with larger ids.

    ``texts`` has ``id`` and ``text``; only those in ``ids`` are compared.
    """
    found = texts.mapInArrow(_sketched, SKETCHED).join(ids, "id", "left_semi")
    found = stored(found.dropDuplicates(["id", "sketches"]), "sketches")
    keyed = found.select("id", F.explode("sketches").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    wanted = stored(keyed.join(shared.select("key"), "key").select("id").distinct(), "candidate-texts")
    members = stored(found.join(small(wanted), "id"), "sketch-members")
    runs = stored(texts.join(small(wanted), "id").select("id", "text").mapInArrow(_sequences, "id long, runs binary"), "sequences")
    links = lambda pairs: similar_pairs(pairs, runs, similarity)
    groups = components(links(pivot_pairs(members, similarity)))
    rare = rare_runs(members, groups, runs, similarity)
    for every in (False, True):  # the first joins large groups, so that few pairs are left for the second
        found = links(rare_run_pairs(rare, groups, similarity, every))
        groups = components(groups.toDF("id", "other").union(found))
    return groups


def group_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """(id, text_id, group_id) of every row: the smallest id with the same text, and the smallest in its group.

    A null text equals an empty one, and texts without words are only near their equals.  Rows with a null id
    take no part.  Rows with equal ids are one document, near whatever any of them is near.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).where("id is not null")
    keyed = rows.select("id", F.xxhash64("text").alias("key"), F.hash("text").alias("check"))
    equal = keyed.groupBy("key", "check").agg(F.min("id").alias("text_id"))
    known = stored(keyed.join(equal, ["key", "check"]).select("id", "text_id"), "equal-texts")
    groups = near_groups(rows, known.select(F.col("text_id").alias("id")).distinct(), similarity)
    groups = groups.select(F.col("id").alias("text_id"), "group")
    return known.join(groups, "text_id", "left").select("id", "text_id", F.coalesce("group", "text_id").alias("group_id"))


def one_of_each_group(docs: DataFrame, text: str = "text", id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """The documents that have the smallest id of their group, and rows without an id."""
    groups = group_copies(docs, text, id, similarity)
    gone = stored(groups.where("id != group_id").select(F.col("id").alias("_gone")).distinct(), "copies")
    return docs.join(small(gone), F.col(id).cast("long") == F.col("_gone"), "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document."""
    groups = group_copies(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), "text_id", "group_id")
