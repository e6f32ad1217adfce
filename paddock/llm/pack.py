"""Packs tokenized documents into training sequences of a fixed length.

Documents are tokenized, ended with an end token and, where they are longer than a sequence, cut.  How
well pieces fill sequences depends only on how many pieces there are of each length, so the plan is made
on that count: one number per length, whatever the size of the corpus.  For the longest piece left, the
gap is looked up among the lengths on hand: one piece, two or three that fill it exactly, as often as
there are enough of them.  Pieces without an exact complement are placed by best fit.

Every piece then finds its place from its length and its rank among the pieces of that length.  Ranks
come from a running count within each task's output plus the totals of the outputs before it, so no
task sees all pieces of one length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.words import added, text_slices, widened
from paddock.session import stored

LENGTH = 2048
PLACED = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
END = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
LONG_SPACE = re.compile(r"\s{1000}")


def encoder(folder: str) -> Callable[[str], list[int]]:
    """The byte-level tokenizer of ``byte_bpe_50k`` in ``folder``, without an end token.

    The rank file gives the same ids as the JSON file in a seventh of the time, but its splitting pattern fails on very
    long white space; texts that have it go through the JSON file.  ``<|endoftext|>`` in a text is one token.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    plain = cache(lambda: Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return plain().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def cut_points(n: int, length: int) -> list[int]:
    """Where the pieces of ``n`` tokens begin and end; only the first may be shorter than ``length``."""
    return [0, *range(n % length or length, n + 1, length)]


def _pieces(batches: Iterator[pa.RecordBatch], text: str, folder: str, length: int, end: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(folder)
    seen = np.zeros(length + 1, np.int64)  # pieces of each length so far in this task
    part = TaskContext.get().partitionId()
    for batch in batches:
        for row, last, data, at in text_slices(batch.column(text)):
            rows = []
            for k in range(last - row):
                ids = encode(data[at[k] : at[k + 1]].tobytes().decode("utf-8", "replace"))
                ids.append(end)
                raw = np.array(ids, "<u4")
                cuts = cut_points(len(ids), length)
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((k, i, a, b - a, zlib.crc32(raw[a:b].tobytes()), seen[b - a]))
                    seen[b - a] += 1
            source, piece, start, size, crc, rank = zip(*rows)
            columns = {"piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                       "length": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                       "_part": pa.array([part] * len(size), pa.int32()), "_rank": pa.array(rank, pa.int64())}
            yield added(batch.slice(row, last - row).drop_columns([text]).take(pa.array(source)), columns)


def _most(need: dict[int, int], left: np.ndarray) -> int:
    return min(int(left[x]) // n for x, n in need.items())


def _fill(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three lengths on hand that add up to ``gap``, the longest first."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    here = left[: gap + 1] > 0
    if (pair := _pair(gap, here)) is not None:
        return pair
    for a in np.flatnonzero(here)[::-1].tolist():
        if 3 * a < gap:
            break
        if (pair := _pair(gap - a, here[: gap - a + 1])) is not None:
            return (a, *pair)
    return None


def _pair(total: int, here: np.ndarray) -> tuple[int, int] | None:
    both = np.flatnonzero(here[1:total] & here[1:total][::-1])
    return (int(both[-1]) + 1, total - int(both[-1]) - 1) if len(both) else None


def plan(counts: np.ndarray, length: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of the pieces in a sequence, number of such sequences), using up ``counts[n]`` pieces of n tokens."""
    left, out = counts.astype(np.int64).copy(), []

    def take(pieces: tuple[int, ...]) -> bool:
        need = {x: pieces.count(x) for x in pieces}
        if n := _most(need, left):
            for x, k in need.items():
                left[x] -= n * k
            out.append((pieces, n))
        return n > 0

    for longest in range(length, 0, -1):
        while left[longest]:
            left[longest] -= 1  # so that its own last copy is not taken for its complement
            rest = _fill(length - longest, left)
            left[longest] += 1
            if rest is not None and take((longest, *rest)):
                continue
            pieces, gap = [longest], length - longest
            left[longest] -= 1
            while gap and len(fits := np.flatnonzero(left[1 : gap + 1])):  # the tightest fit for what is left of the gap
                pieces.append(int(fits[-1]) + 1)
                left[pieces[-1]] -= 1
                gap -= pieces[-1]
            for x in pieces:
                left[x] += 1
            take(tuple(pieces))
    return out


def places(made: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For each length and run of ranks: (length, first rank, first sequence, offset), sorted by length and rank."""
    used, rows, sequence = {}, [], 0
    for pieces, n in made:
        offset = 0
        for x in pieces:
            rows.append((x, used.get(x, 0), sequence, offset))
            used[x] = used.get(x, 0) + n
            offset += x
        sequence += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def _placed(batches: Iterator[pa.RecordBatch], table: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    size, first, sequence, offset = table
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
        at = np.empty(len(length), np.int64)
        order = np.argsort(length, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(length[order], prepend=-1)), len(order))
        for a, b in zip(edges, edges[1:]):
            low, high = np.searchsorted(size, length[order[a]]), np.searchsorted(size, length[order[a]], "right")
            at[order[a:b]] = low + np.searchsorted(first[low:high], rank[order[a:b]], "right") - 1
        found = {"sequence_id": pa.array(sequence[at] + rank - first[at]), "offset": pa.array(offset[at])}
        yield added(batch, found, ("_part", "_rank"))


def pack(docs: DataFrame, tokenizer_dir: str, text: str = "text", length: int = LENGTH, end: int = END) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``length`` tokens.

    The columns of ``docs`` but ``text`` come first, then ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, which replace columns of
    the same name.  A null or empty text is the end token alone.  Repeated rows are packed each on its own.
    """
    ddl = "piece int, start long, length long, ids_crc32 long, _part int, _rank long"
    cut = docs.mapInArrow(lambda b: _pieces(b, text, tokenizer_dir, length, end), widened(docs.schema, ddl, (text,)))
    cut = stored(cut, "pieces")
    parts = cut.groupBy("_part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = np.zeros(length + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``length`` rows
        counts[row["length"]] = row["n"]
    table = docs.sparkSession.sparkContext.broadcast(places(plan(counts, length)))
    ranked = cut.join(parts.select("_part", "length", "before"), ["_part", "length"])
    ranked = ranked.select(*[c for c in cut.columns if c != "_rank"], (F.col("_rank") + F.col("before")).alias("_rank"))
    schema = widened(ranked.schema, "sequence_id long, offset long", ("_part", "_rank"))
    packed = ranked.mapInArrow(lambda b: _placed(b, table.value), schema)
    return packed.select(*[c for c in docs.columns if c != text and c not in PLACED], *PLACED)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; the tokenizer lies in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pack(docs, os.environ["TOKENIZER_DIR"])
