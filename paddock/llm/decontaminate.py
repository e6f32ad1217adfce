"""Finds benchmark passages inside training documents, and removes the documents that hold any.

A window is ten words in a row of a benchmark item; a shorter item is one window.  Every task keeps a
suffix array of its share of the documents: the positions from which only benchmark words follow (no
other can match), sorted by the words that follow.  Binary search then finds all positions of every
window, and neighbouring hits of one item join into the longest verbatim match.

The benchmark is cut into blocks of a fixed size.  Each is broadcast and searched for in all documents
before the next one, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import Words, added, text_slices, widened, words_of
from paddock.session import stored

WINDOW = 10
BLOCK_BYTES = 8_000_000  # benchmark text in one broadcast
FILTER_BITS = 22

FOUND = (
    "n_words long, spans array<struct<start:int,stop:int>>, items array<string>, "
    "passages array<struct<start:int,words:int,item:string>>"
)


class Block:
    """Windows of some benchmark items, sorted, each with the places where it occurs."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        slices = [words_of(data, at) for _, _, data, at in text_slices(texts, 1 << 40)]
        first = slices[0].first if slices else np.zeros(1, int)
        self.words = slices[0].hash if slices else np.zeros(0, np.uint64)
        self.ids, self.first, self.window = ids, first, window
        sizes = np.diff(first)
        length = np.minimum(sizes, window)
        count = np.where(sizes > 0, sizes - length + 1, 0)
        item = np.repeat(np.arange(len(sizes)), count)
        place = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        size = length[item]
        keys = suffix_keys(self.words, place, size, window)
        order = np.lexsort((size, keys))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (size[order][1:] != size[order][:-1])
        self.places = place[order]
        self.from_ = np.append(np.flatnonzero(new), len(order))
        self.low, self.size = keys[order][new], size[order][new]
        self.high = suffix_keys(self.words, self.places[self.from_[:-1]], self.size, window, fill=2**64 - 1)
        self.shortest = int(size.min(initial=window))
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.words >> np.uint64(64 - FILTER_BITS)] = True


def suffix_keys(words: np.ndarray, place: np.ndarray, size: np.ndarray, window: int, fill: int = 0) -> np.ndarray:
    """``size`` words from each place on, as byte strings of equal length that sort word by word."""
    column = np.arange(window)
    index = np.minimum(place[:, None] + column, max(len(words) - 1, 0))
    taken = np.where(column < size[:, None], words[index] if len(words) else np.uint64(0), np.uint64(fill))
    return np.ascontiguousarray(taken.astype(">u8")).view(f"S{8 * window}").ravel()


def positions(words: Words, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(word position, window) of all occurrences, in order of position."""
    total = len(words.hash)
    known = block.known[words.hash >> np.uint64(64 - FILTER_BITS)]
    stops = np.append(np.flatnonzero(~known), total)
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(known)
    follow = np.minimum(stops[np.searchsorted(stops, at)], text_end[at]) - at
    at, follow = at[follow >= block.shortest], follow[follow >= block.shortest]
    keys = suffix_keys(words.hash, at, np.minimum(follow, block.window), block.window)
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    low, high = np.searchsorted(keys, block.low), np.searchsorted(keys, block.high, "right")
    count = high - low
    window = np.repeat(np.arange(len(low)), count)
    where = at[np.repeat(low, count) + np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)]
    fits = where + block.size[window] <= text_end[where] if len(where) else np.zeros(0, bool)
    order = np.lexsort((window[fits], where[fits]))
    return where[fits][order], window[fits][order]


def verbatim(words: Words, block: Block, where: np.ndarray, window: np.ndarray) -> list[tuple[int, int, int]]:
    """(first word, number of words, place in the benchmark) of matches that cannot be extended."""
    found, ends = [], {}
    text = np.searchsorted(words.first, where, "right") - 1
    item_of = np.searchsorted(block.first, block.places, "right") - 1
    for p, w, t in zip(where.tolist(), window.tolist(), text.tolist()):
        places = block.places[block.from_[w] : block.from_[w + 1]]
        if any(ends.get(int(q) - p, -1) >= p + block.size[w] for q in places):
            continue  # inside a match that has been extended already
        best = None
        for k, q in enumerate(places.tolist()):
            item = item_of[block.from_[w] + k]
            left = _common(words.hash[words.first[t] : p][::-1], block.words[block.first[item] : q][::-1])
            right = _common(words.hash[p : words.first[t + 1]], block.words[q : block.first[item + 1]])
            best = max(best or (0, 0, 0, 0), (left + right, -q, left, q - p))
        size, _, left, diagonal = best
        ends[diagonal] = p - left + size
        found.append((p - left, size, p - left + diagonal))
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _search(batches: Iterator[pa.RecordBatch], text: str, sent: Broadcast, without: tuple[str, ...],
            again: bool) -> Iterator[pa.RecordBatch]:
    block: Block = sent.value
    types = {"spans": pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), "items": pa.list_(pa.string()),
             "passages": pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("item", pa.string())]))}
    for batch in batches:
        for row, last, data, at in text_slices(batch.column(text)):
            words = words_of(data, at)
            part = batch.slice(row, last - row)
            out = {k: part.column(k).to_pylist() if again else [[] for _ in range(last - row)] for k in types}
            where, window = positions(words, block)
            doc = np.searchsorted(words.first, where, "right") - 1
            for k in np.unique(doc).tolist():
                mine = doc == k
                base, p, w = int(words.first[k]), where[mine], window[mine]
                stop = np.maximum.accumulate(p + block.size[w])
                new = np.append(True, p[1:] > stop[:-1])
                starts, stops = p[new] - base, stop[np.append(np.flatnonzero(new)[1:] - 1, len(p) - 1)] - base
                out["spans"][k] += [{"start": int(a), "stop": int(b)} for a, b in zip(starts, stops)]
                places = np.concatenate([block.places[block.from_[x] : block.from_[x + 1]] for x in np.unique(w)])
                items = np.unique(np.searchsorted(block.first, places, "right") - 1)
                out["items"][k] += [block.ids[i] for i in items]
                for start, size, q in verbatim(words, block, p, w):
                    item = block.ids[int(np.searchsorted(block.first, q, "right")) - 1]
                    out["passages"][k].append({"start": start - base, "words": size, "item": item})
            new = {"n_words": pa.array(np.diff(words.first))} | {k: pa.array(v, types[k]) for k, v in out.items()}
            yield added(part, new, without)


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, window: int, shortest: int,
                     block_bytes: int) -> Iterator[Block]:
    """The benchmark in blocks of about ``block_bytes``; items without an id or a text take no part."""
    rows = benchmark.select(F.col(item).cast("string").alias("id"), F.col(text).alias("text")).dropna()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    for k in range(n):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).sort("id", "text").toArrow()
        texts = part.column("text").combine_chunks()
        sizes = np.concatenate([np.diff(words_of(d, at).first) for _, _, d, at in text_slices(texts)] or [np.zeros(0, int)])
        keep = np.flatnonzero(sizes >= shortest)
        yield Block(part.column("id").take(pa.array(keep)).to_pylist(), texts.take(pa.array(keep)), window)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, shortest: int = 1, without: tuple[str, ...] = (),
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what it shares with the benchmark.

    Adds ``n_words``; ``spans``, the runs of words inside any window (counted in words, from 0);
    ``items``, the ids of items with a window in the document; and ``passages``, the longest verbatim
    matches.  These replace columns of the same name.  Items of fewer than ``shortest`` words are left
    out.  A null or empty text has no words and shares nothing; repeated rows each get their own answer.
    ``without`` names columns that the result can do without.
    """
    spark: SparkSession = docs.sparkSession
    blocks = benchmark_blocks(benchmark, item, item_text, window, shortest, block_bytes)
    block, again = next(blocks), False
    while True:
        following = next(blocks, None)
        leave = without if following is None else ()
        sent = spark.sparkContext.broadcast(block)
        search = partial(_search, text=text, sent=sent, without=leave, again=again)
        found = docs.mapInArrow(search, widened(docs.schema, FOUND, leave))
        if following is None:
            return found
        docs, block, again = stored(found, "benchmark-hits"), following, True


def hit_words() -> Column:
    """How many words lie inside ``spans``, which may overlap."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    step = lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["upto"]))).alias("n"),
        F.greatest(a["upto"], s["stop"]).alias("upto"))
    return F.aggregate(F.array_sort("spans"), start, step, lambda a: a["n"]).cast("long")


def decontaminate(docs: DataFrame, benchmark: DataFrame, shortest: int = WINDOW, **options) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns only.

    Items of fewer than ``shortest`` words are ignored here: a few common words prove nothing.
    """
    columns = docs.columns
    kept = docs.select(F.struct(*columns).alias("row"), F.col(options.pop("text", "text")).alias("text"))
    clean = find_passages(kept, benchmark, shortest=shortest, **options).where(F.size("spans") == 0)
    return clean.select("row.*")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark, one row per document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"), without=("text",))
    items = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        "passages")
