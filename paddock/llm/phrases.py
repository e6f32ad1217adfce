"""Finds phrases whose words stand together more often than their parts would suggest.

Phrases of two to four words are counted over all texts of a language.  A phrase can only be frequent if all its parts
are, so words are counted first, then pairs of frequent words, then longer phrases made of frequent pairs.  What is
frequent travels to the tasks as a bit map of fixed size.  It may let a rare phrase through, but stops no frequent one.

Each task counts in a trie over word ids.  A subtree begins as one hash container; when that has grown too large, it
bursts into a subtree for each next word.  When the whole trie has grown too large, its largest subtrees are written
out as sorted runs, so a task's memory is bounded.  Spark deals the runs out by the first words of their phrases and
adds up equal ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.words import BASE, mixed, text_slices, word_hashes
from paddock.session import stored

LONGEST = 4  # words
LEAST = 30  # occurrences of a phrase
BEST = 2000  # phrases of each language
SCALE = 2_000_000  # scores go up to half of it
NO_LANGUAGE = "und"
BURST = 20_000  # entries of a hash container
ENTRIES = 500_000  # of a task's trie, about 100 MB
FILTER_BITS = 26  # 8 MB
SLICE_BYTES = 2_000_000  # of texts at a time; their arrays take about fifty times as much

BLANK, BREAK = b" \t", b".,;:!?\n\v\f\r"
KIND = np.array([1 if b in BLANK else 2 if b in BREAK else 0 for b in range(256)], np.uint8)
LOWERED = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACED = bytes(32 if KIND[b] else LOWERED[b] for b in range(256))


def word_ids(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit id of each word in lower-cased bytes; a seed gives each byte another value."""
    codes = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    return word_hashes(np.where(np.cumsum(inside[:-1]) > 0, codes[data], np.uint64(0)), start, end)


def _languages(batch: pa.RecordBatch) -> list[str]:
    return batch.column("lang").to_pylist()


def _words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in this task's texts; a word may come more than once."""
    counts: dict[str, Counter] = {}

    def written() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            words, size = list(found), np.array([len(w) for w in found], np.int64)
            end = np.cumsum(size + 1) - 1
            data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
            for k in range(0, len(words), 100_000):
                a, b = end[k] - size[k], end[min(k + 100_000, len(words)) - 1]
                ends = end[k : k + 100_000] - a
                ids = word_ids(data[a : b + 1], ends - size[k : k + 100_000], ends, seed)
                part = words[k : k + 100_000]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(part)), "phrase": _binary(ids[:, None]),
                    "word": pa.array(part, pa.binary()).cast(pa.string()), "n": pa.array([found[w] for w in part], pa.int64())})

    for batch in batches:
        langs = _languages(batch)
        for row, last, data, at in text_slices(batch.column("text"), SLICE_BYTES):
            for lang, a, b in zip(langs[row:last], at, at[1:]):
                counts.setdefault(lang, Counter()).update(data[a:b].tobytes().translate(SPACED).split())
            if sum(map(len, counts.values())) > ENTRIES:
                yield from written()
                counts.clear()
    yield from written()


def _binary(ids: np.ndarray) -> pa.Array:
    """Rows of word ids as binary values, first word first."""
    data = np.ascontiguousarray(ids.astype(">u8"))
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * (8 * ids.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def slots(lang: str, ids: np.ndarray) -> np.ndarray:
    """Where the bit map has the bit of each row of word ids."""
    out = np.full(len(ids), int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8]), np.uint64)
    for column in ids.T:
        out = mixed(out + column.astype(np.uint64)) * np.uint64(BASE)
    return out >> np.uint64(64 - FILTER_BITS)


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(_languages(batch), object)
        for lang in set(langs):
            rows = batch.column("phrase").take(pa.array(np.flatnonzero(langs == lang))).to_pylist()
            slot = slots(lang, np.frombuffer(b"".join(rows), ">u8").reshape(len(rows), -1))
            bits = np.uint64(1) << (slot & np.uint64(63))
            yield pa.RecordBatch.from_pydict({"cell": pa.array((slot >> np.uint64(6)).astype(np.int64)), "bits": pa.array(bits.view(np.int64))})


def bit_map(phrases: DataFrame) -> Broadcast:
    """Phrases of equal length as a bit map; it has 8 MB, however many they are."""
    cells = phrases.select("lang", "phrase").mapInArrow(_set_bits, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(out.view(np.uint64))


class Subtree:
    """Counts of phrases that begin alike: a hash container, or after a burst a subtree for each next word."""

    __slots__ = ("counts", "next", "size")

    def __init__(self) -> None:
        self.counts: Counter | None = Counter()
        self.next: dict[bytes, Subtree] = {}
        self.size = 0

    def add(self, phrases: np.ndarray) -> int:
        """Counts rows of word ids (big-endian); returns the number of new entries."""
        before = self.size
        if not len(phrases):
            return 0
        if self.counts is not None:
            width = 8 * phrases.shape[1]
            self.counts.update(np.ascontiguousarray(phrases).view(f"V{width}").ravel().tolist() if width else [b""] * len(phrases))
            self.size = len(self.counts)
            if self.size > BURST:
                self.burst()
        elif not phrases.shape[1]:
            self.size += self.next.setdefault(b"", Subtree()).add(phrases)
        else:
            phrases = phrases[np.argsort(phrases[:, 0], kind="stable")]
            edges = np.flatnonzero(phrases[1:, 0] != phrases[:-1, 0]) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(phrases)]):
                self.size += self.next.setdefault(phrases[a, :1].tobytes(), Subtree()).add(phrases[a:b, 1:])
        return self.size - before

    def burst(self) -> None:
        counts, self.counts = self.counts, None
        for key, n in counts.items():
            child = self.next.setdefault(key[:8], Subtree())
            child.counts[key[8:]] = n
            child.size += 1

    def entries(self, begin: bytes = b"") -> Iterator[tuple[bytes, int]]:
        if self.counts is not None:
            yield from ((begin + key, n) for key, n in self.counts.items())
        for word, child in self.next.items():
            yield from child.entries(begin + word)


def _runs(tries: dict[str, Subtree], most: int) -> Iterator[pa.RecordBatch]:
    """Takes the largest subtrees out of the tries, until no more than ``most`` entries are left, as sorted runs."""
    left = sum(trie.size for trie in tries.values())
    for lang, trie in sorted(tries.items(), key=lambda item: -item[1].size):
        if left <= most:
            return
        gone, begins = [], sorted(trie.next, key=lambda word: -trie.next[word].size)
        if trie.counts is not None:
            gone, left = [*trie.entries()], left - trie.size
            tries[lang] = Subtree()
        for word in begins:
            if left <= most:
                break
            child = trie.next.pop(word)
            gone += child.entries(word)
            left, trie.size = left - child.size, trie.size - child.size
        gone.sort()
        for k in range(0, len(gone), 100_000):
            phrases, n = zip(*gone[k : k + 100_000])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n)), "phrase": pa.array(phrases, pa.binary()), "n": pa.array(n, pa.int64())})


def pieces_of_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, piece) of the words in texts that begin at ``at``; a piece ends with its text or at punctuation."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = KIND[data] == 0
    begins, ends = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    cuts = at[(at > 0) & (at < len(data))]
    cuts = cuts[inside[cuts + 1] & inside[cuts]]  # two texts meet inside what looks like one word
    begins[cuts] = ends[cuts] = True
    start = np.flatnonzero(begins)
    breaks = np.sort(np.concatenate([np.flatnonzero(KIND[data] == 2), at]))
    return start, np.flatnonzero(ends), np.searchsorted(breaks, start, "right")


def _phrases(batches: Iterator[pa.RecordBatch], lengths: list[int], known: int, frequent: Broadcast, seed: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the phrases of some ``lengths`` whose parts of ``known`` words may all be frequent."""
    tries: dict[str, Subtree] = {}
    for batch in batches:
        langs = _languages(batch)
        for row, last, data, at in text_slices(batch.column("text"), SLICE_BYTES):
            start, end, piece = pieces_of_words(data, at)
            ids = word_ids(np.frombuffer(data.tobytes().translate(LOWERED), np.uint8), start, end, seed)
            text = np.searchsorted(at, start, "right") - 1 + row
            of_text = np.array(langs[row:last], object)
            for lang in set(of_text):
                here = np.flatnonzero(of_text[text - row] == lang)
                own, part = ids[here], piece[here]
                run = lambda size: np.lib.stride_tricks.sliding_window_view(own, size) if len(own) >= size else np.zeros((0, size), np.uint64)
                slot = slots(lang, run(known))
                ok = (frequent.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                for size in lengths:
                    n = max(len(own) - size + 1, 0)
                    keep = part[:n] == part[len(part) - n :]
                    for k in range(size - known + 1):
                        keep &= ok[k : k + n]
                    tries.setdefault(lang, Subtree()).add(run(size)[keep].astype(">u8"))
            if sum(trie.size for trie in tries.values()) > ENTRIES:
                yield from _runs(tries, ENTRIES // 2)
    yield from _runs(tries, 0)


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(words, phrases): all words as (lang, phrase, word, n), and (lang, phrase, n) of all frequent phrases, words included.

    ``phrase`` has eight bytes for each word.
    """
    seed = 0
    while True:
        words = docs.mapInArrow(partial(_words, seed=seed), "lang string, phrase binary, word string, n long")
        words = words.groupBy("lang", "phrase").agg(F.min("word").alias("word"), F.max("word").alias("other"), F.sum("n").alias("n"))
        words = stored(words, "words")
        if words.where("word != other").isEmpty():
            break
        seed += 1  # two words have the same id: give all words other ids
    words = words.drop("other")
    found = [words.where(F.col("n") >= least).drop("word")]
    for lengths in ([2], [*range(3, LONGEST + 1)]):
        frequent = bit_map(found[-1])
        runs = docs.mapInArrow(partial(_phrases, lengths=lengths, known=len(found), frequent=frequent, seed=seed), "lang string, phrase binary, n long")
        runs = runs.withColumn("begin", F.substring("phrase", 1, 16)).repartition("lang", "begin")
        merged = runs.groupBy("lang", "begin", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        found.append(stored(merged.select("lang", "phrase", "n"), "phrases"))
        frequent.unpersist()
    return words, found[0].union(found[1]).union(found[2])


def without_parts(phrases: DataFrame) -> DataFrame:
    """Leaves out phrases that mostly occur inside one longer phrase: four fifths of the time or more."""
    length = F.octet_length("phrase") / 8
    longer = phrases.where(length > 2).withColumn("size", F.explode(F.sequence(F.lit(2), (length - 1).cast("int"))))
    longer = longer.withColumn("at", F.explode(F.sequence(F.lit(0), (length - F.col("size")).cast("int"))))
    longer = longer.select("lang", F.expr("substring(phrase, 8 * at + 1, 8 * size)").alias("phrase"), F.col("n").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = phrases.where(length > 1).join(longer, ["lang", "phrase"], "left")
    return kept.where("within is null or 5 * within < 4 * n").drop("within")


def scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Adds l, r and score of the cut that separates each phrase most easily, the first of equal ones."""
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, cast(octet_length(phrase) / 8 as int) - 1)")))
    cuts = cuts.select("*", F.expr("substring(phrase, 1, 8 * k)").alias("left"), F.expr("substring(phrase, 8 * k + 1)").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"cast(n as decimal(28, 0)) * {SCALE} div (l + r)")
    cuts = cuts.groupBy("lang", "phrase", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return cuts.select("lang", "phrase", "n", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language.  A null text is empty, and a
    null language is ``und``.  Repeated rows count each time.  Equal scores are ordered by ``a``, then by the phrase.
    Languages without frequent phrases, and empty tables, give no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    words, phrases = frequent_phrases(docs, least)
    ranked = scored(without_parts(phrases), phrases)
    order = [F.desc("score"), F.desc("n")]
    first = stored(ranked.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best), "best-phrases")
    spelled = first.select("lang", "phrase", F.explode(F.expr("sequence(0, cast(octet_length(phrase) / 8 as int) - 1)")).alias("at"))
    spelled = spelled.withColumn("id", F.expr("substring(phrase, 8 * at + 1, 8)")).join(words.select("lang", F.col("phrase").alias("id"), "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "phrase").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("spelled"))
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "spelled"))
    found = first.join(spelled, ["lang", "phrase"]).withColumn("rank", rank.cast("long")).where(F.col("rank") <= best).join(total, "lang")
    return found.select("lang", "rank", F.col("spelled").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best 2,000 phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet").select("lang", "text"))
