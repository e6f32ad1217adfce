"""Deletes passages that an earlier document has already.

Lines are a poor unit for this: a passage may begin in the middle of a line.  So each document is divided where
winnowing puts a fingerprint: among all runs of five words in any window of 23, the one with the least hash.
Wherever 50 words repeat, two fingerprints repeat with them, and so does the segment between the two.

Equal segments are found by their hashes.  Around those that several documents have, every run of 50 words is
hashed, and it is deleted from all documents but the first that has it.  So it does not matter which earlier
document has a passage, or whether others have a part of it.  Copies of a whole text go without that search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.joins import small
from paddock.llm.words import BASE, Words, added, mixed, powers, run_hashes, text_slices, widened, words_of
from paddock.session import stored

GRAM = 5  # words in a fingerprint
WINDOW = 23  # fingerprints are at most so many words apart
LEAST = 2 * WINDOW + GRAM - 1  # a repeated run of so many words always holds two fingerprints

SEGMENTS = "id long, key long, pos int, size int, segment long"
PASSAGES = "id long, key long, pos int, passage long"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def fingerprints(words: Words) -> np.ndarray:
    """Positions of the words where a fingerprint begins."""
    n = len(words.hash)
    if n < WINDOW + GRAM - 1:
        return np.zeros(0, np.int64)
    grams = run_hashes(words.hash, GRAM) | np.uint64(1)
    least = _sliding(grams, WINDOW, np.minimum)
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    least[np.arange(len(least)) + WINDOW + GRAM - 1 > text_end[: len(least)]] = 0  # windows that reach into the next text
    around = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)])
    return np.flatnonzero(_sliding(around, WINDOW, np.maximum) == grams)


def span_hashes(words: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``begin`` to its ``end``."""
    up = powers(BASE, len(words.hash) + 1)
    down = powers(pow(BASE, -1, 1 << 64), len(words.hash) + 1)
    sums = np.append(np.uint64(0), np.cumsum(words.hash * up[:-1]))
    return mixed((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)).view(np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column("text")):
            words = words_of(data, at)
            place = fingerprints(words)
            doc = np.searchsorted(words.first, place, "right") - 1
            same = doc[1:] == doc[:-1]
            begin, end, doc = place[:-1][same], place[1:][same] + GRAM, doc[:-1][same]
            part = batch.slice(row, last - row)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").take(pa.array(doc)), "key": part.column("key").take(pa.array(doc)),
                "pos": pa.array((begin - words.first[doc]).astype(np.int32)), "size": pa.array((end - begin).astype(np.int32)),
                "segment": pa.array(span_hashes(words, begin, end))})


def _passages(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """All runs of ``least`` words that hold repeated segments and no others."""
    for batch in batches:
        for row, last, data, at in text_slices(batch.column("text")):
            words, part = words_of(data, at), batch.slice(row, last - row)
            lists = part.column("repeated")
            doc = np.repeat(np.arange(last - row), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            pos, size = (lists.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
            order = np.lexsort((pos, doc))
            pos, size, doc = pos[order], size[order], doc[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (pos[:-1] + size[:-1] - pos[1:] < GRAM)
            a = np.flatnonzero(new)
            b, doc = np.append(a[1:], len(doc)) - 1, doc[a]
            begin = np.maximum(pos[a] - WINDOW + 1, 0)  # the next fingerprint is nearer than a word further
            end = np.minimum(pos[b] + size[b] + WINDOW - 1, np.diff(words.first)[doc])
            count = np.maximum(end - begin - least + 1, 0)
            place = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            doc = np.repeat(doc, count)
            start = place + words.first[doc]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").take(pa.array(doc)), "key": part.column("key").take(pa.array(doc)),
                "pos": pa.array(place.astype(np.int32)), "passage": pa.array(span_hashes(words, start, start + least))})


def covered(places: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The stretches that runs of ``least`` words from ``places`` on cover."""
    if not len(places):
        return []
    places = np.unique(places)
    new = np.flatnonzero(np.append(True, np.diff(places) > least))
    return list(zip(places[new].tolist(), (places[np.append(new[1:], len(places)) - 1] + least).tolist()))


def _without(batches: Iterator[pa.RecordBatch], text: str, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column(text)):
            part = batch.slice(row, last - row)
            texts, cut = part.column(text), np.zeros(last - row, np.int32)
            runs = part.column("_runs")
            if runs.null_count < len(runs):
                words, new = words_of(data, at), texts.to_pylist()
                for k in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    first, end = words.first[k], words.first[k + 1]
                    raw, kept = data[at[k] : at[k + 1]], []
                    done = 0
                    places = runs[k].values.to_numpy()
                    if not len(places):  # a copy of a whole text
                        places = np.arange(max(end - first - least + 1, 0))
                    for a, b in covered(places, least):
                        kept.append(raw[done : words.start[first + a] - at[k] if a else 0])
                        done = words.start[first + b] - at[k] if first + b < end else len(raw)
                        cut[k] += b - a
                    new[k] = np.concatenate([*kept, raw[done:]]).tobytes().decode("utf-8")
                texts = pa.array(new, pa.string())
            yield added(part, {text: texts, "words_deleted": pa.array(cut)}, ("_key", "_runs"))


def in_several_documents(rows: DataFrame, value: str) -> DataFrame:
    """The rows whose ``value`` several documents have, with the smallest id of these as ``first_id``."""
    first = rows.groupBy(value).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("last_id > first_id")
    return rows.join(first.drop("last_id"), value)


def delete_repeated_passages(docs: DataFrame, text: str = "text", id: str = "doc_id", least: int = LEAST) -> DataFrame:
    """``docs`` without passages of ``least`` words or more that a document with a smaller id has too.

    ``words_deleted`` tells how many words went; it replaces a column of that name.  What a document repeats
    of itself stays, and so do rows without an id or a text.  Rows with equal ids are one document.  A copy
    of an earlier document keeps its row and loses its text.  Passages of fewer than 50 words may be missed.
    """
    key = F.xxhash64(F.col(id), F.col(text))
    rows = docs.select(F.col(id).cast("long").alias("id"), key.alias("key"), F.col(text).alias("text"))
    rows = rows.dropna()
    texts = rows.select("id", "key", F.struct(F.xxhash64("text"), F.hash("text")).alias("same"))
    copies = stored(in_several_documents(texts, "same").where("id > first_id").select("key").distinct(), "copied-texts")
    rows = rows.join(small(copies), "key", "left_anti").select("id", "key", "text")
    segments = stored(rows.mapInArrow(_segments, SEGMENTS), "segments")
    repeated = in_several_documents(segments, "segment").groupBy("key").agg(F.collect_list(F.struct("pos", "size")).alias("repeated"))
    repeated = stored(repeated, "repeated-segments")
    sources = rows.join(small(repeated, "8 * size(repeated)"), "key").select("id", "key", "text", "repeated")
    passages = stored(sources.mapInArrow(partial(_passages, least=least), PASSAGES), "passages")
    runs = in_several_documents(passages, "passage").where("id > first_id").groupBy("key").agg(F.collect_list("pos").alias("_runs"))
    runs = runs.union(copies.select("key", F.array().cast("array<int>")))
    runs = small(stored(runs.withColumnRenamed("key", "_key"), "repeated-passages"), "4 * size(_runs)")
    keyed = docs.withColumn("_key", key).join(runs, "_key", "left")
    return keyed.mapInArrow(partial(_without, text=text, least=least), widened(keyed.schema, "words_deleted int", ("_key", "_runs")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages that earlier ones have, and how many words that took."""
    return delete_repeated_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
