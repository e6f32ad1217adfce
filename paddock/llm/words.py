"""Words of many texts at once, as arrays.

A word is a run of letters and digits: ASCII letters (A-Z count as a-z), ASCII digits and every
character beyond ASCII.  Texts are read as the UTF-8 bytes of an Arrow column, so finding and hashing
words takes a few passes of array arithmetic instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000  # texts are worked on in slices of about this size, or one text if it is longer
HASH_BYTES = 1 << 20  # bytes hashed at a time, so a very long text needs little more than its own size
BASE = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """Words of consecutive texts: the k-th text owns words ``first[k]`` to ``first[k + 1]``."""

    data: np.ndarray  # the texts' bytes
    at: np.ndarray  # where each text begins in ``data``, and the end of the last
    first: np.ndarray
    start: np.ndarray  # each word's first byte
    end: np.ndarray  # the byte after it
    hash: np.ndarray  # 64-bit hash of the lower-cased word


def _lowered() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, so that their order looks random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``values[start:end]`` for words in order; values between words are 0."""
    out = np.empty(len(start), np.uint64)
    longest = int((end - start).max(initial=0))
    up = powers(BASE, min(len(values), HASH_BYTES + longest))
    down = powers(pow(BASE, -1, 1 << 64), len(up))
    k = 0
    while k < len(start):
        last = max(int(np.searchsorted(start, start[k] + HASH_BYTES)), k + 1)
        low, high = int(start[k]), int(end[last - 1])
        sums = np.add.reduceat(values[low:high].astype(np.uint64) * up[: high - low], start[k:last] - low)
        out[k:last] = sums * down[start[k:last] - low]
        k = last
    return mixed(out)


def words_of(data: np.ndarray, at: np.ndarray) -> Words:
    """The words of the texts that lie in ``data`` from ``at[k]`` to ``at[k + 1]``."""
    low = _lowered()[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = low > 0
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    cuts = at[(at > 0) & (at < len(data))]
    cuts = cuts[inside[cuts + 1] & inside[cuts]]  # two texts meet inside what looks like one word
    begins[cuts] = ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, at, np.searchsorted(start, at), start, end, word_hashes(low, start, end))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, their bytes, where each begins) of a string column; null is empty."""
    texts = texts.cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        last = max(int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1, row + 1)
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` words in a row (none if there are fewer)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = (out + words[i : i + n]) * np.uint64(BASE)
    return mixed(out)


def added(batch: pa.RecordBatch, columns: dict[str, pa.Array], without: tuple[str, ...] = ()) -> pa.RecordBatch:
    """``batch`` without some columns and with new ones, which replace those of the same name.

    The order is that of :func:`widened`: columns that stay, also with new values, then those that come."""
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in without}
    return pa.RecordBatch.from_pydict(kept | columns)


def widened(schema: StructType, ddl: str, without: tuple[str, ...] = ()) -> StructType:
    """The schema that :func:`added` gives; ``ddl`` lists the new columns."""
    columns = StructType.fromDDL(ddl)
    new = {f.name: f for f in columns.fields}
    kept = [new.pop(f.name, f) for f in schema.fields if f.name not in without]
    return StructType([*kept, *new.values()])
