"""Packing: sequences are full, gapless and hold every token of every document once."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paddock.llm.pack import pack, packed_documents, plan

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=120))
def test_a_plan_uses_every_piece_once(lengths):
    made = plan(np.bincount(lengths, minlength=33), 32)
    used = Counter()
    for pieces, n in made:
        assert n > 0 and sum(pieces) <= 32
        used.update({x: n * k for x, k in Counter(pieces).items()})
    assert used == Counter(lengths)


def test_exact_complements_leave_no_gap():
    made = plan(np.bincount([20, 12, 16, 10, 6, 25, 3, 2, 2], minlength=33), 32)
    assert sum(n for _, n in made) == 3 and all(sum(p) == 32 for p, _ in made)


def check(packed, docs, length):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in docs}
    rows = packed.collect()
    taken = {}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length <= length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(ids[i]) for i, _ in docs)
    for parts in taken.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    for i in {i for i, _ in docs}:
        sizes = [r.length for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)]
        assert len(docs) > len(ids) or all(s == length for s in sizes[1:])
    return len(taken), -(-sum(r.length for r in rows) // length)


def test_odd_texts(spark):
    docs = [(1, None), (2, ""), (3, "hello world " * 40), (4, "a"), (5, "\n\n é <|end|> " * 9), (6, "x" * 3000), (7, "1 2 3"),
            (8, "a <|endoftext|> b<|endoftext|>"), (9, "end" + " " * 2_000_000 + "of \n" + "\n" * 5000)]
    df = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, offset string")
    packed = pack(df, TOKENIZERS, length=64)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    check(packed, docs, 64)
    assert pack(df.union(df), TOKENIZERS, length=64).count() == 2 * packed.count()
    assert pack(df.where("doc_id > 99"), TOKENIZERS).count() == 0


def test_stored_documents_fill_their_sequences(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    sequences, least = check(packed_documents(spark, small), docs, 2048)
    assert sequences <= 1.02 * least + 1
