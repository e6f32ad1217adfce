"""Labelled documents for training, and logistic regression on a few features of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """A fixed quarter of all documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, label): about ``most`` labelled documents outside the held-out quarter, picked by a
    hash of their ids, so that the same ones come back every time.  Of equal texts one is kept."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(known), "doc_id")
    return rows.groupBy(F.md5("text")).agg(*[F.min_by(c, "doc_id").alias(c) for c in rows.columns]).select(*rows.columns)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights of the columns of ``x`` and, last, of a constant, by Newton's method."""
    mean, spread = x.mean(0), np.maximum(x.std(0), 1e-9)
    x = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    pull = ridge * np.append(np.ones(x.shape[1] - 1), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (y - p) - pull * w)
        w += np.clip(step, -2, 2)
    w[:-1] /= spread
    w[-1] -= w[:-1] @ mean
    return w
