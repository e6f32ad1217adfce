"""Filters documents by quality: what a text looks like, and how good its site has been so far.

A logistic model judges the text by a few proportions, such as repeated words or signs.  Its answer is
combined with the site's record.  A section of a site starts from the site's share of good documents, and a
site from that of all documents; each moves away from there only as its own labelled documents outweigh
the prior.  Labelled documents are counted per section by grouped aggregation, so sparse sites cost nothing
and large ones are counted in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.labelled import fit_logistic, held_out, training_rows
from paddock.llm.words import Words, added, text_slices, widened, words_of
from paddock.session import stored

TRAINING_ROWS = 20_000  # labelled documents that the text model is fitted on
PRIOR_DOCUMENTS = 50.0  # labelled documents that a prior counts for
LEAST_QUALITY = 0.5
# Bytes that ordinary prose has besides letters.
ORDINARY = np.isin(np.arange(256), list(b" \n\r\t0123456789.,;:?!-'\"()/@+"))


def text_features(words: Words) -> np.ndarray:
    """For each text: repeated neighbouring words, distinct words, odd signs, capitals and the log of its length."""
    n = np.diff(words.first)
    size = np.maximum(np.diff(words.at), 1)
    again = np.zeros(len(words.hash), bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    doc = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((words.hash, doc))
    new = np.ones(len(order), bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (np.diff(doc[order]) > 0)
    letters = (words.data >= 0x80) | ((words.data | 0x20) >= 0x61) & ((words.data | 0x20) <= 0x7A)
    plain = ORDINARY[words.data]
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[words.at])
    per_doc = lambda flags: np.bincount(doc, flags, len(n)) / np.maximum(n, 1)
    return np.column_stack([
        per_doc(again), per_doc(new[np.argsort(order)]) * np.sqrt(np.maximum(n, 1)) / 10, total(~letters & ~plain) / size,
        total((words.data >= 0x41) & (words.data <= 0x5A)) / size, np.log1p(n) / 10])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column("text")):
            x = pa.array(text_features(words_of(data, at)).tolist(), pa.list_(pa.float64()))
            yield added(batch.slice(row, last - row), {"features": x}, ("doc_id", "text"))


def fit_text_model(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_ROWS) -> np.ndarray:
    """Weights for :func:`text_features` and a constant.  Without labelled documents all texts are good."""
    rows = training_rows(docs, labels, label, most)
    seen = rows.mapInArrow(_features, "label int, features array<double>").toPandas()
    if seen["label"].nunique() < 2:
        return np.array([0.0] * 5 + [1.0])
    return fit_logistic(np.stack(seen["features"]), seen["label"].to_numpy())


def _evidence(batches: Iterator[pa.RecordBatch], text: str, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column(text)):
            z = text_features(words_of(data, at)) @ weights[:-1] + weights[-1]
            yield added(batch.slice(row, last - row), {"_evidence": pa.array(z)})


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_records(docs: DataFrame, labels: DataFrame, site: list[str], label: str = "quality",
                 prior: float = PRIOR_DOCUMENTS) -> DataFrame:
    """(site columns, _record): the log odds of a good document in each section, less those of all documents.

    ``site`` names the columns from the site down to its sections; each level is the prior of the next.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("good")).dropna().where(~held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.max("good").alias("good"))
    counts = docs.select("doc_id", *site).join(known, "doc_id", "left").groupBy(*site)
    level = stored(counts.agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("g")), "site-counts")
    total = level.agg(F.sum("n").alias("n"), F.sum("g").alias("g")).first()
    mean = ((total["g"] or 0.0) + 1) / ((total["n"] or 0) + 2)
    found = None
    for depth in range(1, len(site) + 1):
        keys = site[:depth]
        sums = level.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("g").alias("g"))
        above = F.lit(mean)
        if found is not None:
            upper = found.select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]], "share")
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
            sums = sums.join(upper.withColumnRenamed("share", "above"), same)
            above = F.col("above")
        found = sums.select(*keys, ((F.col("g") + prior * above) / (F.col("n") + prior)).alias("share"))
    return found.select(*site, (_logit(F.col("share")) - _logit(F.lit(mean))).alias("_record"))


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", site: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is good; it replaces a column of that name.

    Documents and labels share ``doc_id``.  A null or empty text is judged as a text without words, a null
    site is a site of its own, and repeated rows keep their number.
    """
    weights = fit_text_model(docs, labels)
    judged = docs.mapInArrow(partial(_evidence, text=text, weights=weights), widened(docs.schema, "_evidence double"))
    records = stored(site_records(docs, labels, list(site)), "site-records")
    records = records.select(*[F.col(c).alias(f"_{c}") for c in site], "_record")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in site]
    odds = F.col("_evidence") + F.coalesce("_record", F.lit(0.0))
    joined = judged.join(records, same, "left").withColumn("_quality", 1 / (1 + F.exp(-odds)))
    return joined.select(*[c for c in docs.columns if c != "quality"], F.col("_quality").alias("quality"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = LEAST_QUALITY) -> DataFrame:
    """The documents of at least this quality, with their own columns."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("_row"))
    return score_quality(rows, labels).where(F.col("quality") >= least).select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality and whether to keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source", "lang")
    scored = score_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", "source", "lang", "quality", (F.col("quality") >= LEAST_QUALITY).alias("keep"))
