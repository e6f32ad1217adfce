"""Toxicity of documents, judged clause by clause.

A clause is read by a small weighted automaton made of five parts that run side by side: insults and threats
add weight; a target ("you") makes what follows or precedes it count more; a negation makes the next words
count less; reported speech makes the whole clause count less.  Only clauses with an insult or a threat
are read at all.

Which stems insult is learned from labelled documents: beginnings of words that toxic documents have and
others lack.  A logistic curve turns the weights of a document's clauses into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.labelled import fit_logistic, held_out, training_rows
from paddock.llm.words import added, text_slices, widened, words_of

TRAINING_ROWS = 20_000  # labelled documents that the lexicon and the curve are learned from
STEM_BYTES = (3, 8)  # shortest and longest beginnings of words that are counted
LEAST_TOXIC = 5  # a stem stands in at least so many toxic documents, and in one of a hundred,
LEAST_ODDS = 15.0  # and is so many times as frequent there as in the others
UNSEEN = 2.0  # other documents that are taken to have a stem besides those seen
TOXIC = 0.3  # a document is called toxic from this probability on

# Words of the grammar, in English, German, French and Spanish.
THREATS = frozenset("kill murder strangle umbringen erwürgen tuer égorger matar degollar".split())
TARGETS = frozenset("you your yourself he she they du dich dir ihr euch tu toi vous usted ustedes ellos".split())
NEGATIONS = frozenset("not never isn aren nicht kein keine niemals pas jamais nunca tampoco".split())
REPORTS = frozenset("said says wrote quoted claimed sagte schrieb behauptete dit écrit dijo escribió".split())
CLAUSE_ENDS = (b".", b",", b";", b":", b"!", b"?", b"\n", b"(", b")", b"|")
CLAUSE_END = re.compile(b"|".join(map(re.escape, CLAUSE_ENDS)))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
THREAT_WEIGHT = 4.0
AIMED, NEGATED, REPORTED = 1.5, 0.4, 0.5
NEGATION_REACH = 3  # words


class Lexicon(NamedTuple):
    """Stems and their weights, and the curve's parameters for (heaviest clause, log of the sum, constant)."""

    stems: dict[bytes, float]
    curve: np.ndarray


def clause_weight(clause: str, stems: dict[bytes, float]) -> float:
    """Runs the automaton over the words of a clause."""
    total, negated, aimed, reported = 0.0, 0, False, False
    for word in WORD.findall(clause.lower()):
        if word in TARGETS:
            aimed = True
        elif word in NEGATIONS:
            negated = NEGATION_REACH + 1
        elif word in REPORTS:
            reported = True
        elif weight := THREAT_WEIGHT if word in THREATS else stem_weight(word.encode(), stems):
            total += weight * (NEGATED if negated else 1.0)
        negated = max(negated - 1, 0)
    return total * (AIMED if aimed else 1.0) * (REPORTED if reported else 1.0)


def stem_weight(word: bytes, stems: dict[bytes, float]) -> float:
    return max((stems.get(word[:n], 0.0) for n in range(STEM_BYTES[0], min(len(word), STEM_BYTES[1]) + 1)), default=0.0)


def capitals(stem: bytes) -> bytes:
    """The stem with its letters beyond ASCII in upper case; it may end inside a character."""
    whole = stem.decode("utf-8", "ignore")
    return whole.upper().encode().lower() + stem[len(whole.encode()) :]


def suspects(data: np.ndarray, at: np.ndarray, stems: dict[bytes, float]) -> Iterator[tuple[int, int]]:
    """(text, byte position) of words that begin like a stem or a threat."""
    words = words_of(data, at)
    starts = {form[:3] for s in [*stems, *(t.encode() for t in THREATS)] for form in (s, capitals(s))}
    table = np.zeros(1 << 24, bool)
    table[[int.from_bytes(s, "big") for s in starts]] = True
    long = words.start[words.end - words.start >= 3]
    lower = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    code = (lower[long].astype(np.int32) << 16) | (lower[long + 1].astype(np.int32) << 8) | lower[long + 2]
    for p in long[table[code]].tolist():
        yield int(np.searchsorted(at, p, "right")) - 1, p


def text_features(data: np.ndarray, at: np.ndarray, stems: dict[bytes, float]) -> np.ndarray:
    """For each text: the weight of its heaviest clause, and the log of 1 + the sum over clauses."""
    out = np.zeros((len(at) - 1, 2))
    by_text: dict[int, list[int]] = {}
    for k, p in suspects(data, at, stems):
        by_text.setdefault(k, []).append(p)
    for k, places in by_text.items():
        raw = data[at[k] : at[k + 1]].tobytes()
        done = -1
        for p in places:
            p -= int(at[k])
            if p < done:
                continue
            first, done = clause_around(raw, p)
            weight = clause_weight(raw[first:done].decode("utf-8", "replace"), stems)
            out[k] = max(out[k, 0], weight), out[k, 1] + weight
    out[:, 1] = np.log1p(out[:, 1])
    return out


def clause_around(raw: bytes, p: int) -> tuple[int, int]:
    """Where the clause around byte ``p`` begins and ends."""
    begin = max(raw.rfind(c, 0, p) for c in CLAUSE_ENDS) + 1
    end = CLAUSE_END.search(raw, p)
    return begin, end.start() if end else len(raw)


def _stems(batches: Iterator[pa.RecordBatch], known: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Documents with each stem, by label: all stems of toxic documents, or the known ones of the others."""
    for batch in batches:
        for row, last, data, at in text_slices(batch.column("text")):
            count: Counter[bytes] = Counter()
            for a, b in zip(at, at[1:]):
                words = {w.encode() for w in WORD.findall(data[a:b].tobytes().decode("utf-8", "replace").lower())}
                found = {w[:n] for w in words for n in range(STEM_BYTES[0], min(len(w), STEM_BYTES[1]) + 1)}
                count.update(found if known is None else found & known.value)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(count.keys(), pa.binary()), "n": pa.array(count.values(), pa.int64())})


def learn_stems(rows: DataFrame) -> dict[bytes, float]:
    """Stems that toxic documents have far more often than others, with the log of how much more often.

    Of stems that extend each other, the one that tells most is kept: by odds and number of documents.
    """
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    count = lambda label, known: rows.where(F.col("label") == label).select("text").mapInArrow(
        partial(_stems, known=known), "stem binary, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    often = {bytes(r.stem): r.n for r in count(1, None).where(F.col("n") >= max(LEAST_TOXIC, toxic // 100)).collect()}
    sent = rows.sparkSession.sparkContext.broadcast(set(often))
    rest = {bytes(r.stem): r.n for r in count(0, sent).collect()}
    odds = {s: n / toxic / ((rest.get(s, 0) + UNSEEN) / clean) for s, n in often.items()}
    stems: dict[bytes, float] = {}
    for s in sorted((s for s in odds if odds[s] >= LEAST_ODDS), key=lambda s: (-often[s] * math.log(odds[s]), -len(s), s)):
        if not any(s.startswith(t) or t.startswith(s) for t in stems):
            stems[s] = math.log(odds[s])
    return stems


def _features(batches: Iterator[pa.RecordBatch], stems: dict[bytes, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column("text")):
            x = text_features(data, at, stems)
            yield added(batch.slice(row, last - row), {"heaviest": pa.array(x[:, 0]), "all": pa.array(x[:, 1])}, ("text",))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = TRAINING_ROWS) -> Lexicon:
    """Learns from about ``most`` labelled documents, none of them held out.  Without any, nothing is toxic."""
    rows = training_rows(docs, labels, label, most).select("text", "label")
    stems = learn_stems(rows)
    seen = rows.mapInArrow(partial(_features, stems=stems), "label int, heaviest double, all double").toPandas()
    if not stems:
        return Lexicon({}, np.array([0.0, 0.0, -10.0]))
    return Lexicon(stems, fit_logistic(seen[["heaviest", "all"]].to_numpy(), seen["label"].to_numpy()))


def _scores(batches: Iterator[pa.RecordBatch], text: str, lexicon: Lexicon, without: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, at in text_slices(batch.column(text)):
            z = text_features(data, at, lexicon.stems) @ lexicon.curve[:2] + lexicon.curve[2]
            score = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            yield added(batch.slice(row, last - row), {"toxicity": pa.array(score)}, without)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", without: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, which replaces a column of that name.

    Null and empty texts have no clauses and get the score of a text without insults.
    """
    schema = widened(docs.schema, "toxicity double", without)
    return docs.mapInArrow(partial(_scores, text=text, lexicon=lexicon, without=without), schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, learn(docs, spark.read.parquet(f"{root}/labels.parquet")), without=("text",))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))
