"""The whole pipeline on a few planted documents."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(999)}" for _ in range(n))
    item, shared, near = text(20), text(60), text(45)
    docs = [(i, text(80) if i % 2 else "spam " * 90) for i in range(200)]
    docs += [(300, near), (301, near + " more"), (302, text(30) + " " + item), (303, shared + " " + text(20)), (304, text(20) + " " + shared), (305, None)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "spam")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path)).cache()
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in table.collect()}
        assert all(r.n_chars == len(r.text or "") for r in kept[name].values())
    good = {i for i, _ in docs if i % 2 or i >= 300}
    first, second, third, last = (set(k) for k in kept.values())
    assert first - {305} == good - {305} and second == first and second - third == {301} and third - last == {302}
    assert len(kept["line dedup"][304].text.split()) == 20 and len(kept["line dedup"][303].text.split()) == 80
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == last
