"""Quality: accuracy on held-out documents, shrinkage of sparse sites, and odd rows."""

from __future__ import annotations

from paddock.llm.quality import document_quality, good_documents, score_quality, site_records


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = document_quality(spark, root)
    assert rows.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality = 1 as good", "crc32(cast(doc_id as string)) % 4 = 2 as test")
    seen = rows.join(labels, "doc_id").where("test").collect()
    assert sum(r.keep for r in seen if r.good) >= 0.97 * sum(r.good for r in seen)
    assert sum(not r.keep for r in seen if not r.good) >= 0.8 * sum(not r.good for r in seen) > 0


def test_sparse_sites_stay_near_the_prior(spark):
    docs = spark.createDataFrame([(i, "bad" if i < 400 else f"s{i % 100}" if i < 800 else None, "x") for i in range(1000)], "doc_id long, source string, lang string")
    labels = spark.createDataFrame([(i, int(i >= 400 and i != 501)) for i in range(900)], "doc_id long, quality int")
    got = {r.source: r._record for r in site_records(docs, labels, ["source", "lang"]).collect()}
    assert got["bad"] < -1 < got["s1"] < got["s2"] and got[None] > 0


def test_odd_rows(spark):
    rows = [(i, "Some words that tell a story of number %d, and then others." % i if i % 2 else "spam " * 40, "s", "en", 5) for i in range(300)]
    rows += [(900, None, None, None, 5), (901, "", "s", None, 5), (None, "word " * 100_000, "s", "en", 5), (1, "Some words that tell a story again.", "s", "en", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, labels)
    assert sorted(scored.columns) == sorted(docs.columns) and scored.count() == len(rows)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in ids if i is not None and i < 900} == set(range(1, 300, 2)) and ids.count(1) == 2 and None not in ids
    assert good_documents(docs, labels.where("doc_id < 0")).count() == len(rows)
    assert good_documents(docs.where("doc_id < 0"), labels).count() == 0
