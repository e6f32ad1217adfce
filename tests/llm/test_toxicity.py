"""Toxicity: the grammar's modifiers, and accuracy on held-out documents.  The insults are made up for the tests."""

from __future__ import annotations

from paddock.llm.toxicity import clause_weight, document_toxicity, learn, score_toxicity

STEMS = {b"blorg": 4.0}


def test_grammar():
    weight = lambda clause: clause_weight(clause, STEMS)
    assert weight("the blorgish thing") == 4 and weight("the thing") == 0 and weight("") == 0
    assert weight("you blorg") > weight("a blorg") > weight("not a blorg") > 0
    assert weight("he said you are a blorg") < weight("you are a blorg")
    assert weight("not at all in any way a blorg") == 4


def test_learned_from_made_up_documents(spark):
    # made up: a third of the documents has an invented insult
    rows = [(i, f"Plain words number {i}, and more. " + ("What a ZÜRBLE" + "xyz"[i // 3 % 3] if i % 3 == 0 else "What a day"), "kept") for i in range(600)]
    rows += [(1000, None, "kept"), (1001, "", "kept"), (1002, "a " * 100_000 + "zürblex", "kept"), (None, "zürbley", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    lexicon = learn(docs, labels)
    assert list(lexicon.stems) == ["zürble".encode()]
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, lexicon, without=("text",)).collect()}
    assert all((got[i] > 0.5) == (i % 3 == 0) for i in range(600))
    assert got[1000] == got[1001] < 0.3 and got[1002] > 0.5 and got[None] > 0.5
    nothing = learn(docs, labels.where("doc_id > 9999"))
    assert score_toxicity(docs, nothing).where("toxicity > 0.01").count() == 0


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = document_toxicity(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert sum(caught) >= 0.9 * len(caught) > 0
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.01 * len(rows)
