"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, in the columns of the ``documents`` table, and is
written as Parquet before the next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontaminate import decontaminate
from paddock.llm.near_copies import one_of_each_group
from paddock.llm.pack import pack
from paddock.llm.passages import delete_repeated_passages
from paddock.llm.quality import good_documents
from paddock.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that look like junk or come from poor sites."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def delete_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes long passages that an earlier document has; every document stays."""
    size = F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return delete_repeated_passages(docs).withColumn("n_chars", size).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 2,048."""
    return pack(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeats),
    ("near-copy dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
