"""From raw documents to packed training sequences, in five stages.

Bad documents go first, then repeated lines, near-duplicates and documents with benchmark
passages. What is left is tokenized and packed. Each stage's result is written as Parquet and
read again, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, lines, packing, quality, simhash
from tillroll.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, does not reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, without lines that an earlier line matches; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.keep_first_of_each_group(docs, shingle=3, max_bits=3).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=0)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, stage.__name__)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
