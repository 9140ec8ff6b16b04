"""Token counts of whole documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts, text_bytes
from tillroll.llm.tokens import encoder

CONTEXT_TOKENS = 4096


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    Only lengths leave the Arrow function. It works on slices of equal size in bytes, and the
    encoder cuts texts where no token can cross. Null texts count as empty.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        tokens = encoder(tokenizer).count(part.column(1).fill_null("").to_pylist())
        return pa.record_batch([part.column(0), np.diff(text_bytes(part.column(1))[1]), tokens],
                               ["doc_id", "n_bytes", "n_tokens"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_bytes long, n_tokens long", run)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a model's context."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
