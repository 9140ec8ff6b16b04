"""Token ids of a corpus in ORC files, in document order."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import slices
from tillroll.llm.tokens import encoder
from tillroll.session import new_work_dir


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending doc_id order.

    Files follow each other in doc_id order, and rows within a file too, so ORC's row indexes
    and Bloom filters on ``doc_id`` skip stripes without a wanted document, and stripes are
    read in parallel. ORC run-length encodes the integer ids. ``file_part`` and ``before``
    (ids before the document in its part) place a document without reading others. A null
    text counts as empty; rows with a null doc_id come first.
    """
    def run(batches):
        encode, before = encoder(tokenizer).encode_column, 0
        part = TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            ids, ends = encode(batch.column(1))
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            lengths = np.diff(ends, prepend=0)
            offsets = np.concatenate(([0], ends)).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0), np.full(len(batch), part), before + ends - lengths, lengths,
                 pa.ListArray.from_arrays(offsets, ids)],
                ["doc_id", "file_part", "before", "n_tokens", "ids"])
            before += int(ends[-1])

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(run, "doc_id long, file_part long, before long, n_tokens long, ids array<int>") \
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true") \
        .orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    files = spark.read.schema("doc_id long, file_part long, before long, n_tokens long, "
                              "ids array<int>").orc(path)
    parts = files.groupBy("file_part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("file_part", (F.sum("n").over(Window.orderBy("file_part")) - F.col("n"))
                         .alias("first"))
    return files.join(F.broadcast(parts), "file_part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """The checksum of each list of ids, as little-endian 32-bit integers."""
    flat, ends = ids.astype("<u4"), offsets.tolist()
    return [crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def with_ids_crc32(df: DataFrame) -> DataFrame:
    """Replace ``ids`` by their checksum, ``ids_crc32``."""
    at = df.columns.index("ids")

    def run(batches):
        for batch in batches:
            ids = batch.column(at)
            sums = ids_crc32(ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy())
            yield pa.record_batch([*(c for i, c in enumerate(batch.columns) if i != at),
                                   pa.array(sums, pa.int64())],
                                  [*(n for n in batch.schema.names if n != "ids"), "ids_crc32"])

    others = ", ".join(f"{name} {kind}" for name, kind in df.dtypes if name != "ids")
    return df.mapInArrow(run, f"{others}, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to ORC and report where each one lies."""
    path = new_work_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_ids(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer, end_id=2)
    return with_ids_crc32(read_token_ids(spark, path))
