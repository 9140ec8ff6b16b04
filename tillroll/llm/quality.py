"""Quality classifier: naive Bayes scaled n-gram indicators under a linear hinge-loss model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.text import map_texts, slices, text_bytes, words
from tillroll.session import checkpointed

FEATURES = 1 << 16
REPEATED = 0
FIT_ROWS = 20_000


@dataclass
class QualityModel:
    """For each n-gram its weight times its log-count ratio, and that ratio; and a constant."""

    weights: np.ndarray
    ratio: np.ndarray
    constant: float


def ngram_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted set of byte trigram numbers of the whole text, as uint16 bytes."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = [np.flatnonzero(x).astype("<u2").tobytes() for x in _indicators(part.column(1))]
        return pa.record_batch([part.column(0), pa.array(sets, pa.binary())],
                               ["doc_id", "ngrams"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, ngrams binary", run)


def _indicators(texts: pa.Array):
    """For each text, which n-grams occur in it.

    These are hashed byte trigrams, and one n-gram that stands for any word said three times
    in a row.
    """
    data, offsets = text_bytes(texts)
    wide = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint32)
    codes = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(16)
    found = words(data, offsets)
    spoken = found.hashes()
    again = np.concatenate(([0], np.cumsum((spoken[2:] == spoken[1:-1]) & (spoken[2:] == spoken[:-2]))))
    seen = np.zeros(FEATURES, bool)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        seen[:] = False
        seen[codes[a:max(a, b - 2)]] = True
        first, last = found.first[i], found.first[i + 1] - 2
        seen[REPEATED] = last > first and again[last] > again[first]
        yield seen


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from documents with a ``quality`` label of 0 or 1; other labels do not count.

    Each n-gram's log-count ratio between the classes covers every labelled document. The
    hinge-loss weights are then fitted to at most ``fit_rows`` of them, chosen by a hash of
    doc_id. If no or only one class is labelled, every text scores alike.
    """
    wanted = labels.where("quality in (0, 1)").select("doc_id", "quality")
    known = checkpointed(ngram_sets(docs).join(wanted, "doc_id"))
    ratio = _log_count_ratios(known)
    rows = _near_first(known, fit_rows).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).collect()
    sign = np.array([2 * r.quality - 1 for r in rows])
    if len(set(sign.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES), ratio, float(sign[:1].sum()))
    return _dual_coordinate_descent([np.frombuffer(r.ngrams, "<u2") for r in rows], sign, ratio)


def _near_first(known: DataFrame, rows: int) -> DataFrame:
    """The first ``rows`` rows of ``known`` by hash of doc_id, and few others.

    Sorting with a limit sends that many rows of every partition to the driver. Counts of the
    hashes' leading 16 bits tell beforehand which rows can be among the first.
    """
    leading = F.shiftright(F.xxhash64("doc_id"), 48)
    counts = known.groupBy(leading.alias("leading")).count().toPandas().sort_values("leading")
    enough = counts.leading[counts["count"].cumsum() >= rows]
    return known.where(leading <= int(enough.iloc[0])) if len(enough) else known


def _log_count_ratios(known: DataFrame) -> np.ndarray:
    """log of (share of good texts with an n-gram / share of bad ones), smoothed by one."""
    def run(batches):
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for ngrams, quality in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[quality, np.frombuffer(ngrams.as_buffer(), "<u2")] += 1
        found = np.flatnonzero(counts.any(0))
        yield pa.record_batch([found, counts[0, found], counts[1, found]], ["ngram", "bad", "good"])

    sums = known.select("ngrams", "quality").mapInArrow(run, "ngram long, bad long, good long") \
        .groupBy("ngram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    counts = np.ones((2, FEATURES))
    counts[:, sums.ngram] += sums[["bad", "good"]].to_numpy().T
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _dual_coordinate_descent(sets: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray,
                             cost: float = 3.0, rounds: int = 10) -> QualityModel:
    """Linear support vectors on length-normalised, ratio-scaled indicators.

    Each step solves one row's dual variable exactly, between 0 and ``cost``.
    """
    length = [max(np.linalg.norm(ratio[s]), 1e-9) for s in sets]
    weights, constant, dual = np.zeros(FEATURES), 0.0, np.zeros(len(sign))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(sign)).tolist():
            row = ratio[sets[i]] / length[i]
            slack = 1 - sign[i] * (weights[sets[i]] @ row + constant)
            new = min(max(dual[i] + slack / 2, 0.0), cost)
            step = (new - dual[i]) * sign[i]
            if step:
                weights[sets[i]] += step * row
                constant += step
                dual[i] = new
    return QualityModel(weights * ratio, ratio, constant)


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 (bad) to 1 (good), over each row's whole text.

    A null or empty text has no n-grams and gets the score of the model's constant. A column
    of that name is replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.ratio ** 2, model.constant))

    def run(batches):
        weights, squares, constant = shared.value
        for part in slices(batches, "text"):
            margins = [weights[x].sum() / max(squares[x].sum() ** 0.5, 1e-9)
                       for x in _indicators(part.column("text"))]
            scores = pa.array(1 / (1 + np.exp(-2 * (np.array(margins) + constant))))
            yield pa.record_batch([*part.columns, scores], [*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, DoubleType())]))


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept for testing: a third of all, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model scores 0.5 or more; held-out labels are not used."""
    name = "_".join([*docs.columns, "score"])  # no column of the input has it
    return score(docs, fit(docs.where(~held_out()), labels), name).where(F.col(name) >= 0.5).drop(name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score by a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = score(docs.select("doc_id", "text"), fit(docs.where(~held_out()), labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
