"""The best documents for each search item, exactly, by ball trees over sparse term vectors.

A document is a vector with one weighted value for each term that any item names. An item's score
is the sum of its terms' values, so it is an inner product with a vector of ones. Every task packs
its documents into ball trees. The centroid and the radius of a ball bound the score of all
documents in it, so whole subtrees are left out once enough better documents are known.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import LOWER_ASCII, map_texts, text_bytes, words
from tillroll.session import new_work_dir

IS_TERM = np.ones(256, bool)
IS_TERM[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False

ITEM_BLOCK_BYTES = 4 << 20
TREE_DOCS, LEAF_DOCS = 16_384, 64
SCALE = 1_000_000_000


def term_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and where each text's terms begin among them."""
    data, offsets = text_bytes(texts)
    found = words(LOWER_ASCII[data], offsets, IS_TERM)
    ends = np.concatenate(([0], np.cumsum(found.end - found.start)))
    inside = np.concatenate((IS_TERM[data], [False]))[:len(data)]
    packed = found.data[inside]
    terms = pa.LargeStringArray.from_buffers(
        len(found.start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(packed))
    return terms, found.first


@dataclass
class Items:
    """Search items of one block: their distinct terms, and which of these each item has."""

    ids: list
    terms: pa.Array
    holds: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Items:
        """Items from (id, text) rows; the texts of one id count as one item."""
        ids = {item: i for i, item in enumerate(dict.fromkeys(r[0] for r in rows))}
        terms, first = term_column(pa.array([r[1] for r in rows], pa.string()))
        distinct = terms.unique()
        holds = np.zeros((len(ids), len(distinct)), bool)
        item = np.repeat([ids[r[0]] for r in rows], np.diff(first)).astype(np.int64)
        holds[item, np.asarray(pc.index_in(terms, distinct), np.int64)] = True
        return cls(list(ids), distinct, holds)


def _item_blocks(items: DataFrame) -> list[DataFrame]:
    """Cut the items into blocks whose texts hold about ITEM_BLOCK_BYTES together."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // ITEM_BLOCK_BYTES + 1
    return [items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i) for i in range(n)]


def _term_counts(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """``doc_id``, the number of its terms, and how often it has which of the wanted terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        own, first = term_column(part.column(1))
        found = pc.index_in(own, shared.value).fill_null(-1).to_numpy()
        row = np.repeat(np.arange(len(part)), np.diff(first))[found >= 0]
        key, n = np.unique(row * len(shared.value) + found[found >= 0], return_counts=True)
        ends = np.searchsorted(key, np.arange(len(part) + 1) * len(shared.value)).astype(np.int32)
        return pa.record_batch(
            [part.column(0), pa.array(np.diff(first)),
             pa.ListArray.from_arrays(ends, (key % max(len(shared.value), 1)).astype(np.int32)),
             pa.ListArray.from_arrays(ends, n.astype(np.int32))], ["doc_id", "n", "terms", "tf"])

    return map_texts(docs, ["doc_id", "text"],
                     "doc_id long, n long, terms array<int>, tf array<int>", run)


@dataclass
class Vectors:
    """Sparse document vectors: the values of document i stand at first[i]:first[i + 1]."""

    doc: np.ndarray
    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        size = np.diff(self.first)[rows]
        first = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(self.first[rows] - first[:-1], size) + np.arange(first[-1])
        return Vectors(self.doc[rows], first, self.term[at], self.value[at])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values``, one for each stored value, over every document."""
        total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
        return total[self.first[1:]] - total[self.first[:-1]]


class BallTree:
    """Documents split again and again between two distant ones, down to small leaves."""

    def __init__(self, vectors: Vectors, n_terms: int) -> None:
        self.centre, self.radius, self.children, self.leaf = [], [], [], []
        squares = vectors.sums(vectors.value.astype(float) ** 2)
        waiting = [(vectors, squares, None)]
        while waiting:
            part, square, above = waiting.pop()
            node = len(self.centre)
            if above is not None:
                self.children[above].append(node)
            centre = np.bincount(part.term, part.value, n_terms) / len(part.doc)
            distance = self._distances(part, square, centre)
            # Rounding can only lose a tiny share of the largest square, which is added back.
            slack = 1e-9 * (square.max() + centre @ centre + 1)
            self.centre.append(centre)
            self.radius.append(math.sqrt(distance.max() + slack))
            self.children.append([])
            self.leaf.append(None)
            far = self._distances(part, square, self._dense(part, distance.argmax(), n_terms))
            other = self._distances(part, square, self._dense(part, far.argmax(), n_terms))
            near = other < far
            if len(part.doc) <= LEAF_DOCS or near.all() or not near.any():
                self.leaf[node] = part
                continue
            for side in (near, ~near):
                waiting.append((part.take(np.flatnonzero(side)), square[side], node))
        self.centres = np.array(self.centre)

    @staticmethod
    def _dense(part: Vectors, i: int, n_terms: int) -> np.ndarray:
        own = slice(part.first[i], part.first[i + 1])
        return np.bincount(part.term[own], part.value[own], n_terms)

    @staticmethod
    def _distances(part: Vectors, square: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.maximum(square - 2 * part.sums(part.value * point[part.term]) + point @ point, 0)

    def bounds(self, holds: np.ndarray) -> np.ndarray:
        """For each node and item, a number that no document below the node exceeds."""
        reach = np.outer(self.radius, np.sqrt(holds.sum(1)))
        return (self.centres @ holds.T + reach) * (1 + 1e-9) + 1

    def search(self, wanted: np.ndarray, bound: np.ndarray, best: list, k: int) -> None:
        """Put documents into ``best``, a heap of the k best (score, -doc_id), best balls first.

        ``wanted`` has a one for each term of the item. A ball is left out only if its bound lies
        below the k-th best score, so ties are always looked at.
        """
        balls = [(-bound[0], 0)]
        while balls:
            reach, node = heapq.heappop(balls)
            if len(best) == k and -reach < best[0][0]:
                return
            for child in self.children[node]:
                heapq.heappush(balls, (max(reach, -bound[child]), child))
            leaf = self.leaf[node]
            if leaf is None:
                continue
            score = leaf.sums(leaf.value * wanted[leaf.term])
            least = best[0][0] if len(best) == k else 1
            for i in np.flatnonzero(score >= max(least, 1)).tolist():
                entry = (int(score[i]), -int(leaf.doc[i]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)


def _search(counts: DataFrame, items: Items, weight: np.ndarray, n_docs: int, n_terms: int,
            k: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score``: the k best documents of every task."""
    shared = counts.sparkSession.sparkContext.broadcast((items.holds, weight))

    def tree(held: list[pa.RecordBatch]) -> BallTree:
        rows = pa.Table.from_batches(held).combine_chunks()
        doc, n = (rows.column(c).to_numpy() for c in ("doc_id", "n"))
        size = pc.list_value_length(rows.column("terms")).to_numpy()
        term, tf = (pc.list_flatten(rows.column(c)).to_numpy().astype(np.int64)
                    for c in ("terms", "tf"))
        length = np.repeat(100 - 90 + 90 * n * n_docs // max(n_terms, 1), size)
        value = shared.value[1][term] * (SCALE * tf // (1000 * tf + 8 * length))
        vectors = Vectors(doc, np.concatenate(([0], np.cumsum(size))), term, value)
        return BallTree(vectors, len(shared.value[1]))

    def run(batches):
        holds = shared.value[0]
        wanted, best = holds.astype(np.int64), [[] for _ in holds]

        def search(held):
            found = tree(held)
            bounds = found.bounds(holds.astype(float))
            for i, heap in enumerate(best):
                found.search(wanted[i], bounds[:, i], heap, k)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= TREE_DOCS:
                search(held)
                held, rows = [], 0
        if rows:
            search(held)
        found = [(i, -doc, score) for i, heap in enumerate(best) for score, doc in heap]
        yield pa.record_batch([pa.array([f[c] for f in found], pa.int64()) for c in range(3)],
                              ["item", "doc_id", "score"])

    return counts.where("size(terms) > 0 and doc_id is not null").mapInArrow(
        run, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that fit each item best.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Rare terms weigh
    more, and repeats in long documents count less. Scores are whole numbers; equal ones rank by
    doc_id, and only scores above zero count. A null text has no terms. Rows that repeat an item_id
    form one item together. Every row of ``docs`` counts as a document, repeated ones too, but rows
    without a doc_id are never returned.

    Items are searched in blocks of bounded size, each against all documents. What documents hold
    of a block's terms is written to the shared folder once and read for the counts and the search.
    """
    spark = docs.sparkSession
    found = None
    for block in _item_blocks(items.select("item_id", "text")):
        wanted = Items.of([tuple(r) for r in block.collect()])
        path = new_work_dir(spark, "term_counts")
        _term_counts(docs, wanted.terms).write.parquet(path)
        counts = spark.read.parquet(path)
        n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(wanted.terms))
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df],
                          np.int64)
        names = spark.createDataFrame(
            pa.table({"item": pa.array(range(len(wanted.ids)), pa.int64()),
                      "item_id": pa.array(wanted.ids, _arrow_type(items))}))
        part = _search(counts, wanted, weight, n_docs, n_terms, k).join(F.broadcast(names), "item")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _arrow_type(items: DataFrame) -> pa.DataType:
    return {"string": pa.string(), "int": pa.int32()}.get(dict(items.dtypes)["item_id"], pa.int64())


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item by its terms."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
