"""Nearest neighbours of many query vectors by a block matrix join."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096
TILE_VECTORS, TILE_QUERIES = 4_096, 256


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` without null, all-zero or empty vectors and without null or
    non-finite components."""
    return vectors.where("id is not null and vector is not null").where(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, ties to smaller ids.

    Both inputs have ``id`` (long) and ``vector`` (array<float>). A query never finds its own id,
    and only vectors of its own length count. Returns ``query_id, rank, vec_id, score``. The
    result is exact. Rows that repeat an id count as one: each id is found once at most, at the
    least distance between any of its vectors and any of the query's. Queries and vectors are
    dealt to blocks of bounded size, and every pair of blocks is one small task.
    """
    queries, vectors = usable(queries).select("id", "vector").distinct(), usable(vectors)
    across = max(1, -(-queries.count() // BLOCK_QUERIES))
    down = max(1, -(-vectors.count() // BLOCK_VECTORS))
    left = _dealt(queries, across, down, "q", "v")
    right = _dealt(vectors, down, across, "v", "q")

    def tile(one: pa.Table, other: pa.Table) -> pa.Table:
        pairs = [(q, v) for n, q in _matrices(one) for m, v in _matrices(other) if n == m] \
            if len(one) and len(other) else []
        rows = [(query, i, d) for q, v in pairs for query, best in _search(*q, *v, k)
                for d, i in best]
        return _table(rows, ["query_id", "vec_id", "score"])

    def merge(found: pa.Table) -> pa.Table:
        best = _smallest(k, zip(found["score"].to_pylist(), found["vec_id"].to_pylist()))
        query = found["query_id"][0].as_py()
        return _table([(query, i, d) for d, i in best], ["query_id", "vec_id", "score"]) \
            .add_column(1, "rank", pa.array(range(1, len(best) + 1), pa.int32()))

    tiles = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(
        tile, "query_id long, vec_id long, score double")
    return tiles.groupBy("query_id").applyInArrow(
        merge, "query_id long, rank int, vec_id long, score double")


def _dealt(rows: DataFrame, blocks: int, copies: int, own: str, other: str) -> DataFrame:
    """Deal rows evenly to blocks, and give each block a copy for every block it meets."""
    return rows.select(F.col("id").alias(f"{own}_id"), F.col("vector").alias(f"{own}_vector"),
                       F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias(own),
                       F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))


def _matrices(table: pa.Table):
    """(vector length, (ids, matrix)) for each length that occurs."""
    column = table.column(1).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    ids, flat = table.column(0).to_numpy(), column.flatten().to_numpy()
    lengths = np.diff(column.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths).tolist():
        rows = lengths == n
        yield n, (ids[rows], flat[starts[rows, None] + np.arange(n)].astype(np.float64))


def _table(rows: list, names: list[str]) -> pa.Table:
    kinds = [pa.int64(), pa.int64(), pa.float64()]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def _quantised(x: np.ndarray) -> tuple:
    """Whole numbers up to 127, their scale, and the length of what rounding took away."""
    scale = np.abs(x).max(1) / 127
    whole = np.rint(x / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(x - whole * scale[:, None], axis=1)


def _smallest(k: int, found) -> list[tuple[float, int]]:
    """The ``k`` smallest of (distance, id), each id once."""
    best: dict[int, float] = {}
    for distance, i in sorted(found):
        if len(best) == k:
            break
        best.setdefault(i, distance)
    return [(distance, i) for i, distance in best.items()]


def _search(query_ids, queries, vector_ids, vectors, k):
    """(query id, its k best as (distance, id)) within one pair of blocks.

    Products of 8-bit vectors bound each distance from both sides. Only pairs whose lower bound
    could still be among a query's best are computed from the original vectors.
    """
    order = np.argsort(vector_ids, kind="stable")
    vector_ids, vectors = vector_ids[order], vectors[order]
    for q in range(0, len(queries), TILE_QUERIES):
        some, names = queries[q:q + TILE_QUERIES], query_ids[q:q + TILE_QUERIES].tolist()
        best: list[list] = [[] for _ in names]
        small, scale, lost = _quantised(some)
        length = np.linalg.norm(some, axis=1)
        for v in range(0, len(vectors), TILE_VECTORS):
            tile, ids = vectors[v:v + TILE_VECTORS], vector_ids[v:v + TILE_VECTORS]
            small_v, scale_v, lost_v = _quantised(tile)
            length_v = np.linalg.norm(tile, axis=1)
            product = _whole_products(small, small_v) * np.outer(scale, scale_v)
            error = np.outer(lost, length_v) + np.outer(length + lost, lost_v)
            squares = np.add.outer(length ** 2, length_v ** 2)
            error += 1e-9 * squares
            lower, upper = squares - 2 * (product + error), squares - 2 * (product - error)
            upper[ids == query_ids[q:q + TILE_QUERIES, None]] = np.inf
            first = np.unique(ids, return_index=True)[1]
            if len(first) < len(ids):
                upper = np.minimum.reduceat(upper, first, axis=1)
            if len(first) >= k:
                limit = np.partition(upper, k - 1, axis=1)[:, k - 1]
            else:
                limit = np.full(len(names), np.inf)
            for i, name in enumerate(names):
                most = min(limit[i], best[i][-1][0] ** 2 * (1 + 1e-9)) if len(best[i]) == k else limit[i]
                near = np.flatnonzero((lower[i] <= most) & (ids != name))
                exact = np.sqrt(((tile[near] - some[i]) ** 2).sum(1))
                best[i] = _smallest(k, chain(best[i], zip(exact.tolist(), ids[near].tolist())))
        yield from zip(names, best)


def _whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit vectors; floats hold whole numbers of this size without loss."""
    kind = np.float32 if a.shape[1] < 1 << 10 else np.float64
    return (a.astype(kind) @ b.T.astype(kind)).astype(np.float64)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors.where("id % 100 = 0"), vectors)
