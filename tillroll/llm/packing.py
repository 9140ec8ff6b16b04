"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import slices
from tillroll.llm.token_files import ids_crc32
from tillroll.llm.tokens import encoder
from tillroll.session import new_work_dir

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 100_000
SIZE_GROUPS = (4, 8, 16)
MAX_LARGE = 5
MOST_WASTE = 0.02


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every text plus ``end_id``; only what exceeds ``capacity`` is cut.

    Returns ``doc_id, piece, start, length, ids_crc32, ids``. A null text counts as empty.
    """
    def run(batches):
        for batch in slices(batches, "text"):
            ids, ends = encoder(tokenizer).encode_column(batch.column(1))
            ids = np.insert(ids, ends, end_id)
            lengths = np.diff(ends + np.arange(1, len(ends) + 1), prepend=0)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(capacity, lengths[row] - piece * capacity)
            offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                 piece * capacity, size, pa.array(ids_crc32(ids, offsets), pa.int64()),
                 pa.ListArray.from_arrays(offsets, ids)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, in few sequences of at most ``capacity``.

    Linear grouping: large lengths are sorted and cut into groups of equal count, and each is
    rounded up to the largest of its group. With so few sizes, whole configurations of a
    sequence are compared, and those that waste little are used as often as their sizes last,
    the fullest first. Real lengths take the places of the rounded ones. The small lengths, and
    large ones that no such configuration took, then go wherever they fit best, longest first.
    The number of groups that needs the fewest sequences is taken.
    """
    return min((_pack(lengths, capacity, n) for n in SIZE_GROUPS),
               key=lambda placed: placed[0].max(initial=0))


def _pack(lengths: np.ndarray, capacity: int, size_groups: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-lengths, kind="stable")
    n_large = int((lengths > capacity // (MAX_LARGE + 1)).sum())
    stacks = [g.tolist() for g in np.array_split(order[:n_large], size_groups) if len(g)]
    sizes = [int(lengths[s[0]]) for s in stacks]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: dict[int, list[int]] = defaultdict(list)
    used = 0
    full = [c for c in _configurations(sizes, capacity) if c[0] >= capacity * (1 - MOST_WASTE)]
    for _, chosen in sorted(full, key=lambda c: (-c[0], c[1][::-1])):
        counts = {g: chosen.count(g) for g in chosen}
        for _ in range(min(len(stacks[g]) // n for g, n in counts.items())):
            at = 0
            for g in chosen:
                item = stacks[g].pop()
                sequence[item], offset[item] = used, at
                at += int(lengths[item])
            room[capacity - at].append(used)
            used += 1
    free = sum(1 << r for r, s in room.items() if s)
    left_over = np.sort([i for stack in stacks for i in stack]).astype(np.int64)
    left_over = left_over[np.argsort(-lengths[left_over], kind="stable")]
    for item in [*left_over.tolist(), *order[n_large:].tolist()]:
        size = int(lengths[item])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, target, used = capacity, used, used + 1
        sequence[item], offset[item] = target, capacity - left
        room[left - size].append(target)
        free |= 1 << (left - size)
    return sequence, offset


def _configurations(sizes: list[int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Every multiset of sizes that fits a sequence: (tokens used, size numbers)."""
    found: list[tuple[int, tuple[int, ...]]] = []

    def extend(total: int, chosen: tuple[int, ...], first: int) -> None:
        for g in range(first, len(sizes)):
            if total + sizes[g] <= capacity:
                found.append((total + sizes[g], (*chosen, g)))
                extend(total + sizes[g], (*chosen, g), g)

    extend(0, (), 0)
    return found


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, by its ``length`` (at most ``capacity``).

    Rows are dealt evenly to groups of about ``group_pieces``, each packed in one task: large
    enough to pack as well as all rows together, small enough for any task. Pass a stored table,
    as it is read twice.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    at = pieces.columns.index("length")

    def run(batches):
        from pyspark import TaskContext

        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            sequence, offset = pack(table.column(at).to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 40
            table = table.append_column("sequence_id", pa.array(sequence))
            yield from table.append_column("offset", pa.array(offset)).to_batches()

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return pieces.repartition(groups).mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Placement of every piece of every document, with a checksum of its ids.

    The ids are written with the pieces; packing reads only the lengths and the checksums.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer, end_id, capacity).write.parquet(path)
    return pack_pieces(spark.read.parquet(path).drop("ids"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, end_id=0)
