"""Removing byte sequences that repeat earlier text, by suffix arrays and their interval trees.

Every stretch of ``length`` bytes has an anchor, its least hashed GRAM bytes. Equal stretches have
equal anchors, so only runs of stretches with a common anchor are compared. Equal runs are settled
by their digest; the bytes of different ones meet in one task. Its suffix array, with the lengths
of common prefixes, is a tree of intervals, and each interval that can't be extended to the left is
a maximal repeat with all its occurrences. All but the earliest of them are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.suffixes import packed, rank_levels
from tillroll.llm.text import BYTE_VALUES, range_hashes, scramble, slices, text_bytes
from tillroll.session import new_work_dir

LENGTH, GRAM = 100, 24
ANCHOR_PIECES, TREE_BYTES, SETTLE_ROWS = 2_000, 1 << 20, 1 << 18
SEPARATOR = 0xFF  # never occurs in UTF-8

RUN = "key long, digest long, doc long, row_key long, start int, size int, repeated boolean"
FOUND = "key long, row_key long, start int, size int, crowded boolean"
PIECE = "key long, doc long, row_key long, start int, size int, piece binary"
SPAN = "row_key long, start int, size int"


def _batch(schema: str, *columns) -> pa.RecordBatch:
    """Columns of one Arrow batch, cast to the types that ``schema`` names."""
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    names, kinds = zip(*(c.split(" ") for c in schema.split(", ")))
    return pa.record_batch([pa.array(c, types[k]) for c, k in zip(columns, kinds)], list(names))


def _anchored_runs(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """The runs of stretches that have one anchor: anchor, digest, doc, row_key, start, size."""
    data, offsets = text_bytes(part.column("text"))
    n = len(data)
    eight = packed(data, 8)
    ahead = np.concatenate((eight, np.zeros(GRAM, np.uint64)))
    grams = scramble((eight * np.uint64(3) + ahead[8:n + 8]) * np.uint64(BYTE_VALUES[0] | 1)
                     + ahead[16:n + 16] * np.uint64(BYTE_VALUES[1] | 1))
    # The low half holds the place: the least value tells where it stands, the first one of several.
    low = np.uint64(0xFFFFFFFF)
    least = grams & ~low | np.arange(n, dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while width < span:
        more = min(width, span - width)
        least[:n - more] = np.minimum(least[:n - more], least[more:])
        width += more
    place = (least & low).astype(np.int64)
    whole = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n) >= length
    new = whole & np.append(True, (place[1:] != place[:-1]) | ~whole[:-1])[:n]
    start = np.flatnonzero(new)
    count = np.diff(np.append(np.cumsum(whole)[start] - 1, whole.sum()))
    size = count + length - 1
    row = np.searchsorted(offsets, start, "right") - 1
    doc, row_key = (part.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc", "row_key"))
    return (grams[place[start]].view(np.int64),
            range_hashes(BYTE_VALUES[data], start, start + size).view(np.int64),
            doc, row_key, start - offsets[row], size)


def _joined(row_key: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of the same texts with touching or overlapping ones joined."""
    order = np.lexsort((start, row_key))
    row_key, start, end = row_key[order], start[order], (start + size)[order]
    # Ends rise within a text but for spans that lie in an earlier one, which is then left alone.
    new = np.append(True, (row_key[1:] != row_key[:-1]) | (start[1:] > end[:-1]))[:len(start)]
    first = np.flatnonzero(new)
    last = np.maximum.reduceat(end, first) if len(first) else end
    return row_key[first], start[first], last - start[first]


def _settled(runs: list[tuple]) -> pa.RecordBatch:
    """The earliest of each set of equal runs to be compared further; the others are repeats."""
    key, digest, doc, row_key, start, size = (np.concatenate(c) for c in zip(*runs))
    order = np.lexsort((start, row_key, doc, digest, key))
    key, digest, doc, row_key, start, size = (
        c[order] for c in (key, digest, doc, row_key, start, size))
    equal = np.append(False, (key[1:] == key[:-1]) & (digest[1:] == digest[:-1]))[:len(key)]
    twice = np.append(False, (row_key[1:] == row_key[:-1]) & (start[1:] == start[:-1]))[:len(key)]
    late = equal & ~twice
    row, at, long = _joined(row_key[late], start[late], size[late])
    zero = np.zeros(len(row), np.int64)
    return _batch(RUN, np.append(key[~equal], row), np.append(digest[~equal], zero),
                  np.append(doc[~equal], zero), np.append(row_key[~equal], row),
                  np.append(start[~equal], at), np.append(size[~equal], long),
                  np.arange((~equal).sum() + len(row)) >= (~equal).sum())


def _runs(keyed: DataFrame, length: int) -> DataFrame:
    def run(batches):
        held, rows = [], 0
        for part in slices(batches, "text"):
            held.append(_anchored_runs(part, length))
            rows += len(held[-1][0])
            if rows >= SETTLE_ROWS:
                yield _settled(held)
                held, rows = [], 0
        if held:
            yield _settled(held)

    return keyed.mapInArrow(run, RUN)


def _meetings(runs: DataFrame) -> DataFrame:
    """Which runs repeat an earlier equal one, and which ones have to be compared byte by byte.

    A row without ``key`` is a repeated span. The others are runs whose anchor other, different runs
    have too; ``crowded`` marks anchors with over ANCHOR_PIECES of them.
    """
    def run(batches):
        last, crowded = (None, None), None
        held = [np.empty(0, np.int64)] * 4
        for batch in batches:
            done = batch.column(6).to_numpy(zero_copy_only=False)
            columns = [batch.column(i).to_numpy().astype(np.int64) for i in range(6)]
            row_key, start, size = (c[done] for c in columns[3:])
            key, digest, _, *place = (c[~done] for c in columns)
            if not len(key):
                yield _spans(row_key, start, size)
                continue
            equal = np.append((key[0], digest[0]) == last[:2],
                              (key[1:] == key[:-1]) & (digest[1:] == digest[:-1]))
            here = (place[0][0], place[1][0]) == last[2:]
            twice = np.append(here, (place[0][1:] == place[0][:-1]) & (place[1][1:] == place[1][:-1]))
            last = key[-1], digest[-1], place[0][-1], place[1][-1]
            late = equal & ~twice
            yield _spans(*(np.append(a, b[late]) for a, b in zip((row_key, start, size), place)))
            held = [np.append(h, c[~equal]) for h, c in zip(held, (key, *place))]
            pieces = np.unique(held[0], return_inverse=True, return_counts=True)
            n = pieces[2][pieces[1]]
            many, open_ = (n > ANCHOR_PIECES) | (held[0] == crowded), held[0] == key[-1]
            crowded = key[-1] if (many & open_).any() or crowded == key[-1] else None
            out = many | (n > 1) & ~open_
            yield _batch(FOUND, *(h[out] for h in held), many[out])
            held = [h[open_ & ~many] for h in held]
        if len(held[0]) > 1:
            yield _batch(FOUND, *held, np.zeros(len(held[0]), bool))

    return runs.repartition("key").sortWithinPartitions(
        "key", "digest", "doc", "row_key", "start").mapInArrow(run, FOUND)


def _spans(row_key: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.nulls(len(start), pa.int64()), pa.array(row_key), pa.array(start.astype(np.int32)),
         pa.array(size.astype(np.int32)), pa.nulls(len(start), pa.bool_())],
        ["key", "row_key", "start", "size", "crowded"])


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted runs. A crowded run is cut into its stretches, each keyed by a hash
    of its own, so that no task gets all runs of a frequent anchor; these need no bytes."""
    def run(batches):
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            runs = part.column("runs")
            row = np.repeat(np.arange(len(part)), pa.compute.list_value_length(runs))
            key, start, size, crowded = (c.to_numpy(zero_copy_only=False) for c in runs.flatten().flatten())
            doc, row_key = (part.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc", "row_key"))
            begin = offsets[row] + start
            few = ~crowded
            bytes_ = [data[a:a + n].tobytes() for a, n in zip(begin[few].tolist(), size[few].tolist())]
            yield _batch(PIECE, key[few], doc[few], row_key[few], start[few], size[few], bytes_)
            if crowded.any():
                count = (size - length + 1)[crowded]
                own = np.repeat(np.flatnonzero(crowded), count)
                shift = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
                at = begin[own] + shift
                hashes = range_hashes(BYTE_VALUES[data], at, at + length).view(np.int64)
                found = _settled([(hashes, hashes, doc[own], row_key[own], start[own] + shift,
                                   np.full(len(own), length))])
                done = found.column(6)
                late = found.filter(done)
                yield _batch(PIECE, late.column(0), pa.nulls(len(late), pa.int64()), *late.columns[3:6],
                             pa.nulls(len(late), pa.binary()))
                new = found.filter(pa.compute.invert(done))
                yield _batch(PIECE, new.column(0), *new.columns[2:6], pa.nulls(len(new), pa.binary()))

    return texts.select("doc", "row_key", "runs", "text").mapInArrow(run, PIECE)


def maximal_repeats(data: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """All maximal repeats of ``least`` or more bytes within the pieces of ``data``.

    ``end`` tells where each byte's piece ends; every piece must be followed by SEPARATOR. Returns
    each repeat's length, where its occurrences begin among the places returned last, how many it
    has, and all occurrences' places in ``data``.
    """
    n = len(data)
    left_over = end - np.arange(n)
    longest = int(left_over.max(initial=0))
    reach = 8
    while 2 * reach < longest:
        reach *= 2
    text = np.append(data, np.full(2 * longest + 2 * reach, SEPARATOR, np.uint8))
    levels = rank_levels(text, 8, reach)
    top, eight = levels[-1][1], packed(text, 8)
    start = np.flatnonzero(left_over >= least)
    # Two overlapping ranges cover the longest piece, so their ranks order whole suffixes.
    order = start[np.lexsort((top[start + max(longest - reach, 0)], top[start]))]
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for length, ranks in reversed(levels):
        for _ in range(2 if length == reach else 1):
            common += length * (ranks[a + common] == ranks[b + common])
    for length in (4, 2, 1):
        shift = np.uint64(64 - 8 * length)
        common += length * (eight[a + common] >> shift == eight[b + common] >> shift)
    common = np.minimum(common, np.minimum(left_over[a], left_over[b]))
    before = data[order - 1].astype(np.int64)
    first = (order == 0) | (end[order - 1] != end[order])
    before[first] = -1 - order[first]

    # If one byte stands before all suffixes of an interval, then so it does below that interval.
    head = np.flatnonzero(np.append(True, common < least))[:len(order)]
    if not len(head):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    varied = np.minimum.reduceat(before, head) != np.maximum.reduceat(before, head)
    keep = np.repeat(varied, np.diff(np.append(head, len(order))))
    order, before = order[keep], before[keep]
    common = np.append(0, common)[keep]
    common[common < least] = 0
    change = np.cumsum(np.append(0, before[1:] != before[:-1])).tolist()
    found, stack = [], []
    for i, height in enumerate([*common.tolist()[1:], 0], 1):
        begin = i - 1
        while stack and stack[-1][0] > height:
            length, begin = stack.pop()
            if change[begin] != change[i - 1]:
                found.append((length, begin, i - begin))
        if height and (not stack or stack[-1][0] < height):
            stack.append((height, begin))
    length, begin, count = np.array(found, np.int64).reshape(-1, 3).T
    return length, begin, count, order


def _later_occurrences(doc: np.ndarray, row_key: np.ndarray, start: np.ndarray, pieces: list[bytes],
                       least: int) -> pa.RecordBatch:
    """Spans of all but the earliest occurrence of every maximal repeat within the pieces."""
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    length, begin, count, places = maximal_repeats(data, np.repeat(ends - 1, sizes), least)
    group = np.repeat(np.arange(len(length)), count)
    first = np.cumsum(count) - count
    at = places[np.arange(len(group)) - first[group] + begin[group]]
    piece = np.searchsorted(ends, at, "right")
    text = np.empty(len(pieces), np.int64)
    order = np.lexsort((row_key, doc))
    text[order] = np.cumsum(np.append(0, (doc[order][1:] != doc[order][:-1])
                                      | (row_key[order][1:] != row_key[order][:-1])))
    position = start[piece] + at - (ends - sizes)[piece]
    when = text[piece] << 32 | position
    late = when != np.minimum.reduceat(when, first)[group] if len(first) else group > 0
    return _batch(SPAN, *_joined(row_key[piece][late], position[late], length[group][late]))


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans among pieces of common keys; whole keys are read until TREE_BYTES are full."""
    def run(batches):
        held, size, last = [], 0, (None,) * 3
        for batch in batches:
            alone = batch.column(5).is_null().to_numpy(zero_copy_only=False)
            key, doc, row_key, start = (batch.column(i).fill_null(0).to_numpy().astype(np.int64)
                                        for i in range(4))
            done = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            yield _batch(SPAN, row_key[done], start[done], batch.column(4).to_numpy()[done])
            single = np.flatnonzero(alone & ~done)
            if len(single):
                k, r, s = key[single], row_key[single], start[single]
                equal = k == np.append(last[0] if last[0] is not None else ~k[0], k[:-1])
                twice = (r == np.append(last[1] or 0, r[:-1])) & (s == np.append(last[2] or 0, s[:-1]))
                last, late = (k[-1], r[-1], s[-1]), equal & ~twice
                yield _batch(SPAN, *_joined(r[late], s[late], np.full(late.sum(), length)))
            for i in np.flatnonzero(~alone).tolist():
                row = int(key[i]), int(doc[i]), int(row_key[i]), int(start[i])
                if held and row == held[-1][:4]:
                    continue
                if size >= TREE_BYTES and row[0] != held[-1][0]:
                    yield later(held)
                    held, size = [], 0
                held.append((*row, batch.column(5)[i].as_py()))
                size += len(held[-1][4])
        if held:
            yield later(held)

    def later(held):
        _, doc, row_key, start, pieces = zip(*held)
        return _later_occurrences(np.array(doc), np.array(row_key), np.array(start), pieces, length)

    return pieces.repartition("key").sortWithinPartitions("key", "doc", "row_key", "start").mapInArrow(
        run, SPAN)


def remove_later_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Texts are UTF-8 bytes; a null one is empty. A byte goes if it lies in ``length`` bytes that also
    start earlier: in a text of a smaller doc_id, or further ahead in the same text. ``n_spans``
    counts the removed runs, and ``kept`` holds the bytes left, which may cut characters. A null
    doc_id comes first. Rows equal in doc_id and text are one document, so neither repeats the
    other; different texts of one doc_id follow in the order of a hash. ``length`` must be
    GRAM or more.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
                        F.xxhash64("doc_id", "text").alias("row_key"), "text")
    path = new_work_dir(spark, "repeated_runs")
    _meetings(_runs(keyed.select("doc", "row_key", "text"), length)).write.parquet(path)
    found = spark.read.parquet(path)
    wanted = found.where("key is not null").groupBy("row_key").agg(
        F.collect_list(F.struct("key", "start", "size", "crowded")).alias("runs"))
    spans = found.where("key is null").select("row_key", "start", "size").union(
        _compared(_pieces(keyed.join(wanted, "row_key"), length), length))
    spans = spans.groupBy("row_key").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def run(batches):
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            spans = part.column("spans")
            row = np.repeat(np.arange(len(part)), pa.compute.list_value_length(spans).fill_null(0))
            start, size = (np.asarray(c, np.int64) for c in spans.flatten().flatten())
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, offsets[row] + start, 1)
            np.add.at(change, offsets[row] + start + size, -1)
            gone = np.cumsum(change)[:-1] > 0
            opens = gone & ~np.append(False, gone[:-1])[:len(gone)]
            cuts = offsets[:-1][np.diff(offsets) > 0]
            opens[cuts] = gone[cuts]
            before, runs = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, opens))
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [
                None, pa.py_buffer((offsets - before).astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.record_batch(
                [part.column("doc_id"), np.diff(offsets), np.diff(before), np.diff(runs),
                 kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    return keyed.join(spans, "row_key", "left").select("doc_id", "spans", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_later_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the bytes that repeat earlier text."""
    kept = remove_later_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
