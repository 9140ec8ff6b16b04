"""Removing passages that occur more than once in a corpus, with suffix automata."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts, range_hashes, slices, text_bytes, words

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_PIECES = 2_000


def _anchored_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple:
    """Runs of windows that share an anchor: (first window, number of windows, anchor).

    A window's anchor is its word sequence of ANCHOR_WORDS with the least hash, the leftmost if
    several are equal. It depends on the window's words alone, so equal windows have equal
    anchors wherever they stand.
    """
    n = len(hashes) - ANCHOR_WORDS + 1
    valid = np.zeros(max(n, 0), bool)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        valid[a:max(a, b - window + 1)] = True
    if not valid.any():
        return (np.empty(0, np.int64),) * 3
    at = np.arange(n)
    grams = range_hashes(hashes, at, at + ANCHOR_WORDS)
    least = grams >> np.uint64(28) << np.uint64(28) | at.astype(np.uint64)
    width, span = 1, window - ANCHOR_WORDS + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.flatnonzero(valid)
    anchor = (least[start] & np.uint64((1 << 28) - 1)).astype(np.int64)
    cut = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    return start[cut], np.diff(np.append(cut, len(start))), grams[anchor[cut]].view(np.int64)


def _runs(keyed: DataFrame, window: int) -> DataFrame:
    """``row_key, start, windows, anchor`` of every run of windows in every text."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        found = words(*text_bytes(part.column(1)))
        start, windows, anchor = _anchored_runs(found.hashes(), found.first, window)
        row = np.searchsorted(found.first, start, "right") - 1
        return pa.record_batch(
            [part.column(0).take(pa.array(row)), pa.array((start - found.first[row]).astype(np.int32)),
             pa.array(windows.astype(np.int32)), anchor], ["row_key", "start", "windows", "anchor"])

    return map_texts(keyed, ["row_key", "text"],
                     "row_key long, start int, windows int, anchor long", run)


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """The words of the wanted runs, one 32-bit symbol each, and a digest of them."""
    def run(batches):
        for part in slices(batches, "text"):
            found = words(*text_bytes(part.column("text")))
            hashes = found.hashes()
            runs = part.column("runs")
            row = np.repeat(np.arange(len(part)), pa.compute.list_value_length(runs))
            start, windows, anchor = (np.asarray(c) for c in runs.flatten().flatten())
            begin = found.first[row] + start
            end = begin + windows + window - 1
            symbols = hashes.astype("<u4")
            data = [symbols[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.record_batch(
                [part.column("row_key").take(pa.array(row)), pa.array(start), pa.array(anchor),
                 range_hashes(hashes, begin, end).view(np.int64), pa.array(data, pa.binary())],
                ["row_key", "start", "anchor", "digest", "symbols"])

    return texts.select("row_key", "doc_id", "runs", "text").mapInArrow(
        run, "row_key long, start int, anchor long, digest long, symbols binary")


class SuffixAutomaton:
    """All word sequences of the pieces read so far, in space linear in their distinct text.

    Reading a piece tells, at each word, the longest sequence ending there that was read
    before; sequences of ``window`` words or more are marked, here and where they first stood.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.seen = [-1], [0], [(0, 0)]
        self.marks: list[int] = []

    def _state(self, following: dict[int, int], link: int, length: int, seen: tuple) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.seen.append(seen)
        return len(self.next) - 1

    def _split(self, above: int, word: int) -> int:
        """The state for ``above`` extended by ``word`` and by nothing longer."""
        state = self.next[above][word]
        if self.length[state] == self.length[above] + 1:
            return state
        copy = self._state(dict(self.next[state]), self.link[state], self.length[above] + 1,
                           self.seen[state])
        self.link[state] = copy
        while above >= 0 and self.next[above].get(word) == state:
            self.next[above][word] = copy
            above = self.link[above]
        return copy

    def read(self, piece: list[int]) -> None:
        last, own = 0, len(self.marks)
        self.marks.append(0)
        for at, word in enumerate(piece):
            if word in self.next[last]:
                last = known = self._split(last, word)
            else:
                above, last = last, self._state({}, 0, self.length[last] + 1, (own, at))
                while above >= 0 and word not in self.next[above]:
                    self.next[above][word] = last
                    above = self.link[above]
                if above >= 0:
                    self.link[last] = self._split(above, word)
                known = self.link[last]
            if self.length[known] >= self.window:
                while self.length[self.link[known]] >= self.window:
                    known = self.link[known]
                before, end = self.seen[known]
                self.marks[own] |= 1 << (at - self.window + 1)
                self.marks[before] |= 1 << (end - self.window + 1)


def _repeated_windows(pieces: DataFrame, window: int) -> DataFrame:
    """``anchor, digest, repeated``: a bit for each window of a piece that stands elsewhere too.

    Copies of a piece are counted before anything is compared. Distinct pieces of one anchor
    meet in one task, whose suffix automaton reads them one after the other. An anchor with more
    than SHARD_PIECES distinct pieces gets no automaton: its windows are counted by their hashes.
    """
    distinct = pieces.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.first("symbols").alias("symbols"))
    crowds = distinct.groupBy("anchor").agg(F.count("*").alias("pieces"))
    distinct = distinct.join(crowds, "anchor")

    def read_shards(batches):
        rows = ((a, d, c, s) for batch in batches for a, d, c, s in zip(
            *(column.to_pylist() for column in batch.columns)))
        found: list[tuple[int, int, int]] = []
        for anchor, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            automaton = SuffixAutomaton(window)
            for _, digest, copies, symbols in group:
                piece = np.frombuffer(symbols, "<u4").tolist()
                automaton.read(piece)
                if copies > 1:
                    automaton.marks[-1] = (1 << (len(piece) - window + 1)) - 1
            found += [(anchor, row[1], marks) for row, marks in zip(group, automaton.marks) if marks]
            if len(found) > 10_000:
                yield _bits(found)
                found = []
        yield _bits(found)

    def count_windows(batches):
        for batch in batches:
            sizes = [len(s.as_buffer()) // 4 for s in batch.column(3)]
            flat = np.concatenate([np.frombuffer(s.as_buffer(), "<u4") for s in batch.column(3)] or
                                  [np.empty(0, "<u4")]).astype(np.uint64)
            n = np.array(sizes, np.int64) - window + 1
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            begin = (np.cumsum(sizes) - sizes)[row] + at if len(row) else row
            taken = pa.array(row)
            yield pa.record_batch(
                [*(batch.column(i).take(taken) for i in range(3)), pa.array(at.astype(np.int32)),
                 range_hashes(flat, begin, begin + window).view(np.int64)],
                ["anchor", "digest", "copies", "at", "hash"])

    columns = ["anchor", "digest", "copies", "symbols"]
    shards = distinct.where(F.col("pieces") <= SHARD_PIECES).select(*columns).repartition("anchor") \
        .sortWithinPartitions("anchor").mapInArrow(read_shards, "anchor long, digest long, repeated long")
    single = distinct.where(F.col("pieces") > SHARD_PIECES).select(*columns).mapInArrow(
        count_windows, "anchor long, digest long, copies long, at int, hash long")
    often = single.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).where("n > 1")
    crowded = single.join(often, ["anchor", "hash"]).groupBy("anchor", "digest").agg(
        F.expr("bit_or(shiftleft(1L, at))").alias("repeated"))
    return shards.union(crowded)


def _bits(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in found], pa.int64()) for i in range(3)],
                           ["anchor", "digest", "repeated"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    Every word covered by ``window`` consecutive words that also start anywhere else, in the same
    text or another, is removed; ``kept`` is the rest, joined by single spaces. Windows are
    judged on the texts as given. A null text has no words. Rows that are equal count as
    copies of each other.

    Runs of windows are compared only if another run has the same anchor. Both joins with the
    texts take the same columns, so Spark shuffles the texts once.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    runs = _runs(keyed, window)
    shared = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = runs.join(shared, "anchor").groupBy("row_key").agg(
        F.collect_set(F.struct("start", "windows", "anchor")).alias("runs"))
    pieces = _pieces(keyed.join(wanted, "row_key"), window)
    covered = pieces.drop("symbols").join(_repeated_windows(pieces, window), ["anchor", "digest"]) \
        .groupBy("row_key").agg(F.collect_set(F.struct("start", "repeated")).alias("covered"))
    return _kept(keyed.join(covered, "row_key", "left"), window)


def _kept(rows: DataFrame, window: int) -> DataFrame:
    def run(batches):
        for part in slices(batches, "text"):
            found = words(*text_bytes(part.column("text")))
            covered = part.column("covered")
            row = np.repeat(np.arange(len(part)), pa.compute.list_value_length(covered).fill_null(0))
            start, repeated = (np.asarray(c) for c in covered.flatten().flatten())
            begin = found.first[row] + start
            change = np.zeros(len(found.start) + window + 1, np.int64)
            for bit in range(window - ANCHOR_WORDS + 1):
                at = begin[repeated >> bit & 1 == 1] + bit
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
            keep = np.cumsum(change)[:len(found.start)] == 0
            kept, gone = [], []
            for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
                own = np.flatnonzero(keep[a:b]) + a
                gone.append(b - a - len(own))
                kept.append(b" ".join([found.data[i:j].tobytes() for i, j in zip(
                    found.start[own].tolist(), found.end[own].tolist())]))
            yield pa.record_batch(
                [part.column("doc_id"), np.diff(found.first), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return rows.select("doc_id", "covered", "text").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once repeated passages are gone, as counts and a digest."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
