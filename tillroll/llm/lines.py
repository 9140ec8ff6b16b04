"""Removing lines that repeat or nearly repeat an earlier line, by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.decontamination import broadcast_if_small
from tillroll.llm.steps import written
from tillroll.llm.text import map_texts, scramble, slices, text_bytes, words

SIMILARITY = 0.8
RARITY_BUCKETS = 1 << 18
EARLIEST, CANDIDATES = 512, 8
BLOCK_ROWS = 1 << 17


def token_rarity(docs: DataFrame) -> np.ndarray:
    """For each hash bucket of words, how often they occur in all texts, in 255 steps.

    The steps follow the logarithm of the count; the table's size does not depend on the corpus.
    """
    def run(batches):
        counts = np.zeros(RARITY_BUCKETS, np.int64)
        for part in slices(batches, "text"):
            hashes = words(*text_bytes(part.column(0))).hashes()
            counts += np.bincount((hashes % RARITY_BUCKETS).astype(np.int64), minlength=RARITY_BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.record_batch([found, counts[found]], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    rarity = np.zeros(RARITY_BUCKETS, np.uint64)
    rarity[sums.bucket] = np.minimum(np.log2(sums.n) * 6, 255).astype(np.uint64)
    return rarity


def _line_sets(texts: pa.Array, rarity: np.ndarray) -> tuple:
    """The distinct words of every line that has any, each line's rarest first.

    Returns the text and the number of each line, its word count, where its words begin, and all
    words' hashes.
    """
    data, offsets = text_bytes(texts)
    found = words(data, offsets)
    breaks = np.flatnonzero(data == 0x0A)
    text = np.searchsorted(found.first, np.arange(len(found.start)), "right") - 1
    line = np.searchsorted(breaks, found.start) + text
    hashes = found.hashes()
    key = line.astype(np.uint64) << np.uint64(40) | rarity[hashes % RARITY_BUCKETS] << np.uint64(32) \
        | hashes >> np.uint64(32)
    order = np.argsort(key)
    key, hashes = key[order], hashes[order]
    new = np.diff(line[order], prepend=-1) != 0
    keep = new | (key != np.roll(key, 1)) | (hashes != np.roll(hashes, 1))
    start = np.flatnonzero(new[keep])
    first = order[keep][start]
    text, hashes = text[first], hashes[keep]
    number = line[first] - text - np.searchsorted(breaks, offsets[text])
    return text, number, np.diff(np.append(start, len(hashes))), start, hashes


def _lines(keyed: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """One row for each line with words: its place, its word set's digest, and its prefix.

    Two sets of the wanted similarity share a word among the first ``n - ceil(similarity * n)
    + 1`` of each. The two signatures together have a bit for each word hash modulo 128, toggled
    by every word. 64 bits would tell sets of a hundred words apart too seldom.
    """
    shared = keyed.sparkSession.sparkContext.broadcast(rarity)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        text, line, n, start, hashes = _line_sets(part.column(2), shared.value)
        size = n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1
        at = np.repeat(start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        bit, high = np.uint64(1) << hashes % np.uint64(64), hashes & np.uint64(64) != 0
        digest, signature, signature_2 = (f.reduceat(x, start) if len(start) else x for f, x in (
            (np.add, scramble(hashes)), (np.bitwise_xor, bit * ~high), (np.bitwise_xor, bit * high)))
        return pa.record_batch(
            [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
             pa.array(line.astype(np.int32)), digest.view(np.int64), pa.array(n.astype(np.int32)),
             signature.view(np.int64), signature_2.view(np.int64), pa.ListArray.from_arrays(
                 np.append(0, np.cumsum(size)).astype(np.int32), hashes[at].astype(np.uint32).view(np.int32))],
            ["row_key", "doc_id", "line", "digest", "n", "signature", "signature_2", "prefix"])

    return map_texts(keyed, ["row_key", "doc_id", "text"], "row_key long, doc_id long, line int, "
                     "digest long, n int, signature long, signature_2 long, prefix array<int>", run)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The batches in lists of about BLOCK_ROWS rows."""
    block, rows = [], 0
    for batch in batches:
        block.append(batch)
        rows += len(batch)
        if rows >= BLOCK_ROWS:
            yield block
            block, rows = [], 0
    if block:
        yield block


def _first_candidates(rows: DataFrame, similarity: float) -> DataFrame:
    """``one, other, more``: for each set, the likeliest match among the first sets before it.

    The shared word's positions bound what two sets can have in common, and so do their lengths
    and the number of bits in which their signatures differ. Each prefix word proposes the set of
    fewest such bits for its size, out of CANDIDATES that could match among its first EARLIEST
    sets. ``more`` says that other sets may match too; ``other`` is null if none was found so far.
    """
    signatures = [c for c in rows.columns if c.startswith("signature")]

    def run(batches):
        held = [np.empty(0, np.int64)] * (4 + len(signatures))
        for block in _blocks(batches):
            fresh = [np.concatenate([b.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for b in block])
                     for i in range(len(held))]
            word, digest, n, at, *bits = columns = [np.append(h, f) for h, f in zip(held, fresh)]
            head = np.searchsorted(word, word)
            row = np.arange(len(held[0]), len(word))
            found, best = np.zeros(len(word), np.int8), np.full(len(word), -1)
            apart = np.full(len(word), np.inf)
            for step in range(EARLIEST):
                row = row[(row - head[row] > step) & (found[row] < CANDIDATES)]
                if not len(row):
                    break
                first = head[row] + step
                differ = sum(np.bitwise_count((b[row] ^ b[first]).view(np.uint64)).astype(np.int64) for b in bits)
                both = n[row] + n[first]
                common = np.minimum(np.minimum(n[row] - at[row], n[first] - at[first]),
                                    (both - differ) // 2)
                fits = common * (1 + similarity) >= both * similarity - 1e-9
                fit, first, share = row[fits], first[fits], differ[fits] / both[fits]
                found[fit] += 1
                nearer = share < apart[fit]
                best[fit[nearer]], apart[fit[nearer]] = first[nearer], share[nearer]
            row = np.arange(len(held[0]), len(word))
            more = (found > 1) | (np.arange(len(word)) - head > EARLIEST)
            row = row[(found[row] > 0) | more[row]]
            yield pa.record_batch(
                [digest[row], pa.array(digest[best[row]], mask=best[row] < 0), apart[row], pa.array(more[row])],
                ["one", "other", "apart", "more"])
            if len(word):
                last = slice(head[-1], head[-1] + EARLIEST + 1)
                held = [c[last] for c in columns]

    found = rows.repartition("word").sortWithinPartitions("word", "doc_id", "line").select(
        "word", "digest", "n", "at", *signatures).mapInArrow(
        run, "one long, other long, apart double, more boolean")
    return found.groupBy("one").agg(
        F.min_by("other", F.struct("apart", "other")).alias("other"),
        (F.max("more") | (F.min("other") < F.max("other"))).alias("more"))


def _all_candidates(rest: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """``one, other``: every pair of a set of ``rest`` with any set before it that could match it."""
    common = F.least(F.expr("a.n - a.at"), F.expr("b.n - b.at"),
                     F.expr("(a.n + b.n - bit_count(a.signature ^ b.signature)"
                            " - bit_count(a.signature_2 ^ b.signature_2)) div 2"))
    return rest.alias("a").join(rows.alias("b"), F.expr(
        "a.word = b.word and struct(b.doc_id, b.line) < struct(a.doc_id, a.line)")).where(
        common * (1 + similarity) >= F.expr("a.n + b.n") * similarity - 1e-9).selectExpr(
        "a.digest one", "b.digest other").distinct()


def _matched(keyed: DataFrame, pairs: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """``digest`` of every set ``one`` whose similarity to its ``other`` is confirmed."""
    ends = pairs.select(F.explode(F.array("one", "other")).alias("digest")).distinct()
    needed = places.join(broadcast_if_small(ends), "digest").groupBy("row_key").agg(
        F.collect_set("line").alias("lines"))
    full = _word_sets(keyed.join(broadcast_if_small(written(needed, "needed_lines")), "row_key"))
    full = written(full.dropDuplicates(["digest"]), "full_sets")
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(full.toDF("one", "x"), "one").join(full.toDF("other", "y"), "other").where(
        common >= similarity * (F.size("x") + F.size("y") - common) - 1e-9).select(
        F.col("one").alias("digest")).distinct()


def _word_sets(texts: DataFrame) -> DataFrame:
    """``digest`` and all word hashes of the lines listed in ``lines``."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        _, _, n, start, hashes = _line_sets(part.column(0), np.zeros(RARITY_BUCKETS, np.uint64))
        digest = np.add.reduceat(scramble(hashes), start) if len(start) else hashes
        return pa.record_batch([digest.view(np.int64), pa.ListArray.from_arrays(
            np.append(start, len(hashes)).astype(np.int32), hashes.view(np.int64))], ["digest", "words"])

    wanted = F.filter(F.split("text", "\n"), lambda _, i: F.array_contains("lines", i))
    return map_texts(texts.select(F.explode(wanted).alias("line")), ["line"], "digest long, words array<long>", run)


def repeated_lines(keyed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``row_key`` and the numbers of the lines to remove from that text.

    A set is compared with a few early sets of each prefix word first. That settles most of a
    large group of near copies. Only a set still without a match that had more candidates is
    then compared with all of them, so such a group does not turn into all its pairs.
    """
    lines = written(_lines(keyed, token_rarity(keyed), similarity), "lines")
    sets = written(lines.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct(
        "doc_id", "row_key", "line", "n", "signature", "signature_2", "prefix")).alias("set")), "line_sets")
    place = F.struct("set.doc_id", "set.row_key", "set.line").alias("place")
    places = sets.select("digest", "set.row_key", "set.line")

    def by_word(some: DataFrame) -> DataFrame:
        order = F.expr("shiftleft(shiftright(set.row_key, 32), 32) + set.line").alias("line")
        return some.select("digest", "set.doc_id", order, "set.n", "set.signature", "set.signature_2",
                           F.posexplode("set.prefix").alias("at", "word"))

    early = written(_first_candidates(by_word(sets), similarity), "first_candidates")
    settled = written(_matched(keyed, early.where("other is not null"), places, similarity), "settled_lines")
    rest = early.where("more").select(F.col("one").alias("digest")).join(settled, "digest", "left_anti")
    rest = written(by_word(sets.join(broadcast_if_small(rest), "digest", "left_semi")), "open_lines")
    others = written(_all_candidates(broadcast_if_small(rest), by_word(sets), similarity), "all_candidates")
    late = written(settled.union(_matched(keyed, others, places, similarity)).distinct().withColumn(
        "late", F.lit(True)), "late_lines")
    gone = sets.select("digest", "copies", place).join(late, "digest", "left").where("copies > 1 or late")
    return lines.select("digest", "row_key", "doc_id", "line").join(gone, "digest").where(
        F.col("late").isNotNull() | (F.struct("doc_id", lines.row_key, "line") != F.col("place"))) \
        .groupBy("row_key").agg(F.collect_set("line").alias("gone"))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that an earlier line matches, and with two counts.

    Lines are sets of words. A line goes if the Jaccard similarity to any line before it, in its
    own text or one of a smaller doc_id, is ``similarity`` or more, whether or not that line
    stays. Lines without words always stay, and a null text stays null. Rows equal in doc_id and
    text count as one document. ``n_lines`` and ``n_removed`` are added, or replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    gone = repeated_lines(docs.select(row_key(), "doc_id", "text"), similarity)
    names = docs.columns
    own = "gone"
    while own in names:
        own += "_"
    gone = gone.select(F.col("row_key").alias(f"{own}_key"), F.col("gone").alias(own))
    rows = docs.join(gone, F.xxhash64(docs.doc_id, docs.text) == gone[f"{own}_key"], "left").select(
        *[docs[n] for n in names], gone[own])
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_removed", LongType())])

    def run(batches):
        for part in slices(batches, "text"):
            texts, total, removed = [], [], []
            for text, lines in zip(part.column("text").to_pylist(), part.column(len(names)).to_pylist()):
                split, lines = (text or "").split("\n"), set(lines or ())
                total.append(len(split))
                removed.append(len(lines))
                texts.append("\n".join([x for i, x in enumerate(split) if i not in lines])
                             if lines else text)
            texts = pa.array(texts, pa.string())
            yield pa.record_batch(
                [*(texts if n == "text" else part.column(i) for i, n in enumerate(names)),
                 pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                [*names, "n_lines", "n_removed"])

    return rows.mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated lines, and how many it had and lost."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
