"""Grouping words that differ in one character, by search schemes on a pair of FM-indexes.

If two words differ by one error, the first or the second half of one stands unchanged in the other.
So words with a common half meet in one task, which indexes them with a delimiter around each. A
search matches one half exactly and goes on across the other with at most one error. It holds the
ranks of all suffixes that begin with what was matched so far. One index reads words forwards and
one backwards, so both halves can come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.suffixes import rank_levels
from tillroll.llm.text import LOWER_ASCII, Words, map_texts, text_bytes, words
from tillroll.session import checkpointed, new_work_dir

MIN_LENGTH, MIN_COUNT, FORM_RATIO = 6, 5, 5
INDEX_CHARACTERS = 1 << 18
DELIMITER = 0
LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
LATIN_LEAD = 0xC3  # the first byte of U+00C0 to U+00FF in UTF-8


def latin_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """Which bytes of the texts belong to Latin letters up to U+00FF, and the runs of these."""
    inside = LETTER[data] | (data == LATIN_LEAD)
    inside[1:] |= data[:-1] == LATIN_LEAD
    return inside, words(inside.astype(np.uint8), offsets, np.array([False, True]))


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, only A-Z lower-cased, and how often they occur.

    Words of fewer than ``min_length`` characters are left out. Null texts have no words; repeated
    rows count again.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(part.column(0))
        inside, found = latin_words(data, offsets)
        data = LOWER_ASCII[data]
        begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        size = begins[found.end] - begins[found.start]
        ends = np.concatenate(([0], np.cumsum(found.end - found.start)))
        own = pa.LargeStringArray.from_buffers(
            len(size), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside]))
        counted = own.filter(pa.array(size >= min_length)).value_counts()
        return pa.record_batch([counted.field(0).cast(pa.string()), counted.field(1)], ["word", "n"])

    return map_texts(docs, ["text"], "word string, n long", run).groupBy("word").agg(
        F.sum("n").alias("n"))


class WordIndex:
    """An FM-index of delimited words; a step puts one more symbol before what was matched."""

    def __init__(self, text: np.ndarray, reach: int) -> None:
        self.n = len(text) + 1
        self.order = np.argsort(rank_levels(text, 16, reach)[-1][1], kind="stable")
        self.before = text[self.order - 1].astype(np.int64)
        # The place of (symbol, rank) here is the number of suffixes before that symbol's suffixes.
        self.steps = np.sort(self.before * self.n + np.arange(len(text)))

    def step(self, symbol: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The rank ranges (first row: from, second row: to) with ``symbol`` put before them."""
        return np.searchsorted(self.steps, symbol * self.n + ranks)

    def choices(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each rank range, the symbols other than the delimiter that can be put before it."""
        _, first, same = np.unique(ranks[0], return_index=True, return_inverse=True)
        low, size = ranks[0][first], (ranks[1] - ranks[0])[first]
        own = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size) + low[own]
        pairs = np.unique(own * 65536 + self.before[at])
        pairs = pairs[pairs % 65536 != DELIMITER]
        begin = np.searchsorted(pairs, np.arange(len(low) + 1) * 65536)
        count = np.diff(begin)[same]
        state = np.repeat(np.arange(len(same)), count)
        at = np.arange(len(state)) - np.repeat(np.cumsum(count) - count, count)
        return state, pairs[begin[same][state] + at] % 65536

    def one_error(self, letters: np.ndarray, size: np.ndarray, exact: np.ndarray) -> tuple:
        """Words at one error from each query: the query and the place of the word's delimiter.

        Row i of ``letters`` holds ``size[i]`` symbols in reading order; the first ``exact[i]`` of
        them must match.
        """
        query = np.arange(len(size))
        everything = np.repeat([[0], [len(self.order)]], len(size), 1)
        ranks = self.step(np.full(len(size), DELIMITER), everything)
        changed, changed_ranks, found = query[:0], ranks[:, :0], []
        for at in range(letters.shape[1] + 1):
            free = exact[query] <= at
            state, symbol = self.choices(ranks[:, free])
            mine, put = query[free][state], self.step(symbol, ranks[:, free][:, state])
            # One symbol more: what follows is still to be matched from here.
            changed, changed_ranks = np.append(changed, mine), np.append(changed_ranks, put, 1)
            ended = size[changed] == at
            last = self.step(np.full(ended.sum(), DELIMITER), changed_ranks[:, ended])
            hit = last[1] > last[0]
            found.append((changed[ended][hit], self.order[last[0][hit]]))
            if at == letters.shape[1]:
                break
            other = (size[mine] > at) & (letters[mine, at] != symbol)
            left_out = free & (size[query] > at)
            changed, changed_ranks = changed[~ended], changed_ranks[:, ~ended]
            changed_ranks = self.step(letters[changed, at], changed_ranks)
            changed = np.concatenate((changed, mine[other], query[left_out]))
            changed_ranks = np.concatenate((changed_ranks, put[:, other], ranks[:, left_out]), 1)
            going = size[query] > at
            query, ranks = query[going], ranks[:, going]
            ranks = self.step(letters[query, at], ranks)
            query, ranks = query[ranks[1] > ranks[0]], ranks[:, ranks[1] > ranks[0]]
            some = changed_ranks[1] > changed_ranks[0]
            changed, changed_ranks = changed[some], changed_ranks[:, some]
        return tuple(np.concatenate(x) for x in zip(*found))


def near_in_list(vocabulary: list[str], first: np.ndarray, second: np.ndarray) -> tuple:
    """Pairs (query, other) of places in ``vocabulary`` whose words differ by one error.

    ``first`` and ``second`` list the queries that start with their first or their second half.
    """
    joined = "\0" + "\0".join(vocabulary) + "\0"
    codes, text = np.unique(np.frombuffer(joined.encode("utf-32-le"), "<u4"), return_inverse=True)
    size = np.array([len(w) for w in vocabulary])
    begin = np.cumsum(size + 1) - size
    longest = int(size.max())
    pairs = []
    for queries, backwards in ((first, False), (second, True)):
        if not len(queries):
            continue
        own, column = size[queries], np.arange(longest)
        at = begin[queries][:, None] + (own[:, None] - 1 - column if backwards else column)
        letters = text[np.clip(at, 0, len(text) - 1)]
        half = own // 2
        # A step goes to the left, so words are read forwards in the reversed text.
        index = WordIndex(text if backwards else text[::-1], longest + 3)
        query, place = index.one_error(letters, own, own - half if backwards else half)
        if not backwards:
            place = len(text) - 1 - place
        other = np.searchsorted(begin, place + (1 if backwards else -1), "right") - 1
        pairs.append((queries[query], other))
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (first, first)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words that differ by one character put in, left out or
    replaced.

    ``vocabulary`` has distinct words of two characters or more in ``word``, and ``n``.
    """
    size = F.char_length("word")
    entries = []
    for shift in (-1, 0, 1):
        half = F.floor((size + shift) / 2).cast("int")
        for side, part in ((0, F.left("word", half)), (1, F.right("word", size + shift - half))):
            entries.append(F.struct(F.xxhash64(F.lit(side), size + shift, part).alias("key"),
                                    F.lit(side).alias("side"), F.lit(shift == 0).alias("asks")))
    rows = vocabulary.select("word", "n", F.explode(F.array(*entries)).alias("e")).select(
        "e.*", "word", "n")

    def run(batches):
        held = []
        for batch in batches:
            key = batch.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if cut and sum(h.column(3).nbytes for h in held) >= INDEX_CHARACTERS:
                yield search(held + [batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield search(held)

    def search(held):
        key, side, asks, word, n = pa.Table.from_batches(held).combine_chunks().columns
        _, same, count = np.unique(key.to_numpy(), return_inverse=True, return_counts=True)
        met = pa.array(count[same] > 1)
        side, asks, word, n = (c.filter(met) for c in (side, asks, word, n))
        distinct = word.unique()
        if not len(distinct):
            return pa.record_batch([distinct, distinct, pa.array([], pa.int64())],
                                   ["word", "near", "near_n"])
        at = pc.index_in(word, distinct).to_numpy()
        counts = np.empty(len(distinct), np.int64)
        counts[at] = n.to_numpy()
        asks = asks.to_numpy()
        queries = (np.unique(at[asks & (side.to_numpy() == s)]) for s in (0, 1))
        query, other = near_in_list(distinct.to_pylist(), *queries)
        return pa.record_batch([distinct.take(pa.array(query)), distinct.take(pa.array(other)),
                                pa.array(counts[other])], ["word", "near", "near_n"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(
        run, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends. The reach doubles in every step."""
    roots = checkpointed(forms)
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = checkpointed(roots.join(further, "root", "left"))
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            return roots


def spelling_groups(counts: DataFrame, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that occurs ``min_count`` times.

    ``form`` is the most frequent word one character away (the smallest of several), if it is at
    least ``ratio`` times as frequent; else it is null. ``root`` is where following the forms ends.
    ``counts`` has distinct words of two characters or more in ``word``, and ``n``.
    """
    path = new_work_dir(counts.sparkSession, "vocabulary")
    counts.where(F.col("n") >= min_count).select("word", "n").write.parquet(path)
    vocabulary = counts.sparkSession.read.parquet(path)
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
    found = vocabulary.join(near, "word", "left").withColumn("form_n", -F.col("best.m"))
    found = checkpointed(found.withColumn("form", F.expr(f"if(form_n >= {ratio} * n, best.near, null)")))
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n"))

