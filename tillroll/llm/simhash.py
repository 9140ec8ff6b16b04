"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.text import LOWER_ASCII, map_texts, text_bytes, words
from tillroll.session import checkpointed

BITS, BLOCK = 64, 16
NODE_ROWS = 50_000


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit SimHash as a long, over the whole lower-cased text.

    A text of fewer words than a shingle counts as one shingle; a null or wordless text gets
    fingerprint zero.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(part.column(1))
        found = words(LOWER_ASCII[data], offsets)
        prints = np.zeros(len(part), np.uint64)
        for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
            if b > a:
                prints[i] = _simhash(found.data, found.start[a:b], found.end[a:b], shingle)
        return pa.record_batch([part.column(0), pa.array(prints.view(np.int64))],
                               ["doc_id", "fingerprint"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, fingerprint long", run)


def _simhash(data: np.ndarray, start: np.ndarray, end: np.ndarray, shingle: int) -> np.uint64:
    """Majority bits of the XXH64 hashes (seed 42) of space-joined word shingles."""
    joined = b" ".join([data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]) \
        if (start[1:] - end[:-1] != 1).any() or (data[end[:-1]] != 0x20).any() \
        else data[start[0]:end[-1]].tobytes()
    ends = np.cumsum(end - start + 1) - 1
    starts = ends - (end - start)
    span = min(shingle, len(start))
    total, n = np.zeros(BITS, np.int64), len(start) - span + 1
    for at in range(0, n, 1 << 16):
        stop = min(n, at + (1 << 16))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(
            starts[at:stop].tolist(), ends[at + span - 1:stop + span - 1].tolist())], "<u8")
        total += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            0, dtype=np.int64)
    return np.packbits(total * 2 > n, bitorder="little").view("<u8")[0]


def trie_links(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple:
    """Pairs of positions in the same group whose prints differ in at most ``max_bits`` bits.

    ``prints`` must be sorted within each run of equal ``groups``. Every group is a binary
    trie whose nodes are ranges of the sorted prints. All node pairs go down one bit at a
    time; a pair takes an error where its children's bits differ and is dropped with more
    than ``max_bits``.
    """
    edges = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    lo, hi = edges[:-1], edges[1:]
    a_lo, a_hi, b_lo, b_hi = lo, hi, lo, hi
    errors = np.zeros(len(lo), np.int8)
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate(([0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1)))).astype(
            np.int64)
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        two = a_lo != b_lo
        nodes = [(a_lo, a_mid, b_lo, b_mid, errors), (a_mid, a_hi, b_mid, b_hi, errors),
                 (a_lo, a_mid, b_mid, b_hi, errors + 1),
                 (a_mid[two], a_hi[two], b_lo[two], b_mid[two], errors[two] + 1)]
        a_lo, a_hi, b_lo, b_hi, errors = (np.concatenate(x) for x in zip(*nodes))
        keep = (a_hi > a_lo) & (b_hi > b_lo) & (errors <= max_bits) \
            & ((a_lo != b_lo) | (a_hi - a_lo > 1))
        a_lo, a_hi, b_lo, b_hi, errors = (x[keep] for x in (a_lo, a_hi, b_lo, b_hi, errors))
    return a_lo, b_lo


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Fingerprints link at ``max_bits`` or fewer differing bits; a component's id is the smallest
    doc_id in it. Two prints within the limit agree in at least one of ``max_bits + 1`` blocks
    of bits, so the trie join runs below each value of each block. Rows with a null doc_id
    keep their fingerprint and join the component of equal or near texts.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")))
    links = _trie_join(nodes.where("doc is not null"), max_bits)
    component = connected_components(links)
    nodes = nodes.join(component, nodes.doc == component.node, "left").select(
        F.col("fingerprint"), F.coalesce("component", "doc").alias("component_id"))
    return prints.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _trie_join(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the documents of near fingerprints, enough to connect them all."""
    blocks = max_bits + 1
    width = BITS // blocks
    turned = [F.struct(F.lit(i).alias("block"), F.shiftleft("fingerprint", i * width).bitwiseOR(
        F.shiftrightunsigned("fingerprint", BITS - i * width) if i else F.lit(0).cast("long"))
        .alias("print")) for i in range(blocks)]
    rows = nodes.select("doc", F.explode(F.array(*turned)).alias("t")).select("doc", "t.*") \
        .withColumn("top", F.shiftrightunsigned("print", BITS - width))
    rows = _split_large_nodes(rows, width, max_bits)

    def run(batches):
        held = []
        for batch in batches:
            key = batch.column(0).to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if cut and sum(map(len, held)) + cut >= NODE_ROWS:
                yield links(held + [batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield links(held)

    def links(held):
        table = pa.Table.from_batches(held)
        key, prints, doc = (table.column(i).to_numpy() for i in range(3))
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, key))
        a, b = trie_links(prints[order], np.unique(key[order], return_inverse=True)[1], max_bits)
        a, b = _forest(len(doc), a, b)
        doc = doc[order]
        return pa.record_batch([pa.array(doc[a]), pa.array(doc[b])], ["a", "b"])

    return rows.repartition("node").sortWithinPartitions("node").select(
        "node", "print", "doc").mapInArrow(run, "a long, b long")


def _split_large_nodes(rows: DataFrame, width: int, max_bits: int, node_rows: int = NODE_ROWS,
                       more: int = 8) -> DataFrame:
    """Give each row the trie node it is joined in; a crowded node is split ``more`` bits down.

    Below a crowded node, each pair of child nodes within the error budget becomes a node of
    its own, so no task holds a whole crowded node.
    """
    crowded = rows.groupBy("block", "top").count().where(F.col("count") > node_rows).select(
        "block", "top", F.lit(True).alias("crowded"))
    child = F.shiftrightunsigned("print", BITS - width - more).bitwiseAND((1 << more) - 1)
    masks = F.array(*[F.lit(m).cast("long") for m in range(1 << more) if m.bit_count() <= max_bits])
    pairs = F.transform(masks, lambda m: F.xxhash64(
        "block", "top", F.least(child, child.bitwiseXOR(m)), F.greatest(child, child.bitwiseXOR(m))))
    whole = F.array(F.xxhash64("block", "top"))
    return rows.join(crowded, ["block", "top"], "left").select(
        F.explode(F.when(F.col("crowded"), pairs).otherwise(whole)).alias("node"), "print", "doc")


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple:
    """Fewer links that connect the same positions: from each one to the least it reaches."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            node = np.flatnonzero(label != np.arange(n))
            return node, label[node]
        label = least


def keep_first_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group.

    Of rows that repeat both doc_id and text one stays. Rows without a doc_id stay: nothing says which
    document they repeat.
    """
    found = near_duplicates(docs, shingle, max_bits)
    later = found.where("doc_id <> component_id").select("doc_id").distinct()
    twice = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(later.union(twice), "doc_id", "left_anti")
    return once.union(docs.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(once.columns))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"), "component_id")
