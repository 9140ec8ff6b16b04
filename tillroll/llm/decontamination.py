"""Finding benchmark passages in documents by a prefix-filtered set join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed

WINDOW_WORDS = 10
BROADCAST_ROWS = 500_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: str = "text") -> Column:
    """Letters, digits and non-ASCII characters in runs, A-Z lower-cased; null has none."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, SEPARATORS), "")


def _word_pairs(rows: DataFrame, key: str) -> DataFrame:
    """``key, at, word, next``: every word of ``words`` and the one after it (null after the last)."""
    zipped = F.arrays_zip("words", F.slice("words", 2, F.size("words") + 1))
    return rows.select(key, F.posexplode(zipped.cast("array<struct<word:string,next:string>>"))
                       .alias("at", "pair")).select(key, "at", "pair.*")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Have ``table`` sent to all tasks if it has few rows; otherwise both sides are shuffled."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def necessary_pairs(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """``item, at, word, next``: the rarest word pair of each window of each item.

    ``items`` has ``item`` and ``words``; ``counts`` says how often documents hold a pair. All tokens
    of a window must occur where it does, so its prefix is its rarest pair alone. A one-word
    item has a word and no next one.
    """
    size = F.least(F.size("words"), F.lit(window))
    windows = items.select("item", size.alias("size"), F.explode(
        F.sequence(F.lit(0), F.size("words") - size)).alias("start"))
    pairs = _word_pairs(items, "item").join(counts, ["word", "next"], "left")
    last = F.col("start") + F.greatest(F.col("size") - 2, F.lit(0))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "next", "at"))
    return windows.join(pairs, "item").where(F.col("at").between(F.col("start"), last)) \
        .groupBy("item", "start").agg(rarest.alias("r")).select("item", "r.at", "r.word", "r.next") \
        .distinct()


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover.

    An item occurs where ``window`` consecutive words of it do, or all of them if it has fewer.
    Returns ``doc_id, n_words, n_hit, item_ids`` (sorted as strings) for every row of ``docs``.
    Items without words match nothing; items with a null id count toward ``n_hit`` only.

    Documents are joined with the rarest word pair of each window. The positions of both tell
    where the item would begin in the document, and only there its windows are compared word
    by word.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"),
                             normal_words().alias("words")).where("size(words) > 0") \
        .groupBy("words").agg(F.collect_set("id").alias("ids"))
    items = checkpointed(items.select(F.xxhash64("words").alias("item"), "words", "ids"))
    pairs = _word_pairs(docs.select("doc_id", normal_words().alias("words")), "doc_id")
    own = _word_pairs(items, "item").select("word", "next").where("next is not null").distinct()
    counts = pairs.join(broadcast_if_small(own), ["word", "next"]).groupBy("word", "next").count()
    needed = checkpointed(necessary_pairs(items, counts, window)).withColumnRenamed("at", "item_at")
    begin = ["doc_id", "item", (F.col("at") - F.col("item_at")).alias("begin")]
    found = pairs.join(broadcast_if_small(needed.where("next is not null")), ["word", "next"]).select(*begin)
    words = broadcast_if_small(needed.where("next is null").drop("next"))
    found = found.union(pairs.join(words, "word").select(*begin)).distinct()
    found = found.join(items, "item").groupBy(F.col("doc_id").alias("found_id")).agg(
        F.collect_list(F.struct("begin", F.col("words").alias("item_words"), "ids")).alias("found"))
    return docs.select("doc_id", "text").join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", normal_words().alias("words"), "found").select(
        "doc_id", "words", _verified(window).alias("hits")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten("hits.covered"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("hits.ids"))).alias("item_ids"))


def _verified(window: int) -> Column:
    """Of each item ``found`` in ``words``, the word positions that its equal windows cover."""
    def covered(item: Column) -> Column:
        size = F.least(F.size(item.item_words), F.lit(window))
        starts = F.sequence(F.greatest(F.lit(0), -item.begin), F.size(item.item_words) - size)
        equal = F.filter(starts, lambda s: F.slice("words", item.begin + s + 1, size)
                         == F.slice(item.item_words, s + 1, size))
        return F.flatten(F.transform(equal, lambda s: F.sequence(
            item.begin + s, item.begin + s + size - 1)))

    fits = F.filter(F.coalesce("found", F.array()), lambda item: -item.begin <= F.size(
        item.item_words) - F.least(F.size(item.item_words), F.lit(window)))
    hits = F.transform(fits, lambda item: F.struct(covered(item).alias("covered"), item.ids.alias("ids")))
    return F.filter(hits, lambda hit: F.size(hit.covered) > 0)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame,
                            window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs."""
    hit = find_items(docs, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs.doc_id.eqNullSafe(hit.hit_id), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items' ids."""
    found = find_items(spark.read.parquet(f"{root}/documents.parquet"),
                       spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
