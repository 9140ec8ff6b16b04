"""URL filter: host and path rules first, then naive Bayes on the words of the address."""

from __future__ import annotations

from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import broadcast_if_small
from tillroll.session import checkpointed

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}
LEAST_SHARE = 1e-5
LONGEST_WORD = 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> list[Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    return [F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER).alias("host"),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path")]


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host``, or a domain above it, and the start of ``path``."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == domain) | F.col("host").endswith(f".{domain}"))
                           & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits)


def letter_runs(text: Column) -> Column:
    """Runs of letters of any script with their accents, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def word_shares(html: DataFrame) -> dict[str, float]:
    """Share of each word among all words of the pages' visible text.

    Only words with a share of LEAST_SHARE or more are kept, so there are at most
    1 / LEAST_SHARE of them however many pages are read.
    """
    text = F.regexp_replace("html", "<[^>]*>", " ")
    counts = html.select(F.explode(letter_runs(text)).alias("word")).groupBy("word").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r.word: r["count"] / total
            for r in counts.where(F.col("count") >= LEAST_SHARE * total).collect()}


def segmenter(shares: dict[str, float]):
    """A function that splits a name such as ``freebets`` into its likeliest words (Viterbi).

    A letter run that is no known word may stand too, at a price that grows with its length.
    """
    prices = {w: -log(s) for w, s in shares.items()}
    unknown = -log(LEAST_SHARE)

    @lru_cache(maxsize=100_000)
    def split(name: str) -> tuple[str, ...]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min(
                (best[start][0] + prices.get(name[start:end], unknown + 3 * (end - start)), start)
                for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return tuple(reversed(words))

    return split


def address_words(pages: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Add ``words``: the words of every name in the host, and of the path, split where joined."""
    shared = pages.sparkSession.sparkContext.broadcast(shares)
    whole = F.regexp_replace(F.concat("host", "path"), "%(?![0-9A-Fa-f]{2})", "%25")
    pages = pages.withColumn("words", letter_runs(F.url_decode(whole)))
    at = pages.columns.index("words")

    def run(batches):
        split = segmenter(shared.value)
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([[w for name in names for w in split(name)]
                                    for names in columns[at].to_pylist()], pa.list_(pa.string()))
            yield pa.record_batch(columns, batch.schema.names)

    return pages.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in pages.dtypes))


def judge(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    Where no rule fits, multinomial naive Bayes decides, learned from all addresses that a rule
    decides. Without any such address, and on equal odds, the verdict is ``allow``.
    """
    rules = RULES if rules is None else rules
    shares = word_shares(pages.select("html"))
    parts = pages.select("page_id", *host_and_path()).withColumn("rule", matching_rule(rules))
    known = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    parts = parts.withColumn("ruled", known[F.col("rule")]).withColumn(
        "row", F.monotonically_increasing_id())
    parts = checkpointed(address_words(parts, shares))
    ruled = parts.where("ruled is not null")
    allowed, blocked = (F.col("ruled") == v for v in ("allow", "block"))
    pages_of = ruled.agg(F.count_if(allowed), F.count_if(blocked)).first()
    words = ruled.select("ruled", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(allowed).alias("allow"), F.count_if(blocked).alias("block"))
    odds = parts.where("ruled is null").select("row", F.explode("words").alias("word")).join(
        broadcast_if_small(_word_odds(checkpointed(words))), "word").groupBy("row").agg(
        F.sum("odds").alias("odds"))
    # Rounded, as a sum of doubles depends on their order and equal odds have to give zero.
    total = F.round(F.coalesce("odds", F.lit(0.0)) + log((pages_of[0] + 1) / (pages_of[1] + 1)), 9)
    return parts.join(odds, "row", "left").select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(total >= 0, "allow").otherwise("block")).alias("verdict"))


def _word_odds(counts: DataFrame) -> DataFrame:
    """``word, odds``: log of how much likelier a word is in an allowed address than in a blocked one.

    Every word counts once more than it occurs, in both classes.
    """
    n, allow, block = counts.agg(F.count("*"), F.sum("allow"), F.sum("block")).first()
    totals = log((block + n) / (allow + n)) if n else 0.0
    return counts.select("word", (F.log((F.col("allow") + 1) / (F.col("block") + 1)) + totals).alias("odds"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge(spark.read.parquet(f"{root}/pages.parquet"))
