"""Streaming queries over the stored sales and the raw feed.

The aggregations reuse the batch transforms, so a stream and a batch run over
the same rows give the same figures. None of them sets a watermark: a sale
that arrives late still counts toward its own day or hour, as in the batch
views, at the price of keeping every group's state. Pass ``watermark`` to
bound the state when old groups may be dropped (and repaired in batch).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import calendar, money, text
from tillroll.operators import dashboard, summaries
from tillroll.operators import feed as feed_ops

HOURLY_COLUMNS = ["hour_start", "channel", "orders", "revenue"]
KPI_DAY_COLUMNS = summaries.KPI_COLUMNS


def _bounded(stream: DataFrame, watermark: str | None) -> DataFrame:
    if not watermark:
        return stream
    return (stream.withColumn("_event_ts", F.col("sale_ts").cast("timestamp"))
            .withWatermark("_event_ts", watermark))


def daily_summary_stream(sales: DataFrame, products: DataFrame, customers: DataFrame,
                         reps: DataFrame, watermark: str | None = None) -> DataFrame:
    """The daily sales summary over a stream of stored sales; dimensions are static."""
    summary = summaries.summarise_days(
        summaries.summary_input(_bounded(sales, watermark), products, customers, reps))
    return summaries.with_texts(summary, products, customers, reps, keep_keys=True)


def today_kpi_stream(sales: DataFrame) -> DataFrame:
    """Running KPI row for each sale day that has sales."""
    rows = money.with_money(sales.select("sale_ts", "quantity", "unit_price", "discount",
                                         "cost_price", "status"))
    return (rows.groupBy(calendar.day("sale_ts").alias("today"))
            .agg(*summaries.kpi_aggregates(rows)).select(*KPI_DAY_COLUMNS))


def hourly_revenue_stream(sales: DataFrame) -> DataFrame:
    """Orders and revenue per hour and channel; channels compare ignoring spelling.

    The folded channel key stays in the output: a group's shown spelling may
    change as rows arrive, its key does not.
    """
    rows = text.with_keys(
        sales.select(calendar.hour_start("sale_ts").alias("hour_start"), "channel",
                     money.revenue().alias("revenue")), "channel")
    return (rows.groupBy("hour_start", text.key_name("channel"))
            .agg(text.shown("channel").alias("channel"), F.count(F.lit(1)).alias("orders"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue")))


def alert_columns(threshold: Decimal) -> list[Column]:
    return dashboard._alert(F.col("_rev"), threshold)


FEED_COLUMNS = schemas.SALE_FEED.fieldNames()


def first_arrivals_stream(feed: DataFrame) -> DataFrame:
    """Each feed line once, as its earliest-received copy, however often it is redelivered.

    The state per line holds its earliest copy (the minimum of a struct led by
    received_at), so the result does not depend on how copies fall into
    micro-batches.
    """
    others = [c for c in FEED_COLUMNS if c not in feed_ops.FEED_KEYS]
    first = F.min(F.struct("received_at", *[c for c in others if c != "received_at"]))
    return (feed.groupBy(*feed_ops.FEED_KEYS).agg(first.alias("_first"))
            .select(*feed_ops.FEED_KEYS, *[F.col(f"_first.{c}").alias(c) for c in others])
            .select(*FEED_COLUMNS))


# Reference SQL (DuckDB) for the final results of the streams that have no batch twin.

def _sql():
    keys = ["hour_start", "k_channel"]
    return {
    }


REFERENCE_SQL = _sql()
