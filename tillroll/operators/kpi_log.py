"""The hourly KPI log: what was known at each full hour about that day's sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar, money, sqltext, text
from tillroll.operators import feed as feed_ops

LOG_COLUMNS = ["logged_at", "orders_today", "revenue_today", "profit_today", "avg_order_value", "returns"]


def hourly_kpi_log(history: DataFrame, feed: DataFrame, dims: dict[str, DataFrame],
                   start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """One row for each full hour from ``start`` to ``end`` with the day's KPIs as known then.

    A sale has two times: when it took place decides the day it counts for, and when its burst
    first arrived decides from which hour on it is known. Stored sales are known all along. So
    sales are summed per day and first hour known, and those few sums are added up over the day.
    """
    day = calendar.day("sale_ts")
    money_columns = ["sale_ts", "revenue", "profit", "status"]
    accepted = feed_ops.accepted_lines(feed_ops.line_verdicts(feed, dims))
    arrival = accepted.groupBy("batch_id").agg(F.min("received_at").alias("known"))
    full = calendar.hour_start("known")
    hour = F.when(full == F.col("known"), full).otherwise(full + F.expr("INTERVAL 1 HOUR"))
    live = accepted.select("batch_id", *money_columns).join(arrival, "batch_id").select(*money_columns, hour.alias("known"))
    stored = money.with_money(history.where(
        (F.col("sale_ts") >= F.lit(str(start)[:10]).cast("timestamp_ntz"))
        & (F.col("sale_ts") < F.date_add(F.lit(str(end)[:10]).cast("date"), 1).cast("timestamp_ntz"))))
    rows = live.unionByName(stored.select(*money_columns, F.lit(None).cast("timestamp_ntz").alias("known")))
    midnight = day.cast("timestamp_ntz")
    sums = rows.groupBy(F.greatest(midnight, F.coalesce("known", midnight)).alias("logged_at"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"), F.sum("profit").alias("p"),
        F.count_if(text.same_text("status", "Returned")).alias("b"))
    hours = history.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(str(start)).cast("timestamp_ntz"), F.lit(str(end)).cast("timestamp_ntz"),
        F.expr("INTERVAL 1 HOUR"))).alias("logged_at")).withColumn("day", F.to_date("logged_at"))
    so_far = Window.partitionBy("day").orderBy("logged_at").rowsBetween(Window.unboundedPreceding, 0)
    known = hours.join(sums, ["logged_at", "day"], "left").select("logged_at", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("n", "r", "p", "b")])
    mean = F.expr("cast(r as decimal(20,2)) / nullif(cast(n as decimal(12,0)), 0)")
    return known.select(
        "logged_at", F.col("n").cast("bigint").alias("orders_today"),
        F.col("r").cast("decimal(22,2)").alias("revenue_today"), F.col("p").cast("decimal(22,2)").alias("profit_today"),
        F.coalesce(F.round(mean, 6), F.lit(0)).cast("decimal(16,6)").alias("avg_order_value"),
        F.when(F.col("n") > 0, F.col("b")).cast("bigint").alias("returns"))


def _sql() -> str:
    mean = sqltext.rounded_ratio(f"sum({sqltext.cents('revenue')})", "count(*) * 100", 0, 6, "DECIMAL(16,6)")
    return f"""
WITH ok AS ({feed_ops.REFERENCE_SQL['ingest_sale_batches']}),
s AS (SELECT ok.sale_ts, revenue, profit, ok.status, f.first AS known FROM ok
      JOIN (SELECT batch_id, min(received_at) AS first FROM sale_feed GROUP BY batch_id) f USING (batch_id)
      UNION ALL SELECT sale_ts, {sqltext.revenue()}, {sqltext.profit()}, status, TIMESTAMP '1900-01-01' FROM sale_history),
h AS (SELECT unnest(generate_series(TIMESTAMP '2026-12-01', TIMESTAMP '2026-12-31 23:00:00', INTERVAL 1 HOUR)) AS logged_at)
SELECT logged_at, count(sale_ts) AS orders_today, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue_today,
       coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit_today,
       CASE WHEN count(sale_ts) = 0 THEN 0 ELSE {mean} END::DECIMAL(16,6) AS avg_order_value,
       CASE WHEN count(sale_ts) > 0 THEN count(*) FILTER ({sqltext.fold('status')} = 'returned') END AS returns
FROM h LEFT JOIN s ON known <= logged_at AND sale_ts::DATE = logged_at::DATE GROUP BY logged_at"""


# Reference SQL (DuckDB) stating the log's rows, for the tests.
REFERENCE_SQL = {"hourly_kpi_log": _sql()}
