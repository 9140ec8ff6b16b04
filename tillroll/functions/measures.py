"""Dashboard measures as aggregate Columns.

A measure is re-evaluated for every grouping and filter it is asked for, so
each one here is an aggregate ``Column`` over summary-shaped rows: rows with
``total_orders``, ``total_units``, ``total_revenue`` and ``total_profit``.
Those rows may be the stored daily summary mart or single sales shaped like it
(``total_orders = 1``); the additive measures give the same answer on both, and
ratios are always ratios of the sums at the requested grain.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.functions.money import safe_ratio


def total_revenue() -> Column:
    """Revenue over all statuses."""
    return F.sum("total_revenue").cast("decimal(38,2)")


def total_profit() -> Column:
    return F.sum("total_profit").cast("decimal(38,2)")


def total_orders() -> Column:
    """The sum of the rows' order counts, not a count of rows."""
    return F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint")


def total_units_sold() -> Column:
    return F.coalesce(F.sum("total_units"), F.lit(0)).cast("bigint")


def profit_margin_pct() -> Column:
    """Profit x 100 / revenue, 0 on a zero or null revenue."""
    return safe_ratio(F.sum("total_profit") * 100, F.sum("total_revenue"))


def avg_order_value() -> Column:
    """Revenue / orders, 0 on a zero or null order count."""
    return safe_ratio(F.sum("total_revenue"), F.sum("total_orders"))


def completed_revenue() -> Column:
    """Revenue of completed sales only, status compared ignoring case, accents and
    trailing blanks; null when there are none."""
    return (F.sum(F.when(text.same_text("status", "Completed"), F.col("total_revenue")))
            .cast("decimal(38,2)"))


HEADLINE = {
    "total_revenue": total_revenue,
    "total_profit": total_profit,
    "total_orders": total_orders,
    "total_units": total_units_sold,
    "profit_margin_pct": profit_margin_pct,
    "avg_order_value": avg_order_value,
}


def evaluate(rows: DataFrame, measures: Iterable[str], by: Iterable[str | Column] = (),
             where: Column | None = None) -> DataFrame:
    """Evaluate named measures over summary-shaped rows, filtered and grouped."""
    if where is not None:
        rows = rows.where(where)
    aggs = [HEADLINE[m]().alias(m) for m in measures]
    by = list(by)
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def summary_shaped(enriched: DataFrame, *keep: str) -> DataFrame:
    """Single sales shaped like daily summary rows, so measures can run on them directly."""
    return enriched.select(
        *keep,
        F.lit(1).cast("bigint").alias("total_orders"),
        F.col("quantity").cast("bigint").alias("total_units"),
        F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
    )


def added_up(rows: DataFrame, *by: str) -> DataFrame:
    """Summary-shaped rows added up to one for each combination of ``by``."""
    return rows.groupBy(*by).agg(
        F.sum("total_orders").alias("total_orders"), F.sum("total_units").alias("total_units"),
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("total_revenue", "total_profit")])


def share(value: str, *within: str) -> Column:
    """Each row's share of the total of ``value``, over all rows or those equal in ``within``.

    Meant for finished groups, whose number does not grow with the sales: without ``within`` all
    of them meet in one task.
    """
    return safe_ratio(F.col(value), F.sum(value).over(Window.partitionBy(*within or [F.lit(0)])))


def slice_by_region(rows: DataFrame, regions) -> DataFrame:
    """Keep the rows of the customer regions picked in the slicer, compared ignoring case,
    accents and trailing blanks; no selection keeps every region."""
    if not regions:
        return rows
    return rows.where(text.fold("region").isin([text.fold(F.lit(r)) for r in regions]))
