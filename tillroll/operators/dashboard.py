"""Datasets behind the dashboard visuals, the measures and the revenue alerts.

All of them run over the summarised sales: those whose product, customer
and rep all exist. The measures are additive, so sales are summed per customer
and wanted attribute before they meet the customer table. A key account is then
a few rows in that join, however many sales it has.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar, measures, money, text
from tillroll.functions.money import safe_ratio

ALERT_THRESHOLD = Decimal("500000.00")
MEASURED = ["product_id", "quantity", "unit_price", "discount", "cost_price", "revenue", "profit"]


def summarised_rows(sales: DataFrame, products: DataFrame, customers: DataFrame,
                    reps: DataFrame, product_cols=(), customer_cols=(), sale_cols=()) -> DataFrame:
    """Summary-shaped rows of the sales with all parents, one per customer and combination of
    the named attributes.

    ``sale_cols`` may hold expressions over the sales, such as their day. A dimension whose
    attributes are not needed is only checked for the key (a semi-join).
    """
    base = money.with_money(sales.join(reps.select("rep_id"), "rep_id", "left_semi").select(
        "product_id", "customer_id", "quantity", "unit_price", "discount", "cost_price", *sale_cols))
    base = base.join(products.select("product_id", *product_cols), "product_id",
                     "inner" if product_cols else "left_semi")
    keys = [c for c in base.columns if c not in MEASURED]
    rows = measures.added_up(measures.summary_shaped(base, *keys), *keys)
    # An inner join also for the mere check: the optimizer would move a semi-join below the sums.
    known = customers.select("customer_id", *customer_cols)
    return rows.join(known if customer_cols else known.distinct(), "customer_id").drop("customer_id")


def kpi_measures(sales, products, customers, reps) -> DataFrame:
    """Revenue, profit, orders, units, profit margin and average order value."""
    rows = summarised_rows(sales, products, customers, reps)
    return measures.evaluate(rows, measures.HEADLINE)


def kpi_cards(sales, products, customers, reps) -> DataFrame:
    """The four cards in one row: revenue, average order value, margin, orders."""
    rows = summarised_rows(sales, products, customers, reps)
    return measures.evaluate(rows, ["total_revenue", "avg_order_value", "profit_margin_pct",
                                    "total_orders"])


def region_slice(sales, products, customers, reps, regions=("North", "East")) -> DataFrame:
    """The headline measures for the customer regions picked in the slicer; none picked
    means all regions."""
    rows = summarised_rows(sales, products, customers, reps, customer_cols=["region"])
    return measures.evaluate(measures.slice_by_region(rows, regions), measures.HEADLINE)


def by_labels(rows: DataFrame, labels: list[str], names: list[str], by=()) -> DataFrame:
    """The named measures per ``by`` and label, labels compared ignoring case, accents and
    trailing blanks and shown in the spelling of most sales."""
    keys = [*by, *[text.key_name(c) for c in labels]]
    spelled = measures.added_up(text.with_keys(rows, *labels), *keys, *labels)
    for c in labels:
        sales = F.sum("total_orders").over(Window.partitionBy(*keys, c))
        spelled = spelled.withColumn(f"_{c}_rank", F.struct(-sales, c))
    return spelled.groupBy(*keys).agg(
        *[F.min(f"_{c}_rank")[c].alias(c) for c in labels],
        *[measures.HEADLINE[m]().alias(m) for m in names]).select(*by, *labels, *names)


def revenue_trend(sales, products, customers, reps) -> DataFrame:
    """Revenue per sale day and channel."""
    rows = summarised_rows(sales, products, customers, reps,
                           sale_cols=[calendar.day("sale_ts").alias("sale_day"), "channel"])
    return by_labels(rows, ["channel"], ["total_revenue"], by=["sale_day"])


def revenue_by_category(sales, products, customers, reps) -> DataFrame:
    """Revenue per product category and subcategory; a null subcategory is its own group."""
    rows = summarised_rows(sales, products, customers, reps,
                           product_cols=["category", "sub_category"])
    return by_labels(rows, ["category", "sub_category"], ["total_revenue"])


def revenue_by_region(sales, products, customers, reps) -> DataFrame:
    """Revenue per customer region and each region's share of the total."""
    rows = summarised_rows(sales, products, customers, reps, customer_cols=["region"])
    return by_labels(rows, ["region"], ["total_revenue"]).withColumn(
        "share", measures.share("total_revenue"))


def rep_scorecard(performance: DataFrame) -> DataFrame:
    """The rep table: name, month, actual, target and attainment per rep-month."""
    return performance.select("rep_id", "rep_name", "sale_month", "actual_revenue",
                              "revenue_target", "unit_target", "target_achieved_pct")


def _alert(revenue: Column, threshold: Decimal) -> list[Column]:
    limit = F.lit(threshold).cast("decimal(12,2)")
    rev = F.coalesce(revenue, F.lit(0)).cast("decimal(38,2)")
    return [rev.alias("revenue"), limit.alias("threshold"), (rev < limit).alias("breached")]


def revenue_alert(sales, products, customers, reps,
                  threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """One row: all-time revenue of all statuses, the threshold, and whether revenue is
    strictly below it; no sales count as 0."""
    rows = summarised_rows(sales, products, customers, reps)
    return rows.agg(F.sum("total_revenue").alias("_rev")).select(
        *_alert(F.col("_rev"), threshold))


def daily_revenue_alert(sales, products, customers, reps,
                        threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """The alert on each day's revenue, every calendar day from the first to the last
    stored sale day, so quiet days show up as breaches."""
    rows = summarised_rows(sales, products, customers, reps,
                           sale_cols=[calendar.day("sale_ts").alias("sale_day")])
    per_day = rows.groupBy("sale_day").agg(
        F.sum("total_revenue").alias("_rev"))
    span = sales.agg(F.min(calendar.day("sale_ts")).alias("_first"),
                     F.max(calendar.day("sale_ts")).alias("_last"))
    days = span.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY")))
                       .alias("sale_day"))
    return (days.join(per_day, "sale_day", "left")
            .select("sale_day", *_alert(F.col("_rev"), threshold)))


def total_target_revenue(targets: DataFrame) -> DataFrame:
    """Sum of every revenue target on file, repeats and unknown reps included."""
    return targets.agg(F.sum("revenue_target").cast("decimal(38,2)")
                       .alias("total_target_revenue"))


def target_achievement(sales, products, customers, reps, targets) -> DataFrame:
    """All summarised revenue over all targets, with no date alignment."""
    rows = summarised_rows(sales, products, customers, reps)
    revenue = rows.agg(measures.total_revenue().alias("total_revenue"))
    target = total_target_revenue(targets)
    return (revenue.crossJoin(target)
            .withColumn("target_achievement_pct",
                        safe_ratio(F.col("total_revenue") * 100, F.col("total_target_revenue")))
            .select("total_revenue", "total_target_revenue", "target_achievement_pct"))


def target_achievement_by_month(sales, products, customers, reps, targets) -> DataFrame:
    """Revenue and targets both cut to the same calendar month."""
    rows = summarised_rows(sales, products, customers, reps,
                           sale_cols=[calendar.month_start("sale_ts").alias("month")])
    revenue = rows.groupBy("month").agg(
        measures.total_revenue().alias("revenue"))
    target = targets.groupBy(calendar.month_start("target_month").alias("month")).agg(
        F.sum("revenue_target").cast("decimal(38,2)").alias("target_revenue"))
    return (revenue.join(target, "month", "full")
            .withColumn("achievement_pct",
                        safe_ratio(F.col("revenue") * 100, F.col("target_revenue")))
            .select("month", "revenue", "target_revenue", "achievement_pct"))


def completed_revenue(sales, products, customers, reps) -> DataFrame:
    """Revenue of completed sales only, as the KPI glossary words total revenue."""
    rows = summarised_rows(sales, products, customers, reps, sale_cols=["status"])
    return rows.agg(measures.completed_revenue().alias("completed_revenue"))


def measures_by_channel_month(sales, products, customers, reps) -> DataFrame:
    """The six headline measures per calendar month and sales channel."""
    rows = summarised_rows(sales, products, customers, reps,
                           sale_cols=[calendar.month_start("sale_ts").alias("sale_month"), "channel"])
    return by_labels(rows, ["channel"], list(measures.HEADLINE), by=["sale_month"])


def week_window(sales: DataFrame, week_start: dt.date | str | None) -> DataFrame:
    """Sales of the Monday-to-Sunday week starting ``week_start``; all sales without one."""
    if week_start is None:
        return sales
    start = F.lit(str(week_start)).cast("date")
    return sales.where((F.col("sale_ts") >= start.cast("timestamp_ntz"))
                       & (F.col("sale_ts") < F.date_add(start, 7).cast("timestamp_ntz")))


# Reference SQL (DuckDB) stating each dataset's result, for the tests.

def _summarised(select: str, extra_from: str = "", where: str = "", group: str = "") -> str:
    from tillroll.functions import sqltext as q
    return f"""
WITH s AS (
  SELECT s.*, {q.revenue('s.quantity', 's.unit_price', 's.discount')} AS revenue,
         {q.profit('s.quantity', 's.unit_price', 's.discount', 's.cost_price')} AS profit
         {extra_from}
  FROM sale_history s
  JOIN products p ON s.product_id = p.product_id
  JOIN customers c ON s.customer_id = c.customer_id
  JOIN sales_reps r ON s.rep_id = r.rep_id
)
SELECT {select} FROM s {where} {group}
"""


_HEADLINE_SQL = """
  sum(revenue)::DECIMAL(38,2) AS total_revenue, sum(profit)::DECIMAL(38,2) AS total_profit,
  count(*)::BIGINT AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_units,
  coalesce(CAST(sum(profit) * 100 AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0), 0)
    AS profit_margin_pct,
  coalesce(CAST(sum(revenue) AS DOUBLE) / nullif(count(*), 0), 0) AS avg_order_value"""

KPI_MEASURES_SQL = _summarised(_HEADLINE_SQL)

KPI_CARDS_SQL = _summarised("""
  sum(revenue)::DECIMAL(38,2) AS total_revenue,
  coalesce(CAST(sum(revenue) AS DOUBLE) / nullif(count(*), 0), 0) AS avg_order_value,
  coalesce(CAST(sum(profit) * 100 AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0), 0)
    AS profit_margin_pct,
  count(*)::BIGINT AS total_orders""")


def _region_slice_sql() -> str:
    from tillroll.functions import sqltext as q
    return _summarised(_HEADLINE_SQL, ", c.region AS customer_region",
                       f"WHERE {q.fold('customer_region')} IN ('north', 'east')")


REGION_SLICE_SQL = _region_slice_sql()


def _shown_sql(select_keys: list[str], labels: list[str], aggs: str, extra: str) -> str:
    from tillroll.functions import sqltext as q
    keys = [*select_keys, *[f"k_{c}" for c in labels]]
    folds = ", ".join(f"{q.fold(c)} AS k_{c}" for c in labels)
    counts = ", ".join(q.shown_counts(keys, c) for c in labels)
    shown_cols = ", ".join(q.shown(c) for c in labels)
    lead = ", ".join(select_keys)
    return f"""
WITH s AS (
  SELECT {q.revenue('s.quantity', 's.unit_price', 's.discount')} AS revenue,
         {q.profit('s.quantity', 's.unit_price', 's.discount', 's.cost_price')} AS profit,
         s.quantity, {extra}
  FROM sale_history s
  JOIN products p ON s.product_id = p.product_id
  JOIN customers c ON s.customer_id = c.customer_id
  JOIN sales_reps r ON s.rep_id = r.rep_id
), k AS (SELECT *, {folds} FROM s),
w AS (SELECT *, {counts} FROM k)
SELECT {lead + ', ' if lead else ''}{shown_cols}, {aggs}
FROM w GROUP BY {', '.join(keys)}
"""


REVENUE_TREND_SQL = _shown_sql(
    ["sale_day"], ["channel"], "sum(revenue)::DECIMAL(38,2) AS total_revenue",
    "CAST(s.sale_ts AS DATE) AS sale_day, s.channel")

REVENUE_BY_CATEGORY_SQL = _shown_sql(
    [], ["category", "sub_category"], "sum(revenue)::DECIMAL(38,2) AS total_revenue",
    "p.category, p.sub_category")

REVENUE_BY_REGION_SQL = f"""
WITH g AS ({_shown_sql([], ["region"], "sum(revenue)::DECIMAL(38,2) AS total_revenue",
                       "c.region")})
SELECT region, total_revenue,
       coalesce(CAST(total_revenue AS DOUBLE)
                / nullif(CAST(sum(total_revenue) OVER () AS DOUBLE), 0), 0) AS share
FROM g
"""

MEASURES_BY_CHANNEL_MONTH_SQL = _shown_sql(
    ["sale_month"], ["channel"], _HEADLINE_SQL,
    "CAST(date_trunc('month', s.sale_ts) AS DATE) AS sale_month, s.channel")

REVENUE_ALERT_SQL = _summarised("""
  coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue, 500000.00::DECIMAL(12,2) AS threshold,
  coalesce(sum(revenue), 0) < 500000.00 AS breached""")

DAILY_REVENUE_ALERT_SQL = f"""
WITH per_day AS ({_summarised("CAST(sale_ts AS DATE) AS sale_day, sum(revenue) AS revenue",
                              group="GROUP BY 1")}),
span AS (SELECT min(CAST(sale_ts AS DATE)) AS lo, max(CAST(sale_ts AS DATE)) AS hi
         FROM sale_history),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_day
         FROM span)
SELECT d.sale_day, coalesce(p.revenue, 0)::DECIMAL(38,2) AS revenue,
       500000.00::DECIMAL(12,2) AS threshold, coalesce(p.revenue, 0) < 500000.00 AS breached
FROM days d LEFT JOIN per_day p ON d.sale_day = p.sale_day
"""

TOTAL_TARGET_REVENUE_SQL = """
SELECT sum(revenue_target)::DECIMAL(38,2) AS total_target_revenue FROM targets
"""

TARGET_ACHIEVEMENT_SQL = f"""
WITH r AS ({_summarised("sum(revenue)::DECIMAL(38,2) AS total_revenue")}),
t AS (SELECT sum(revenue_target)::DECIMAL(38,2) AS total_target_revenue FROM targets)
SELECT r.total_revenue, t.total_target_revenue,
       coalesce(CAST(r.total_revenue * 100 AS DOUBLE)
                / nullif(CAST(t.total_target_revenue AS DOUBLE), 0), 0)
         AS target_achievement_pct
FROM r, t
"""

TARGET_ACHIEVEMENT_BY_MONTH_SQL = f"""
WITH r AS ({_summarised("CAST(date_trunc('month', sale_ts) AS DATE) AS month, "
                        "sum(revenue)::DECIMAL(38,2) AS revenue", group="GROUP BY 1")}),
t AS (SELECT CAST(date_trunc('month', target_month) AS DATE) AS month,
             sum(revenue_target)::DECIMAL(38,2) AS target_revenue FROM targets GROUP BY 1)
SELECT coalesce(r.month, t.month) AS month, r.revenue, t.target_revenue,
       coalesce(CAST(r.revenue * 100 AS DOUBLE) / nullif(CAST(t.target_revenue AS DOUBLE), 0),
                0) AS achievement_pct
FROM r FULL OUTER JOIN t ON r.month = t.month
"""


def _completed_sql() -> str:
    from tillroll.functions import sqltext as q
    return _summarised(f"sum(CASE WHEN {q.fold('status')} = 'completed' THEN revenue END)"
                       "::DECIMAL(38,2) AS completed_revenue")


COMPLETED_REVENUE_SQL = _completed_sql()
