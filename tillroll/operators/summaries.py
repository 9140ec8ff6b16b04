"""The three analytical views: daily sales summary, rep performance and today's KPI,
plus the reports read straight off them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar, money, text
from tillroll.operators import ordering, star

SUMMARY_TEXT_KEYS = ["category", "sub_category", "region", "state", "city", "segment",
                     "rep_name", "department", "channel", "status"]
SUMMARY_KEYS = ["sale_day", *SUMMARY_TEXT_KEYS]
SUMMARY_GROUP_KEYS = ["sale_day", "_customer_texts", "_product_texts", "_rep_texts", "_channel_key", "_status_key"]
SUMMARY_COLUMNS = [*SUMMARY_KEYS, "total_orders", "total_units", "total_revenue",
                   "total_profit", "avg_discount"]


def _own(column: str) -> str:
    """Name of the column with a member's own spelling, where equal texts are spelled differently."""
    return f"_{column}_own"


def _texts_number(attributes: list[str]) -> Column:
    """One number that stands for the texts of all ``attributes``, the same for equal texts."""
    folded = [text.fold(a) for a in attributes]
    return F.xxhash64(*[c for f in folded for c in (f, f.isNull())])


def _numbered_dimension(members: DataFrame, key: str, attributes: list[str], name: str) -> DataFrame:
    """Each member with one number, ``name``, in place of its texts.

    A member's own spelling is added only where equal texts are spelled differently, so that
    rows of a group with a single spelling carry no text.
    """
    numbered = members.select(key, *attributes, _texts_number(attributes).alias(name))
    equal = Window.partitionBy(name)
    return numbered.select(
        key, name, *[F.when(F.min(a).over(equal) != F.max(a).over(equal), F.col(a)).alias(_own(a))
                     for a in attributes])


def summary_input(sales: DataFrame, products: DataFrame, customers: DataFrame,
                  reps: DataFrame, by_day: bool = False) -> DataFrame:
    """Joined sale rows carrying the summary's keys, money and discount.

    The texts of a sale's customer, product and rep stand in it as one number each. With ``by_day``
    the rows are ranged by sale day, then by those numbers, so that a day lies in one task or in a few
    neighbouring ones, and no group of the summary is torn apart.
    """
    facts = money.with_money(sales).select(
        "product_id", "customer_id", "rep_id", calendar.day("sale_ts").alias("sale_day"), "quantity",
        "revenue", "profit", "discount", "status", "channel")
    joined = (facts
              .join(_numbered_dimension(customers, "customer_id", star.CUSTOMER_ATTRIBUTES,
                                        "_customer_texts"), "customer_id")
              .join(_numbered_dimension(products, "product_id", star.PRODUCT_ATTRIBUTES,
                                        "_product_texts"), "product_id"))
    numbered_reps = _numbered_dimension(reps, "rep_id", star.REP_ATTRIBUTES, "_rep_texts")
    if by_day:
        joined = joined.repartitionByRange("sale_day", "_customer_texts", "_product_texts")
        # Reps are few and their texts go to all tasks anyway; a shuffle here would undo the ranges.
        numbered_reps = F.broadcast(numbered_reps)
    return text.with_keys(joined.join(numbered_reps, "rep_id"), "status", "channel").select(
        *SUMMARY_GROUP_KEYS, *[_own(a) for a in SUMMARY_TEXT_KEYS[:-2]], "status", "channel",
        "quantity", "revenue", "profit", "discount")


def _exact_mean(rate: str) -> Column:
    """Mean of a decimal column with enough places that rounding it once is right."""
    return F.try_divide(F.sum(rate).cast("decimal(18,2)"), F.count(rate).cast("decimal(12,0)"))


def summarise_days(rows: DataFrame) -> DataFrame:
    """Roll keyed sale rows up to the daily summary grain.

    The rows have the group keys, the figures, and a text only where a group holds several
    spellings of it; ``with_texts`` adds the others.
    """
    return rows.groupBy(*SUMMARY_GROUP_KEYS).agg(
        *[text.shown(_own(k)).alias(_own(k)) for k in SUMMARY_TEXT_KEYS[:-2]],
        *[text.shown(k).alias(k) for k in SUMMARY_TEXT_KEYS[-2:]],
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(22,2)").alias("total_profit"),
        F.round(_exact_mean("discount"), 4).cast("decimal(8,4)").alias("avg_discount"),
    )


def with_texts(summary: DataFrame, products: DataFrame, customers: DataFrame, reps: DataFrame,
               keep_keys: bool = False) -> DataFrame:
    """Replace the numbers in the rows of ``summarise_days`` by the texts that they stand for.

    There is one row of texts for each place and segment, category and rep name, however many
    members share it, so they are sent to all tasks. With ``keep_keys`` the key columns stay in
    the output, for consumers that must recognise a group whose shown spelling has changed.
    """
    for members, name, attributes in ((customers, "_customer_texts", star.CUSTOMER_ATTRIBUTES),
                                      (products, "_product_texts", star.PRODUCT_ATTRIBUTES),
                                      (reps, "_rep_texts", star.REP_ATTRIBUTES)):
        texts = members.groupBy(_texts_number(attributes).alias(name)).agg(*[F.min(a).alias(a) for a in attributes])
        summary = summary.join(F.broadcast(texts), name)
    shown = {k: F.coalesce(_own(k), k) for k in SUMMARY_TEXT_KEYS[:-2]}
    return summary.withColumns(shown).select(
        *SUMMARY_COLUMNS, *(SUMMARY_GROUP_KEYS[1:] if keep_keys else []))


def daily_sales_summary(sales: DataFrame, products: DataFrame, customers: DataFrame,
                        reps: DataFrame, by_day: bool = False) -> DataFrame:
    """Orders, units, revenue, profit and mean discount per sale day, product category
    and subcategory, customer region, state, city and segment, rep name and department,
    channel and status.

    Sales missing a parent are left out; inactive members stay. Reps sharing a
    name and department merge, and a null subcategory is its own group. Text keys
    compare ignoring case, accents and trailing blanks and show the group's most
    frequent spelling.

    With ``by_day`` the rows of a sale day lie together, ready to be written in one folder per
    day. The sales are ranged by day before they are summed up, so neither half-done sums nor the
    summary itself are shuffled. Small days share a task and a busy day is split over several,
    so each day gets few files and no task holds a hot day alone.
    """
    summary = summarise_days(summary_input(sales, products, customers, reps, by_day))
    if by_day:
        summary = summary.sortWithinPartitions("sale_day")
    return with_texts(summary, products, customers, reps)


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Targets cut to month start; identical repeats of a rep-month value count once."""
    return (targets
            .select("rep_id", calendar.month_start("target_month").alias("sale_month"),
                    "revenue_target", "unit_target")
            .distinct())


def attach_targets(actuals: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join rep-month actuals to the targets of the same rep and calendar month;
    target_month may be any day of its month and identical repeats count once."""
    return actuals.join(distinct_targets(targets), ["rep_id", "sale_month"], "left")


def attainment_pct(actual: str | Column, target: str | Column) -> Column:
    """actual x 100 / target, rounded half away from zero to 2 places; null for a null
    or zero target."""
    a = F.col(actual) if isinstance(actual, str) else actual
    t = F.col(target) if isinstance(target, str) else target
    return F.round(F.try_divide(a * 100, F.nullif(t, F.lit(0))), 2).cast("decimal(38,2)")


REP_PERFORMANCE_COLUMNS = ["rep_id", "rep_name", "region", "department", "sale_month",
                           "actual_revenue", "actual_profit", "total_orders",
                           "revenue_target", "unit_target", "target_achieved_pct"]


def rep_performance(sales: DataFrame, reps: DataFrame, targets: DataFrame) -> DataFrame:
    """Each rep's actual revenue, profit and orders per month against that month's target.

    Sales are reduced to one row per rep and month before any join, so the joins
    see one row per rep-month instead of one per sale. A rep-month without a
    target keeps null target fields; different targets for one rep-month give one
    row each, each carrying the full actuals; a target without sales gives no row.
    """
    actuals = (money.with_money(sales.select("rep_id", "sale_ts", "quantity", "unit_price",
                                             "discount", "cost_price"))
               .groupBy("rep_id", calendar.month_start("sale_ts").alias("sale_month"))
               .agg(F.sum("revenue").cast("decimal(22,2)").alias("actual_revenue"),
                    F.sum("profit").cast("decimal(22,2)").alias("actual_profit"),
                    F.count(F.lit(1)).alias("total_orders")))
    with_rep = actuals.join(reps.select("rep_id", "rep_name", "region", "department"), "rep_id")
    joined = attach_targets(with_rep, targets)
    return (joined
            .withColumn("target_achieved_pct", attainment_pct("actual_revenue", "revenue_target"))
            .select(*REP_PERFORMANCE_COLUMNS))


def kpi_aggregates(rows: DataFrame) -> list[Column]:
    """The KPI figures over sale rows carrying revenue, profit and status."""
    returned = F.when(text.same_text("status", "Returned"), F.lit(1)).otherwise(F.lit(0))
    return [
        F.count(F.lit(1)).alias("orders_today"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue_today"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(22,2)").alias("profit_today"),
        F.coalesce(F.round(F.avg("revenue"), 6), F.lit(0)).cast("decimal(16,6)")
        .alias("avg_order_value"),
        F.sum(returned).cast("bigint").alias("returns"),
    ]


KPI_COLUMNS = ["today", "orders_today", "revenue_today", "profit_today", "avg_order_value",
               "returns"]


def today_kpi(sales: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Exactly one KPI row for the as-of day, even when it has no sales.

    On a day without sales, orders, revenue, profit and average order value are 0
    while returns is null. The day filter is a half-open timestamp range, so it
    reaches the Parquet scan.
    """
    day_rows = money.with_money(
        sales.where(calendar.on_day("sale_ts", as_of))
        .select("quantity", "unit_price", "discount", "cost_price", "status"))
    return (day_rows.agg(*kpi_aggregates(day_rows))
            .withColumn("today", F.lit(str(as_of)).cast("date"))
            .select(*KPI_COLUMNS))


def calendar_days(spark, start: dt.date | str, end: dt.date | str, name: str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"),
        F.expr("INTERVAL 1 DAY"))).alias(name))


def daily_kpi_calendar(sales: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Today's KPI row for every calendar day from ``start`` to ``end``, quiet days
    included, as an hourly KPI log would have shown it on each day."""
    rows = money.with_money(
        sales.where((F.col("sale_ts") >= F.lit(str(start)).cast("timestamp_ntz"))
                    & (F.col("sale_ts") < F.date_add(F.lit(str(end)).cast("date"), 1)
                       .cast("timestamp_ntz")))
        .select("sale_ts", "quantity", "unit_price", "discount", "cost_price", "status"))
    per_day = rows.groupBy(calendar.day("sale_ts").alias("today")).agg(*kpi_aggregates(rows))
    days = calendar_days(sales.sparkSession, start, end, "today")
    joined = days.join(per_day, "today", "left")
    return joined.select(
        "today",
        F.coalesce("orders_today", F.lit(0)).cast("bigint").alias("orders_today"),
        F.coalesce("revenue_today", F.lit(0)).cast("decimal(22,2)").alias("revenue_today"),
        F.coalesce("profit_today", F.lit(0)).cast("decimal(22,2)").alias("profit_today"),
        F.coalesce("avg_order_value", F.lit(0)).cast("decimal(16,6)").alias("avg_order_value"),
        "returns",
    )


def _latest_order() -> list[Column]:
    return [F.col("sale_day").desc_nulls_last(),
            *[F.col(k).asc_nulls_first() for k in SUMMARY_TEXT_KEYS]]


def latest_summary(summary: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` summary rows (rows, not days): sale day descending, then the other
    keys ascending in binary order with nulls first."""
    return summary.orderBy(*_latest_order()).limit(n)


def latest_summary_rows(sales: DataFrame, products: DataFrame, customers: DataFrame,
                        reps: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` rows of the daily summary, summarising only the days they can
    come from.

    Every sale day with summarised sales has at least one summary row, so the
    newest ``n`` rows lie within the ``n`` newest such days. Those days are found
    with a small per-day aggregate, and only their sales are summarised.
    """
    summarised = star.with_parents(sales.select("product_id", "customer_id", "rep_id",
                                                "sale_ts"), products, customers, reps)
    days = (summarised.groupBy(calendar.day("sale_ts").alias("sale_day")).count()
            .orderBy(F.col("sale_day").desc()).limit(n).select("sale_day"))
    recent = sales.join(F.broadcast(days), calendar.day("sale_ts") == days["sale_day"],
                        "left_semi")
    return latest_summary(daily_sales_summary(recent, products, customers, reps), n)


def rep_leaderboard(performance: DataFrame) -> DataFrame:
    """Rep-months ranked by attainment, best first, numbered from 1; every row kept."""
    order = [F.col("target_achieved_pct").desc_nulls_last(), F.col("rep_id").asc_nulls_first(),
             F.col("sale_month").asc_nulls_first(), F.col("revenue_target").asc_nulls_first(),
             F.col("unit_target").asc_nulls_first()]
    ranked = ordering.number_rows(
        performance.select("rep_id", "rep_name", "sale_month", "actual_revenue",
                           "revenue_target", "unit_target", "target_achieved_pct"),
        order, name="position")
    return ranked.select("position", "rep_id", "rep_name", "sale_month", "actual_revenue",
                         "revenue_target", "unit_target", "target_achieved_pct")


# Reference SQL (DuckDB) stating each view's result, for the tests.

def _summary_sql(sales_source: str) -> str:
    from tillroll.functions import sqltext as q
    keys = ["sale_day"] + [f"k_{c}" for c in SUMMARY_TEXT_KEYS]
    folds = ", ".join(f"{q.fold(c)} AS k_{c}" for c in SUMMARY_TEXT_KEYS)
    counts = ", ".join(q.shown_counts(keys, c) for c in SUMMARY_TEXT_KEYS)
    shown_cols = ", ".join(q.shown(c) for c in SUMMARY_TEXT_KEYS)
    avg_discount = q.rounded_ratio(f"sum({q.cents('discount')})", "count(*)", -2, 4,
                                   "DECIMAL(8,4)")
    return f"""
WITH s AS (
  SELECT CAST(s.sale_ts AS DATE) AS sale_day, p.category, p.sub_category, c.region, c.state,
         c.city, c.segment, r.rep_name, r.department, s.channel, s.status, s.quantity,
         s.discount, {q.revenue('s.quantity', 's.unit_price', 's.discount')} AS revenue,
         {q.profit('s.quantity', 's.unit_price', 's.discount', 's.cost_price')} AS profit
  FROM {sales_source} s
  JOIN products p ON s.product_id = p.product_id
  JOIN customers c ON s.customer_id = c.customer_id
  JOIN sales_reps r ON s.rep_id = r.rep_id
), k AS (SELECT *, {folds} FROM s),
w AS (SELECT *, {counts} FROM k)
SELECT sale_day, {shown_cols},
       count(*)::BIGINT AS total_orders, sum(quantity)::BIGINT AS total_units,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
       {avg_discount} AS avg_discount
FROM w GROUP BY {', '.join(keys)}
"""


DAILY_SALES_SUMMARY_SQL = _summary_sql("sale_history")


def _rep_performance_sql() -> str:
    from tillroll.functions import sqltext as q
    pct = q.rounded_ratio(q.cents("a.actual_revenue"), q.cents("t.revenue_target"), 2, 2,
                          "DECIMAL(38,2)")
    return f"""
WITH a AS (
  SELECT s.rep_id, CAST(date_trunc('month', s.sale_ts) AS DATE) AS sale_month,
         sum({q.revenue('s.quantity', 's.unit_price', 's.discount')})::DECIMAL(22,2) AS actual_revenue,
         sum({q.profit('s.quantity', 's.unit_price', 's.discount', 's.cost_price')})::DECIMAL(22,2) AS actual_profit,
         count(*)::BIGINT AS total_orders
  FROM sale_history s WHERE s.rep_id IN (SELECT rep_id FROM sales_reps)
  GROUP BY 1, 2
), t AS (
  SELECT DISTINCT rep_id, CAST(date_trunc('month', target_month) AS DATE) AS sale_month,
         revenue_target, unit_target FROM targets
)
SELECT a.rep_id, r.rep_name, r.region, r.department, a.sale_month, a.actual_revenue,
       a.actual_profit, a.total_orders, t.revenue_target, t.unit_target,
       {pct} AS target_achieved_pct
FROM a JOIN sales_reps r ON a.rep_id = r.rep_id
LEFT JOIN t ON a.rep_id = t.rep_id AND a.sale_month = t.sale_month
"""


REP_PERFORMANCE_SQL = _rep_performance_sql()


def _kpi_sql(where: str, today: str) -> str:
    from tillroll.functions import sqltext as q
    avg = q.rounded_ratio(f"sum({q.cents(q.revenue())})", "count(*)", -2, 6, "DECIMAL(16,6)")
    return f"""
SELECT {today} AS today, count(*)::BIGINT AS orders_today,
       coalesce(sum({q.revenue()}), 0)::DECIMAL(22,2) AS revenue_today,
       coalesce(sum({q.profit()}), 0)::DECIMAL(22,2) AS profit_today,
       coalesce({avg}, 0)::DECIMAL(16,6) AS avg_order_value,
       sum(CASE WHEN {q.fold('status')} = 'returned' THEN 1 ELSE 0 END)::BIGINT AS returns
FROM sale_history WHERE {where}
"""


TODAY_KPI_SQL = _kpi_sql("CAST(sale_ts AS DATE) = DATE '2026-11-30'", "DATE '2026-11-30'")


def _kpi_calendar_sql() -> str:
    from tillroll.functions import sqltext as q
    avg = q.rounded_ratio(f"sum({q.cents(q.revenue())})", "count(*)", -2, 6, "DECIMAL(16,6)")
    return f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS today
  FROM range(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 DAY) t(d)
), per_day AS (
  SELECT CAST(sale_ts AS DATE) AS today, count(*)::BIGINT AS orders_today,
         sum({q.revenue()})::DECIMAL(22,2) AS revenue_today,
         sum({q.profit()})::DECIMAL(22,2) AS profit_today,
         {avg} AS avg_order_value,
         sum(CASE WHEN {q.fold('status')} = 'returned' THEN 1 ELSE 0 END)::BIGINT AS returns
  FROM sale_history GROUP BY 1
)
SELECT d.today, coalesce(p.orders_today, 0)::BIGINT AS orders_today,
       coalesce(p.revenue_today, 0)::DECIMAL(22,2) AS revenue_today,
       coalesce(p.profit_today, 0)::DECIMAL(22,2) AS profit_today,
       coalesce(p.avg_order_value, 0)::DECIMAL(16,6) AS avg_order_value, p.returns
FROM days d LEFT JOIN per_day p ON d.today = p.today
"""


DAILY_KPI_CALENDAR_SQL = _kpi_calendar_sql()

LATEST_SUMMARY_SQL = (
    "SELECT * FROM (" + DAILY_SALES_SUMMARY_SQL + ") ORDER BY sale_day DESC, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in SUMMARY_TEXT_KEYS) + " LIMIT 10")

REP_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY target_achieved_pct DESC NULLS LAST, rep_id ASC NULLS FIRST,
         sale_month ASC NULLS FIRST, revenue_target ASC NULLS FIRST,
         unit_target ASC NULLS FIRST)::BIGINT AS position,
       rep_id, rep_name, sale_month, actual_revenue, revenue_target, unit_target,
       target_achieved_pct
FROM ({REP_PERFORMANCE_SQL})
"""

REP_SCORECARD_SQL = f"""
SELECT rep_id, rep_name, sale_month, actual_revenue, revenue_target, unit_target,
       target_achieved_pct FROM ({REP_PERFORMANCE_SQL})
"""
