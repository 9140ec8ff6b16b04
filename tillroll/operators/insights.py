"""Further sales reports built on the same star schema: month-over-month rep trend,
channel share within each customer region, and the target gap per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar, measures, money, text
from tillroll.functions.money import safe_ratio
from tillroll.operators import dashboard, summaries


def rep_monthly_trend(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Each known rep's revenue and orders per month, next to the previous calendar month's
    revenue and the change in percent (null when the rep sold nothing that month or
    its revenue was zero).

    The previous row of a rep counts only if it is of the month before, so a gap month is not
    mistaken for the previous one.
    """
    monthly = (money.with_money(sales.select("rep_id", "sale_ts", "quantity", "unit_price",
                                             "discount", "cost_price"))
               .groupBy("rep_id", calendar.month_start("sale_ts").alias("sale_month"))
               .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                    F.count(F.lit(1)).alias("orders")))
    before = F.lag(F.struct("sale_month", "revenue")).over(
        Window.partitionBy("rep_id").orderBy("sale_month"))
    monthly = monthly.withColumn("_before", before).withColumn("previous_revenue", F.when(
        F.col("_before.sale_month") == F.add_months("sale_month", -1), F.col("_before.revenue")))
    change = summaries.attainment_pct(F.col("revenue") - F.col("previous_revenue"),
                                      "previous_revenue")
    return monthly.join(reps.select("rep_id", "rep_name"), "rep_id").select(
        "rep_id", "rep_name", "sale_month", "revenue", "orders", "previous_revenue",
        change.alias("change_pct"))


def channel_share_by_region(sales, products, customers, reps) -> DataFrame:
    """Revenue per customer region and channel, and the channel's share of its region."""
    rows = dashboard.summarised_rows(sales, products, customers, reps,
                                     customer_cols=["region"], sale_cols=["channel"])
    pairs = dashboard.by_labels(rows, ["region", "channel"], ["total_revenue"])
    pairs = text.with_keys(pairs.withColumnRenamed("total_revenue", "revenue"), "region")
    return pairs.withColumn("share", measures.share("revenue", text.key_name("region"))).select(
        "region", "channel", "revenue", "share")


def target_gap_by_department(sales, reps, targets) -> DataFrame:
    """Per rep department and month: summed revenue targets of the department's reps
    (identical repeats once), their actual revenue, and the gap (target - actual).

    Both sides are reduced to department-months before they meet, in a full
    join, so months with targets and no sales (or the reverse) are kept.
    """
    dept = text.with_keys(reps.select("rep_id", "department"), "department")
    month_targets = (targets.select("rep_id", calendar.month_start("target_month")
                                    .alias("month"), "revenue_target", "unit_target")
                     .distinct().join(dept, "rep_id"))
    target_side = month_targets.groupBy(text.key_name("department"), "month").agg(
        text.shown("department").alias("_t_dept"),
        F.sum("revenue_target").cast("decimal(38,2)").alias("target_revenue"))
    actual_rows = money.with_money(
        sales.select("rep_id", "sale_ts", "quantity", "unit_price", "discount", "cost_price")
    ).join(dept, "rep_id").withColumn("month", calendar.month_start("sale_ts"))
    actual_side = actual_rows.groupBy(text.key_name("department"), "month").agg(
        text.shown("department").alias("_a_dept"),
        F.sum("revenue").cast("decimal(38,2)").alias("actual_revenue"))
    joined = target_side.join(actual_side, [text.key_name("department"), "month"], "full")
    return joined.select(
        F.coalesce("_a_dept", "_t_dept").alias("department"), "month", "target_revenue",
        "actual_revenue",
        (F.coalesce("target_revenue", F.lit(0)) - F.coalesce("actual_revenue", F.lit(0)))
        .cast("decimal(38,2)").alias("gap"))


def customer_retention_by_cohort(sales: DataFrame) -> DataFrame:
    """For each cohort of customers (month of their first purchase) and each month from
    then on with purchases: how many of the cohort bought, the cohort's size, and the
    share retained. Every customer id in the sales counts, known or not.

    Sales are first reduced to distinct (customer, month) pairs, so a key account
    with a huge share of sales contributes one row per month, not one per sale.
    """
    active = (sales.select("customer_id", calendar.month_start("sale_ts").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    per_month = (active.withColumn("cohort_month", first).groupBy("cohort_month", "month")
                 .agg(F.count(F.lit(1)).alias("customers")))
    # All of a cohort bought in its own month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return per_month.withColumn("cohort_size", size).withColumn(
        "retention", safe_ratio(F.col("customers"), F.col("cohort_size")))


# Reference SQL (DuckDB) stating each report's result, for the tests.

def _sql():
    from tillroll.functions import sqltext as q
    change = q.rounded_ratio(q.cents("m.revenue - p.revenue"), q.cents("p.revenue"), 2, 2,
                             "DECIMAL(38,2)")
    pair_keys = ["k_region", "k_channel"]
    return {
        "customer_retention_by_cohort": """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_ts) AS DATE) AS month
           FROM sale_history),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
z AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, a.month, count(*)::BIGINT AS customers, z.cohort_size,
       CAST(count(*) AS DOUBLE) / z.cohort_size AS retention
FROM a JOIN c ON a.customer_id = c.customer_id JOIN z ON c.cohort_month = z.cohort_month
GROUP BY c.cohort_month, a.month, z.cohort_size""",
        "rep_monthly_trend": f"""
WITH m AS (
  SELECT s.rep_id, r.rep_name, CAST(date_trunc('month', s.sale_ts) AS DATE) AS sale_month,
         sum({q.revenue('s.quantity', 's.unit_price', 's.discount')})::DECIMAL(22,2) AS revenue,
         count(*)::BIGINT AS orders
  FROM sale_history s JOIN sales_reps r ON s.rep_id = r.rep_id GROUP BY 1, 2, 3
)
SELECT m.rep_id, m.rep_name, m.sale_month, m.revenue, m.orders, p.revenue AS previous_revenue,
       {change} AS change_pct
FROM m LEFT JOIN m p ON p.rep_id = m.rep_id
  AND p.sale_month = CAST(m.sale_month - INTERVAL 1 MONTH AS DATE)""",
        "channel_share_by_region": f"""
WITH s AS (
  SELECT c.region, s.channel, {q.revenue('s.quantity', 's.unit_price', 's.discount')} AS revenue
  FROM sale_history s JOIN products p ON s.product_id = p.product_id
  JOIN customers c ON s.customer_id = c.customer_id JOIN sales_reps r ON s.rep_id = r.rep_id
), k AS (SELECT *, {q.fold('region')} AS k_region, {q.fold('channel')} AS k_channel FROM s),
w AS (SELECT *, {q.shown_counts(pair_keys, 'region')}, {q.shown_counts(pair_keys, 'channel')}
      FROM k),
g AS (SELECT k_region, {q.shown('region')}, {q.shown('channel')},
             sum(revenue)::DECIMAL(38,2) AS revenue FROM w GROUP BY k_region, k_channel)
SELECT region, channel, revenue,
       coalesce(CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY k_region)
                AS DOUBLE), 0), 0) AS share
FROM g""",
        "target_gap_by_department": f"""
WITH d AS (SELECT rep_id, department, {q.fold('department')} AS k FROM sales_reps),
t AS (
  SELECT x.*, d.department, d.k FROM (
    SELECT DISTINCT rep_id, CAST(date_trunc('month', target_month) AS DATE) AS month,
           revenue_target, unit_target FROM targets) x JOIN d ON x.rep_id = d.rep_id
), tw AS (SELECT *, count(*) OVER (PARTITION BY k, month, department) AS _n FROM t),
ts AS (SELECT k, month, first(department ORDER BY _n DESC, department) AS department,
              sum(revenue_target)::DECIMAL(38,2) AS target_revenue FROM tw GROUP BY k, month),
a AS (
  SELECT d.k, d.department, CAST(date_trunc('month', s.sale_ts) AS DATE) AS month,
         {q.revenue('s.quantity', 's.unit_price', 's.discount')} AS revenue
  FROM sale_history s JOIN d ON s.rep_id = d.rep_id
), aw AS (SELECT *, count(*) OVER (PARTITION BY k, month, department) AS _n FROM a),
act AS (SELECT k, month, first(department ORDER BY _n DESC, department) AS department,
               sum(revenue)::DECIMAL(38,2) AS actual_revenue FROM aw GROUP BY k, month)
SELECT coalesce(act.department, ts.department) AS department,
       coalesce(act.month, ts.month) AS month, ts.target_revenue, act.actual_revenue,
       (coalesce(ts.target_revenue, 0) - coalesce(act.actual_revenue, 0))::DECIMAL(38,2) AS gap
FROM ts FULL OUTER JOIN act ON ts.k = act.k AND ts.month = act.month""",
    }


REFERENCE_SQL = _sql()
