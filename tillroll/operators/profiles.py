"""Sales profiles and per-entity reports over the stored sales.

These measure the assumptions the live feed is built on (intraday peaks,
status, channel and discount mix, price variation) and report per customer,
product, category, month and week. Most read the fact table alone; the
dimension tables join only where an attribute is needed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar, measures, money, text
from tillroll.functions.money import safe_ratio
from tillroll.operators import summaries

PEAK_HOURS = [10, 11, 12, 14, 15, 16]
SLOW_HOURS = [0, 1, 2, 3, 4, 5, 6]


def _returned(status: str = "status"):
    return text.same_text(status, "Returned")


def sale_revenue(sales: DataFrame) -> DataFrame:
    """Per-sale revenue, rounded to cents on each row."""
    return sales.select("sale_id", money.revenue().alias("revenue"))


def sale_profit(sales: DataFrame) -> DataFrame:
    """Per-sale profit, rounded on its own."""
    return sales.select("sale_id", money.profit().alias("profit"))


def sales_on_day(sales: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The stored sales of one calendar day, whenever they were stored.

    On a store laid out by sale day the day's folder is selected first, so only
    that folder is read; the timestamp range also reaches the Parquet scan.
    """
    if "sale_day" in sales.columns:
        sales = sales.where(F.col("sale_day") == F.lit(str(as_of)).cast("date"))
    return sales.where(calendar.on_day("sale_ts", as_of))


def active_products(products: DataFrame) -> DataFrame:
    """Id, price and cost of products that can still be sold."""
    return products.where(F.col("is_active")).select("product_id", "unit_price", "cost_price")


def active_reps(reps: DataFrame) -> DataFrame:
    """Ids of reps who can be credited with new sales."""
    return reps.where(F.col("is_active")).select("rep_id")


def customer_ids(customers: DataFrame) -> DataFrame:
    """All customer ids a new sale may name; customers have no active flag."""
    return customers.select("customer_id")


def hour_band_profile(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue in peak, slow and normal hours of the day."""
    hour = F.hour("sale_ts")
    band = (F.when(hour.isin(PEAK_HOURS), F.lit("peak"))
            .when(hour.isin(SLOW_HOURS), F.lit("slow")).otherwise(F.lit("normal")))
    rows = money.with_money(sales.select("sale_ts", "quantity", "unit_price", "discount",
                                         "cost_price"))
    return (rows.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue")))


def label_mix(sales: DataFrame, label: str) -> DataFrame:
    """Count and share of sales per spelling-insensitive label (status or channel)."""
    keyed = text.with_keys(sales.select(label), label)
    counts = keyed.groupBy(text.key_name(label)).agg(
        text.shown(label).alias(label), F.count(F.lit(1)).alias("orders"))
    return counts.select(label, "orders", measures.share("orders").alias("share"))


def status_mix(sales: DataFrame) -> DataFrame:
    return label_mix(sales, "status")


def channel_mix(sales: DataFrame) -> DataFrame:
    return label_mix(sales, "channel")


def discount_mix(sales: DataFrame) -> DataFrame:
    """Count and share of sales per discount rate."""
    counts = sales.groupBy("discount").agg(F.count(F.lit(1)).alias("orders"))
    return counts.withColumn("share", measures.share("orders"))


def price_deviation(sales: DataFrame, products: DataFrame,
                    tolerance: Decimal = Decimal("0.05")) -> DataFrame:
    """Each sale's charged price against the current catalog price, flagged when the
    absolute difference exceeds the tolerance of the list price at the nearest cent."""
    catalog = products.select("product_id", F.col("unit_price").alias("list_price"))
    joined = sales.select("sale_id", "product_id", "unit_price").join(catalog, "product_id")
    deviation = (F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)")
    allowed = F.round(F.col("list_price") * F.lit(tolerance), 2)
    return (joined.withColumn("deviation", deviation)
            .withColumn("flagged", F.abs("deviation") > allowed)
            .select("sale_id", "product_id", "unit_price", "list_price", "deviation", "flagged"))


def _money_rows(sales: DataFrame, *cols: str) -> DataFrame:
    return money.with_money(sales.select(*cols, "quantity", "unit_price", "discount",
                                         "cost_price"))


def customer_value(sales: DataFrame) -> DataFrame:
    """Lifetime orders, units, revenue, profit, returns and first and last purchase per
    customer id in the sales, known to the customer table or not."""
    rows = _money_rows(sales, "customer_id", "sale_ts", "status")
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("profit").cast("decimal(22,2)").alias("profit"),
        F.sum(F.when(_returned(), 1).otherwise(0)).cast("bigint").alias("returned_orders"),
        F.min("sale_ts").alias("first_sale"),
        F.max("sale_ts").alias("last_sale"))


def product_sales_summary(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue and profit per product id over the whole history."""
    rows = _money_rows(sales, "product_id")
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("profit").cast("decimal(22,2)").alias("profit"))


def top_products_by_month(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue in each month, ties to the lower id.

    Sales are first reduced to one row per month and product; the per-month
    ranking then only sees those rows, and the rank limit is applied inside
    each window partition before the rows leave it.
    """
    rows = _money_rows(sales, "sale_ts", "product_id")
    per_product = rows.groupBy(calendar.month_start("sale_ts").alias("sale_month"),
                               "product_id").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"))
    best = Window.partitionBy("sale_month").orderBy(F.col("revenue").desc(),
                                                    F.col("product_id").asc())
    return (per_product.withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= n)
            .select("sale_month", F.col("position").cast("int").alias("position"),
                    "product_id", "revenue", "orders"))


def return_rate_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Share of sales returned, and revenue returned, per product category."""
    rows = _money_rows(sales, "product_id", "status").join(
        products.select("product_id", "category"), "product_id")
    keyed = text.with_keys(rows, "category")
    returned = _returned()
    out = keyed.groupBy(text.key_name("category")).agg(
        text.shown("category").alias("category"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(returned, 1).otherwise(0)).cast("bigint").alias("returned_orders"),
        F.coalesce(F.sum(F.when(returned, F.col("revenue"))), F.lit(0))
        .cast("decimal(22,2)").alias("returned_revenue"))
    return out.select("category", "orders", "returned_orders",
                      safe_ratio(F.col("returned_orders"), F.col("orders")).alias("return_rate"),
                      "returned_revenue")


def discount_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue given up to discounts per month and product category."""
    rows = (sales.select("sale_ts", "product_id", "quantity", "unit_price", "discount")
            .join(products.select("product_id", "category"), "product_id")
            .withColumns({"_gross": money.gross(), "revenue": money.revenue(),
                          "sale_month": calendar.month_start("sale_ts")}))
    keyed = text.with_keys(rows, "category")
    out = keyed.groupBy("sale_month", text.key_name("category")).agg(
        text.shown("category").alias("category"),
        F.sum("_gross").cast("decimal(22,2)").alias("gross"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return out.select("sale_month", "category", "gross", "revenue",
                      (F.col("gross") - F.col("revenue")).cast("decimal(23,2)")
                      .alias("discount_given"))


def reps_without_sales(targets: DataFrame, reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Targets of known reps who sold nothing in the target's month.

    The sales side is first reduced to the distinct (rep, month) pairs, so the
    anti-join compares rep-months, not single sales.
    """
    month_targets = (targets.join(reps.select("rep_id"), "rep_id", "left_semi")
                     .select("rep_id", calendar.month_start("target_month").alias("target_month"),
                             "revenue_target", "unit_target").distinct())
    sold = (sales.select("rep_id", calendar.month_start("sale_ts").alias("target_month"))
            .distinct())
    return month_targets.join(sold, ["rep_id", "target_month"], "left_anti")


def inactive_product_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders, revenue and last sale of products now marked inactive."""
    inactive = products.where(~F.col("is_active")).select("product_id")
    rows = _money_rows(sales, "product_id", "sale_ts").join(inactive, "product_id")
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.max("sale_ts").alias("last_sale"))


def loss_making_sales(sales: DataFrame) -> DataFrame:
    """Products sold at a loss: how many such sales and their summed (negative) profit."""
    rows = sales.select("product_id", money.profit().alias("profit")).where(F.col("profit") < 0)
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("loss_orders"),
        F.sum("profit").cast("decimal(22,2)").alias("loss_total"))


def cross_region_sales(sales: DataFrame, customers: DataFrame, reps: DataFrame) -> DataFrame:
    """Sales where the rep's region differs from the customer's, per pair of regions."""
    rows = (sales.select("customer_id", "rep_id", "quantity", "unit_price", "discount")
            .join(customers.select("customer_id", F.col("region").alias("customer_region")),
                  "customer_id")
            .join(reps.select("rep_id", F.col("region").alias("rep_region")), "rep_id")
            .withColumn("revenue", money.revenue()))
    keyed = text.with_keys(rows, "rep_region", "customer_region")
    differ = F.col(text.key_name("rep_region")) != F.col(text.key_name("customer_region"))
    out = keyed.where(differ).groupBy(text.key_name("rep_region"),
                                      text.key_name("customer_region")).agg(
        text.shown("rep_region").alias("rep_region"),
        text.shown("customer_region").alias("customer_region"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return out.select("rep_region", "customer_region", "orders", "revenue")


def month_to_date_attainment(sales: DataFrame, reps: DataFrame, targets: DataFrame,
                             as_of: dt.date | str) -> DataFrame:
    """Month-to-date revenue of every rep with a sale or a target in the as-of month,
    against that month's target; reps with a target and no sales yet show 0."""
    day = F.lit(str(as_of)).cast("date")
    start = F.trunc(day, "month")
    in_period = ((F.col("sale_ts") >= start.cast("timestamp_ntz"))
                 & (F.col("sale_ts") < F.date_add(day, 1).cast("timestamp_ntz")))
    mtd = (money.with_money(sales.where(in_period)
                            .select("rep_id", "quantity", "unit_price", "discount", "cost_price"))
           .groupBy("rep_id").agg(F.count(F.lit(1)).alias("mtd_orders"),
                                  F.sum("revenue").alias("mtd_revenue")))
    month_targets = (targets.where(calendar.month_start("target_month") == start)
                     .select("rep_id", "revenue_target", "unit_target").distinct())
    active = mtd.select("rep_id").unionByName(month_targets.select("rep_id")).distinct()
    rows = (active.join(reps.select("rep_id", "rep_name"), "rep_id")
            .join(month_targets, "rep_id", "left")
            .join(mtd, "rep_id", "left"))
    return rows.select(
        "rep_id", "rep_name", "revenue_target", "unit_target",
        F.coalesce("mtd_orders", F.lit(0)).cast("bigint").alias("mtd_orders"),
        F.coalesce("mtd_revenue", F.lit(0)).cast("decimal(22,2)").alias("mtd_revenue"),
        summaries.attainment_pct(F.coalesce("mtd_revenue", F.lit(0)), "revenue_target")
        .alias("attainment_pct"))


def distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++, relative
    standard deviation ``rsd``), unknown customers included."""
    return (sales.groupBy(calendar.month_start("sale_ts").alias("sale_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))


def order_value_quantiles(sales: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-sale revenue per channel."""
    rows = text.with_keys(sales.select("channel", money.revenue().alias("revenue")), "channel")
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(text.key_name("channel")).agg(text.shown("channel").alias("channel"),
                                                     q.alias("_q"))
    return out.select("channel", *[F.col("_q")[i].cast("double").alias(name)
                                   for i, name in enumerate(["p50", "p90", "p99"])])


def weekly_revenue(sales: DataFrame) -> DataFrame:
    """Orders, revenue and profit per Monday-to-Sunday week."""
    rows = _money_rows(sales, "sale_ts")
    return (rows.groupBy(calendar.week_start("sale_ts").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                 F.sum("profit").cast("decimal(22,2)").alias("profit")))


# Reference SQL (DuckDB) stating each report's result, for the tests.

def _sql():
    from tillroll.functions import sqltext as q
    rev, prof = q.revenue(), q.profit()
    returned = f"{q.fold('status')} = 'returned'"

    def mix(label):
        return f"""
WITH k AS (SELECT {label}, {q.fold(label)} AS k_{label} FROM sale_history),
w AS (SELECT *, {q.shown_counts([f'k_{label}'], label)} FROM k),
g AS (SELECT {q.shown(label)}, count(*)::BIGINT AS orders FROM w GROUP BY k_{label})
SELECT {label}, orders, CAST(orders AS DOUBLE) / sum(orders) OVER () AS share FROM g
"""

    def by_label(label, source_cols, source_from, aggs, lead_keys=()):
        keys = [*lead_keys, f"k_{label}"]
        lead = "".join(f"{k}, " for k in lead_keys)
        return f"""
WITH s AS (SELECT {source_cols} FROM {source_from}),
k AS (SELECT *, {q.fold(label)} AS k_{label} FROM s),
w AS (SELECT *, {q.shown_counts(keys, label)} FROM k)
SELECT {lead}{q.shown(label)}, {aggs} FROM w GROUP BY {', '.join(keys)}
"""

    out = {
        "sale_revenue": f"SELECT sale_id, {rev}::DECIMAL(12,2) AS revenue FROM sale_history",
        "sale_profit": f"SELECT sale_id, {prof}::DECIMAL(12,2) AS profit FROM sale_history",
        "sales_on_day": "SELECT * FROM sale_history WHERE sale_ts >= TIMESTAMP '2026-11-30' "
                        "AND sale_ts < TIMESTAMP '2026-12-01'",
        "active_products": "SELECT product_id, unit_price, cost_price FROM products "
                           "WHERE is_active",
        "active_reps": "SELECT rep_id FROM sales_reps WHERE is_active",
        "customer_ids": "SELECT customer_id FROM customers",
        "hour_band_profile": f"""
SELECT CASE WHEN hour(sale_ts) IN (10, 11, 12, 14, 15, 16) THEN 'peak'
            WHEN hour(sale_ts) BETWEEN 0 AND 6 THEN 'slow' ELSE 'normal' END AS band,
       count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       sum({rev})::DECIMAL(22,2) AS revenue
FROM sale_history GROUP BY 1""",
        "status_mix": mix("status"),
        "channel_mix": mix("channel"),
        "discount_mix": """
SELECT discount, count(*)::BIGINT AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM sale_history GROUP BY discount""",
        "price_deviation": """
SELECT s.sale_id, s.product_id, s.unit_price, p.unit_price AS list_price,
       (s.unit_price - p.unit_price)::DECIMAL(11,2) AS deviation,
       abs(s.unit_price - p.unit_price) > round(p.unit_price * 0.05, 2) AS flagged
FROM sale_history s JOIN products p ON s.product_id = p.product_id""",
        "customer_value": f"""
SELECT customer_id, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       sum({rev})::DECIMAL(22,2) AS revenue, sum({prof})::DECIMAL(22,2) AS profit,
       sum(CASE WHEN {returned} THEN 1 ELSE 0 END)::BIGINT AS returned_orders,
       min(sale_ts) AS first_sale, max(sale_ts) AS last_sale
FROM sale_history GROUP BY customer_id""",
        "product_sales_summary": f"""
SELECT product_id, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       sum({rev})::DECIMAL(22,2) AS revenue, sum({prof})::DECIMAL(22,2) AS profit
FROM sale_history GROUP BY product_id""",
        "top_products_by_month": f"""
WITH g AS (
  SELECT CAST(date_trunc('month', sale_ts) AS DATE) AS sale_month, product_id,
         sum({rev})::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders
  FROM sale_history GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC, product_id)
         AS position FROM g
)
SELECT sale_month, position::INTEGER AS position, product_id, revenue, orders
FROM r WHERE position <= 10""",
        "return_rate_by_category": by_label(
            "category",
            f"p.category, s.status, {q.revenue('s.quantity', 's.unit_price', 's.discount')} "
            "AS revenue",
            "sale_history s JOIN products p ON s.product_id = p.product_id",
            f"""count(*)::BIGINT AS orders,
       sum(CASE WHEN {returned} THEN 1 ELSE 0 END)::BIGINT AS returned_orders,
       CAST(sum(CASE WHEN {returned} THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS return_rate,
       coalesce(sum(CASE WHEN {returned} THEN revenue END), 0)::DECIMAL(22,2)
         AS returned_revenue"""),
        "discount_cost": by_label(
            "category",
            "p.category, CAST(date_trunc('month', s.sale_ts) AS DATE) AS sale_month, "
            f"s.quantity * s.unit_price AS gross_row, "
            f"{q.revenue('s.quantity', 's.unit_price', 's.discount')} AS revenue",
            "sale_history s JOIN products p ON s.product_id = p.product_id",
            """sum(gross_row)::DECIMAL(22,2) AS gross, sum(revenue)::DECIMAL(22,2) AS revenue,
       (sum(gross_row) - sum(revenue))::DECIMAL(23,2) AS discount_given""",
            lead_keys=("sale_month",)),
        "reps_without_sales": """
WITH t AS (
  SELECT DISTINCT rep_id, CAST(date_trunc('month', target_month) AS DATE) AS target_month,
         revenue_target, unit_target
  FROM targets WHERE rep_id IN (SELECT rep_id FROM sales_reps)
)
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM sale_history s WHERE s.rep_id = t.rep_id
    AND CAST(date_trunc('month', s.sale_ts) AS DATE) = t.target_month)""",
        "inactive_product_sales": f"""
SELECT s.product_id, count(*)::BIGINT AS orders,
       sum({q.revenue('s.quantity', 's.unit_price', 's.discount')})::DECIMAL(22,2) AS revenue,
       max(s.sale_ts) AS last_sale
FROM sale_history s JOIN products p ON s.product_id = p.product_id
WHERE NOT p.is_active GROUP BY s.product_id""",
        "loss_making_sales": f"""
SELECT product_id, count(*)::BIGINT AS loss_orders, sum({prof})::DECIMAL(22,2) AS loss_total
FROM sale_history WHERE {prof} < 0 GROUP BY product_id""",
        "weekly_revenue": f"""
SELECT CAST(date_trunc('week', sale_ts) AS DATE) AS week_start, count(*)::BIGINT AS orders,
       sum({rev})::DECIMAL(22,2) AS revenue, sum({prof})::DECIMAL(22,2) AS profit
FROM sale_history GROUP BY 1""",
        "distinct_customers_by_month": """
SELECT CAST(date_trunc('month', sale_ts) AS DATE) AS sale_month,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers
FROM sale_history GROUP BY 1""",
    }
    keys = ["k_rep_region", "k_customer_region"]
    out["cross_region_sales"] = f"""
WITH s AS (
  SELECT r.region AS rep_region, c.region AS customer_region,
         {q.revenue('s.quantity', 's.unit_price', 's.discount')} AS revenue
  FROM sale_history s JOIN customers c ON s.customer_id = c.customer_id
  JOIN sales_reps r ON s.rep_id = r.rep_id
), k AS (SELECT *, {q.fold('rep_region')} AS k_rep_region,
                {q.fold('customer_region')} AS k_customer_region FROM s
         WHERE {q.fold('rep_region')} <> {q.fold('customer_region')}),
w AS (SELECT *, {q.shown_counts(keys, 'rep_region')},
             {q.shown_counts(keys, 'customer_region')} FROM k)
SELECT {q.shown('rep_region')}, {q.shown('customer_region')}, count(*)::BIGINT AS orders,
       sum(revenue)::DECIMAL(22,2) AS revenue
FROM w GROUP BY {', '.join(keys)}"""
    pct = q.rounded_ratio(q.cents("coalesce(m.mtd_revenue, 0)"), q.cents("t.revenue_target"),
                          2, 2, "DECIMAL(38,2)")
    out["month_to_date_attainment"] = f"""
WITH m AS (
  SELECT rep_id, count(*)::BIGINT AS mtd_orders, sum({rev}) AS mtd_revenue
  FROM sale_history WHERE sale_ts >= TIMESTAMP '2026-11-01' AND sale_ts < TIMESTAMP '2026-12-01'
  GROUP BY rep_id
), t AS (
  SELECT DISTINCT rep_id, revenue_target, unit_target FROM targets
  WHERE date_trunc('month', target_month) = DATE '2026-11-01'
), reps AS (SELECT rep_id FROM m UNION SELECT rep_id FROM t)
SELECT x.rep_id, r.rep_name, t.revenue_target, t.unit_target,
       coalesce(m.mtd_orders, 0)::BIGINT AS mtd_orders,
       coalesce(m.mtd_revenue, 0)::DECIMAL(22,2) AS mtd_revenue, {pct} AS attainment_pct
FROM reps x JOIN sales_reps r ON x.rep_id = r.rep_id
LEFT JOIN t ON x.rep_id = t.rep_id LEFT JOIN m ON x.rep_id = m.rep_id"""
    return out


REFERENCE_SQL = _sql()


def sales_mix(sales: DataFrame, by: str) -> DataFrame:
    """Count and share of sales per status, channel or discount rate."""
    return discount_mix(sales) if by == "discount" else label_mix(sales, by)
