"""When targets were reached, and why the revenue figures of different reports differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar, money
from tillroll.operators import summaries

GOALS = {"revenue": "revenue_target", "units": "unit_target"}


def target_reached_times(sales: DataFrame, reps: DataFrame, targets: DataFrame) -> DataFrame:
    """For each known rep and month with a target, when the revenue and the unit target were reached.

    The highest target of the month counts. A time stays null if its target was never reached or is
    zero or less; falling back below it later changes nothing.

    Sales are added up within each hour, and the hours within the month, so the busiest rep's
    month is never sorted in one task: only its hours are, of which there are at most 744.
    """
    month = calendar.month_start("target_month").alias("target_month")
    goals = targets.groupBy("rep_id", month).agg(*[F.max(c).alias(c) for c in GOALS.values()]).join(
        reps.select("rep_id"), "rep_id", "left_semi")
    times = money.with_revenue(sales).groupBy(
        "rep_id", calendar.hour_start("sale_ts").alias("hour"), "sale_ts").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    so_far = Window.partitionBy("rep_id", "hour").orderBy("sale_ts")
    times = times.select("rep_id", "hour", "sale_ts", *[F.sum(c).over(so_far).alias(c) for c in GOALS])
    hours = times.groupBy("rep_id", "hour").agg(*[F.max_by(c, "sale_ts").alias(f"hour_{c}") for c in GOALS])
    earlier = Window.partitionBy("rep_id", calendar.month_start("hour")).orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    hours = hours.select("rep_id", "hour", calendar.month_start("hour").alias("target_month"), *[
        F.coalesce(F.sum(f"hour_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in GOALS])
    due = hours.join(goals, ["rep_id", "target_month"])
    reached = times.join(due, ["rep_id", "hour"]).groupBy("rep_id", "target_month").agg(*[
        F.min(F.when((F.col(goal) > 0) & (F.col(c) + F.col(f"before_{c}") >= F.col(goal)), F.col("sale_ts")))
        .alias(f"{c}_reached_at") for c, goal in GOALS.items()])
    return goals.join(reached, ["rep_id", "target_month"], "left").select(
        "rep_id", "target_month", *GOALS.values(), *[f"{c}_reached_at" for c in GOALS])


def revenue_reconciliation(sales: DataFrame, products: DataFrame, customers: DataFrame, reps: DataFrame,
                           targets: DataFrame) -> DataFrame:
    """Per month, the revenue of the stored sales, of the daily summary and of the rep table, with
    what makes them differ.

    The summary leaves out sales whose product, customer or rep is not on file. The rep table leaves out
    those of unknown reps only, but shows a rep with several different targets once for each.
    """
    rows = money.with_revenue(sales).select(
        "customer_id", "product_id", "rep_id", calendar.month_start("sale_ts").alias("sale_month"), "revenue")
    copies = summaries.distinct_targets(targets).groupBy("rep_id", "sale_month").agg(F.count("*").alias("_rows"))
    rows = rows.join(products.select("product_id", F.lit(True).alias("_product")), "product_id", "left") \
        .join(reps.select("rep_id", F.lit(True).alias("_rep")), "rep_id", "left") \
        .join(copies, ["rep_id", "sale_month"], "left")

    def total(value, name):
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias(name)

    # Added up per customer first, so that a key account is one row a month in the next join.
    per_customer = rows.groupBy("customer_id", "sale_month").agg(
        F.sum("revenue").alias("revenue"),
        total(F.when(F.col("_product") & F.col("_rep"), F.col("revenue")), "_sellable"),
        total(F.when(F.col("_rep").isNull(), F.col("revenue")), "_unknown_rep"),
        total(F.when(F.col("_rep"), F.col("revenue") * (F.col("_rows") - 1)), "_repeated"))
    known = customers.select("customer_id", F.lit(True).alias("_customer"))
    months = per_customer.join(known, "customer_id", "left").groupBy("sale_month").agg(
        total("revenue", "sales_revenue"),
        total(F.when(F.col("_customer"), F.col("_sellable")), "summary_revenue"),
        total("_unknown_rep", "unknown_rep_revenue"), total("_repeated", "repeated_revenue"))
    unknown_key = F.col("sales_revenue") - F.col("summary_revenue")
    by_rep = F.col("sales_revenue") - F.col("unknown_rep_revenue") + F.col("repeated_revenue")
    return months.select(
        "sale_month", "sales_revenue", unknown_key.cast("decimal(38,2)").alias("unknown_key_revenue"),
        "summary_revenue", "unknown_rep_revenue", "repeated_revenue",
        by_rep.cast("decimal(38,2)").alias("rep_revenue"))


# Reference SQL (DuckDB) stating each report's result, for the tests.
REFERENCE_SQL = {
}
