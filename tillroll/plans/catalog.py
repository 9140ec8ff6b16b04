"""Loading catalog additions and stamping monthly targets.

Both append to a dimension-side table as one published run, and both give
new surrogate ids following on from the largest stored id without a global
counter: a range-partitioned numbering plus the stored maximum.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import ordering, quality
from tillroll.session import checkpointed
from tillroll.sources import files

PRODUCT_OUTPUT = ["product_id", "intake_id", "load_id", "product_name", "category",
                  "sub_category", "unit_price", "cost_price", "is_active", "created_at"]


def plan_product_load(intake: DataFrame, products: DataFrame,
                      now: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Accepted intake lines as new products, and the rule rows of rejected loads.

    A supplier file (``load_id``) with any bad line is rejected whole. New ids
    follow the largest stored product id in intake-line order.
    """
    checked = quality.intake_rules(intake)
    bad_loads = checked.where(F.size("rules") > 0).select("load_id").distinct()
    checked = checked.join(bad_loads.withColumn("_bad", F.lit(1)), "load_id", "left") \
        .withColumn("_bad", F.coalesce("_bad", F.lit(0)))
    accepted = checked.where(F.col("_bad") == 0).select(
        "intake_id", "load_id", "product_name", "category", "sub_category",
        F.col("_price").alias("unit_price"), F.col("_cost").alias("cost_price"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        F.coalesce("created_at", F.lit(str(now)).cast("timestamp_ntz")).alias("created_at"))
    numbered = ordering.number_rows(accepted, [F.col("intake_id").asc()], name="product_id")
    base = products.agg(F.max("product_id").alias("_max"))
    numbered = ordering.add_offset(numbered, base, "_max", "product_id")
    rejected = (checked.where(F.col("_bad") == 1)
                .select("intake_id", "load_id", F.explode("rules").alias("rule")))
    return numbered.select(*PRODUCT_OUTPUT), rejected


def load_products(spark: SparkSession, intake: DataFrame, products: DataFrame,
                  now: dt.datetime | str, products_path: str, quarantine_path: str,
                  run: str | None = None) -> DataFrame:
    """Append accepted intake lines to the products table, quarantine rejected loads,
    and return the loaded rows with the intake line each came from.

    The quarantine is published first, so a run stopped between the two is finished by a rerun.
    """
    run = run or uuid.uuid4().hex
    accepted, rejected = plan_product_load(intake, products, now)
    accepted = checkpointed(accepted)
    product_rows = accepted.select(*schemas.PRODUCTS.fieldNames())
    files.append_run(spark, rejected, quarantine_path, run, "load_run")
    files.append_run(spark, product_rows, products_path, run, "load_run")
    return accepted


TARGET_OUTPUT = ["target_id", "rep_id", "target_month", "revenue_target", "unit_target"]


def month_targets(quotas: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Stamp per-rep quotas with the first day of the as-of month."""
    return quotas.withColumn("target_month", F.trunc(F.lit(str(as_of)).cast("date"), "month"))


def plan_month_targets(quotas: DataFrame, targets: DataFrame, reps: DataFrame,
                       as_of: dt.date | str) -> DataFrame:
    """Quota rows stamped with the first day of the as-of month and new target ids.

    Nothing is stamped when any quota names an unknown rep: the count of such
    quotas is a one-row aggregate joined onto every row, so the decision is
    taken on the executors, not by collecting on the driver.
    """
    unknown = (quotas.join(reps.select("rep_id"), "rep_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("_unknown")))
    stamped = (month_targets(quotas, as_of).crossJoin(F.broadcast(unknown))
               .where(F.col("_unknown") == 0)
               .select("rep_id", "target_month", "revenue_target", "unit_target"))
    order = [F.col("rep_id").asc(), F.col("revenue_target").asc(), F.col("unit_target").asc()]
    numbered = ordering.number_rows(stamped, order, name="target_id")
    base = targets.agg(F.max("target_id").alias("_max"))
    return ordering.add_offset(numbered, base, "_max", "target_id").select(*TARGET_OUTPUT)


def stamp_month_targets(spark: SparkSession, quotas: DataFrame, targets: DataFrame,
                        reps: DataFrame, as_of: dt.date | str, targets_path: str,
                        run: str | None = None) -> DataFrame:
    """Append this month's targets from the per-rep quotas; existing targets stay."""
    run = run or uuid.uuid4().hex
    stamped = checkpointed(plan_month_targets(quotas, targets, reps, as_of))
    files.append_run(spark, stamped, targets_path, run)
    return stamped


# Reference SQL (DuckDB) stating each load's result, for the tests.

REFERENCE_SQL = {
    "load_products": """
WITH r AS (
  SELECT *, (product_name IS NULL OR category IS NULL OR unit_price IS NULL
             OR cost_price IS NULL OR length(product_name) > 100 OR length(category) > 50
             OR length(sub_category) > 50 OR abs(round(unit_price, 2)) >= 100000000
             OR abs(round(cost_price, 2)) >= 100000000) AS bad
  FROM product_intake
), ok AS (
  SELECT * FROM r WHERE load_id NOT IN (SELECT load_id FROM r WHERE bad)
)
SELECT (SELECT max(product_id) FROM products) + row_number() OVER (ORDER BY intake_id)
         AS product_id,
       intake_id, load_id, product_name, category, sub_category,
       round(unit_price, 2)::DECIMAL(10,2) AS unit_price,
       round(cost_price, 2)::DECIMAL(10,2) AS cost_price,
       coalesce(is_active, true) AS is_active,
       coalesce(created_at, TIMESTAMP '2026-12-01 00:00:00') AS created_at
FROM ok""",
    "stamp_month_targets": """
SELECT (SELECT max(target_id) FROM targets)
         + row_number() OVER (ORDER BY rep_id, revenue_target, unit_target) AS target_id,
       rep_id, DATE '2026-12-01' AS target_month, revenue_target, unit_target
FROM rep_quotas
WHERE NOT EXISTS (SELECT 1 FROM rep_quotas q WHERE q.rep_id NOT IN (SELECT rep_id FROM sales_reps))""",
}


def load_dimension(spark: SparkSession, rows: DataFrame, existing: DataFrame, name: str,
                   key: str, now: dt.datetime | str, table_path: str, order_by: str,
                   run: str | None = None) -> DataFrame:
    """Bulk-load new products, customers or reps: fill defaults, check the column rules,
    give new ids after the largest stored one, and append the rows as one run.

    Rows that come without ids get them in ``order_by`` order; rows that carry
    ids keep them, and an id that is taken or comes twice breaks the rule 'key:<column>'.
    Values are stored in their declared types. The load is all-or-nothing: if any row breaks
    a rule, nothing is appended and the returned frame holds the violations (key, rule) instead.
    Whether anything broke a rule is a one-row answer, the only value the
    driver looks at.
    """
    run = run or uuid.uuid4().hex
    filled = quality.apply_defaults(rows, name, now)
    taken = None
    if key in rows.columns:
        taken = quality.duplicate_keys(filled, [key], existing).select(
            key, F.lit(f"key:{key}").alias("rule"))
    else:
        numbered = ordering.number_rows(filled.drop(key), [F.col(order_by).asc()], name=key)
        filled = ordering.add_offset(numbered, existing.agg(F.max(key).alias("_max")),
                                     "_max", key)
    checked = checkpointed(quality.column_rules(filled, name, key))
    bad = checked.select(key, F.explode("rules").alias("rule"))
    if taken is not None:
        bad = bad.unionByName(taken)
    if not bad.isEmpty():
        return bad
    loaded = checked.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields])
    files.append_run(spark, loaded, table_path, run, "load_run")
    return loaded
