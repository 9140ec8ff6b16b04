"""Data quality checks: orphan keys, repeated keys, namesakes, row counts and the
catalog intake rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import calendar, text
from tillroll.schemas import MONEY

SALE_PARENTS = [("customer_id", "customers"), ("product_id", "products"),
                ("rep_id", "sales_reps")]


def orphan_sale_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per stored sale and foreign key whose value its parent table lacks."""
    rows, missing = sales.select("sale_id", *[key for key, _ in SALE_PARENTS]), []
    for key, table in SALE_PARENTS:
        known = dims[table].select(key).distinct().withColumn(f"_{table}", F.lit(True))
        rows = rows.join(known, key, "left")
        missing.append(F.when(F.col(key).isNotNull() & F.col(f"_{table}").isNull(), F.struct(
            F.lit(key).alias("key_name"), F.col(key).cast("bigint").alias("key_value"))))
    return rows.select("sale_id", F.inline(F.array_compact(F.array(*missing))))


def orphan_target_reps(targets: DataFrame, reps: DataFrame) -> DataFrame:
    """Targets set for a rep id that the rep table does not hold."""
    return (targets.select("target_id", "rep_id")
            .join(reps.select("rep_id"), "rep_id", "left_anti")
            .select("target_id", "rep_id"))


def duplicate_targets(targets: DataFrame) -> DataFrame:
    """Rep-months with more than one target row, which would distort attainment."""
    grouped = targets.groupBy("rep_id", calendar.month_start("target_month").alias("target_month"))
    return (grouped.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(F.struct("revenue_target", "unit_target"))
                        .alias("distinct_values"),
                        F.array_sort(F.collect_list("target_id")).alias("target_ids"))
            .where(F.col("rows") > 1))


def namesake_reps(reps: DataFrame) -> DataFrame:
    """Rep names shared by several reps in one department, whose sales merge in the
    daily summary; names compare ignoring case, accents and trailing blanks."""
    keyed = text.with_keys(reps, "rep_name", "department")
    grouped = keyed.groupBy(text.key_name("rep_name"), text.key_name("department"))
    return (grouped.agg(text.shown("rep_name").alias("rep_name"),
                        text.shown("department").alias("department"),
                        F.count(F.lit(1)).alias("reps"),
                        F.array_sort(F.collect_list("rep_id")).alias("rep_ids"))
            .where(F.col("reps") > 1)
            .select("rep_name", "department", "reps", "rep_ids"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Keys repeated within ``df``, plus keys of ``df`` already present in ``existing``."""
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    if existing is None:
        return repeated
    clashes = df.select(*key).join(existing.select(*key), key, "left_semi").distinct()
    return repeated.unionByName(clashes).distinct()


INTAKE_REQUIRED = ["product_name", "category", "unit_price", "cost_price"]


def intake_rules(intake: DataFrame) -> DataFrame:
    """Catalog intake lines with their prices at the nearest cent and the rules each breaks."""
    limits = schemas.TEXT_LIMITS["products"]
    typed = intake.withColumns({"_price": F.col("unit_price").try_cast(MONEY),
                                "_cost": F.col("cost_price").try_cast(MONEY)})
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in INTAKE_REQUIRED]
    rules += [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in limits.items()]
    rules += [F.when(F.col(raw).isNotNull() & F.col(t).isNull(), F.lit(f"overflow:{raw}"))
              for raw, t in (("unit_price", "_price"), ("cost_price", "_cost"))]
    return typed.withColumn("rules", F.array_compact(F.array(*rules)))


def product_intake_violations(intake: DataFrame) -> DataFrame:
    """One row per intake line and rule it breaks before it may be loaded."""
    return intake_rules(intake).select("intake_id", "load_id", F.explode("rules").alias("rule"))


def _sql():
    from tillroll.functions import sqltext as q
    keys = ["k_rep_name", "k_department"]
    return {
        "orphan_sale_keys": """
SELECT sale_id, 'customer_id' AS key_name, customer_id AS key_value FROM sale_history
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT sale_id, 'product_id', product_id FROM sale_history
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT sale_id, 'rep_id', rep_id FROM sale_history
WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM sales_reps)""",
        "orphan_target_reps": """
SELECT target_id, rep_id FROM targets WHERE rep_id NOT IN (SELECT rep_id FROM sales_reps)""",
        "duplicate_targets": """
SELECT rep_id, CAST(date_trunc('month', target_month) AS DATE) AS target_month,
       count(*)::BIGINT AS rows,
       count(DISTINCT (revenue_target, unit_target))::BIGINT AS distinct_values,
       list(target_id ORDER BY target_id) AS target_ids
FROM targets GROUP BY 1, 2 HAVING count(*) > 1""",
        "namesake_reps": f"""
WITH k AS (SELECT *, {q.fold('rep_name')} AS k_rep_name, {q.fold('department')} AS k_department
           FROM sales_reps),
w AS (SELECT *, {q.shown_counts(keys, 'rep_name')}, {q.shown_counts(keys, 'department')}
      FROM k)
SELECT {q.shown('rep_name')}, {q.shown('department')}, count(*)::BIGINT AS reps,
       list(rep_id ORDER BY rep_id) AS rep_ids
FROM w GROUP BY {', '.join(keys)} HAVING count(*) > 1""",
        "table_row_counts": " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
            for t in ["products", "customers", "sales_reps", "targets", "rep_quotas",
                      "product_intake", "sale_history", "sale_feed"]),
        "product_intake_violations": """
WITH r AS (
  SELECT intake_id, load_id, unnest([
    CASE WHEN product_name IS NULL THEN 'null:product_name' END,
    CASE WHEN category IS NULL THEN 'null:category' END,
    CASE WHEN unit_price IS NULL THEN 'null:unit_price' END,
    CASE WHEN cost_price IS NULL THEN 'null:cost_price' END,
    CASE WHEN length(product_name) > 100 THEN 'length:product_name' END,
    CASE WHEN length(category) > 50 THEN 'length:category' END,
    CASE WHEN length(sub_category) > 50 THEN 'length:sub_category' END,
    CASE WHEN abs(round(unit_price, 2)) >= 100000000 THEN 'overflow:unit_price' END,
    CASE WHEN abs(round(cost_price, 2)) >= 100000000 THEN 'overflow:cost_price' END
  ]) AS rule FROM product_intake
)
SELECT * FROM r WHERE rule IS NOT NULL""",
    }


REFERENCE_SQL = _sql()


def apply_defaults(df: DataFrame, name: str, now) -> DataFrame:
    """Fill the columns a new row of table ``name`` leaves out (absent or null).

    Absent columns are added; null values in defaulted columns are filled. Every
    other declared column must be supplied and is added as null when absent, so
    the row check reports it.
    """
    declared = schemas.TABLES[name]
    out = df
    for field in declared.fields:
        default = schemas.TABLE_DEFAULTS.get(name, {}).get(field.name)
        if default is None:
            if field.name not in out.columns:
                out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
            continue
        value = F.lit(str(now)) if default == "now" else F.lit(default)
        filled = value.cast(field.dataType)
        current = F.col(field.name) if field.name in out.columns else F.lit(None)
        out = out.withColumn(field.name, F.coalesce(current.cast(field.dataType), filled))
    return out


def column_rules(df: DataFrame, name: str, key: str) -> DataFrame:
    """Rows of table ``name`` with the rules each breaks: 'null:C' for a missing required
    value, 'length:C' for over-long text, 'overflow:C' for a number that does not fit
    its declared decimal type."""
    declared = {f.name: f.dataType for f in schemas.TABLES[name].fields}
    limits = schemas.TEXT_LIMITS.get(name, schemas.TEXT_LIMITS["sales"]
                                     if name == "sale_history" else {})
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}"))
             for c in schemas.REQUIRED.get(name, []) if c in df.columns and c != key]
    rules += [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in limits.items()
              if c in df.columns]
    for c, dtype in declared.items():
        if c in df.columns and dtype.typeName() == "decimal":
            rules.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast(dtype).isNull(),
                                F.lit(f"overflow:{c}")))
    return df.withColumn("rules", F.array_compact(F.array(*rules)))


def column_violations(df: DataFrame, name: str, key: str) -> DataFrame:
    """One row per row key and broken column rule of table ``name``."""
    return column_rules(df, name, key).select(key, F.explode("rules").alias("rule"))
