"""Checking the five sales tables against the rules their schema declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas

KEYS = {"products": "product_id", "customers": "customer_id", "sales_reps": "rep_id",
        "targets": "target_id", "sale_history": "sale_id"}
REFERENCES = {"targets": {"rep_id": "sales_reps"},
              "sale_history": {"customer_id": "customers", "product_id": "products", "rep_id": "sales_reps"}}


def _limits(name: str) -> dict[str, int]:
    return schemas.TEXT_LIMITS.get("sales" if name == "sale_history" else name, {})


def _column_counts(rows: DataFrame, name: str) -> DataFrame:
    """Rows that lack a required value or hold over-long text, all counted in one scan."""
    counts = [F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("rule"),
                       F.count_if(F.col(c).isNull()).alias("violations")) for c in schemas.REQUIRED[name]]
    counts += [F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"),
                        F.count_if(F.char_length(c) > n).alias("violations")) for c, n in _limits(name).items()]
    return rows.agg(F.array(*counts).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c"))


def _key_counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows with a repeated key or without a parent, from one scan of the table's id columns.

    Equal values are counted before anything is joined, so a key account is one row by then.
    """
    parents, key = REFERENCES.get(name, {}), KEYS[name]
    values = tables[name].select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in (key, *parents)])).alias("v")) \
        .where("v.value is not null").groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.where((F.col("column_name") == key) & (F.col("n") > 1)).withColumn("rule", F.lit("key"))
    if parents:
        known = reduce(DataFrame.unionByName, [tables[parent].select(
            F.lit(c).alias("column_name"), F.col(KEYS[parent]).alias("value")) for c, parent in parents.items()])
        missing = values.where(F.col("column_name") != key).join(known, ["column_name", "value"], "left_anti")
        found = found.unionByName(missing.withColumn("rule", F.lit("reference")))
    return found.groupBy("column_name", "rule").agg(F.sum("n").alias("violations")).select(
        F.lit(name).alias("table_name"), "column_name", "rule", "violations")


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows break each key, reference, required-value and length rule; 0 where none do."""
    spark = tables["products"].sparkSession
    rules = [(name, KEYS[name], "key") for name in KEYS] \
        + [(name, c, "reference") for name, parents in REFERENCES.items() for c in parents]
    none = spark.createDataFrame(rules, "table_name string, column_name string, rule string") \
        .withColumn("violations", F.lit(0).cast("bigint"))
    parts = [f for name in KEYS for f in (_column_counts(tables[name], name), _key_counts(tables, name))]
    return reduce(DataFrame.unionByName, parts, none).groupBy("table_name", "column_name", "rule").agg(
        F.sum("violations").alias("violations"))


def _sql() -> str:
    parts = []
    for name, key in KEYS.items():
        checks = [(key, "key", f"{key} IN (SELECT {key} FROM {name} GROUP BY {key} HAVING count(*) > 1)")]
        checks += [(c, "reference", f"{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{c} = t.{c})")
                   for c, parent in REFERENCES.get(name, {}).items()]
        checks += [(c, "required", f"{c} IS NULL") for c in schemas.REQUIRED[name]]
        checks += [(c, "length", f"length({c}) > {n}") for c, n in _limits(name).items()]
        parts += [f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, "
                  f"count(*) AS violations FROM {name} t WHERE {where}" for c, rule, where in checks]
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB) stating the audit's result, for the tests.
REFERENCE_SQL = {"constraint_audit": _sql()}
