"""Generic dimension loading, defaults and column rules on invented rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import types as T

from tests import fixtures as fx
from tillroll.operators import quality
from tillroll.plans import catalog

NEW_REPS = T.StructType([T.StructField("rep_name", T.StringType()),
                         T.StructField("department", T.StringType()),
                         T.StructField("manager_name", T.StringType()),
                         T.StructField("region", T.StringType())])


def test_new_reps_get_ids_and_defaults(spark, tmp_dir):
    # Made-up rep names.
    rows = spark.createDataFrame([("Zed", "Field", None, "West"), ("Amy", "Inside", "Bo", "East")],
                                 NEW_REPS)
    out = catalog.load_dimension(spark, rows, fx.reps(spark), "sales_reps", "rep_id",
                                 "2024-01-01 00:00:00", f"{tmp_dir}/reps", "rep_name").collect()
    assert sorted((r.rep_id, r.rep_name, r.is_active) for r in out) == \
        [(5, "Amy", True), (6, "Zed", True)]
    assert spark.read.parquet(f"{tmp_dir}/reps").count() == 2


def test_a_bad_row_stops_the_whole_load(spark, tmp_dir):
    rows = spark.createDataFrame([("X" * 101, "Field", None, "West"), ("Ok", "Field", None, None)],
                                 NEW_REPS)
    out = catalog.load_dimension(spark, rows, fx.reps(spark), "sales_reps", "rep_id",
                                 "2024-01-01 00:00:00", f"{tmp_dir}/reps", "rep_name").collect()
    assert sorted(r.rule for r in out) == ["length:rep_name", "null:region"]


def test_defaults_and_overflow_rules_for_sales(spark):
    schema = T.StructType([T.StructField("sale_id", T.LongType()),
                           T.StructField("quantity", T.IntegerType()),
                           T.StructField("unit_price", T.DecimalType(20, 2))])
    rows = spark.createDataFrame([(1, 2, D("5.00")), (2, None, D("123456789.00"))], schema)
    filled = quality.apply_defaults(rows, "sale_history", dt.datetime(2024, 1, 1))
    r1 = filled.where("sale_id = 1").collect()[0]
    assert (r1.discount, r1.status, r1.channel) == (D("0.00"), "Completed", "Direct")
    rules = sorted((r.sale_id, r.rule) for r in
                   quality.column_violations(filled, "sale_history", "sale_id").collect())
    assert (2, "overflow:unit_price") in rules and (2, "null:quantity") in rules
    assert all(sid == 2 or rule.startswith("null:") for sid, rule in rules)
