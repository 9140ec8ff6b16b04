"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row."""

import re

import pytest

from tests.conftest import data_dir
from tillroll.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark):
    plan = _plan(jobs.today_kpi(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(sale_ts), GreaterThanOrEqual(sale_ts" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.status_mix(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<status:string>" in plan


def test_no_python_evaluation_in_any_batch_query(spark):
    root = data_dir("sf0.001")
    for name in ["daily_sales_summary", "rep_performance", "kpi_measures", "revenue_by_region",
                 "feed_violations", "rejected_batches", "customer_value",
                 "top_products_by_month", "cross_region_sales", "order_value_quantiles"]:
        df = getattr(jobs, name)(spark, root)
        df.collect()
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "isFinalPlan=true" in plan and "*(" in plan, name


def test_sales_are_added_up_before_the_customer_join(spark):
    df = jobs.kpi_measures(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = {line: len(line) - len(line.lstrip(" :+-")) for line in plan}
    join = next(line for line in plan if "Join" in line and "customer_id" in line)
    below = plan[plan.index(join) + 1]
    assert "Aggregate [customer_id" in below and depth[below] > depth[join]


@pytest.mark.parametrize("name", [
    "status_mix", "channel_mix", "discount_mix", "revenue_by_region", "channel_share_by_region",
    "rep_monthly_trend", "customer_retention_by_cohort", "orphan_sale_keys"])
def test_sales_are_read_once(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet.*sale_history", plan)) == 1
