"""Approximate queries against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.functions import money, text
from tillroll.operators import profiles
from tillroll.sources.tables import SalesTables


def test_distinct_customers_within_five_percent(spark):
    sales = SalesTables(spark, data_dir("sf0.01")).sale_history
    approx = {r.sale_month: r.customers for r in
              profiles.distinct_customers_by_month(sales).collect()}
    exact = {r.m: r.n for r in sales.groupBy(F.trunc(F.to_date("sale_ts"), "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_order_value_quantiles_within_five_percent(spark):
    sales = SalesTables(spark, data_dir("sf0.01")).sale_history
    got = {r.channel: r for r in profiles.order_value_quantiles(sales).collect()}
    rows = (text.with_keys(sales.select("channel", money.revenue().alias("revenue")), "channel")
            .toPandas())
    for key, group in rows.groupby("_channel_key"):
        values = sorted(float(v) for v in group["revenue"])
        n = len(values)
        shown = group["channel"].value_counts()
        top = sorted(s for s, c in shown.items() if c == shown.max())[0]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert abs(getattr(got[top], name) - exact) <= 0.05 * abs(exact)
