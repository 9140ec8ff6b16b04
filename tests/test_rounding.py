import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import feed, summaries


def test_mean_discount_is_rounded_once(spark):
    """101 sales whose discounts sum to 0.51: the mean 0.005049... is 0.0050, not 0.0051."""
    rows = spark.range(101).select(
        F.when(F.col("id") < 51, F.lit("0.01")).otherwise(F.lit("0")).cast("decimal(5,2)").alias("discount"))
    mean = rows.agg(F.round(summaries._exact_mean("discount"), 4)).first()[0]
    assert mean == Decimal("0.0050")


def test_feed_time_may_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("2026-12-01 10:00:00",), ("2026-12-01 10:00:00\n",)], "t string")
    parsed = [r[0] for r in rows.select(feed.parsed_sale_ts("t")).collect()]
    assert parsed == [dt.datetime(2026, 12, 1, 10), None]
