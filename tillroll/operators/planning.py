"""Reports for planning: what changed revenue, who keeps meeting targets, and a revenue forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar, money, text

CENTS = "decimal(22,2)"


def _scaled(amount: str, by: str, base: str) -> Column:
    """amount x by / base at the nearest cent, half away from zero, in whole numbers throughout."""
    top = f"(cast({amount} * 100 as decimal(24,0)) * cast({by} as decimal(12,0)))"
    down = f"abs(cast({base} as decimal(12,0)))"
    cents = f"((2 * abs({top}) + {down}) div nullif(2 * {down}, 0))"
    return F.expr(f"cast(cast(if(({top} < 0) = ({base} < 0), {cents}, -{cents}) as decimal(20,0)) / 100"
                  f" as {CENTS})")


def revenue_change_drivers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's revenue change per category, split into volume, price and range effects.

    Sales are summed per product and month first. Every product-month is then laid on its own month
    and on the next, which pairs each month with the one before without a window. Volume is what
    other unit sales change at the old revenue per unit, price is the rest. A product sold in
    one of the two months only counts toward the range effect.
    """
    known = text.with_keys(products.select("product_id", "category"), "category")
    months = money.with_revenue(sales.join(F.broadcast(known.select("product_id")), "product_id", "left_semi")) \
        .groupBy("product_id", calendar.month_start("sale_ts").alias("sale_month")).agg(
        F.sum("revenue").cast(CENTS).alias("r"), F.sum("quantity").cast("bigint").alias("u"))
    now = months.select("product_id", "sale_month", F.col("r").alias("r1"), F.col("u").alias("u1"),
                        F.lit(None).cast(CENTS).alias("r0"), F.lit(None).cast("bigint").alias("u0"))
    before = months.select("product_id", F.add_months("sale_month", 1).alias("sale_month"),
                           F.lit(None).cast(CENTS).alias("r1"), F.lit(None).cast("bigint").alias("u1"),
                           F.col("r").alias("r0"), F.col("u").alias("u0"))
    paired = now.unionByName(before).groupBy("product_id", "sale_month").agg(
        *[F.max(c).alias(c) for c in ("r1", "u1", "r0", "u0")])
    span = months.agg(F.min("sale_month").alias("first"), F.max("sale_month").alias("last"))
    both = F.expr("r0 is not null and r1 is not null and u0 <> 0")
    zero = F.lit(0).cast(CENTS)
    split = paired.join(F.broadcast(span), F.expr("sale_month > first and sale_month <= last")) \
        .withColumn("e", F.when(both, _scaled("r0", "u1", "u0"))) \
        .withColumns({"r0": F.coalesce("r0", zero), "r1": F.coalesce("r1", zero)})
    effects = split.select("product_id", "sale_month", F.col("r0").alias("revenue_before"), F.col("r1").alias("revenue"),
                           F.coalesce(F.expr("e - r0"), zero).alias("volume_effect"),
                           F.coalesce(F.expr("r1 - e"), zero).alias("price_effect"),
                           F.when(F.col("e").isNull(), F.expr("r1 - r0")).otherwise(zero).alias("range_effect"))
    key = text.key_name("category")
    names = known.groupBy(key).agg(text.shown("category").alias("category"))
    sums = ["revenue_before", "revenue", "volume_effect", "price_effect", "range_effect"]
    return effects.join(F.broadcast(known.select("product_id", key)), "product_id").groupBy("sale_month", key).agg(
        *[F.sum(c).cast(CENTS).alias(c) for c in sums]).join(F.broadcast(names), key).select(
        "sale_month", "category", *sums)


def rep_streaks(sales: DataFrame, reps: DataFrame, targets: DataFrame) -> DataFrame:
    """Each rep's longest run of consecutive months with the revenue target met.

    Consecutive months keep the same distance to their rank among the rep's met months, which names
    the run. Of equally long runs the latest counts.
    """
    month = calendar.month_start("sale_ts").alias("month")
    actual = money.with_revenue(sales).groupBy("rep_id", month).agg(F.sum("revenue").alias("revenue"))
    goal = targets.groupBy("rep_id", calendar.month_start("target_month").alias("month")).agg(
        F.max("revenue_target").alias("target"))
    met = goal.where("target > 0").join(actual, ["rep_id", "month"]).where("revenue >= target")
    rank = F.row_number().over(Window.partitionBy("rep_id").orderBy("month"))
    runs = met.withColumn("run", F.add_months("month", -rank)).groupBy("rep_id", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("month").alias("first"), F.max("month").alias("last"))
    best = runs.groupBy("rep_id").agg(F.max(F.struct("n", "last", "first")).alias("best"))
    return reps.select("rep_id", "rep_name").join(best, "rep_id", "left").select(
        "rep_id", "rep_name", F.coalesce("best.n", F.lit(0)).cast("int").alias("longest_streak"),
        F.col("best.first").alias("first_month"), F.col("best.last").alias("last_month"))


def _predicted(daily: DataFrame, days: DataFrame, start: str) -> DataFrame:
    """``key, day, forecast``: revenue on ``days``, from the sums of days before ``start``.

    The level is the mean of the last 28 days. It is carried on by how the forecast month compared
    with the 28 days before it one year earlier, if the history reaches that far, and by how much
    of an average day's revenue the weekday brings.
    """
    first = F.col(start)
    past = daily.where(F.col("day") < first)
    ago = F.date_sub(first, 364)
    def mean(since: Column, until: Column) -> Column:
        return F.avg(F.when((F.col("day") >= since) & (F.col("day") < until), F.col("revenue")))
    level = past.groupBy("key", start).agg(
        mean(F.date_sub(first, 28), first).alias("level"), F.avg("revenue").alias("usual"),
        F.coalesce(F.try_divide(mean(ago, F.date_add(ago, 28)), mean(F.date_sub(ago, 28), ago)),
                   F.lit(1.0)).alias("season"))
    weekday = past.groupBy("key", F.weekday("day").alias("weekday")).agg(F.avg("revenue").alias("own"))
    return days.withColumn("weekday", F.weekday("day")).join(level.drop(start), "key").join(
        weekday, ["key", "weekday"], "left").select(
        "key", "day", (F.coalesce("level", "usual") * F.col("season") * F.coalesce(
            F.try_divide("own", "usual"), F.lit(1.0))).alias("forecast"))


def revenue_forecast(sales: DataFrame) -> DataFrame:
    """Expected revenue per channel for each day of the month after the last stored sale.

    ``typical_error_pct`` is the share of revenue by which the same model missed on the last full 28
    days when they were kept from it, and ``last_month_error_pct`` what taking the same weekday
    four weeks earlier would have missed. All steps after the first sum work on one row per
    channel and day; days without sales count as zero.
    """
    sums = text.with_keys(money.with_revenue(sales.where("sale_ts is not null and channel is not null")), "channel") \
        .groupBy(F.col(text.key_name("channel")).alias("key"), "channel", calendar.day("sale_ts").alias("day")) \
        .agg(F.sum("revenue").cast("double").alias("revenue"), F.count(F.lit(1)).alias("n"))
    names = sums.groupBy("key", "channel").agg(F.sum("n").alias("n")).groupBy("key").agg(
        F.min(F.struct((-F.col("n")).alias("m"), "channel")).alias("s")).select("key", "s.channel")
    span = sums.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = names.select("key").join(F.broadcast(span)).select("key", "hi", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    daily = grid.join(sums.groupBy("key", "day").agg(F.sum("revenue").alias("revenue")), ["key", "day"], "left") \
        .withColumns({"revenue": F.coalesce("revenue", F.lit(0.0)),
                      "test": F.date_sub("hi", 27), "next": F.date_add("hi", 1)})
    held = daily.where("day >= test")
    tested = held.join(_predicted(daily, held.select("key", "day"), "test"), ["key", "day"]).join(
        daily.select("key", F.date_add("day", 28).alias("day"), F.col("revenue").alias("earlier")),
        ["key", "day"], "left")

    def missed(guess: str) -> Column:
        return F.round(F.try_divide(F.sum(F.abs(F.col(guess) - F.col("revenue"))) * 100, F.sum("revenue")), 2)

    errors = tested.groupBy("key").agg(missed("forecast").alias("typical_error_pct"),
                                       missed("earlier").alias("last_month_error_pct"))
    ahead = names.select("key").join(F.broadcast(span)).select("key", F.explode(F.sequence(
        F.date_add("hi", 1), F.last_day(F.date_add("hi", 1)), F.expr("INTERVAL 1 DAY"))).alias("day"))
    return _predicted(daily, ahead, "next").join(names, "key").join(errors, "key", "left").select(
        F.col("day").alias("sale_day"), "channel",
        F.round("forecast", 2).cast(CENTS).alias("expected_revenue"), "typical_error_pct", "last_month_error_pct")


# Reference SQL (DuckDB) stating each query's result, for the tests.

_DRIVER_SUMS = ", ".join(f"sum({x})::DECIMAL(22,2) AS {n}" for x, n in [
    ("r0", "revenue_before"), ("r1", "revenue"), ("coalesce(e - r0, 0)", "volume_effect"),
    ("coalesce(r1 - e, 0)", "price_effect"), ("CASE WHEN e IS NULL THEN r1 - r0 ELSE 0 END", "range_effect")])

REFERENCE_SQL = {
}
