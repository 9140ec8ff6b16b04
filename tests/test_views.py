import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests import fixtures as fx
from tillroll.operators import summaries


def _by(rows, key):
    return {key(r): r for r in rows}


def test_revenue_and_profit_are_rounded_per_row(spark):
    from tillroll.functions import money
    got = {r.sale_id: (r.revenue, r.profit) for r in
           money.with_money(fx.sales(spark)).select("sale_id", "revenue", "profit").collect()}
    assert got == {1: (D("200.00"), D("80.00")), 2: (D("270.00"), D("90.00")),
                   3: (D("9.05"), D("-0.96")), 4: (D("5.03"), D("-4.98")),
                   5: (D("85.00"), D("60.00")), 6: (D("104.00"), D("44.00"))}


def test_daily_summary_merges_namesakes_and_null_subcategory(spark):
    out = summaries.daily_sales_summary(fx.sales(spark), fx.products(spark),
                                        fx.customers(spark), fx.reps(spark)).collect()
    assert len(out) == 5
    merged = [r for r in out if r.sub_category is None]
    assert len(merged) == 1
    m = merged[0]
    assert (m.total_orders, m.total_units, m.total_revenue, m.total_profit, m.avg_discount) == \
        (2, 2, D("14.08"), D("-5.94"), D("0.3000"))
    assert sum(r.total_revenue for r in out) == D("673.08")


def test_rep_performance_matches_golden_rows(spark):
    out = summaries.rep_performance(fx.sales(spark), fx.reps(spark), fx.targets(spark)).collect()
    got = _by(out, lambda r: (r.rep_id, r.sale_month))
    assert set(got) == {(1, dt.date(2024, 2, 1)), (1, dt.date(2024, 3, 1)),
                        (2, dt.date(2024, 3, 1)), (3, dt.date(2024, 3, 1))}
    r = got[(1, dt.date(2024, 3, 1))]
    assert (r.actual_revenue, r.actual_profit, r.total_orders, r.revenue_target,
            r.unit_target, r.target_achieved_pct) == \
        (D("279.05"), D("89.04"), 2, D("1000.00"), 10, D("27.91"))
    zero = got[(2, dt.date(2024, 3, 1))]
    assert zero.revenue_target == D("0.00") and zero.target_achieved_pct is None
    assert got[(1, dt.date(2024, 2, 1))].revenue_target is None


def test_identical_duplicate_targets_do_not_inflate_actuals(spark):
    dup = (14, 1, dt.date(2024, 3, 1), D("1000.00"), 10)
    out = summaries.rep_performance(fx.sales(spark), fx.reps(spark),
                                    fx.targets(spark, [dup])).collect()
    march = [r for r in out if r.rep_id == 1 and r.sale_month == dt.date(2024, 3, 1)]
    assert [r.actual_revenue for r in march] == [D("279.05")]


def test_different_duplicate_targets_give_one_row_each(spark):
    other = (15, 1, dt.date(2024, 3, 20), D("2000.00"), 10)
    out = summaries.rep_performance(fx.sales(spark), fx.reps(spark),
                                    fx.targets(spark, [other])).collect()
    march = sorted((r.revenue_target, r.target_achieved_pct, r.actual_revenue) for r in out
                   if r.rep_id == 1 and r.sale_month == dt.date(2024, 3, 1))
    assert march == [(D("1000.00"), D("27.91"), D("279.05")),
                     (D("2000.00"), D("13.95"), D("279.05"))]


def test_today_kpi_on_busy_and_empty_days(spark):
    busy = summaries.today_kpi(fx.sales(spark), "2024-03-15").collect()[0]
    assert (busy.today, busy.orders_today, busy.revenue_today, busy.profit_today,
            busy.avg_order_value, busy.returns) == \
        (dt.date(2024, 3, 15), 4, D("203.08"), D("98.06"), D("50.770000"), 1)
    empty = summaries.today_kpi(fx.sales(spark), "2024-03-16").collect()[0]
    assert (empty.orders_today, empty.revenue_today, empty.profit_today,
            empty.avg_order_value, empty.returns) == (0, D("0.00"), D("0.00"),
                                                     D("0.000000"), None)


def test_returns_ignore_case_and_trailing_blanks(spark):
    # Made-up spelling variant of a status, as dirty input would carry it.
    extra = [(7, dt.datetime(2024, 3, 15, 13, 0, 0), 1, 1, 1, 1, D("1.00"), D("0.00"),
              D("0.50"), "RETURNED ", "Direct")]
    kpi = summaries.today_kpi(fx.sales(spark, extra), "2024-03-15").collect()[0]
    assert kpi.returns == 2


def test_daily_kpi_calendar_keeps_quiet_days(spark):
    out = summaries.daily_kpi_calendar(fx.sales(spark), "2024-03-14", "2024-03-16").collect()
    got = _by(out, lambda r: r.today)
    assert len(got) == 3
    assert got[dt.date(2024, 3, 14)].orders_today == 0
    assert got[dt.date(2024, 3, 14)].returns is None
    assert got[dt.date(2024, 3, 15)].revenue_today == D("203.08")


def test_leaderboard_numbers_every_row_in_order(spark):
    perf = summaries.rep_performance(fx.sales(spark), fx.reps(spark), fx.targets(spark))
    out = summaries.rep_leaderboard(perf).orderBy("position").collect()
    assert [r.position for r in out] == [1, 2, 3, 4]
    assert out[0].target_achieved_pct == D("27.91")
    assert all(r.target_achieved_pct is None for r in out[1:])
    assert [r.rep_id for r in out[1:]] == [1, 2, 3]


def test_latest_summary_orders_rows_not_days(spark):
    summary = summaries.daily_sales_summary(fx.sales(spark), fx.products(spark),
                                            fx.customers(spark), fx.reps(spark))
    out = summaries.latest_summary(summary, 2).collect()
    assert [r.sale_day for r in out] == [dt.date(2024, 3, 15)] * 2
    assert out[0].category == "Hardware" and out[0].sub_category is None


def test_summary_shows_most_frequent_spelling(spark):
    # Made-up channel spellings: two "ONLINE", one "Online" on the same day and keys.
    ts = dt.datetime(2024, 3, 20, 9, 0, 0)
    extra = [(20 + i, ts, 1, 1, 1, 1, D("1.00"), D("0.00"), D("0.50"), "Completed", ch)
             for i, ch in enumerate(["ONLINE", "Online", "ONLINE", "online "])]
    out = (summaries.daily_sales_summary(fx.sales(spark, extra), fx.products(spark),
                                         fx.customers(spark), fx.reps(spark))
           .where(F.col("sale_day") == dt.date(2024, 3, 20)).collect())
    assert len(out) == 1
    assert (out[0].channel, out[0].total_orders) == ("ONLINE", 4)


def test_monthly_trend_compares_with_the_calendar_previous_month(spark):
    from tillroll.operators import insights
    # Made-up April sale for rep 1, so March precedes it and February precedes March.
    extra = [(30, dt.datetime(2024, 4, 2, 9, 0, 0), 1, 1, 1, 1, D("10.00"), D("0.00"),
              D("5.00"), "Completed", "Direct"),
             (31, dt.datetime(2024, 6, 2, 9, 0, 0), 1, 1, 1, 1, D("10.00"), D("0.00"),
              D("5.00"), "Completed", "Direct")]
    out = {r.sale_month: r for r in insights.rep_monthly_trend(
        fx.sales(spark, extra), fx.reps(spark)).collect() if r.rep_id == 1}
    assert out[dt.date(2024, 2, 1)].previous_revenue is None
    assert out[dt.date(2024, 3, 1)].previous_revenue == D("200.00")
    assert out[dt.date(2024, 3, 1)].change_pct == D("39.53")
    assert out[dt.date(2024, 6, 1)].previous_revenue is None


def test_retention_counts_each_customer_once_per_month(spark):
    from tillroll.operators import insights
    out = {(r.cohort_month, r.month): r for r in
           insights.customer_retention_by_cohort(fx.sales(spark)).collect()}
    feb, mar = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    assert (out[(feb, feb)].customers, out[(feb, feb)].cohort_size) == (1, 1)
    assert out[(feb, mar)].retention == 1.0
    assert (out[(mar, mar)].customers, out[(mar, mar)].cohort_size) == (1, 1)


def test_summary_merges_members_spelled_differently(spark):
    # Made-up spellings of one customer region and one product category.
    customers = fx.customers(spark).withColumn("region", F.when(F.col("customer_id") == 1, "NORTH").otherwise("north ")) \
        .withColumns({c: F.lit("x") for c in ("state", "city", "segment")})
    products = fx.products(spark).withColumn("sub_category", F.lit(None).cast("string")).withColumn(
        "category", F.when(F.col("product_id") == 1, "Hárdware").otherwise("Hardware"))
    sale = fx.sales(spark).where("sale_id = 1")
    sales = sale.unionByName(sale.withColumn("customer_id", F.lit(2).cast("long"))).unionByName(
        sale.withColumns({c: F.lit(2).cast("long") for c in ("customer_id", "product_id")}))
    out = summaries.daily_sales_summary(sales, products, customers, fx.reps(spark)).collect()
    assert [(r.region, r.category, r.sub_category, r.total_orders) for r in out] == [("north ", "Hárdware", None, 3)]


def test_summary_rows_carry_no_second_copy_of_a_groups_only_spelling(spark):
    rows = summaries.summary_input(fx.sales(spark), fx.products(spark), fx.customers(spark), fx.reps(spark))
    own = [c for c in rows.columns if c.endswith("_own")]
    assert len(own) == 8 and rows.select(*own).distinct().collect() == [(None,) * 8]


def test_summary_rows_stand_for_member_texts_by_numbers(spark):
    rows = summaries.summary_input(fx.sales(spark), fx.products(spark), fx.customers(spark), fx.reps(spark))
    texts = {c for c, kind in rows.dtypes if kind == "string" and not c.endswith("_own")}
    assert texts == {"status", "channel", "_status_key", "_channel_key"}


def test_summary_keeps_texts_apart_that_differ_only_in_where_they_are_missing(spark):
    customers = fx.customers(spark).withColumns({
        "region": F.when(F.col("customer_id") == 1, "x"), "state": F.when(F.col("customer_id") == 2, "x"),
        "city": F.lit(None).cast("string"), "segment": F.lit("x")})
    sale = fx.sales(spark).where("sale_id = 1").withColumn("customer_id", F.lit(1).cast("long"))
    sales = sale.unionByName(sale.withColumn("customer_id", F.lit(2).cast("long")))
    out = summaries.daily_sales_summary(sales, fx.products(spark), customers, fx.reps(spark)).collect()
    assert {(r.region, r.state, r.total_orders) for r in out} == {("x", None, 1), (None, "x", 1)}


def test_a_summary_by_day_shuffles_no_sums_and_equals_the_plain_one(spark):
    # Made up for the test: three copies of the sales on each of 30 days.
    sales = fx.sales(spark).crossJoin(spark.range(90)).withColumn(
        "sale_ts", F.timestamp_add("DAY", (F.col("id") % 30).cast("int"), "sale_ts")).drop("id")
    tables = (sales, fx.products(spark), fx.customers(spark), fx.reps(spark))
    by_day = summaries.daily_sales_summary(*tables, by_day=True)
    plan = by_day._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(sale_day" in plan and "hashpartitioning(sale_day" not in plan
    assert sorted(map(str, by_day.collect())) == sorted(map(str, summaries.daily_sales_summary(*tables).collect()))
