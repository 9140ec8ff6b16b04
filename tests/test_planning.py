"""Customer, planning and audit reports on small rows made up for the tests."""

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import data_dir
from tests.test_feed import dims, line, make_feed
from tillroll import schemas
from tillroll.operators import attainment, audit, customers, identities, kpi_log, planning
from tillroll.plans import jobs


def _sales(spark, rows):
    """Sales from (time, customer, product, rep, quantity, price)."""
    return spark.createDataFrame([(i, t, c, p, r, q, D(price), D("0.00"), D("1.00"), "Completed", "Direct")
                                  for i, (t, c, p, r, q, price) in enumerate(rows)], schemas.SALE_HISTORY)


def test_equal_values_get_equal_scores_without_a_global_window(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(day + dt.timedelta(days=c // 2), c, 1, 1, 1, f"{min(c, 7)}.00") for c in range(1, 12)]
    out = customers.customer_rfm_scores(_sales(spark, rows))
    scores = {r.customer_id: tuple(r)[1:] for r in out.collect()}
    assert {s[1] for s in scores.values()} == {1}
    for c in range(1, 12):
        lower = [sum(d // 2 < c // 2 for d in range(1, 12)), 0, sum(min(d, 7) < min(c, 7) for d in range(1, 12))]
        assert scores[c] == tuple(1 + 5 * n // 11 for n in lower)
    windows = [x for x in str(out._jdf.queryExecution().optimizedPlan()).split("\n") if "windowspec" in x]
    assert all("[_pid" in w for w in windows)  # only over the row counts of partitions
    assert customers.customer_rfm_scores(_sales(spark, rows).where("customer_id > 99")).count() == 0


def test_a_key_account_adds_one_customer_per_pair(spark):
    products = fx.products(spark).withColumn("sub_category", F.coalesce("sub_category", F.lit("Cables")))
    day = dt.datetime(2024, 1, 1)
    rows = [(day, 1, p, 1, 1, "5.00") for p in (1, 2) for _ in range(50)] + [(day, 2, 1, 1, 1, "5.00")]
    out = [tuple(r) for r in customers.cross_sell_subcategories(_sales(spark, rows), products).collect()]
    assert out == [("Hardware", "Boards", "Hardware", "Cables", 2, 1, 1, 1.0)]


def test_effects_add_up_for_products_that_come_and_go(spark):
    rows = [(dt.datetime(2024, 1, 5), 1, 1, 1, 2, "10.00"), (dt.datetime(2024, 2, 5), 1, 1, 1, 3, "11.00"),
            (dt.datetime(2024, 2, 9), 1, 2, 1, 1, "7.00"), (dt.datetime(2024, 4, 1), 1, 3, 1, 1, "4.00")]
    out = planning.revenue_change_drivers(_sales(spark, rows), fx.products(spark)).collect()
    found = {(r.sale_month.month, r.category): tuple(r)[2:] for r in out}
    assert found == {
        (2, "Hardware"): (D("20.00"), D("40.00"), D("10.00"), D("3.00"), D("7.00")),
        (3, "Hardware"): (D("40.00"), D("0.00"), D("0.00"), D("0.00"), D("-40.00")),
        (4, "Office"): (D("0.00"), D("4.00"), D("0.00"), D("0.00"), D("4.00"))}


def test_a_missing_month_ends_a_streak_and_ties_take_the_latest(spark):
    months = [(2023, 11), (2023, 12), (2024, 2), (2024, 3), (2024, 5)]
    sales = _sales(spark, [(dt.datetime(y, m, 9), 1, 1, 1, 1, "10.00") for y, m in months])
    goals = spark.createDataFrame([(i, 1, dt.date(y, m, 28), D("10.00"), 1) for i, (y, m) in enumerate(
        [*months, (2024, 1)])], schemas.TARGETS)
    out = {r.rep_id: tuple(r)[2:] for r in planning.rep_streaks(sales, fx.reps(spark), goals).collect()}
    assert out[1] == (2, dt.date(2024, 2, 1), dt.date(2024, 3, 1)) and out[2] == (0, None, None)


def test_forecast_covers_the_next_month_and_beats_last_months_weekdays(spark):
    out = jobs.revenue_forecast(spark, data_dir("sf0.01")).collect()
    assert {r.sale_day for r in out} == {dt.date(2026, 12, d) for d in range(1, 32)}
    assert all(r.expected_revenue > 0 for r in out)
    errors = {(r.channel, r.typical_error_pct, r.last_month_error_pct) for r in out}
    assert len(errors) == 3 and sum(e[1] for e in errors) < sum(e[2] for e in errors)


def test_forecast_follows_a_weekly_pattern(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(91)]
    sales = _sales(spark, [(d, 1, 1, 1, 1 + 9 * (d.weekday() == 5), "10.00") for d in days])
    for r in planning.revenue_forecast(sales).collect():
        assert math.isclose(r.expected_revenue, 100 if r.sale_day.weekday() == 5 else 10, abs_tol=0.01)
        assert r.typical_error_pct < 0.01


def test_audit_lists_rules_without_violations_too(spark):
    tables = {"products": fx.products(spark), "customers": fx.customers(spark), "sales_reps": fx.reps(spark),
              "targets": fx.targets(spark, [(11, 99, dt.date(2024, 3, 1), D("1.00"), None)]),
              "sale_history": fx.sales(spark)}
    out = {tuple(r)[:3]: r.violations for r in audit.constraint_audit(tables).collect()}
    assert {k: n for k, n in out.items() if n} == {
        ("targets", "target_id", "key"): 2, ("targets", "rep_id", "reference"): 1, ("targets", "unit_target", "required"): 1}
    assert len(out) == 59


def test_a_late_sale_leaves_earlier_hours_unchanged(spark, tmp_dir):
    late = dt.datetime(2024, 4, 1, 15, 30)
    rows = [line(1, 1), line(2, 1, received=late, ts="2024-04-01 08:00:00"), line(3, 1, received=late, ts="2024-03-15 08:00:00")]
    log = {r.logged_at.hour: tuple(r)[1:] for r in kpi_log.hourly_kpi_log(
        fx.sales(spark), make_feed(spark, rows), dims(spark), "2024-04-01 00:00:00", "2024-04-01 23:00:00").collect()}
    assert len(log) == 24 and log[9] == (0, 0, 0, 0, None)
    assert log[10][0] == log[15][0] == 1 and log[16][:2] == (2, D("180.00"))
    hours = "2026-12-01 00:00:00", "2026-12-02 05:00:00"
    first = jobs.hourly_kpi_log(spark, data_dir("sf0.001"), hours, tmp_dir).collect()
    more = jobs.hourly_kpi_log(spark, data_dir("sf0.001"), (hours[0], "2026-12-02 09:00:00"), tmp_dir).collect()
    assert len(first) == 30 and len(more) == 34 and set(first) < set(more)


def test_a_target_counts_as_reached_at_its_first_time(spark):
    at = dt.datetime
    rows = [(at(2024, 3, 1, 9, 5), 1, 1, 1, 1, "60.00"), (at(2024, 3, 1, 9, 50), 1, 1, 1, 1, "20.00"),
            (at(2024, 3, 2, 10, 0), 1, 1, 1, 1, "20.00"), (at(2024, 3, 2, 10, 0), 2, 1, 1, -3, "20.00"),
            (at(2024, 3, 2, 10, 30), 1, 1, 1, 2, "40.00"), (at(2024, 3, 2, 10, 40), 1, 1, 1, -2, "40.00"),
            (at(2024, 4, 1, 0, 0), 1, 1, 1, 9, "99.00")]
    goals = spark.createDataFrame([(1, 1, dt.date(2024, 3, 9), D("100.00"), 2), (2, 1, dt.date(2024, 3, 1), D("90.00"), 0),
                                   (3, 2, dt.date(2024, 3, 1), D("0.00"), 1), (4, 99, dt.date(2024, 3, 1), D("1.00"), 1)],
                                  schemas.TARGETS)
    out = attainment.target_reached_times(_sales(spark, rows), fx.reps(spark), goals).collect()
    assert {r.rep_id: tuple(r)[2:] for r in out} == {
        1: (D("100.00"), 2, at(2024, 3, 2, 10, 30), at(2024, 3, 1, 9, 50)), 2: (D("0.00"), 1, None, None)}


def test_matching_customer_records_chain(spark):
    # Made-up records: 1-2 share an email, 2-3 name and place, and 10 to 40 form one long chain.
    rows = [(1, "Ann", "a@x", "Rome"), (2, "Bob", " A@X ", "Rome"), (3, "BOB ", None, "rome"), (4, "Bob", "", "Bern"),
            (5, "Cid", " ", "Bern")]
    order = [10 + (7 * i) % 31 for i in range(31)]
    rows += [(c, f"n{(i + 1) // 2}", f"m{i // 2}@x", "Oslo") for i, c in enumerate(order)]
    people = spark.createDataFrame([(c, n, e, t, "S", "North", "Consumer", fx.T0) for c, n, e, t in rows], schemas.CUSTOMERS)
    out = {r.customer_id: (r.identity_id, r.records) for r in identities.customer_identities(people).collect()}
    assert out == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), **{c: (10, 31) for c in order}}
    assert identities.customer_identities(people.where("false")).count() == 0
