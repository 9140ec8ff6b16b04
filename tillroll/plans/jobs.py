"""Runnable jobs: each reads the tables under a data root and returns its result.

Every job has the signature ``job(spark, root)``. Parameters such as the
as-of day have keyword defaults matching the reporting calendar of the sales
data these jobs were set up for; pass other values to run them for another
day. Jobs that keep tables (ingest, loads, marts, alerts) take a ``store`` folder; without
one they use a lasting folder for that data root under the session's shared checkpoint folder.
Run again, they add only what is new. Exports go to a fresh folder.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import attainment, audit, customers, dashboard, feed, identities, insights
from tillroll.operators import kpi_log, planning
from tillroll.operators import profiles, quality, star, summaries
from tillroll.plans import catalog, ingest, layout, marts
from tillroll.plans import store as stores
from tillroll.session import checkpointed, lasting_dir, new_work_dir
from tillroll.sources import files
from tillroll.sources.tables import SalesTables, load_sale_history as _scan_history

AS_OF = "2026-11-30"             # as-of day of the daily KPI and month-to-date reports
HISTORY_START = "2025-01-01"     # first day of the KPI calendar
HISTORY_END = "2026-11-30"       # last day of the KPI calendar
LOG_HOURS = ("2026-12-01 00:00:00", "2026-12-31 23:00:00")  # first and last hour of the KPI log
STAMP_DAY = "2026-12-15"         # a day of the month whose targets are stamped
LOAD_TIME = "2026-12-01 00:00:00"  # load time given to products that come without one
REPORT_WEEK = "2026-11-23"       # Monday of the exported report week
SLICER_REGIONS = ("North", "East")
THRESHOLD = Decimal("500000.00")


def _t(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def _dims(t: SalesTables) -> dict[str, DataFrame]:
    return {"products": t.products, "customers": t.customers, "sales_reps": t.sales_reps}


def _star(t: SalesTables):
    return t.sale_history, t.products, t.customers, t.sales_reps


# Views and their reports

def register_views(spark, root, as_of=AS_OF):
    """Expose the tables and the three analytical views to ad hoc SQL as temp views;
    returns the list of view names."""
    stores.register_views(_t(spark, root), as_of, TABLE_NAMES)
    return spark.sql("SHOW VIEWS").select("viewName")


def daily_sales_summary(spark, root):
    out = summaries.daily_sales_summary(*_star(_t(spark, root)))
    out.createOrReplaceTempView("daily_sales_summary")
    return out


def enriched_sales(spark, root):
    return star.enriched_sales(*_star(_t(spark, root)))


def rep_performance(spark, root):
    t = _t(spark, root)
    out = summaries.rep_performance(t.sale_history, t.sales_reps, t.targets)
    out.createOrReplaceTempView("rep_performance")
    return out


def today_kpi(spark, root, as_of=AS_OF):
    out = summaries.today_kpi(_t(spark, root).sale_history, as_of)
    out.createOrReplaceTempView("today_kpi")
    return out


def daily_kpi_calendar(spark, root, start=HISTORY_START, end=HISTORY_END):
    return summaries.daily_kpi_calendar(_t(spark, root).sale_history, start, end)


def latest_summary(spark, root, n=10):
    return summaries.latest_summary_rows(*_star(_t(spark, root)), n=n)


def rep_leaderboard(spark, root):
    t = _t(spark, root)
    return summaries.rep_leaderboard(
        summaries.rep_performance(t.sale_history, t.sales_reps, t.targets))


def rep_scorecard(spark, root):
    t = _t(spark, root)
    return dashboard.rep_scorecard(
        summaries.rep_performance(t.sale_history, t.sales_reps, t.targets))


# Dashboard measures, visuals and alerts

def kpi_cards(spark, root):
    return dashboard.kpi_cards(*_star(_t(spark, root)))


def kpi_measures(spark, root):
    return dashboard.kpi_measures(*_star(_t(spark, root)))


def revenue_trend(spark, root):
    return dashboard.revenue_trend(*_star(_t(spark, root)))


def revenue_by_category(spark, root):
    return dashboard.revenue_by_category(*_star(_t(spark, root)))


def revenue_by_region(spark, root):
    return dashboard.revenue_by_region(*_star(_t(spark, root)))


def region_slice(spark, root, regions=SLICER_REGIONS):
    return dashboard.region_slice(*_star(_t(spark, root)), regions=regions)


def measures_by_channel_month(spark, root):
    return dashboard.measures_by_channel_month(*_star(_t(spark, root)))


def completed_revenue(spark, root):
    return dashboard.completed_revenue(*_star(_t(spark, root)))


def total_target_revenue(spark, root):
    return dashboard.total_target_revenue(_t(spark, root).targets)


def target_achievement(spark, root):
    t = _t(spark, root)
    return dashboard.target_achievement(*_star(t), t.targets)


def target_achievement_by_month(spark, root):
    t = _t(spark, root)
    return dashboard.target_achievement_by_month(*_star(t), t.targets)


def revenue_alert(spark, root, threshold=THRESHOLD, store=None):
    """The all-time revenue alert; a breach is also appended to a lasting alert table."""
    out = dashboard.revenue_alert(*_star(_t(spark, root)), threshold=threshold)
    out = checkpointed(out)
    if out.first().breached:
        alerts = store or lasting_dir(spark, "revenue_alert", root)
        files.append_run(spark, out, f"{alerts}/alerts", uuid.uuid4().hex)
    return out


def daily_revenue_alert(spark, root, threshold=THRESHOLD):
    return dashboard.daily_revenue_alert(*_star(_t(spark, root)), threshold=threshold)


# Sales profiles and per-entity reports

def hour_band_profile(spark, root):
    return profiles.hour_band_profile(_t(spark, root).sale_history)


def status_mix(spark, root):
    return profiles.status_mix(_t(spark, root).sale_history)


def channel_mix(spark, root):
    return profiles.channel_mix(_t(spark, root).sale_history)


def discount_mix(spark, root):
    return profiles.discount_mix(_t(spark, root).sale_history)


def price_deviation(spark, root, tolerance=Decimal("0.05")):
    t = _t(spark, root)
    return profiles.price_deviation(t.sale_history, t.products, tolerance)


def sale_revenue(spark, root):
    return profiles.sale_revenue(_t(spark, root).sale_history)


def sale_profit(spark, root):
    return profiles.sale_profit(_t(spark, root).sale_history)


def sales_on_day(spark, root, as_of=AS_OF):
    return profiles.sales_on_day(_t(spark, root).sale_history, as_of)


def active_products(spark, root):
    return profiles.active_products(_t(spark, root).products)


def active_reps(spark, root):
    return profiles.active_reps(_t(spark, root).sales_reps)


def customer_ids(spark, root):
    return profiles.customer_ids(_t(spark, root).customers)


def customer_value(spark, root):
    return profiles.customer_value(_t(spark, root).sale_history)


def product_sales_summary(spark, root):
    return profiles.product_sales_summary(_t(spark, root).sale_history)


def top_products_by_month(spark, root, n=10):
    return profiles.top_products_by_month(_t(spark, root).sale_history, n)


def return_rate_by_category(spark, root):
    t = _t(spark, root)
    return profiles.return_rate_by_category(t.sale_history, t.products)


def discount_cost(spark, root):
    t = _t(spark, root)
    return profiles.discount_cost(t.sale_history, t.products)


def reps_without_sales(spark, root):
    t = _t(spark, root)
    return profiles.reps_without_sales(t.targets, t.sales_reps, t.sale_history)


def inactive_product_sales(spark, root):
    t = _t(spark, root)
    return profiles.inactive_product_sales(t.products, t.sale_history)


def loss_making_sales(spark, root):
    return profiles.loss_making_sales(_t(spark, root).sale_history)


def cross_region_sales(spark, root):
    t = _t(spark, root)
    return profiles.cross_region_sales(t.sale_history, t.customers, t.sales_reps)


def month_to_date_attainment(spark, root, as_of=AS_OF):
    t = _t(spark, root)
    return profiles.month_to_date_attainment(t.sale_history, t.sales_reps, t.targets, as_of)


def distinct_customers_by_month(spark, root):
    return profiles.distinct_customers_by_month(_t(spark, root).sale_history)


def order_value_quantiles(spark, root):
    return profiles.order_value_quantiles(_t(spark, root).sale_history)


def weekly_revenue(spark, root):
    return profiles.weekly_revenue(_t(spark, root).sale_history)


def rep_monthly_trend(spark, root):
    t = _t(spark, root)
    return insights.rep_monthly_trend(t.sale_history, t.sales_reps)


def customer_retention_by_cohort(spark, root):
    return insights.customer_retention_by_cohort(_t(spark, root).sale_history)


def channel_share_by_region(spark, root):
    return insights.channel_share_by_region(*_star(_t(spark, root)))


def target_gap_by_department(spark, root):
    t = _t(spark, root)
    return insights.target_gap_by_department(t.sale_history, t.sales_reps, t.targets)


# Planning

def customer_rfm_scores(spark, root):
    return customers.customer_rfm_scores(_t(spark, root).sale_history)


def cross_sell_subcategories(spark, root):
    t = _t(spark, root)
    return customers.cross_sell_subcategories(t.sale_history, t.products)


def revenue_change_drivers(spark, root):
    t = _t(spark, root)
    return planning.revenue_change_drivers(t.sale_history, t.products)


def rep_streaks(spark, root):
    t = _t(spark, root)
    return planning.rep_streaks(t.sale_history, t.sales_reps, t.targets)


def target_reached_times(spark, root):
    t = _t(spark, root)
    return attainment.target_reached_times(t.sale_history, t.sales_reps, t.targets)


def revenue_reconciliation(spark, root):
    t = _t(spark, root)
    return attainment.revenue_reconciliation(*_star(t), t.targets)


def customer_identities(spark, root):
    return identities.customer_identities(_t(spark, root).customers)


def revenue_forecast(spark, root):
    return planning.revenue_forecast(_t(spark, root).sale_history)


# Data quality

def constraint_audit(spark, root):
    t = _t(spark, root)
    return audit.constraint_audit({name: t.table(name) for name in audit.KEYS})


def orphan_sale_keys(spark, root):
    t = _t(spark, root)
    return quality.orphan_sale_keys(t.sale_history, _dims(t))


def orphan_target_reps(spark, root):
    t = _t(spark, root)
    return quality.orphan_target_reps(t.targets, t.sales_reps)


def duplicate_targets(spark, root):
    return quality.duplicate_targets(_t(spark, root).targets)


def namesake_reps(spark, root):
    return quality.namesake_reps(_t(spark, root).sales_reps)


TABLE_NAMES = ["products", "customers", "sales_reps", "targets", "rep_quotas", "product_intake",
               "sale_history", "sale_feed"]


def table_row_counts(spark, root, tables=TABLE_NAMES):
    t = _t(spark, root)
    return quality.table_row_counts({name: t.table(name) for name in tables})


def product_intake_violations(spark, root):
    return quality.product_intake_violations(_t(spark, root).product_intake)


# Raw feed

def feed_violations(spark, root):
    return feed.feed_violations(_t(spark, root).sale_feed)


def rejected_batches(spark, root):
    t = _t(spark, root)
    return feed.rejected_batches(t.sale_feed, _dims(t))


def duplicate_feed_lines(spark, root):
    return feed.duplicate_lines(_t(spark, root).sale_feed)


def orphan_feed_keys(spark, root):
    t = _t(spark, root)
    return feed.orphan_feed_keys(t.sale_feed, _dims(t))


def late_feed_rows(spark, root):
    return feed.late_lines(_t(spark, root).sale_feed)


def price_feed_lines(spark, root):
    t = _t(spark, root)
    return feed.price_lines(t.sale_feed, t.products)


def feed_defaults(spark, root):
    return feed.feed_defaults(_t(spark, root).sale_feed)


def assign_sale_ids(spark, root):
    t = _t(spark, root)
    return ingest.assign_sale_ids(t.sale_feed, t.sale_history)


# Jobs that write

def load_sale_history(spark, root):
    return _scan_history(spark, root)


def ingest_sale_batches(spark, root, store=None):
    """Append the feed's new bursts to the sales store; returns all sales it holds from the feed."""
    t = _t(spark, root)
    work = store or lasting_dir(spark, "ingest_sale_batches", root)
    ingest.ingest_sale_batches(spark, t.sale_feed, _dims(t), t.sale_history,
                               f"{work}/sales_store", f"{work}/quarantine")
    return ingest.read_store(spark, f"{work}/sales_store").select(*feed.ACCEPTED_COLUMNS)


def merge_ingested_sales(spark, root, as_of=AS_OF, store=None):
    """Ingest the feed into a lasting sales table, point the dashboard views at that table, and
    return all of it. Any other job counts the new sales too when it is given the store as root."""
    kept = stores.SalesStore(spark, store or lasting_dir(spark, "merge_ingested_sales", root))
    kept.set_up(_t(spark, root))
    kept.ingest_sales(_t(spark, root).sale_feed)
    stores.register_views(kept.tables, as_of)
    return stores.merged_sales(kept)


def nightly_load(spark, root, now=LOAD_TIME, as_of=AS_OF, store=None):
    """Catalog additions, live sales and report marts as one run that can be resumed."""
    kept = stores.SalesStore(spark, store or lasting_dir(spark, "nightly_load", root))
    return stores.nightly_load(kept, _t(spark, root), now, as_of)


def hourly_kpi_log(spark, root, hours=LOG_HOURS, store=None):
    """Append the hours not logged yet to the lasting KPI log; logged rows never change."""
    t = _t(spark, root)
    log = f"{store or lasting_dir(spark, 'hourly_kpi_log', root)}/log"
    rows = kpi_log.hourly_kpi_log(t.sale_history, t.sale_feed, _dims(t), *hours)
    known = files.read_or_empty(spark, log, rows.schema).select(*kpi_log.LOG_COLUMNS)
    last = known.agg(F.max("logged_at")).first()[0]
    if last is None or str(last) < str(hours[1]):
        fresh = rows if last is None else rows.where(F.col("logged_at") > F.lit(last))
        files.append_run(spark, fresh.coalesce(1), log, str(hours[1]).replace(" ", "T").replace(":", ""))
    return files.read_or_empty(spark, log, rows.schema).select(*kpi_log.LOG_COLUMNS)


def load_products(spark, root, now=LOAD_TIME, store=None):
    """Append new supplier files to the products table; returns all products loaded from files."""
    kept = stores.SalesStore(spark, store or lasting_dir(spark, "load_products", root))
    kept.set_up(_t(spark, root), ["products"])
    kept.load_products(_t(spark, root).product_intake, now)
    return kept.loaded_products.select(*catalog.PRODUCT_OUTPUT)


def stamp_month_targets(spark, root, as_of=STAMP_DAY, store=None):
    """Append the month's targets to the targets table, once a month; returns that month's rows."""
    t = _t(spark, root)
    kept = stores.SalesStore(spark, store or lasting_dir(spark, "stamp_month_targets", root))
    kept.set_up(t, ["targets"])
    month = str(as_of)[:7]
    table = f"{kept.path}/targets.parquet"
    if month not in files.run_names(spark, table):
        catalog.stamp_month_targets(spark, t.rep_quotas, kept.tables.targets, t.sales_reps, as_of,
                                    table, month)
    return spark.read.parquet(f"{table}/run={month}").select(*catalog.TARGET_OUTPUT)


def refresh_marts(spark, root, as_of=AS_OF, store=None):
    return marts.refresh_marts(spark, _t(spark, root), store or lasting_dir(spark, "marts", root), as_of)


def write_sales_layout(spark, root):
    return marts.write_sales_layout(_t(spark, root).sale_history,
                                    f"{new_work_dir(spark, 'sales_layout')}/sales")


def repair_late_days(spark, root, store=None):
    work = store or lasting_dir(spark, "repair_late_days", root)
    return marts.repair_late_days(spark, _t(spark, root), f"{work}/daily_sales_summary")


def colocated_daily_summary(spark, root, buckets=None):
    """The daily summary computed from sales and customers bucketed by customer id."""
    return layout.colocated_daily_summary(spark, _t(spark, root),
                                          new_work_dir(spark, "bucketed_star"), buckets)


def weekly_report(spark, root, week_start=REPORT_WEEK):
    return marts.weekly_report(spark, _t(spark, root), new_work_dir(spark, "weekly_report"),
                               week_start)
