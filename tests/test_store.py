"""The lasting store: repeated, stopped and resumed loads. All rows are made up for the tests."""

import datetime as dt

from tests import fixtures as fx
from tests.conftest import data_dir
from tests.test_feed import line, make_feed
from tillroll import schemas
from tillroll.plans import jobs
from tillroll.sources.tables import SalesTables, table_path

NOW = "2024-04-02 00:00:00"


def _root(spark, folder, feed=(), intake=()):
    """A data root with the shared test star schema and the given deliveries."""
    tables = {"products": fx.products(spark), "customers": fx.customers(spark), "sales_reps": fx.reps(spark),
              "targets": fx.targets(spark), "sale_history": fx.sales(spark), "sale_feed": make_feed(spark, list(feed)),
              "product_intake": spark.createDataFrame(list(intake), schemas.PRODUCT_INTAKE)}
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(table_path(folder, name))
    return folder


def _intake(no, load, name="Lamp", price=9.5):
    return no, load, name, "Office", None, price, 4.0, None, None


def test_merging_twice_adds_nothing_and_the_views_count_new_sales(spark, tmp_dir):
    root = _root(spark, f"{tmp_dir}/root", [line(1, 1), line(1, 2, qty=2), line(2, 1, customer=99)])
    store = f"{tmp_dir}/store"
    day = dt.date(2024, 4, 1)
    first = jobs.merge_ingested_sales(spark, root, as_of=day, store=store).collect()
    assert sorted(r.sale_id for r in first) == list(range(1, 9))
    assert spark.sql("SELECT orders_today FROM today_kpi").first()[0] == 2
    again = jobs.merge_ingested_sales(spark, root, as_of=day, store=store).collect()
    assert sorted(again) == sorted(first)
    assert jobs.today_kpi(spark, store, as_of=day).first().orders_today == 2
    assert jobs.kpi_cards(spark, store).first().total_orders == jobs.kpi_cards(spark, root).first().total_orders + 2
    later = _root(spark, f"{tmp_dir}/later", [line(1, 1), line(3, 1)])
    more = jobs.merge_ingested_sales(spark, later, as_of=day, store=store).collect()
    assert sorted(r.sale_id for r in more) == list(range(1, 10))


class Stopped(Exception):
    pass


def test_repeated_loads_stamps_and_alerts(spark, tmp_dir):
    root = data_dir("sf0.001")
    first = jobs.load_products(spark, root, store=f"{tmp_dir}/p").collect()
    assert sorted(jobs.load_products(spark, root, store=f"{tmp_dir}/p").collect()) == sorted(first)
    assert SalesTables(spark, f"{tmp_dir}/p").products.count() == SalesTables(spark, root).products.count() + len(first)
    stamped = jobs.stamp_month_targets(spark, root, store=f"{tmp_dir}/t").collect()
    assert sorted(jobs.stamp_month_targets(spark, root, store=f"{tmp_dir}/t").collect()) == sorted(stamped)
    january = jobs.stamp_month_targets(spark, root, as_of="2027-01-05", store=f"{tmp_dir}/t").collect()
    assert min(r.target_id for r in january) == max(r.target_id for r in stamped) + 1
    for _ in range(2):
        assert jobs.revenue_alert(spark, root, threshold=10**9, store=f"{tmp_dir}/a").first().breached
    jobs.revenue_alert(spark, root, threshold=0, store=f"{tmp_dir}/a")
    assert spark.read.parquet(f"{tmp_dir}/a/alerts").count() == 2


def test_marts_replace_the_previous_snapshot(spark, tmp_dir):
    counts = [sorted(jobs.refresh_marts(spark, data_dir("sf0.001"), store=tmp_dir).collect()) for _ in range(2)]
    assert counts[0] == counts[1]
