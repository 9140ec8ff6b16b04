"""Writing jobs end to end on the smallest data set."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.plans import catalog, jobs
from tillroll.sources.tables import SalesTables


def test_stamping_stops_when_a_quota_names_an_unknown_rep(spark, tmp_dir):
    tables = SalesTables(spark, data_dir("sf0.001"))
    unknown = spark.createDataFrame([(999999, 1000, 10)],
                                    "rep_id long, revenue_target int, unit_target int") \
        .select("rep_id", F.col("revenue_target").cast("decimal(12,2)"), "unit_target")
    quotas = tables.rep_quotas.unionByName(unknown)
    out = catalog.stamp_month_targets(spark, quotas, tables.targets, tables.sales_reps,
                                      "2026-12-15", f"{tmp_dir}/targets")
    assert out.count() == 0
    ok = catalog.stamp_month_targets(spark, tables.rep_quotas, tables.targets,
                                     tables.sales_reps, "2026-12-15", f"{tmp_dir}/t2")
    rows = ok.collect()
    assert len(rows) == tables.rep_quotas.count()
    assert {r.target_month.isoformat() for r in rows} == {"2026-12-01"}
    top = tables.targets.agg(F.max("target_id")).collect()[0][0]
    assert sorted(r.target_id for r in rows) == list(range(top + 1, top + 1 + len(rows)))


def test_product_load_quarantines_bad_supplier_files(spark, tmp_dir):
    tables = SalesTables(spark, data_dir("sf0.001"))
    loaded = catalog.load_products(spark, tables.product_intake, tables.products,
                                   "2026-12-01 00:00:00", f"{tmp_dir}/products",
                                   f"{tmp_dir}/quarantine")
    quarantined = spark.read.parquet(f"{tmp_dir}/quarantine")
    bad_loads = {r.load_id for r in quarantined.select("load_id").distinct().collect()}
    assert bad_loads
    assert not ({r.load_id for r in loaded.select("load_id").collect()} & bad_loads)
    assert spark.read.parquet(f"{tmp_dir}/products").count() == loaded.count()
