import os

from tests.conftest import data_dir
from tillroll.plans import layout
from tillroll.sources.tables import SalesTables


def test_bucketed_customer_join_needs_no_shuffle(spark, tmp_dir):
    tables = SalesTables(spark, data_dir("sf0.001"))
    sales, customers = layout.bucket_star(tables, tmp_dir, 4, prefix="layout_test")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = sales.join(customers.select("customer_id", "region"), "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
        expected = tables.sale_history.join(tables.customers.select("customer_id"),
                                            "customer_id").count()
        assert joined.count() == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sales.count() == tables.sale_history.count()


def test_a_bucket_is_one_file_of_bounded_size(spark, tmp_dir, monkeypatch):
    frame = spark.range(0, 4000, numPartitions=6)
    layout.write_bucketed(frame, "one_file_test", f"{tmp_dir}/table", "id", 4)
    assert len([f for f in os.listdir(f"{tmp_dir}/table") if f.startswith("part-")]) == 4
    monkeypatch.setattr(layout, "BUCKET_ROWS", 10)
    assert layout.bucket_count(frame) == 400
