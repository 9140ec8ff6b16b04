import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.sources.tables import SchemaMismatchError, load_table


def test_declared_schema_scan_keeps_values(spark):
    df = load_table(spark, data_dir("sf0.001"), "sale_history")
    assert df.schema.simpleString().startswith("struct<sale_id:bigint,sale_ts:timestamp_ntz")
    assert df.count() == df.select("sale_id").distinct().count()


def test_schema_mismatch_fails_the_read(spark, tmp_dir):
    wrong = (spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet")
             .withColumn("unit_price", F.col("unit_price").cast("double")))
    wrong.write.parquet(f"{tmp_dir}/products.parquet")
    with pytest.raises(SchemaMismatchError):
        load_table(spark, tmp_dir, "products")
