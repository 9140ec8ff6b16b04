"""Bucketed layout of the fact and customer tables for shuffle-free customer joins.

Products and reps are small and fixed in size, so they join by broadcast; the
customer table grows with the data, and joining it to the sales would shuffle
the whole fact table on customer_id. Writing both tables bucketed (hash
partitioned into the same number of files per key range) and sorted by
customer_id lets Spark join them bucket by bucket with no exchange on either
side. Key accounts that hold a large share of sales sit in their buckets;
partial aggregation after the join keeps the later shuffle small.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import summaries
from tillroll.sources.tables import SalesTables

BUCKET_ROWS = 1_000_000


def bucket_count(sales: DataFrame) -> int:
    """Enough buckets to keep all cores busy, and to let a task sort its bucket in memory."""
    return max(sales.sparkSession.sparkContext.defaultParallelism, math.ceil(sales.count() / BUCKET_ROWS))


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as a catalog table at ``path``, bucketed and sorted by ``key``, in one file per bucket."""
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)


def register_bucketed(spark: SparkSession, table: str, path: str, df_schema, key: str,
                      buckets: int) -> DataFrame:
    """Declare an existing bucketed folder as a table again, for example in a new session."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    return spark.table(table)


def bucket_star(tables: SalesTables, root: str, buckets: int,
                prefix: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bucketed copies of the sales and customers, both by customer_id.

    Table names carry a per-run suffix unless ``prefix`` is given, so a run never
    replaces a table (or its folder) that another run wrote.
    """
    prefix = prefix or f"tillroll_{uuid.uuid4().hex[:12]}"
    sales = write_bucketed(tables.sale_history, f"{prefix}_sales_by_customer",
                           f"{root.rstrip('/')}/sales_by_customer", "customer_id", buckets)
    customers = write_bucketed(tables.customers, f"{prefix}_customers_by_id",
                               f"{root.rstrip('/')}/customers_by_id", "customer_id", buckets)
    return sales, customers


def colocated_daily_summary(spark: SparkSession, tables: SalesTables, root: str,
                            buckets: int | None = None) -> DataFrame:
    """The daily sales summary over the bucketed layout: same rows, no fact shuffle for the
    customer join."""
    sales, customers = bucket_star(tables, root, buckets or bucket_count(tables.sale_history))
    return summaries.daily_sales_summary(sales, tables.products, customers, tables.sales_reps)
