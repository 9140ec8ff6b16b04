"""Relational database source and sink over JDBC.

Reads are split into parallel range queries on a numeric key, so a large
table is pulled by many tasks instead of one connection; writes insert each
partition in batches, committing per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database (one row)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (int(row["lo"] or 0), int(row["hi"] or 0))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, properties: dict[str, str] | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a table or view; with ``partition_column`` the read runs as parallel ranges.

    Missing bounds are asked from the database. Rows outside the bounds are still
    read (by the first and last range), so the bounds only shape the split.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = key_bounds(spark, url, table, partition_column, props)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=max(upper_bound, lower_bound + 1),
                           numPartitions=parts, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 1000, num_partitions: int | None = None,
               properties: dict[str, str] | None = None) -> None:
    """Insert the rows in batches; ``num_partitions`` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)


def with_decimal_money(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Cast money columns read from a database to their declared decimal types."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in columns.items()})
