"""Typed scans of the sales tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of
files, at any depth). It is read with its declared schema, so Parquet column pruning and
filter pushdown apply, and a stored schema that differs from the declared
one fails the read instead of silently widening or renaming columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll import schemas


class SchemaMismatchError(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless ``stored`` has exactly the declared column names, order and types."""
    if _shape(stored) != _shape(declared):
        raise SchemaMismatchError(
            f"table {name!r}: stored columns {_shape(stored)} differ from the declared "
            f"{_shape(declared)}"
        )


def _reader(spark: SparkSession):
    """A reader that takes in every file below a table's folder, whatever its subfolders are called."""
    return spark.read.option("recursiveFileLookup", "true")


_STORED_SCHEMAS: dict[tuple[str, str], tuple[tuple, T.StructType]] = {}


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema Spark infers from a table's Parquet footers.

    Reading footers runs a small Spark job, so the answer is kept for the
    session and read again only when the table's modification time or size
    changes.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
        .getFileStatus(hpath)
    stamp = (status.getModificationTime(), status.getLen(), status.isDirectory())
    key = (spark.sparkContext.applicationId, path)
    cached = _STORED_SCHEMAS.get(key)
    if cached and cached[0] == stamp:
        return cached[1]
    inferred = _reader(spark).parquet(path).schema
    _STORED_SCHEMAS[key] = (stamp, inferred)
    return inferred


def load_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema, failing on a schema mismatch.

    The stored schema is the one Spark infers from the Parquet footers; the
    scan itself then uses the declared schema.
    """
    declared = schema or schemas.TABLES[name]
    path = table_path(root, name)
    check_schema(stored_schema(spark, path), declared, name)
    return _reader(spark).schema(declared).parquet(path)


@dataclass(frozen=True)
class SalesTables:
    """The star schema: facts, dimensions, plans and raw inputs of one data root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sales_reps(self) -> DataFrame:
        return self.table("sales_reps")

    @property
    def targets(self) -> DataFrame:
        return self.table("targets")

    @property
    def rep_quotas(self) -> DataFrame:
        return self.table("rep_quotas")

    @property
    def product_intake(self) -> DataFrame:
        return self.table("product_intake")

    @property
    def sale_history(self) -> DataFrame:
        return self.table("sale_history")

    @property
    def sale_feed(self) -> DataFrame:
        return self.table("sale_feed")


def load_sale_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed scan of the stored sales, the entry point of every batch job."""
    return load_table(spark, root, "sale_history")
