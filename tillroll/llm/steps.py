"""Writing large intermediate results, so that finished steps take no more room than their result."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from tillroll.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, where no lost executor can take it.

    What earlier steps shuffled isn't needed any more then. Spark deletes such files only when the
    driver collects its garbage, which may come after the disks are full, so it is asked to here.
    """
    spark = df.sparkSession
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
