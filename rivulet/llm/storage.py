"""Intermediate tables in the checkpoint folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    What follows no longer depends on the executors that made the rows, and reads
    the same rows however often it runs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
