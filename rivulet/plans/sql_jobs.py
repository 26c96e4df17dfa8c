"""SQL-surface jobs: declaring a sink table and inserting a query's result into it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import scratch_path
from rivulet.tables import readings


def insert_into_table(spark: SparkSession, folder: str, view: str = "readings_view") -> DataFrame:
    """Declare a Parquet sink table, insert the per-sensor level totals into it, read it back.

    The table is created in the session catalog at a fresh location below the
    checkpoint root; the insert is a plain ``INSERT INTO ... SELECT``.
    """
    readings(spark, folder).createOrReplaceTempView(view)
    table = f"sensor_totals_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, "tables")
    spark.sql(f"CREATE TABLE {table} (id STRING, vc_sum BIGINT) USING parquet LOCATION '{location}'")
    spark.sql(
        f"INSERT INTO {table} SELECT id, CAST(sum(vc) AS BIGINT) FROM {view} WHERE id IS NOT NULL GROUP BY id"
    )
    return spark.table(table)
