"""Loading the workload's tables and binding them to typed shapes.

A table folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Readers select only the columns a job needs, so Spark prunes
the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_COLUMNS = ["seq", "id", "ts", "vc", "channel", "arrived"]


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    The workload's clocks are UTC: formatted times (hour buckets, window labels)
    and calendar days are UTC, so loading pins the session time zone to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings: seq, id, ts (epoch s), vc, channel, arrived (UTC)."""
    return load(spark, folder, "readings").select(*READING_COLUMNS)


def payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows of the order log: action 'pay' (trimmed, any case), non-empty tx_id."""
    orders = load(spark, folder, "order_events")
    return orders.where(
        (F.lower(F.trim("action")) == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    ).select("order_id", "tx_id", F.col("ts").alias("pay_ts"), "received")


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-provider receipts: tx_id, channel, receipt_ts, received."""
    return load(spark, folder, "receipts").select(
        "tx_id", "channel", F.col("ts").alias("receipt_ts"), "received"
    )
