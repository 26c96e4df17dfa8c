"""Physical placement of rows: by key, evenly, or by a caller's expression.

Each operator but ``spread`` returns the repartitioned rows with a ``partition`` column
read from ``spark_partition_id()``, which reports where each row physically landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition so rows with equal keys share one of ``n`` partitions."""
    return df.repartition(n, *keys).withColumn("partition", F.spark_partition_id())


def evenly(df: DataFrame, n: int, spread: str = "seq") -> DataFrame:
    """Spread rows evenly over ``n`` partitions, ignoring any skewed key.

    Hashing a unique column (arrival position) balances partitions whatever the
    key distribution, and, unlike round-robin, places a row in the same
    partition when a lost task is recomputed.
    """
    return df.repartition(n, F.col(spread)).withColumn("partition", F.spark_partition_id())


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows by ``columns`` to as many tasks as ``spark.sql.shuffle.partitions`` names.

    Spark merges shuffle partitions by their compressed size. Short rows compress well,
    so sorting or grouping the merged ones can take a task many times that memory.
    Partitions dealt here stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def by_expression(df: DataFrame, n: int, partition: Column) -> DataFrame:
    """Place each row in exactly the partition ``partition`` names (0 <= value < n)."""
    return df.repartitionById(n, partition.cast("int")).withColumn("partition", F.spark_partition_id())


def modulo(column: str, n: int) -> Column:
    """``column`` mod ``n`` taken non-negative, as a partition number."""
    return F.pmod(F.col(column), F.lit(n))
