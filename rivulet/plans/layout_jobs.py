"""Layout jobs: where readings physically go, and the broadcast control-stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins as J
from rivulet.operators import partitioning as P
from rivulet.tables import load, readings


def repartition_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Readings hash-partitioned by sensor id into ``n`` partitions, with the partition index."""
    return P.by_key(readings(spark, folder).select("seq", "id"), n, "id").select("seq", "id", "partition")


def repartition_evenly(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Readings spread evenly over ``n`` partitions regardless of the hot sensor."""
    return P.evenly(readings(spark, folder).select("seq"), n).select("seq", "partition")


def repartition_by_expression(spark: SparkSession, folder: str, n: int = 2, mode: str = "modulo") -> DataFrame:
    """Readings placed in the partition the caller's expression names: channel mod n, or 0."""
    target = P.modulo("channel", n) if mode == "modulo" else F.lit(0)
    return P.by_expression(readings(spark, folder).select("seq", "channel"), n, target).select(
        "seq", "channel", "partition"
    )


CHANNEL_MODULO_PLACEMENT_SQL = "SELECT seq, channel, CAST(((channel % 2) + 2) % 2 AS INTEGER) AS partition FROM readings"


def join_dynamic_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above the threshold in force at their arrival (0 before the first rule)."""
    data = readings(spark, folder).where(F.col("vc").isNotNull()).select("seq", "id", "vc", "arrived")
    rules = load(spark, folder, "threshold_rules")
    with_rule = J.asof_threshold(data, rules, clock="arrived", default=0)
    return with_rule.where(F.col("vc") > F.col("threshold")).select("seq", "id", "vc", F.col("threshold").cast("int"))


THRESHOLD_IN_FORCE_ALERTS_SQL = """
WITH rules AS (
  SELECT issued, arg_max(threshold, rule_id) AS threshold FROM threshold_rules WHERE threshold IS NOT NULL GROUP BY issued
), r AS (SELECT seq, id, vc, arrived FROM readings WHERE vc IS NOT NULL)
SELECT seq, id, vc, CAST(coalesce(rules.threshold, 0) AS INTEGER) AS threshold
FROM r ASOF LEFT JOIN rules ON r.arrived >= rules.issued
WHERE vc > coalesce(rules.threshold, 0)
"""
