"""Reports over sensor readings: a day per sensor, and corrections of published window totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.lateness import classify_rows
from rivulet.session import scratch_path
from rivulet.tables import readings

DAY = 86_400


def day_summaries(rows: DataFrame, block_seconds: int = 600) -> DataFrame:
    """One row per id and UTC day: readings, missing levels, their range, mean and last, and the longest silence.

    Copies, equal in id, ts, vc and channel, count once. A day is summed up in blocks of
    ``block_seconds``, a divisor of a day: each knows its first and last reading and its
    longest gap, so a busy sensor's day is never sorted in one task.
    """
    known = rows.where("id IS NOT NULL AND ts IS NOT NULL")
    once = known.groupBy("id", "ts", "vc", "channel").agg(F.min("seq").alias("seq"))
    present = F.col("vc").isNotNull()
    seconds = once.groupBy("id", "ts").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(~present).alias("missing"), F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"), F.sum(F.col("vc").cast("long")).alias("vc_sum"),
        F.max_by("vc", F.when(present, F.col("seq"))).alias("last_vc"),
    )
    block = F.floor(F.col("ts") / block_seconds)
    before = F.lag("ts").over(Window.partitionBy("id", "block").orderBy("ts"))
    spaced = seconds.withColumn("block", block).withColumn("gap", F.col("ts") - before)

    def merged(*more):
        return [
            F.sum("readings").alias("readings"), F.sum("missing").alias("missing"), F.min("vc_min").alias("vc_min"),
            F.max("vc_max").alias("vc_max"), F.sum("vc_sum").alias("vc_sum"), F.max("gap").alias("gap"), *more,
        ]

    def last_of(time: str):
        return F.max_by("last_vc", F.when(F.col("last_vc").isNotNull(), F.col(time))).alias("last_vc")

    blocks = spaced.groupBy("id", "block").agg(*merged(F.min("ts").alias("first"), F.max("ts").alias("last"), last_of("ts")))
    blocks = blocks.withColumn("number", F.floor(F.col("block") * block_seconds / DAY))
    idle = F.col("first") - F.lag("last").over(Window.partitionBy("id", "number").orderBy("block"))
    days = blocks.withColumn("gap", F.greatest("gap", idle)).groupBy("id", "number").agg(*merged(last_of("last")))
    return days.select(
        "id", F.to_date(F.timestamp_seconds(F.col("number") * DAY)).alias("day"), "readings", "missing", "vc_min", "vc_max",
        (F.col("vc_sum") / (F.col("readings") - F.col("missing"))).alias("vc_avg"), "last_vc",
        F.when(F.col("readings") > 1, F.coalesce("gap", F.lit(0))).cast("long").alias("longest_gap"),
    )


def sensor_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: readings, missing levels, range, mean and last level, and the longest silence."""
    return day_summaries(readings(spark, folder))


SENSOR_DAYS_SQL = """
WITH once AS (
  SELECT id, ts, vc, min(seq) AS seq FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id, ts, vc, channel
), spaced AS (
  SELECT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
         ts - lag(ts) OVER (PARTITION BY id, CAST(make_timestamp(ts * 1000000) AS DATE) ORDER BY ts) AS gap FROM once
)
SELECT id, day, count(*) AS readings, count(*) - count(vc) AS missing, min(vc) AS vc_min, max(vc) AS vc_max,
       CAST(sum(vc) AS DOUBLE) / count(vc) AS vc_avg,
       arg_max(vc, (ts, seq)) FILTER (WHERE vc IS NOT NULL) AS last_vc, max(gap) AS longest_gap
FROM spaced GROUP BY id, day
"""


def correct_windows(rows: DataFrame, table: str, size_seconds: int = 10) -> DataFrame:
    """Publish window totals below ``table``, correct those that late readings change, and list them.

    ``table`` has id, window_start, rows and vc_sum in one folder per hour. The readings
    that came in time are published first. Then the hours with a late reading are
    replaced in one commit, and the others stay as they are. The result has the published
    and the final totals of each corrected window.
    """
    spark = rows.sparkSession
    classed = classify_rows(rows, size_seconds)
    late = F.col("class") == "late"
    level = F.col("vc").cast("long")
    totals = classed.groupBy("id", F.timestamp_seconds("_start").alias("window_start")).agg(
        F.count_if(~late).alias("rows_published"), F.sum(F.when(~late, level)).alias("vc_sum_published"),
        F.count(F.lit(1)).alias("rows_final"), F.sum(level).alias("vc_sum_final"),
    )
    staged = scratch_path(spark, "window-totals")
    totals.withColumn("hour", F.date_format("window_start", "yyyy-MM-dd HH")).write.parquet(staged)
    totals = spark.read.parquet(staged)

    def publish(found: DataFrame, kind: str) -> None:
        result = found.select("id", "window_start", F.col(f"rows_{kind}").alias("rows"), F.col(f"vc_sum_{kind}").alias("vc_sum"), "hour")
        writer = result.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour").parquet(table)

    publish(totals.where("rows_published > 0"), "published")
    corrected = totals.where("rows_final > rows_published")
    publish(totals.join(corrected.select("hour").distinct(), "hour", "left_semi"), "final")
    return corrected.drop("hour")


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 s windows whose published totals late readings changed, with both totals."""
    return correct_windows(readings(spark, folder), scratch_path(spark, "published-windows"))


CORRECTED_WINDOWS_SQL = """
WITH marked AS (
  SELECT *, ts - ts % 10 AS start, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
), judged AS (SELECT *, coalesce(m >= start + 15, false) AS late FROM marked)
SELECT id, make_timestamp(start * 1000000) AS window_start, count(*) FILTER (WHERE NOT late) AS rows_published,
       CAST(sum(vc) FILTER (WHERE NOT late) AS BIGINT) AS vc_sum_published, count(*) AS rows_final,
       CAST(sum(vc) AS BIGINT) AS vc_sum_final
FROM judged GROUP BY id, start HAVING bool_or(late)
"""
