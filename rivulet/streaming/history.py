"""One history table of readings from several sources, kept up to date by an upsert.

The table lies in ``root/history/batch=<id>/part=<n>``. A micro-batch rewrites only the
parts that its readings fall in, as a new version, and readers take each part's latest.
A micro-batch that is repeated starts from the versions before it, so it counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.partitioning import spread
from rivulet.operators.transforms import parse_readings

SOURCES = ("stream", "file", "broker")
KEY = ["id", "ts", "vc"]
PARTS = 366  # a day's readings share a part


def _latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    try:
        rows = spark.read.parquet(f"{root}/history")
    except AnalysisException:
        return None
    rows = rows if before is None else rows.where(F.col("batch") < before)
    newest = rows.groupBy("part").agg(F.max("batch").alias("batch"))
    return rows.join(F.broadcast(newest), ["part", "batch"], "left_semi").drop("batch")


def history_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds readings to the history table.

    Rows have source ('stream', 'file' or 'broker') and position, and either id, ts and
    vc or a text ``line`` of them. Lines that are no reading go to ``root/rejected``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = batch.where("line IS NULL AND id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL")
        parsed = parse_readings(batch.where("line IS NOT NULL").select("source", "position", "line"), "line")
        rejected = parsed.where("reason IS NOT NULL").select("source", "position", "line", "reason")
        rejected.write.mode("overwrite").parquet(f"{root}/rejected/batch={batch_id}")
        rows = typed.select("source", *KEY).unionByName(parsed.where("reason IS NULL").select("source", *KEY))
        ones = [(F.col("source") == s).cast("long").alias(f"{s}_rows") for s in SOURCES]
        part = F.pmod(F.floor(F.col("ts") / 86_400), F.lit(PARTS)).cast("int")
        new = rows.select(*KEY, part.alias("part"), *ones)
        old = _latest(batch.sparkSession, root, batch_id)
        if old is not None:
            # At most PARTS rows: joined by part, a busy day's readings would all meet in one task.
            touched = F.broadcast(new.select("part").distinct())
            new = new.unionByName(old.join(touched, "part", "left_semi"))
        new = spread(new, *KEY).groupBy(*KEY, "part").agg(*[F.sum(f"{s}_rows").alias(f"{s}_rows") for s in SOURCES])
        target = new.hint("rebalance", "part").write.mode("overwrite").partitionBy("part")
        target.parquet(f"{root}/history/batch={batch_id}")

    return write


def history(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct reading once, with how often each source delivered it."""
    return _latest(spark, root).select(*KEY, *[f"{s}_rows" for s in SOURCES])


READING_HISTORY_SQL = """
WITH texts AS (
  SELECT 'file' AS source, string_split(value, ',') AS f FROM sensor_lines
  UNION ALL SELECT 'broker', string_split(decode(value), ',') FROM topic_records WHERE topic = 'sensor-csv' AND value IS NOT NULL
), rows AS (
  SELECT source, f[1] AS id, try_cast(f[2] AS BIGINT) AS ts, try_cast(f[3] AS INTEGER) AS vc FROM texts
  WHERE len(f) >= 3 AND f[1] <> '' AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
  UNION ALL SELECT 'stream', id, ts, vc FROM readings
)
SELECT id, ts, vc, count(*) FILTER (WHERE source = 'stream') AS stream_rows, count(*) FILTER (WHERE source = 'file') AS file_rows,
       count(*) FILTER (WHERE source = 'broker') AS broker_rows
FROM rows WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL GROUP BY ALL
"""
