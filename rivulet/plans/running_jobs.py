"""Keyed running jobs over sensor readings: one output row per reading, in seq order.

All running values are blocked prefix scans (see ``rivulet.operators.prefix``),
so the hot sensor's history is cut into bounded blocks and spread over tasks.
``block_rows`` sets how many consecutive ``seq`` values a block spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import running as R
from rivulet.operators.prefix import DEFAULT_BLOCK_ROWS
from rivulet.tables import readings


def rolling_sum(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running level sum per sensor; ts keeps the sensor's first value."""
    return R.rolling_sum(readings(spark, folder), block_rows=block_rows)


_KEYED = "FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL"
_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_LEVEL_SUM_WITH_FIRST_TS_SQL = f"""
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc_sum
{_KEYED}
"""


def rolling_min_max(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running minimum and maximum level per sensor; ts keeps the sensor's first value."""
    return R.rolling_min_max(readings(spark, folder), block_rows=block_rows)


RUNNING_MIN_MAX_LEVEL_SQL = f"""
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       min(vc) OVER ({_RUN}) AS vc_min, max(vc) OVER ({_RUN}) AS vc_max
{_KEYED}
"""


def rolling_min_max_by(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The earlier-or-current rows holding each sensor's running largest and smallest level."""
    return R.rolling_min_max_by(readings(spark, folder), block_rows=block_rows)


RUNNING_ARG_MAX_MIN_ROWS_SQL = f"""
SELECT seq, id,
       mx.s AS max_seq, mx.t AS max_ts, mx.v AS max_vc,
       mn.s AS min_seq, mn.t AS min_ts, mn.v AS min_vc
FROM (
  SELECT seq, id,
         max({{'v': vc, 'o': -seq, 's': seq, 't': ts}}) OVER ({_RUN}) AS mx,
         min({{'v': vc, 'o': seq, 's': seq, 't': ts}}) OVER ({_RUN}) AS mn
  {_KEYED}
)
"""


def rolling_reduce(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running reduce per sensor: id, the latest-arrived ts, level summed so far."""
    return R.rolling_reduce(readings(spark, folder), block_rows=block_rows)


RUNNING_REDUCE_LAST_TS_AND_SUM_SQL = f"""
SELECT seq, id, ts, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc_sum {_KEYED}
"""


def running_total(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each sensor's total level so far, 64-bit."""
    return R.running_total(readings(spark, folder), block_rows=block_rows)


RUNNING_TOTAL_LEVEL_SQL = f"SELECT seq, id, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc_total {_KEYED}"


def running_average(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each sensor's average level so far, as a double of an exact sum."""
    return R.running_average(readings(spark, folder), block_rows=block_rows)


RUNNING_AVERAGE_LEVEL_SQL = f"""
SELECT seq, id, CAST(sum(CAST(vc AS BIGINT)) OVER ({_RUN}) AS DOUBLE) / count(*) OVER ({_RUN}) AS vc_avg {_KEYED}
"""


def running_top_values(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each sensor's three largest levels so far, largest first."""
    return R.running_top_values(readings(spark, folder), n=3, block_rows=block_rows)


RUNNING_THREE_LARGEST_LEVELS_SQL = f"""
SELECT seq, id, list_slice(list_sort(list(vc) OVER ({_RUN}), 'DESC'), 1, 3) AS top3 {_KEYED}
"""


def running_histogram(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per reading: how often its sensor has shown this level so far, and how many levels."""
    return R.running_histogram(readings(spark, folder), block_rows=block_rows)


RUNNING_LEVEL_HISTOGRAM_SQL = f"""
SELECT seq, id, vc, vc_count,
       CAST(sum(CASE WHEN vc_count = 1 THEN 1 ELSE 0 END) OVER ({_RUN}) AS BIGINT) AS distinct_values
FROM (
  SELECT seq, id, vc,
         count(*) OVER (PARTITION BY id, vc ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_count
  {_KEYED}
)
"""


def jump_alerts(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings whose level jumps by more than 10 from the sensor's previous level (0 at first)."""
    return R.jump_alerts(readings(spark, folder), limit=10, block_rows=block_rows)


LEVEL_JUMPS_OVER_TEN_SQL = f"""
SELECT seq, id, vc, prev_vc FROM (
  SELECT seq, id, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS prev_vc {_KEYED}
) WHERE abs(CAST(vc AS BIGINT) - CAST(prev_vc AS BIGINT)) > 10
"""


def last_value_with_ttl(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Stored high level per sensor that expires 5 s (arrival clock) after its last use."""
    return R.last_value_with_ttl(readings(spark, folder), ttl_seconds=5, store_above=10, block_rows=block_rows)


FRESH_STORED_HIGH_LEVEL_SQL = """
WITH src AS (
  SELECT seq, id, vc, epoch_us(arrived) AS us FROM readings WHERE id IS NOT NULL
), gaps AS (
  SELECT *, CASE WHEN lag(us) OVER (PARTITION BY id ORDER BY seq) IS NULL
                   OR us - lag(us) OVER (PARTITION BY id ORDER BY seq) >= 5000000 THEN 1 ELSE 0 END AS brk
  FROM src
), runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM gaps
)
SELECT seq, id, vc,
       last_value(CASE WHEN vc > 10 THEN vc END IGNORE NULLS) OVER (
         PARTITION BY id, run ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
FROM runs
"""


def partition_row_counter(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running row count per input channel."""
    return R.partition_row_counter(readings(spark, folder), block_rows=block_rows)


RUNNING_ROWS_PER_CHANNEL_SQL = """
SELECT seq, channel,
       count(*) OVER (PARTITION BY channel ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS row_count
FROM readings
"""


def aggregate_changelog(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The running level total per sensor as '+I' / '-U' / '+U' changelog rows."""
    return R.aggregate_changelog(readings(spark, folder), block_rows=block_rows)


RUNNING_TOTAL_CHANGELOG_SQL = f"""
WITH s AS (
  SELECT seq, id, vc, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS new_sum,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  {_KEYED}
)
SELECT seq, '+I' AS op, id, new_sum AS vc_sum FROM s WHERE rn = 1
UNION ALL SELECT seq, '-U' AS op, id, new_sum - vc AS vc_sum FROM s WHERE rn > 1 AND vc <> 0
UNION ALL SELECT seq, '+U' AS op, id, new_sum AS vc_sum FROM s WHERE rn > 1 AND vc <> 0
"""
