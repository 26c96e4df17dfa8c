"""Window jobs over sensor readings: time, session, count and global windows.

Event-time windows use ``ts`` (epoch seconds); arrival-time windows use the
``arrived`` clock. Windows are half-open ``[start, end)`` and aligned to the
epoch. Jobs with a watermark drop, as a stream would, the readings that arrive
after the watermark has passed their window's last millisecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import lateness as L
from rivulet.operators import topn
from rivulet.operators import windows as W
from rivulet.operators.prefix import DEFAULT_BLOCK_ROWS
from rivulet.tables import readings


def window_tumbling(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per sensor, 10 s tumbling event-time windows under an in-order watermark (no delay)."""
    return L.watermarked_tumbling(readings(spark, folder), size_seconds=10, delay_ms=0, block_rows=block_rows)


def _watermarked_windows_sql(size: int, delay_ms: int) -> str:
    return f"""
WITH src AS (
  SELECT seq, id, ts, vc,
         1000 * max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms} - 1 AS wm,
         CAST(floor(ts / {size}.0) * {size} AS BIGINT) AS ws
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + {size}) * 1000000) AS window_end,
       count(*) AS rows, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM src WHERE wm IS NULL OR wm < (ws + {size}) * 1000 - 1
GROUP BY id, ws
"""


IN_ORDER_TUMBLING_WINDOW_TOTALS_SQL = _watermarked_windows_sql(10, 0)


def watermark_bounded(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per sensor, 10 s tumbling event-time windows that wait 3 s for out-of-order readings."""
    return L.watermarked_tumbling(readings(spark, folder), size_seconds=10, delay_ms=3000, block_rows=block_rows)


BOUNDED_DISORDER_WINDOW_TOTALS_SQL = _watermarked_windows_sql(10, 3000)


def window_time_span(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per sensor and 3 s event-time window (100 s watermark delay): count, first and last time."""
    return L.window_time_span(readings(spark, folder), size_seconds=3, delay_ms=100_000, block_rows=block_rows)


WINDOW_EVENT_TIME_SPAN_SQL = """
WITH src AS (
  SELECT seq, id, ts,
         1000 * max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 100000 - 1 AS wm,
         CAST(floor(ts / 3.0) * 3 AS BIGINT) AS ws
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3) * 1000000) AS window_end,
       count(*) AS rows, make_timestamp(min(ts) * 1000000) AS t_min, make_timestamp(max(ts) * 1000000) AS t_max
FROM src WHERE wm IS NULL OR wm < (ws + 3) * 1000 - 1
GROUP BY id, ws
"""


def window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 10 s event-time windows sliding every 5 s; no reading is dropped."""
    src = readings(spark, folder).where(F.col("ts").isNotNull())
    return W.keyed_windows(src, W.event_time_us(), 10, 5)


SLIDING_WINDOW_TOTALS_SQL = """
WITH src AS (
  SELECT id, vc, CAST(floor(ts / 5.0) * 5 AS BIGINT) AS s FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
), copies AS (
  SELECT id, vc, s AS ws FROM src UNION ALL SELECT id, vc, s - 5 AS ws FROM src
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS rows, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM copies GROUP BY id, ws
"""


def window_all(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, total level and distinct sensors per 10 s event-time window, no key."""
    return W.window_all(readings(spark, folder), 10)


ALL_SENSOR_WINDOW_TOTALS_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS rows, CAST(sum(vc) AS BIGINT) AS vc_sum, count(DISTINCT id) AS sensors
FROM (SELECT id, vc, CAST(floor(ts / 10.0) * 10 AS BIGINT) AS ws FROM readings WHERE ts IS NOT NULL)
GROUP BY ws
"""


def window_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, count and total level in 10 s windows of the arrival clock."""
    return W.keyed_windows(readings(spark, folder), F.unix_micros("arrived"), 10)


_ARRIVAL_WINDOW = "CAST(floor(epoch_us(arrived) / 10000000.0) * 10000000 AS BIGINT)"

ARRIVAL_WINDOW_TOTALS_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS rows, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, {_ARRIVAL_WINDOW} AS ws FROM readings WHERE id IS NOT NULL)
GROUP BY id, ws
"""


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s arrival window: ts of the latest-arrived reading and summed level."""
    return W.window_reduce(readings(spark, folder), 10)


ARRIVAL_WINDOW_LAST_TS_AND_SUM_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       arg_max_null(ts, seq) AS ts_last, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT seq, id, ts, vc, {_ARRIVAL_WINDOW} AS ws FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id, ws
"""


def window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The same per-window result as ``window_reduce`` from an accumulator of (last ts, sum).

    The accumulator's fields are ordinary aggregate columns: the struct maximum
    by seq carries the latest-arrived ts, the sum the level.
    """
    aggs = [
        F.max(F.struct(F.col("seq").alias("o"), F.col("ts").alias("ts"))).alias("_acc_last"),
        F.sum(F.col("vc").cast("long")).alias("vc_sum"),
    ]
    out = W.window_aggregate(readings(spark, folder), aggs, 10, where=F.col("vc").isNotNull())
    return out.select("id", "window_start", "window_end", F.col("_acc_last.ts").alias("ts_last"), "vc_sum")


def window_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s arrival window: bounds, row count and every reading's seq."""
    return W.window_collect(readings(spark, folder), 10)


ARRIVAL_WINDOW_CONTENTS_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS rows, list_sort(list(seq)) AS seqs
FROM (SELECT seq, id, {_ARRIVAL_WINDOW} AS ws FROM readings WHERE id IS NOT NULL)
GROUP BY id, ws
"""


def window_aggregate_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s arrival window: true count and sum, labelled with text bounds."""
    return W.window_aggregate_labelled(readings(spark, folder), 10)


LABELLED_ARRIVAL_WINDOW_TOTALS_SQL = f"""
SELECT id, strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S.%g') AS window_start_text,
       strftime(make_timestamp(ws + 10000000), '%Y-%m-%d %H:%M:%S.%g') AS window_end_text,
       count(*) AS rows, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, {_ARRIVAL_WINDOW} AS ws FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id, ws
"""


def window_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, arrival-time sessions closed by 5 s without a reading."""
    return W.sessions(readings(spark, folder), gap_seconds=5)


def _sessions_sql(where: str, gap_us: str) -> str:
    return f"""
WITH spans AS (
  SELECT id, vc, epoch_us(arrived) AS s, epoch_us(arrived) + {gap_us} AS e FROM readings WHERE {where}
), marked AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s
            THEN 0 ELSE 1 END AS new FROM spans
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY id ORDER BY s, new DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM marked
)
SELECT id, make_timestamp(min(s)) AS session_start, make_timestamp(max(e)) AS session_end,
       count(*) AS rows, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM numbered GROUP BY id, sn
"""


ARRIVAL_SESSIONS_SQL = _sessions_sql("id IS NOT NULL", "5000000")


def window_session_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, arrival-time sessions where each reading's gap is its level in seconds."""
    src = readings(spark, folder).where(F.col("vc") > 0)
    return W.sessions(src, gap=F.col("vc"))


LEVEL_GAP_SESSIONS_SQL = _sessions_sql("id IS NOT NULL AND vc > 0", "CAST(vc AS BIGINT) * 1000000")


def window_count(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per sensor, the summed level of each full block of 5 consecutive readings."""
    return W.count_windows(readings(spark, folder), 5, block_rows=block_rows)


COUNT_WINDOW_TOTALS_SQL = """
SELECT id, block, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, seq, vc, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS block
      FROM readings WHERE id IS NOT NULL)
GROUP BY id, block HAVING count(*) = 5
"""


def window_count_sliding(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per sensor, at every 2nd reading, the level summed over its last 5 readings."""
    return W.sliding_count_windows(readings(spark, folder), 5, 2, block_rows=block_rows)


SLIDING_COUNT_WINDOW_TOTALS_SQL = """
SELECT id, seq AS end_seq, CAST(least(n, 5) AS INTEGER) AS rows, vc_sum FROM (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
  FROM readings WHERE id IS NOT NULL
) WHERE n % 2 = 0
"""


def window_global(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One endless window per sensor, emitted when its firing rule holds (every 5th reading)."""
    return W.global_window(readings(spark, folder), block_rows=block_rows)


GLOBAL_WINDOW_FIRINGS_SQL = """
SELECT id, seq AS fired_at_seq, rows, vc_sum FROM (
  SELECT id, seq, count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS vc_sum
  FROM readings WHERE id IS NOT NULL
) WHERE rows % 5 = 0
"""


def window_top_n(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every 5 s, the two most frequent levels of the last 10 s of event time, 3 s disorder allowed."""
    return topn.window_top_n(readings(spark, folder), n=2, block_rows=block_rows)


SLIDING_WINDOW_TOP_LEVELS_SQL = """
WITH src AS (
  SELECT seq, vc, ts,
         1000 * max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 - 1 AS wm,
         CAST(floor(ts / 5.0) * 5 AS BIGINT) AS s
  FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL
), copies AS (
  SELECT vc, wm, s + 10 AS we FROM src UNION ALL SELECT vc, wm, s + 5 AS we FROM src
), counted AS (
  SELECT we, vc, count(*) AS count FROM copies WHERE wm IS NULL OR wm < we * 1000 - 1 GROUP BY we, vc
)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, vc, count FROM (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY count DESC, vc ASC) AS rank FROM counted
) WHERE rank <= 2
"""
