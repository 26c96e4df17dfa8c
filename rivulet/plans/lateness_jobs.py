"""Lateness jobs: watermark audits, allowed lateness, late side outputs, timers, idle inputs.

A watermark is published after every reading, so the results are exactly what
a stream fed in ``seq`` order would produce, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import lateness as L
from rivulet.operators.prefix import DEFAULT_BLOCK_ROWS
from rivulet.tables import readings


def watermark_trace(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every reading with the watermark in force when it arrived (3 s out-of-order bound)."""
    return L.watermark_trace(readings(spark, folder), delay_ms=3000, block_rows=block_rows)


WATERMARK_BEFORE_EACH_READING_SQL = """
SELECT seq, 1000 * max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 - 1
       AS watermark_ms
FROM readings
"""


_CLASSED = """
WITH src AS (
  SELECT seq, id, ts, vc,
         1000 * max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 - 1 AS wm,
         CAST(floor(ts / 10.0) * 10 AS BIGINT) AS ws
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
), classed AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < (ws + 10) * 1000 - 1 THEN 'on_time'
                 WHEN wm < (ws + 10) * 1000 - 1 + 2000 THEN 'tolerated' ELSE 'late' END AS class
  FROM src
)
"""


def late_rows(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings that arrive after their 10 s window closed for good (3 s delay, 2 s lateness)."""
    return L.late_rows(readings(spark, folder), 10, 3000, 2000, block_rows=block_rows)


LATE_READINGS_SQL = (
    _CLASSED + "SELECT seq, id, ts, vc, make_timestamp(ws * 1000000) AS window_start FROM classed WHERE class = 'late'"
)


def allowed_lateness(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per sensor 10 s windows that fire on time and are revised for each reading up to 2 s late."""
    return L.allowed_lateness(readings(spark, folder), 10, 3000, 2000, block_rows=block_rows)


WINDOW_REVISIONS_SQL = (
    _CLASSED
    + """
, on_time AS (
  SELECT id, ws, count(*) AS r0, sum(vc) AS s0 FROM classed WHERE class = 'on_time' GROUP BY id, ws
), tol AS (
  SELECT id, ws, seq,
         row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS revision,
         count(*) OVER (PARTITION BY id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rt,
         sum(vc) OVER (PARTITION BY id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM classed WHERE class = 'tolerated'
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       0 AS revision, r0 AS rows, CAST(s0 AS BIGINT) AS vc_sum FROM on_time
UNION ALL
SELECT t.id, make_timestamp(t.ws * 1000000), make_timestamp((t.ws + 10) * 1000000),
       CAST(t.revision AS INTEGER), coalesce(o.r0, 0) + t.rt,
       CAST(CASE WHEN o.s0 IS NULL AND t.st IS NULL THEN NULL ELSE coalesce(o.s0, 0) + coalesce(t.st, 0) END AS BIGINT)
FROM tol t LEFT JOIN on_time o ON o.id = t.id AND o.ws = t.ws
"""
)


def timer_event_time(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per sensor event-time timers 5 s after each reading, and the reading after which each fires."""
    return L.timer_event_time(readings(spark, folder), 5, 3000, block_rows=block_rows)


EVENT_TIME_TIMER_FIRINGS_SQL = """
WITH src AS (SELECT seq, id, ts FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL),
marks AS (
  SELECT seq, 1000 * max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 3001 AS wm FROM src
),
steps AS (SELECT wm, min(seq) AS at FROM marks GROUP BY wm),
timers AS (SELECT id, ts + 5 AS d, min(seq) AS first FROM src GROUP BY id, ts + 5)
SELECT t.id, make_timestamp(t.d * 1000000) AS deadline,
       CASE WHEN s.at IS NULL THEN NULL ELSE greatest(s.at, t.first) END AS fired_after_seq
FROM timers t ASOF LEFT JOIN steps s ON s.wm >= t.d * 1000
"""


def timer_processing_time(spark: SparkSession, folder: str, block_micros: int = 1_000_000) -> DataFrame:
    """Per sensor arrival-clock timers 5 s after each reading, and the first reading at or after each."""
    return L.timer_processing_time(readings(spark, folder), 5, block_micros=block_micros)


ARRIVAL_TIMER_FIRINGS_SQL = """
WITH timers AS (SELECT DISTINCT id, epoch_us(arrived) + 5000000 AS d FROM readings WHERE id IS NOT NULL),
arrivals AS (SELECT epoch_us(arrived) AS us, min(seq) AS at FROM readings WHERE id IS NOT NULL GROUP BY 1)
SELECT t.id, make_timestamp(t.d) AS deadline, a.at AS fired_after_seq
FROM timers t ASOF LEFT JOIN arrivals a ON a.us >= t.d
"""


def idle_source_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each minute, per input channel: last arrival, latest event time, idle flag and the watermark."""
    return L.idle_source_report(readings(spark, folder), idle_seconds=5, period_seconds=60)


IDLE_CHANNEL_REPORT_SQL = """
WITH r AS (SELECT channel, epoch_us(arrived) AS us, ts FROM readings),
bounds AS (SELECT CAST(ceil(min(us) / 60000000.0) * 60000000 AS BIGINT) AS lo,
                  CAST(floor(max(us) / 60000000.0) * 60000000 AS BIGINT) AS hi FROM r),
minutes AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS m FROM bounds),
state AS (
  SELECT m.m, r.channel, max(r.us) AS last_us, max(r.ts) AS max_ts
  FROM minutes m JOIN r ON r.us <= m.m GROUP BY m.m, r.channel
),
flagged AS (SELECT *, m - last_us > 5000000 AS idle FROM state)
SELECT make_timestamp(m) AS report_time, channel, make_timestamp(last_us) AS last_arrived, max_ts, idle,
       min(CASE WHEN NOT idle AND max_ts IS NOT NULL THEN 1000 * max_ts - 1 END) OVER (PARTITION BY m) AS watermark_ms
FROM flagged
"""


def watermark_delay_costs(spark: SparkSession, folder: str) -> DataFrame:
    """For each possible watermark delay, the readings dropped and the 10 s windows left incomplete or lost."""
    return L.delay_costs(readings(spark, folder))


WATERMARK_DELAY_COSTS_SQL = """
WITH marked AS (
  SELECT id, ts - ts % 10 + 10 AS "end", max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
), windows AS (
  SELECT d, id, "end", count(*) AS n, count(*) FILTER (WHERE m >= "end" + d) AS dropped
  FROM marked, (SELECT unnest([0, 1, 3, 10, 30, 100, 300, 1000, 3600]) AS d) GROUP BY ALL
)
SELECT CAST(d AS BIGINT) AS delay_s, CAST(sum(dropped) AS BIGINT) AS dropped, count(*) FILTER (WHERE dropped = 0) AS complete,
       count(*) FILTER (WHERE dropped > 0 AND dropped < n) AS incomplete, count(*) FILTER (WHERE dropped = n) AS lost
FROM windows GROUP BY d
"""
