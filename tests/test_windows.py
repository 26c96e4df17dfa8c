"""Window and lateness jobs against reference SQL, plus boundary goldens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators import lateness as L
from rivulet.operators import windows as W
from rivulet.plans import lateness_jobs as LJ
from rivulet.plans import window_jobs as WJ
from tests.oracle import assert_same

BLOCKED = [
    (WJ.window_tumbling, WJ.IN_ORDER_TUMBLING_WINDOW_TOTALS_SQL),
    (WJ.watermark_bounded, WJ.BOUNDED_DISORDER_WINDOW_TOTALS_SQL),
    (WJ.window_time_span, WJ.WINDOW_EVENT_TIME_SPAN_SQL),
    (WJ.window_count, WJ.COUNT_WINDOW_TOTALS_SQL),
    (WJ.window_count_sliding, WJ.SLIDING_COUNT_WINDOW_TOTALS_SQL),
    (WJ.window_global, WJ.GLOBAL_WINDOW_FIRINGS_SQL),
    (WJ.window_top_n, WJ.SLIDING_WINDOW_TOP_LEVELS_SQL),
    (LJ.watermark_trace, LJ.WATERMARK_BEFORE_EACH_READING_SQL),
    (LJ.late_rows, LJ.LATE_READINGS_SQL),
    (LJ.allowed_lateness, LJ.WINDOW_REVISIONS_SQL),
    (LJ.timer_event_time, LJ.EVENT_TIME_TIMER_FIRINGS_SQL),
]
PLAIN = [
    (WJ.window_sliding, WJ.SLIDING_WINDOW_TOTALS_SQL),
    (WJ.window_all, WJ.ALL_SENSOR_WINDOW_TOTALS_SQL),
    (WJ.window_processing_time, WJ.ARRIVAL_WINDOW_TOTALS_SQL),
    (WJ.window_reduce, WJ.ARRIVAL_WINDOW_LAST_TS_AND_SUM_SQL),
    (WJ.window_aggregate, WJ.ARRIVAL_WINDOW_LAST_TS_AND_SUM_SQL),
    (WJ.window_collect, WJ.ARRIVAL_WINDOW_CONTENTS_SQL),
    (WJ.window_aggregate_labelled, WJ.LABELLED_ARRIVAL_WINDOW_TOTALS_SQL),
    (WJ.window_session, WJ.ARRIVAL_SESSIONS_SQL),
    (WJ.window_session_dynamic, WJ.LEVEL_GAP_SESSIONS_SQL),
    (LJ.timer_processing_time, LJ.ARRIVAL_TIMER_FIRINGS_SQL),
    (LJ.idle_source_report, LJ.IDLE_CHANNEL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", BLOCKED, ids=[c[0].__name__ for c in BLOCKED])
def test_blocked_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd, block_rows=2000), odd, sql)


@pytest.mark.parametrize("job,sql", PLAIN, ids=[c[0].__name__ for c in PLAIN])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def seq_ts(spark, values):
    return spark.createDataFrame(
        [(i + 1, "s1", t, 1) for i, t in enumerate(values)], "seq long, id string, ts long, vc int"
    )


def test_watermark_trace_golden(spark):
    got = [r.watermark_ms for r in L.watermark_trace(seq_ts(spark, [1, 13, 2, 15, 3, 4]), block_rows=2).orderBy("seq").collect()]
    assert got == [None, -2001, 9999, 9999, 11999, 11999]


def test_allowed_lateness_golden(spark):
    df = seq_ts(spark, [1, 13, 2, 15, 3, 4])
    late = sorted(r.ts for r in L.late_rows(df, block_rows=2).collect())
    assert late == [3, 4]
    revs = {(r.window_start.second, r.revision): r.rows for r in L.allowed_lateness(df, block_rows=2).collect()}
    assert revs == {(0, 0): 1, (0, 1): 2, (10, 0): 2}


def test_event_timer_golden(spark):
    # Deadline 6 s needs a watermark of 6000 ms: 1000 * 10 - 3001 reaches it, 1000 * 8 - 3001 does not.
    df = seq_ts(spark, [1, 8, 10])
    got = {r.deadline.second: r.fired_after_seq for r in L.timer_event_time(df, block_rows=2).collect()}
    assert got[6] == 3 and got[13] is None and got[15] is None


def test_session_goldens(spark):
    df = spark.createDataFrame([(1, "s", 1, 1), (2, "s", 6, 2), (3, "s", 12, 5)], "seq long, id string, t long, vc int")
    df = df.withColumn("arrived", F.timestamp_seconds("t"))
    got = sorted((r.session_start.second, r.session_end.second, r.rows) for r in W.sessions(df, 5).collect())
    assert got == [(1, 11, 2), (12, 17, 1)]
    dyn = spark.createDataFrame([(1, "s", 1, 1), (2, "s", 2, 2), (3, "s", 5, 5)], "seq long, id string, t long, vc int")
    dyn = dyn.withColumn("arrived", F.timestamp_seconds("t"))
    got = sorted((r.session_start.second, r.session_end.second, r.rows) for r in W.sessions(dyn, gap=F.col("vc")).collect())
    assert got == [(1, 4, 2), (5, 10, 1)]


def test_count_window_goldens(spark):
    df = spark.createDataFrame([(i, "s", i) for i in range(1, 8)], "seq long, id string, vc int")
    assert [r.vc_sum for r in W.count_windows(df, 5, block_rows=3).collect()] == [15]
    got = [r.vc_sum for r in W.sliding_count_windows(df, 5, 2, block_rows=3).orderBy("end_seq").collect()]
    assert got == [3, 10, 20]


def test_offset_tumbling_golden(spark):
    df = spark.createDataFrame([(5,), (6,)], "t long")
    out = W.assign_windows(df, F.col("t") * 1_000_000, 5, offset_seconds=1).collect()
    assert sorted((r.window_start.second, r.window_end.second) for r in out) == [(1, 6), (6, 11)]


def test_window_top_n_golden(spark):
    pairs = [(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (11, 2)]
    df = spark.createDataFrame([(i + 1, "s", t, v) for i, (t, v) in enumerate(pairs)], "seq long, id string, ts long, vc int")
    from rivulet.operators.topn import window_top_n

    got = {}
    for r in window_top_n(df, block_rows=2).collect():
        got.setdefault(r.window_end.second, []).append((r.rank, r.vc, r["count"]))
    assert sorted(got[5]) == [(1, 1, 2), (2, 2, 1)]
    assert sorted(got[10]) == [(1, 3, 3), (2, 1, 2)]
    assert sorted(got[15]) == [(1, 3, 3), (2, 2, 1)]
    assert sorted(got[20]) == [(1, 2, 1)]
