"""Payment, click, login and text jobs against reference SQL, plus goldens."""

from __future__ import annotations

import pytest
from rivulet.operators import joins as J
from rivulet.plans import click_jobs as C
from rivulet.plans import payment_jobs as P
from rivulet.plans import text_jobs as T
from tests.oracle import assert_same

CASES = [
    (P.join_full_history, P.PAYMENT_RECEIPT_PAIRS_SQL),
    (P.join_window, P.SAME_WINDOW_PAYMENT_RECEIPT_PAIRS_SQL),
    (P.join_interval, P.NEARBY_PAYMENT_RECEIPT_PAIRS_SQL),
    (P.join_interval_late, P.INTERVAL_JOIN_WITH_LATE_SIDES_SQL),
    (P.payment_reconciliation, P.PAYMENT_RECONCILIATION_SQL),
    (P.order_pay_timeouts, P.ORDER_PAYMENT_STATUS_SQL),
    (C.ad_click_province_counts, C.HOURLY_CLICKS_PER_PROVINCE_SQL),
    (C.ad_click_top_ads, C.TOP_ADS_PER_PROVINCE_HOUR_SQL),
    (C.ad_click_abuse_users, C.DAILY_CLICK_ABUSE_SQL),
    (C.login_fail_bursts, C.FAILED_LOGIN_BURSTS_SQL),
    (T.tokenize, T.LOWER_CASE_WORD_TOKENS_SQL),
    (T.word_count_file, T.WORD_COUNTS_SQL),
    (T.word_count_stream, T.SPACE_TOKEN_COUNTS_SQL),
    (T.word_count_windowed, T.WINDOWED_WHITESPACE_TOKEN_COUNTS_SQL),
    (T.udtf_lateral_inner, T.SPACE_SPLIT_WORDS_WITH_LENGTH_SQL),
    (T.udtf_lateral_left, T.SPACE_SPLIT_WORDS_KEEPING_EMPTY_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_interval_and_window_join_goldens(spark):
    left = spark.createDataFrame([("a", 9)], "k string, lt long")
    right = spark.createDataFrame([("a", t) for t in (1, 7, 11, 12)], "k string, rt long")
    win = sorted(r.rt for r in J.window_join(left, right, "k", "lt", "rt", 10).collect())
    assert win == [1, 7]
    near = sorted(r.rt for r in J.interval_join(left, right, "k", "lt", "rt", -2, 2, bucket=4).collect())
    assert near == [7, 11]


def test_asof_threshold_is_the_same_for_any_block_and_tests_no_rule_pairs(spark, odd):
    from pyspark.sql import functions as F

    data = spark.read.parquet(f"{odd}/readings.parquet").where(F.col("vc").isNotNull()).select("seq", "vc", "arrived")
    rules = spark.read.parquet(f"{odd}/threshold_rules.parquet")
    small = J.asof_threshold(data, rules)
    scan = J.asof_threshold(data, rules, block_micros=600_000_000)
    assert small.exceptAll(scan).count() == 0 and scan.exceptAll(small).count() == 0
    assert "BroadcastNestedLoopJoin" not in scan._jdf.queryExecution().executedPlan().toString()


def test_asof_threshold_goldens(spark):
    from pyspark.sql import functions as F

    data = spark.createDataFrame([(1, 3, 1), (2, 5, 3), (3, 6, 4)], "seq long, vc int, t long").withColumn(
        "arrived", F.timestamp_seconds("t")
    )
    rules = spark.createDataFrame([(1, 5, 2), (2, None, 3)], "rule_id long, threshold int, t long").withColumn(
        "issued", F.timestamp_seconds("t")
    )
    out = J.asof_threshold(data.drop("t"), rules.drop("t"))
    assert sorted((r.seq, r.threshold) for r in out.collect()) == [(1, 0), (2, 5), (3, 5)]
