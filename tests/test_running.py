"""Running jobs: reference SQL, small goldens, and block cuts that must not change results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rivulet.plans import running_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.rolling_sum, J.RUNNING_LEVEL_SUM_WITH_FIRST_TS_SQL),
    (J.rolling_min_max, J.RUNNING_MIN_MAX_LEVEL_SQL),
    (J.rolling_min_max_by, J.RUNNING_ARG_MAX_MIN_ROWS_SQL),
    (J.rolling_reduce, J.RUNNING_REDUCE_LAST_TS_AND_SUM_SQL),
    (J.running_total, J.RUNNING_TOTAL_LEVEL_SQL),
    (J.running_average, J.RUNNING_AVERAGE_LEVEL_SQL),
    (J.running_top_values, J.RUNNING_THREE_LARGEST_LEVELS_SQL),
    (J.running_histogram, J.RUNNING_LEVEL_HISTOGRAM_SQL),
    (J.jump_alerts, J.LEVEL_JUMPS_OVER_TEN_SQL),
    (J.last_value_with_ttl, J.FRESH_STORED_HIGH_LEVEL_SQL),
    (J.partition_row_counter, J.RUNNING_ROWS_PER_CHANNEL_SQL),
    (J.aggregate_changelog, J.RUNNING_TOTAL_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_with_many_blocks(spark, odd, job, sql):
    # Blocks of 1,000 seq values cut every sensor's history many times.
    assert_same(job(spark, odd, block_rows=1000), odd, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_job_matches_sql_in_one_block(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def rows(spark, data, schema="seq long, id string, ts long, vc int"):
    return spark.createDataFrame(data, schema)


def _ttl_model(events, ttl=5, refresh_on_read=True):
    """Sequential model of one key's stored value with expiry."""
    stored, touch, out = None, None, []
    for clock, vc in events:
        if stored is not None and clock - touch < ttl:
            out.append(stored)
            if refresh_on_read:
                touch = clock
        else:
            out.append(None)
            stored = None
        if vc is not None and vc > 10:
            stored, touch = vc, clock
    return out
