"""Log reports against reference SQL."""

from __future__ import annotations

import pytest

from rivulet.operators.lateness import delay_costs
from rivulet.plans import audit_jobs as A
from rivulet.plans import lateness_jobs as L
from tests.oracle import assert_same

CASES = [
    (A.broker_topic_audit, A.TOPIC_PARTITIONS_SQL),
    (A.order_funnel_hourly, A.ORDER_FUNNEL_SQL),
    (A.ad_reach_hourly, A.AD_REACH_SQL),
    (A.login_break_ins, A.LOGINS_AFTER_FAILURES_SQL),
    (L.watermark_delay_costs, L.WATERMARK_DELAY_COSTS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, request, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), folder, sql)


def test_delays_cost_nothing_without_readings(spark):
    none = spark.createDataFrame([], "seq long, id string, ts long")
    assert [tuple(r) for r in delay_costs(none, delays=(0, 5)).collect()] == [(0, 0, 0, 0, 0), (5, 0, 0, 0, 0)]
