"""Plan checks: native jobs stay in the JVM, scans read only what they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators.prefix import global_running_max
from rivulet.plans import click_jobs, lateness_jobs, running_jobs, sensors, text_jobs, window_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = [
    sensors.filter_rows,
    sensors.grouped_sum,
    sensors.readings_dedup,
    sensors.udf_scalar_hash,
    running_jobs.running_total,
    running_jobs.running_top_values,
    window_jobs.window_top_n,
    window_jobs.window_session,
    click_jobs.ad_click_top_ads,
    text_jobs.tokenize,
    text_jobs.udtf_lateral_inner,
    text_jobs.udtf_lateral_left,
]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_no_python_in_native_jobs(spark, small, job):
    text = plan(job(spark, small))
    assert "EvalPython" not in text and "PythonUDTF" not in text


def test_filter_is_pushed_and_columns_pruned(spark, small):
    text = plan(sensors.filter_rows(spark, small))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,s1)]" in text
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in text


def test_running_scan_partitions_windows_by_key_and_block(spark, small):
    text = plan(running_jobs.running_total(spark, small))
    assert "hashpartitioning(id#" in text and "_blk" in text


def test_left_lateral_join_is_a_generator(spark, small):
    text = plan(text_jobs.udtf_lateral_left(spark, small))
    assert "Generate inline" in text and "Join" not in text


def test_running_maximum_keeps_blocks_in_tasks_of_their_own(spark):
    """Merged by their compressed size, partitions of short rows would need much memory in one task."""
    rows = spark.range(1000).selectExpr("id seq", "id ts")
    found = global_running_max(rows, "seq", F.col("ts"), "top", block_rows=10)
    assert found.select("top", F.spark_partition_id().alias("task")).groupBy("task").count().count() > 1


def test_windows_of_delay_costs_are_grouped_in_separate_tasks(spark, small):
    assert re.search(r"hashpartitioning\(id#\d+, _end#\d+L, 8\), REPARTITION_BY_NUM", plan(lateness_jobs.watermark_delay_costs(spark, small)))


def test_top_ads_group_clicks_before_windows_are_expanded(spark, small):
    """No grouping may follow the expansion, which makes up to 12 rows of each."""
    text = plan(click_jobs.ad_click_top_ads(spark, small))
    assert "Generate inline" in text and "Aggregate" not in text[: text.index("Generate inline")]
