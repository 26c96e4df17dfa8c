"""Sensor reports and the streamed tables of settlements, fair clicks and history, against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators.lateness import tumbling_bounds
from rivulet.plans import report_jobs
from rivulet.streaming import clicks, history
from rivulet.tables import load, readings
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sensor_day_report(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(report_jobs.sensor_day_report(spark, folder), folder, report_jobs.SENSOR_DAYS_SQL)


def test_corrections_replace_windows_in_the_published_table(spark, small, scratch_dir):
    rows = readings(spark, small)
    table = f"{scratch_dir}/windows"
    assert_same(report_jobs.correct_windows(rows, table), small, report_jobs.CORRECTED_WINDOWS_SQL)
    start, _ = tumbling_bounds(F.col("ts"), 10)
    want = rows.where("id IS NOT NULL AND ts IS NOT NULL").groupBy("id", F.timestamp_seconds(start).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("vc").cast("long")).alias("vc_sum")
    )
    got = spark.read.parquet(table).drop("hour")
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def stepped(rows, order, cuts, write):
    """Hand rows to a micro-batch writer in several cuts, each of them twice, as after a failure."""
    bounds = [None, *[rows.agg(F.percentile(order, c)).first()[0] for c in cuts], None]
    for batch_id, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = rows if low is None else rows.where(F.col(order) > low)
        part = part if high is None else part.where(F.col(order) <= high)
        write(part, batch_id)
        write(part, batch_id)


@pytest.mark.parametrize("cuts", [[], [0.2, 0.7]], ids=["whole", "cut"])
def test_history_counts_each_source(spark, small, scratch_dir, cuts):
    lines = load(spark, small, "sensor_lines").selectExpr("'file' source", "string(line_id) position", "value line")
    records = load(spark, small, "topic_records").where("topic = 'sensor-csv' AND value IS NOT NULL")
    records = records.selectExpr("'broker' source", "concat_ws(':', partition, offset) position", "string(value) line")
    typed = readings(spark, small).selectExpr("'stream' source", "string(seq) position", "id", "ts", "vc")
    rows = typed.unionByName(lines.unionByName(records), allowMissingColumns=True)
    stepped(rows.withColumn("place", F.xxhash64("position") % 1000), "place", cuts, history.history_writer(scratch_dir))
    assert_same(history.history(spark, scratch_dir), small, history.READING_HISTORY_SQL)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    counts = [f"sum({s}_rows)" for s in history.SOURCES]
    kept = history.history(spark, scratch_dir).selectExpr(*counts).first()
    assert rejected.count() + kept[1] + kept[2] == lines.count() + records.count()


def test_a_busy_day_of_history_is_not_gathered_in_one_task(spark, scratch_dir):
    """However large a part is, its rows are read where they lie and not moved to one task by part."""
    rows = spark.range(50).selectExpr("'stream' source", "string(id) position", "'s1' id", "id ts", "1 vc", "string(null) line")
    history.history_writer(scratch_dir)(rows, 0)
    history.history_writer(scratch_dir)(rows, 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = history.history(spark, scratch_dir)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.where("stream_rows = 2").count() == found.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
