"""Ingest, JSON export, sink and layout jobs: reference SQL, round trips and laws."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from rivulet.plans import layout_jobs as LJ
from rivulet.sinks.files import read_hourly_lines, write_hourly_lines
from tests.oracle import assert_same, duck


def test_repartition_by_key_law(spark, odd):
    out = LJ.repartition_by_key(spark, odd, 8)
    assert out.count() == spark.read.parquet(f"{odd}/readings.parquet").count()
    per_key = out.groupBy("id").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert out.where("partition < 0 or partition >= 8").count() == 0


def test_repartition_evenly_law(spark, odd):
    out = LJ.repartition_evenly(spark, odd, 8)
    total = out.count()
    sizes = [r["count"] for r in out.groupBy("partition").count().collect()]
    assert len(sizes) == 8 and all(0.9 * total / 8 <= s <= 1.1 * total / 8 for s in sizes)
    hot = out.join(spark.read.parquet(f"{odd}/readings.parquet").where("id = 's1'").select("seq"), "seq")
    assert hot.select("partition").distinct().count() == 8


@pytest.mark.parametrize("mode", ["modulo", "first"])
def test_repartition_by_expression_places_exactly(spark, odd, mode):
    out = LJ.repartition_by_expression(spark, odd, 2, mode)
    expected = F.pmod("channel", F.lit(2)) if mode == "modulo" else F.lit(0)
    assert out.where(F.col("partition") != expected).count() == 0
    _, n = duck(odd, "SELECT count(*) FROM readings")
    assert out.count() == n[0][0]


def test_a_writer_task_that_runs_twice_leaves_its_rows_once(spark, scratch_dir):
    from rivulet.session import qualified
    from rivulet.sinks.custom import JsonLinesWriter, run_writer

    out = qualified(spark, f"file:{scratch_dir}/out")
    rows = spark.range(0, 20, 1, 20)
    for _ in range(2):
        run_writer(rows, lambda: JsonLinesWriter(out), epoch_id=3)
    assert sorted(r.id for r in spark.read.json(out).collect()) == list(range(20))
    run_writer(rows, lambda: JsonLinesWriter(out))
    assert spark.read.json(out).count() == 40


def test_map_with_setup_runs_teardown_on_failure(spark, scratch_dir):
    from pyspark.sql.utils import PythonException

    from rivulet.operators.transforms import map_with_setup

    def boom(batch, resource, task):
        raise ValueError("made-up failure for the test")

    mark = f"{scratch_dir}/torn-down"
    df = spark.range(10).withColumnRenamed("id", "seq")
    with pytest.raises(PythonException):
        map_with_setup(df, boom, "seq long", setup=lambda t: t, teardown=lambda r: open(mark, "w").close()).collect()
    assert os.path.exists(mark)


def test_jobs_format_times_in_utc_whatever_the_session_zone(spark, odd):
    from rivulet.plans import window_jobs as WJ

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    got = WJ.window_aggregate_labelled(spark, odd)
    assert_same(got, odd, WJ.LABELLED_ARRIVAL_WINDOW_TOTALS_SQL)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
