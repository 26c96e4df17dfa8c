"""Inputs at the edge of what records, clocks and counters accept, on small made-up rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from rivulet.operators.lateness import idle_source_report
from rivulet.operators.transforms import parse_readings
from rivulet.plans.sensors import source_collection
from rivulet.plans.text_jobs import running_word_counts, word_count_file
from rivulet.sinks import files
from rivulet.sources import text


@pytest.mark.parametrize("line", ["s1,1,5\r", "s1,1,5\n", "s1,1\r,5", "s1,1 ,5", "s1,+1,5"])
def test_fields_with_line_ends_or_signs_are_rejected(spark, line):
    row = parse_readings(spark.createDataFrame([(line,)], "value string")).first()
    assert row["reason"] is not None and row["vc"] is None


def test_lines_with_breaks_and_backslashes_come_back_whole(spark, scratch_dir):
    lines = ["a\nb,1,2", "a\r\nb", "\\n", "\\\\\n\\", "plain", ""]
    rows = spark.createDataFrame([("2026-03-02 01", x) for x in lines], "bucket string, line string")
    files.write_hourly_lines(rows, f"{scratch_dir}/lines")
    assert sorted(r["line"] for r in files.read_hourly_lines(spark, f"{scratch_dir}/lines").collect()) == sorted(lines)


def test_text_files_are_read_line_by_line(spark, scratch_dir):
    """The same lines and paths from files read whole and from a watched folder."""
    spark.createDataFrame([("a b",), ("",), ("c",)], "value string").write.text(f"{scratch_dir}/in")
    whole = text.text_lines(spark, f"{scratch_dir}/in")
    stream = text.text_line_stream(spark, f"{scratch_dir}/in", 1).writeStream.option("checkpointLocation", f"{scratch_dir}/c")
    stream.format("parquet").option("path", f"{scratch_dir}/out").trigger(availableNow=True).start().awaitTermination()
    assert sorted(spark.read.parquet(f"{scratch_dir}/out").collect()) == sorted(whole.collect())
    assert {r["value"] for r in whole.collect()} == {"a b", "", "c"}


def test_idle_report_with_an_input_that_starts_in_the_last_minute(spark):
    rows = [(1, 100, datetime(2026, 3, 2, 0, 0, 30)), (1, 200, datetime(2026, 3, 2, 0, 2, 10)), (2, 200, datetime(2026, 3, 2, 0, 2, 20))]
    arrived = spark.createDataFrame(rows, "channel int, ts bigint, arrived timestamp")
    assert {r["channel"] for r in idle_source_report(arrived).collect()} == {1}
    assert idle_source_report(arrived.where("ts = 200")).count() == 0


def test_largest_level_falls_in_the_last_band(spark, scratch_dir):
    rows = spark.createDataFrame([(2147483647,), (5,)], "vc int")
    rows.selectExpr("1L seq", "'s1' id", "1L ts", "vc", "0 channel", "timestamp_seconds(1) arrived").write.parquet(
        f"{scratch_dir}/readings.parquet"
    )
    assert {r["band"]: r["readings"] for r in source_collection(spark, scratch_dir).collect() if r["readings"]} == {"low": 1, "spike": 1}


def test_running_word_count_over_a_line_of_more_than_a_million_words(spark):
    n = (1 << 20) + 3
    tokens = spark.range(n + 2).selectExpr(f"if(id < {n}, 0L, 1L) line_id", f"int(id % {n}) pos", "'a' token")
    counted = running_word_counts(tokens)
    assert sorted(r["count"] for r in counted.where("line_id = 1").collect()) == [n + 1, n + 2]


def test_word_counts_are_read_from_their_file(spark, small):
    assert word_count_file(spark, small).inputFiles()
