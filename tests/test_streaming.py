"""Stream forms: replayed files give the table results; restarts neither lose nor repeat."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet.operators import transforms
from rivulet.plans import text_jobs
from rivulet.session import qualified
from rivulet.streaming import jobs
from rivulet.streaming.processors import ROCKSDB_PROVIDER, running_total_stream

READING = "seq long, id string, ts long, vc int"


def _write_batches(spark, rows_per_batch, path, schema=READING):
    for rows in rows_per_batch:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _run(query):
    query.awaitTermination()
    return query


def test_running_total_stream_equals_table(spark, scratch_dir):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    batches = [
        [(1, "s1", 1, 5), (2, "s2", 1, 3), (3, "s1", 2, None)],
        [(4, "s1", 3, 7), (5, None, 3, 1), (6, "s2", 4, -2)],
        [(7, "s1", 5, 2000000000), (8, "s1", 6, 2000000000)],
    ]
    src = f"{scratch_dir}/src"
    _write_batches(spark, batches, src)
    stream = spark.readStream.schema(READING).option("maxFilesPerTrigger", 1).parquet(src)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _run(
        running_total_stream(stream).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, "s1", 5), (2, "s2", 3), (4, "s1", 12), (6, "s2", 1), (7, "s1", 2000000012), (8, "s1", 4000000012)]


def test_stateless_transforms_on_a_stream(spark, scratch_dir):
    rows = [(1, "s1", 1, 1), (2, "s2", 2, 2), (3, "S1", 3, 3), (4, None, 4, 4)]
    src = f"{scratch_dir}/src"
    _write_batches(spark, [rows[:2], rows[2:]], src)
    stream = spark.readStream.schema(READING).parquet(src)
    routed = transforms.route(stream)
    q = routed.writeStream.format("memory").queryName("routed_stream").trigger(availableNow=True).start()
    _run(q)
    got = sorted((r.seq, r.route) for r in spark.table("routed_stream").collect())
    assert got == [(1, "s1"), (2, "s2"), (3, "main"), (4, "main")]


def test_sql_on_a_streaming_view_is_append_only(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _write_batches(spark, [[(1, "s1", 1, 1), (2, "s1", 3, 2)], [(3, "s2", 5, 3), (4, "s3", None, 4)]], src)
    spark.readStream.schema(READING).parquet(src).createOrReplaceTempView("readings_stream_view")
    selected = spark.sql("SELECT seq, id, ts, vc FROM readings_stream_view WHERE ts > 2")
    q = selected.writeStream.outputMode("append").format("memory").queryName("sql_stream").trigger(availableNow=True).start()
    _run(q)
    assert sorted(r.seq for r in spark.table("sql_stream").collect()) == [2, 3]


def test_running_totals_carry_over_batches_and_replays(spark, scratch_dir):
    batches = [
        [(1, "s1", 1, 5), (2, "s2", 1, 3), (3, "s1", 2, None)],
        [(4, "s1", 3, 7), (5, None, 3, 1)],
        [(6, "s2", 4, -2), (7, "s1", 5, 2000000000), (8, "s1", 6, 2000000000)],
    ]
    out = f"{scratch_dir}/out"
    write = jobs.running_total_writer(out, f"{scratch_dir}/totals")
    for at in (0, 1, 1, 2, 2):
        write(spark.createDataFrame(batches[at], READING), at)
    got = sorted((r.seq, r.id, r.vc_total) for r in spark.read.parquet(out).collect())
    assert got == [(1, "s1", 5), (2, "s2", 3), (4, "s1", 12), (6, "s2", 1), (7, "s1", 2000000012), (8, "s1", 4000000012)]


def test_resumable_counts_restart_from_save_point(spark, scratch_dir):
    # Made-up lines for the test, with double, leading and trailing spaces.
    first = [(1, "a b  a"), (2, " b")]
    second = [(3, "a "), (4, ""), (5, "   ")]
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = "line_id long, value string"
    _write_batches(spark, [first], src, schema)
    _run(jobs.start_token_counts(jobs.folder_stream(spark, src, schema, files_per_batch=1), out, ckpt))
    saved = jobs.save_point(ckpt, "one")
    _write_batches(spark, [second], src, schema)
    _run(jobs.start_token_counts(jobs.folder_stream(spark, src, schema, files_per_batch=1), out, saved))
    got = {r.token: r["count"] for r in jobs.latest_version(spark, out).collect()}
    table = {r.token: r["count"] for r in text_jobs.space_token_counts(spark.createDataFrame(first + second, schema)).collect()}
    assert got == table == {"a": 3, "b": 2, "": 3}


def test_relay_copies_each_record_once_across_restart(spark, scratch_dir):
    schema = "key binary, value binary, topic string, partition int, offset long"
    recs = [(b"k", b"v%d" % i, "t", i % 2, i) for i in range(10)] + [(None, None, "t", 0, 99)]
    src, target, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/target", f"{scratch_dir}/ckpt"
    _write_batches(spark, [recs[:5]], src, schema)
    _run(jobs.start_relay(jobs.folder_stream(spark, src, schema, files_per_batch=1), target, ckpt))
    _run(jobs.start_relay(jobs.folder_stream(spark, src, schema, files_per_batch=1), target, ckpt))
    _write_batches(spark, [recs[5:]], src, schema)
    _run(jobs.start_relay(jobs.folder_stream(spark, src, schema, files_per_batch=1), target, ckpt))
    got = sorted((r.source_partition, r.source_offset) for r in spark.read.parquet(target).collect())
    assert got == sorted((r[3], r[4]) for r in recs)


def test_stream_ingest_picks_up_new_files_once(spark, scratch_dir):
    # Made-up sensor lines for the test, including rejected ones.
    lines_dir = f"{scratch_dir}/lines"
    os.makedirs(lines_dir)
    with open(f"{lines_dir}/a.csv", "w") as f:
        f.write("id,ts,vc\ns1,1,5\ns2,2,x\n")
    table, quarantine, ckpt = f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/ckpt"

    def run():
        lines = spark.readStream.schema("value STRING").text(lines_dir)
        _run(jobs.start_ingest(transforms.parse_readings(lines), table, quarantine, ckpt, ["value"]))

    run()
    with open(f"{lines_dir}/b.csv", "w") as f:
        f.write("s3,3,7\n,4,4\n")
    run()
    run()
    valid = sorted((r.id, r.ts, r.vc) for r in spark.read.parquet(table).collect())
    rejected = sorted(r.value for r in spark.read.parquet(quarantine).collect())
    assert valid == [("s1", 1, 5), ("s3", 3, 7)]
    assert rejected == [",4,4", "id,ts,vc", "s2,2,x"]


def test_word_count_files_round_trip(spark, scratch_dir):
    # Made-up text for the test.
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.txt", "w") as f:
        f.write("Hello world\nhello, WORLD!\n")
    with open(f"{scratch_dir}/in/b.txt", "w") as f:
        f.write("Véla\n")
    text_jobs.word_count_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    got = sorted(r.value for r in spark.read.text(f"{scratch_dir}/out").collect())
    assert got == ["hello: 2", "la: 1", "v: 1", "world: 2"]
    assert spark.read.text(f"{scratch_dir}/out").where(~F.col("value").contains(": ")).count() == 0


def _memory_run(df, name, mode="append"):
    q = df.writeStream.outputMode(mode).format("memory").queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def test_windowed_stream_totals_and_top_n(spark, scratch_dir):
    from rivulet.streaming import windows as SW

    # Times in seconds; the far-future row closes every earlier window and is left out.
    pairs = [(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (11, 2), (1000, 9)]
    rows = [(i + 1, "s", t, v) for i, (t, v) in enumerate(pairs)]
    src = f"{scratch_dir}/src"
    _write_batches(spark, [rows[:4], rows[4:7], rows[7:]], src)
    stream = SW.event_time(spark.readStream.schema(READING).option("maxFilesPerTrigger", 1).parquet(src))
    _memory_run(SW.windowed_totals_stream(stream, "10 seconds"), "tumbling_stream")
    got = sorted((r.window_start.second, r.rows, r.vc_sum) for r in spark.table("tumbling_stream").collect())
    assert got == [(0, 6, 13), (10, 1, 2)]
    stream = SW.event_time(spark.readStream.schema(READING).option("maxFilesPerTrigger", 1).parquet(src))
    _memory_run(SW.window_top_n_stream(stream), "top_stream")
    got = {}
    for r in spark.table("top_stream").collect():
        got.setdefault(r.window_end.second, []).append((r.rank, r.vc, r["count"]))
    assert sorted(got[5]) == [(1, 1, 2), (2, 2, 1)]
    assert sorted(got[10]) == [(1, 3, 3), (2, 1, 2)]
    assert sorted(got[15]) == [(1, 3, 3), (2, 2, 1)]


def test_interval_join_stream(spark, scratch_dir):
    from rivulet.streaming import windows as SW

    lsrc, rsrc = f"{scratch_dir}/l", f"{scratch_dir}/r"
    _write_batches(spark, [[("a", 9), ("b", 30)]], lsrc, "k string, t long")
    _write_batches(spark, [[("a", 1), ("a", 7), ("a", 11), ("a", 12), ("b", 31), ("c", 9)]], rsrc, "k string, t long")
    left = spark.readStream.schema("k string, t long").parquet(lsrc).withColumn("lt", F.timestamp_seconds("t"))
    right = spark.readStream.schema("k string, t long").parquet(rsrc).withColumn("rt", F.timestamp_seconds("t"))
    joined = SW.interval_join_stream(left.drop("t"), right.drop("t"), "k", "lt", "rt")
    _memory_run(joined.select(F.col("l.k").alias("k"), F.unix_seconds("rt").alias("rt")), "join_stream")
    assert sorted(tuple(r) for r in spark.table("join_stream").collect()) == [("a", 7), ("a", 11), ("b", 31)]


def test_row_counter_stream_continues_after_restart(spark, scratch_dir):
    from rivulet.streaming.processors import row_counter_stream

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    schema = "seq long, channel int"
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        _run(
            row_counter_stream(stream).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
        )

    _write_batches(spark, [[(1, 0), (2, 1), (3, 0)]], src, schema)
    run()
    _write_batches(spark, [[(4, 0), (5, 1)], [(6, 0)]], src, schema)
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, 1), (2, 1, 1), (3, 0, 2), (4, 0, 3), (5, 1, 2), (6, 0, 4)]


def test_pay_timeout_alerts_stream(spark, scratch_dir):
    from rivulet.streaming import windows as SW

    schema = "order_id long, action string, ts long"
    src = f"{scratch_dir}/src"
    # Order 1 paid in time, 2 paid late, 3 never paid; a far-future row moves the watermark.
    _write_batches(
        spark,
        [[(1, "create", 0), (2, "create", 10), (3, " CREATE", 20), (1, "pay", 100)], [(2, "pay", 2000)], [(9, "create", 100000)]],
        src,
        schema,
    )
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    _memory_run(SW.pay_timeout_alerts_stream(stream), "timeouts")
    assert sorted(r.order_id for r in spark.table("timeouts").collect()) == [2, 3]


def test_hourly_line_stream_survives_restart(spark, scratch_dir):
    from rivulet.sinks import files as FS

    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = "seq long, id string, ts long, vc int, arrived timestamp"
    rows = spark.createDataFrame([(1, "s1", 1, 5)], "seq long, id string, ts long, vc int").withColumn(
        "arrived", F.timestamp_seconds(F.lit(1772409600))
    )
    rows.write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        lines = stream.select(FS.hour_bucket().alias("bucket"), FS.reading_line().alias("line"))
        q = (
            lines.writeStream.format("text").option("path", out).option("checkpointLocation", ckpt)
            .partitionBy("bucket").trigger(availableNow=True).start()
        )
        q.awaitTermination()

    run()
    run()
    more = spark.createDataFrame([(2, " s2", None, None)], "seq long, id string, ts long, vc int").withColumn(
        "arrived", F.timestamp_seconds(F.lit(1772413200))
    )
    more.write.mode("append").parquet(src)
    run()
    got = sorted((r.bucket, r.line) for r in FS.read_hourly_lines(spark, out).collect())
    assert got == [("2026-03-02 00", "s1,1,5"), ("2026-03-02 01", " s2,null,null")]


def _stage_by_seq(spark, folder, path, parts=3):
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    cuts = readings.select(F.percentile_approx("seq", [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = readings
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(path)
    return readings


def test_per_row_watermark_stream_equals_table(spark, small, scratch_dir):
    from rivulet.operators import lateness as L

    src = f"{scratch_dir}/src"
    readings = _stage_by_seq(spark, small, src)

    def keyed(df):
        return df.where(F.col("id").isNotNull() & F.col("ts").isNotNull())

    cases = {
        "late": (lambda b, prior: L.late_rows(b, prior_max_ts=prior), L.late_rows(readings), keyed),
        "trace": (lambda b, prior: L.watermark_trace(b, prior_max_ts=prior), L.watermark_trace(readings), None),
    }
    for name, (job, expected, keep) in cases.items():
        stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(src)
        out, marks, ckpt = f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-marks", f"{scratch_dir}/{name}-ckpt"
        _run(jobs.start_per_row_watermark(stream, out, marks, ckpt, job, keep=keep))
        got = spark.read.parquet(out).drop("batch")
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0, name


def test_top_values_stream_merges_batches(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _write_batches(spark, [[(1, "s", 1, 3), (2, "s", 2, 6)], [(3, "s", 3, 12), (4, "s", 4, -5)], [(5, "s", 5, 12)]], src)
    stream = spark.readStream.schema(READING).option("maxFilesPerTrigger", 1).parquet(src)
    _run(
        stream.writeStream.option("checkpointLocation", ckpt).foreachBatch(jobs.top_values_writer(out))
        .trigger(availableNow=True).start()
    )
    got = sorted(tuple(r) for r in jobs.latest_version(spark, out).collect())
    assert got == [(1, 12), (2, 12)]


def test_user_writer_on_a_stream(spark, scratch_dir):
    from rivulet.sinks.custom import JsonLinesWriter

    src, out, ckpt = f"{scratch_dir}/src", qualified(spark, f"{scratch_dir}/out"), f"{scratch_dir}/ckpt"
    _write_batches(spark, [[(1, "s1", 1, 1), (2, None, 2, None)], [(3, "s2", 3, 3)]], src)
    stream = spark.readStream.schema(READING).option("maxFilesPerTrigger", 1).parquet(src)
    _run(stream.writeStream.foreach(JsonLinesWriter(out)).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    got = sorted(tuple(r) for r in spark.read.schema(READING).json(out).collect())
    assert got == [(1, "s1", 1, 1), (2, None, 2, None), (3, "s2", 3, 3)]


def test_allowed_lateness_from_staged_stream_batches(spark, small, scratch_dir):
    from rivulet.operators import lateness as L

    src = f"{scratch_dir}/src"
    readings = _stage_by_seq(spark, small, src)
    staged, marks, ckpt = f"{scratch_dir}/staged", f"{scratch_dir}/marks", f"{scratch_dir}/ckpt"

    def keyed(df):
        return df.where(F.col("id").isNotNull() & F.col("ts").isNotNull())

    def classify(batch, prior):
        return L.classify_rows(batch, prior_max_ts=prior).where(F.col("class") != "late")

    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _run(jobs.start_per_row_watermark(stream, staged, marks, ckpt, classify, keep=keyed))
    got = L.window_revisions(spark.read.parquet(staged).drop("batch"))
    expected = L.allowed_lateness(readings)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_arrival_timers_stream_equals_table(spark, small, scratch_dir):
    from rivulet.operators import lateness as L

    src = f"{scratch_dir}/src"
    readings = _stage_by_seq(spark, small, src)
    fired, pending, ckpt = f"{scratch_dir}/fired", f"{scratch_dir}/pending", f"{scratch_dir}/ckpt"

    def run():
        stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(src)
        _run(
            stream.writeStream.option("checkpointLocation", ckpt).foreachBatch(jobs.arrival_timers_writer(fired, pending))
            .trigger(availableNow=True).start()
        )

    run()
    run()
    got = jobs.arrival_timer_results(spark, fired, pending)
    expected = L.timer_processing_time(readings, 5)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
