"""Structured Streaming jobs: stream forms of the table operators, with checkpoints.

Progress (source offsets or seen files) and operator state live in the
checkpoint folder, so a stopped query restarts where it left off. Outputs are
written so that a replayed micro-batch cannot duplicate them: the file sink
records each batch's files in its log, and complete-mode results are written
to one folder per batch id, overwritten if the batch replays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import space_tokens
from rivulet.operators.running import running_total
from rivulet.session import qualified
from rivulet.streaming.staged import Earlier

#: An order value below that of any row.
BEFORE_ALL = -(1 << 62)


def folder_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """New files of ``path`` as a stream, each micro-batch taking up to ``files_per_batch`` files."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def versioned_writer(output: str):
    """A ``foreachBatch`` function writing each batch's full result to ``output/v=<batch id>``.

    Overwriting the batch's own folder makes a replay idempotent; readers take
    the newest complete version (``latest_version``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/v={batch_id:012d}")

    return write


def latest_version(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete version written by ``versioned_writer``."""
    versions = spark.read.parquet(output).select(F.max("v").alias("v")).scalar()
    return spark.read.parquet(output).where(F.col("v") == versions).drop("v")


def running_token_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Running single-space token counts; on a stream, an updated count per batch."""
    tokens = lines.select(F.explode(space_tokens(F.col(text))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def token_count_updates(batch: DataFrame, earlier: Earlier, text: str = "value") -> dict[str, DataFrame]:
    """A step that emits the new count of every token that a micro-batch holds.

    ``updates`` has token and count for the batch's tokens; ``counts``, the state, for all.
    """
    new = running_token_counts(batch, text)
    both = earlier("counts", "token string, count bigint").withColumn("new", F.lit(False)).unionByName(
        new.withColumn("new", F.lit(True))
    )
    counts = both.groupBy("token").agg(F.sum("count").alias("count"), F.bool_or("new").alias("new"))
    counts = earlier.hold(counts)
    return {"updates": counts.where("new").drop("new"), "counts": counts.drop("new")}


def start_token_counts(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 10
) -> StreamingQuery:
    """Start the resumable word count: state and progress in ``checkpoint``, results in ``output``."""
    writer = (
        running_token_counts(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_writer(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def save_point(checkpoint: str, name: str) -> str:
    """Copy a stopped query's checkpoint to the named save point ``<checkpoint>.savepoint-<name>``.

    A query restarted on the copy resumes from the moment of the copy. The files are
    listed here and copied by Spark tasks.
    """
    spark = SparkSession.active()
    source = qualified(spark, checkpoint.rstrip("/"))
    store, root = fs.FileSystem.from_uri(source)
    found = store.get_file_info(fs.FileSelector(root, recursive=True))
    files = [(f.path[len(root) :],) for f in found if f.is_file]
    target = f"{source}.savepoint-{name}"

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, old = fs.FileSystem.from_uri(source)
        _, new = fs.FileSystem.from_uri(target)
        for batch in batches:
            for file in batch["file"].to_pylist():
                there.create_dir((new + file).rpartition("/")[0], recursive=True)
                fs.copy_files(old + file, new + file, source_filesystem=there, destination_filesystem=there)
            yield batch

    names = spark.createDataFrame(files, "file string")
    names.mapInArrow(copy, "file string").write.format("noop").mode("overwrite").save()
    return target


def relay_records(records: DataFrame) -> DataFrame:
    """The relayed shape: source position plus unchanged key and value."""
    return records.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value"
    )


def start_relay(records: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Copy a record stream to the target folder through the checkpointed file sink.

    The sink commits each batch's files together with the batch's source
    offsets; a restarted query replays uncommitted batches into the same log
    entry, and readers of ``target`` see committed files only.
    """
    writer = relay_records(records).writeStream.format("parquet").option("path", target).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_ingest(
    parsed: DataFrame, table: str, quarantine: str, checkpoint: str, keep: list[str], available_now: bool = True
) -> StreamingQuery:
    """Split a parsed stream into typed rows and rejects, both appended through one checkpoint.

    Both outputs are written in the same ``foreachBatch`` call, one folder per
    batch id, so a replayed batch overwrites its own files instead of adding
    rows twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                f"{table}/batch={batch_id:012d}"
            )
            batch.where(F.col("reason").isNotNull()).select(*keep, "reason").write.mode("overwrite").parquet(
                f"{quarantine}/batch={batch_id:012d}"
            )
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def per_row_watermark_writer(
    output: str,
    marks: str,
    job: Callable[[DataFrame, int | None], DataFrame],
    event_seconds: str = "ts",
    keep: Callable[[DataFrame], DataFrame] | None = None,
):
    """A ``foreachBatch`` function giving every row the watermark in force at its arrival.

    ``marks`` holds one row per committed batch id with the largest event time
    seen up to that batch. A batch's rows get ``max(earlier batches)`` combined
    with the running maximum inside the batch, which is exactly the per-row
    watermark when each batch's ``seq`` values follow the previous ones.
    ``job(batch, prior_max_ts)`` is the table operator to run (late rows, the
    watermark audit); its result goes to ``output/batch=<id>`` and a replayed
    batch overwrites its own files and mark. ``keep`` selects the rows whose
    event time advances the watermark (default: non-null event time).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = None
        try:
            seen = spark.read.parquet(marks).where(F.col("batch_id") < batch_id)
            prior = seen.agg(F.max("max_ts")).first()[0]
        except AnalysisException:
            prior = None
        batch.persist()
        try:
            job(batch, prior).write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")
            advancing = keep(batch) if keep else batch.where(F.col(event_seconds).isNotNull())
            top = advancing.agg(F.max(F.col(event_seconds).cast("long")).alias("m")).first()["m"]
            newest = top if prior is None else (prior if top is None else max(prior, top))
            mark = spark.createDataFrame([(int(batch_id), newest)], "batch_id BIGINT, max_ts BIGINT")
            mark.write.mode("overwrite").parquet(f"{marks}/b={batch_id:012d}")
        finally:
            batch.unpersist()

    return write


def start_per_row_watermark(
    stream: DataFrame, output: str, marks: str, checkpoint: str, job, keep=None, available_now: bool = True
) -> StreamingQuery:
    """Start a stream whose batches run ``job`` under the exact per-row watermark."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        per_row_watermark_writer(output, marks, job, keep=keep)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def running_total_writer(output: str, totals: str, key: str = "id", order: str = "seq", value: str = "vc"):
    """A ``foreachBatch`` function for running totals that split a hot key over many tasks.

    The totals up to a batch are kept in ``totals/v=<batch id>``. The next batch takes
    them as each key's first row and runs the blocked scan of the table form, whose
    rows go to ``output/batch=<id>``. A replayed batch overwrites its own files. Rows
    equal the table form if a key's ``order`` rises from batch to batch. A new query
    needs new folders, since its batches count from zero.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(order, key, F.col(value).cast("long").alias(value)).dropna(subset=[key, value])
        if batch_id > 0:
            earlier = batch.sparkSession.read.schema(rows.select(key, value).schema).parquet(f"{totals}/v={batch_id - 1:012d}")
            rows = rows.unionByName(earlier.withColumn(order, F.lit(BEFORE_ALL)))
        done = running_total(rows, key, order, value).where(F.col(order) > BEFORE_ALL)
        done.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")
        rows.groupBy(key).agg(F.sum(value).alias(value)).write.mode("overwrite").parquet(f"{totals}/v={batch_id:012d}")

    return write


def top_values_writer(output: str, n: int = 2, value: str = "vc"):
    """A ``foreachBatch`` function keeping the ``n`` largest positive values seen so far.

    Each batch's own top ``n`` is a distributed take-ordered; it is merged with
    the stored top ``n`` of the previous batch (``n`` rows) and written as the
    version of this batch id, so a replayed batch rewrites the same version.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mine = batch.where(F.col(value) > 0).select(value).orderBy(F.desc(value)).limit(n)
        try:
            earlier = spark.read.parquet(output).where(F.col("v") < batch_id)
            newest = earlier.agg(F.max("v")).first()[0]
            if newest is not None:
                mine = mine.unionByName(earlier.where(F.col("v") == newest).select(value))
        except AnalysisException:
            pass
        top = mine.orderBy(F.desc(value)).limit(n)
        ranked = top.select(F.row_number().over(Window.orderBy(F.desc(value))).cast("int").alias("rank"), value)
        ranked.write.mode("overwrite").parquet(f"{output}/v={batch_id:012d}")

    return write


def arrival_timers_writer(fired: str, pending: str, delay_seconds: int = 5, key: str = "id", clock: str = "arrived"):
    """A ``foreachBatch`` function for per-key arrival-clock timers that survive restarts.

    Each reading sets a timer ``clock + delay`` for its key. Timers not yet fired
    are kept in ``pending/v=<batch id>``; a batch adds its own timers, fires those
    its arrivals reach (the first reading at or after the deadline, found with
    the table as-of operator) into ``fired/batch=<id>`` and carries the rest.
    With the arrival clock rising across batches this equals the table job.
    """
    from rivulet.operators.lateness import next_at_or_after

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(key).isNotNull()).select("seq", key, F.unix_micros(F.col(clock)).alias("_us"))
        timers = rows.select(key, (F.col("_us") + delay_seconds * 1_000_000).alias("_deadline"))
        try:
            earlier = spark.read.parquet(pending).where(F.col("v") < batch_id)
            newest = earlier.agg(F.max("v")).first()[0]
            if newest is not None:
                timers = timers.unionByName(earlier.where(F.col("v") == newest).select(key, "_deadline"))
        except AnalysisException:
            pass
        timers = timers.distinct()
        records = rows.groupBy("_us").agg(F.min("seq").alias("_at"))
        found = next_at_or_after(timers, "_deadline", records, "_us", "_at", "fired_after_seq").persist()
        try:
            found.where(F.col("fired_after_seq").isNotNull()).select(
                key, F.timestamp_micros("_deadline").alias("deadline"), "fired_after_seq"
            ).write.mode("overwrite").parquet(f"{fired}/batch={batch_id:012d}")
            found.where(F.col("fired_after_seq").isNull()).select(key, "_deadline").write.mode("overwrite").parquet(
                f"{pending}/v={batch_id:012d}"
            )
        finally:
            found.unpersist()

    return write


def arrival_timer_results(spark: SparkSession, fired: str, pending: str, key: str = "id") -> DataFrame:
    """Fired timers plus the timers still pending after the newest batch (fired_after_seq null)."""
    done = spark.read.parquet(fired).drop("batch")
    newest = spark.read.parquet(pending).agg(F.max("v")).first()[0]
    waiting = spark.read.parquet(pending).where(F.col("v") == newest).select(
        key, F.timestamp_micros("_deadline").alias("deadline"), F.lit(None).cast("long").alias("fired_after_seq")
    )
    return done.unionByName(waiting)
