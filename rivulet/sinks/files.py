"""File sinks: text lines in one folder per hourly bucket.

Batch writes go through Spark's commit protocol, so a folder only ever shows
files of committed tasks. The streaming form uses the file sink with a
checkpoint: each micro-batch's files are listed in the sink's log when the
batch commits, Spark readers see only listed files, and a replayed batch
rewrites the same entry instead of adding lines twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_FORMAT = "yyyy-MM-dd HH"


def text_or_null(c: Column) -> Column:
    """A value in its decimal or text form, or the word null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def reading_line(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """``id,ts,vc`` with the word null for missing values."""
    return F.concat_ws(",", text_or_null(F.col(id_col)), text_or_null(F.col(ts_col)), text_or_null(F.col(vc_col)))


def hour_bucket(clock: str = "arrived") -> Column:
    """The UTC hour bucket of a timestamp, ``yyyy-MM-dd HH``."""
    return F.date_format(F.col(clock), BUCKET_FORMAT)


def escaped(line: Column) -> Column:
    """The line with backslashes doubled and its line breaks written as ``\\n`` and ``\\r``."""
    for raw, mark in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(raw), F.lit(mark))
    return line


def unescaped(line: Column) -> Column:
    """The line that ``escaped`` was given."""
    parts = F.split(line, r"\\\\", -1)
    plain = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(plain, "\\")


def write_hourly_lines(lines: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write ``line`` values as UTF-8 text under ``path/bucket=<hour>/``; files roll by rows.

    A value with line breaks stays on one line, see ``escaped``.
    Lines are brought together by hour, and a large hour is split over several tasks.
    """
    (
        lines.select("bucket", escaped(F.col("line")).alias("line"))
        .hint("rebalance", "bucket")
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("bucket")
        .text(path)
    )


def stream_hourly_lines(
    lines: DataFrame, path: str, checkpoint: str, trigger_seconds: int = 60, max_records_per_file: int = 1_000_000
):
    """Start the streaming form: files roll per trigger (time) and per row count (size)."""
    return (
        lines.select("bucket", escaped(F.col("line")).alias("line"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("bucket")
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def read_hourly_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines read back from the bucket folders, with their bucket."""
    return spark.read.text(path).select(F.col("bucket").cast("string"), unescaped(F.col("value")).alias("line"))
