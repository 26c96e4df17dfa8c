"""Text-line sources: files read whole, and folders watched for new files.

``spark.read.text`` splits files across tasks by byte ranges; the streaming form
lists the folder each trigger and processes only files it has not seen, keeping
that record in the checkpoint, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value STRING"


def text_lines(spark: SparkSession, path: str, with_path: bool = True) -> DataFrame:
    """One row per line of every file under ``path``: value and, optionally, the file path."""
    df = spark.read.schema(LINE_SCHEMA).text(path)
    return df.select("value", F.col("_metadata.file_path").alias("path")) if with_path else df


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New lines as files appear in ``path``, with each line's file path."""
    reader = spark.readStream.schema(LINE_SCHEMA).format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select("value", F.col("_metadata.file_path").alias("path"))
