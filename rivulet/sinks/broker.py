"""Broker sinks: shaping rows into broker records and publishing them.

A record is (topic, key, value) with binary key and value. Spark's Kafka sink
delivers at least once: a retried task may publish a message again. Keyed
records land in the partition the broker's partitioner picks from the key, so
equal keys share a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.sinks.files import reading_line


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def reading_records(readings: DataFrame, topic: str) -> DataFrame:
    """One unkeyed record per reading, value ``id,ts,vc`` (null as the word null)."""
    return readings.select(
        "seq", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), utf8(reading_line()).alias("value")
    )


def keyed_line_records(lines: DataFrame, topic: str, text: str = "value") -> DataFrame:
    """One record per line, keyed by the text before its first comma (the whole line if none)."""
    return lines.select(
        "line_id",
        F.lit(topic).alias("topic"),
        utf8(F.substring_index(F.col(text), ",", 1)).alias("key"),
        utf8(F.col(text)).alias("value"),
    )


def publish(records: DataFrame, servers: str, **options: str) -> None:
    """Publish records (topic, key, value) to the broker; needs Spark's Kafka connector."""
    writer = records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def message_records(messages: DataFrame, topic: str, text: str = "message") -> DataFrame:
    """Broker records for exported JSON messages: unkeyed, value = UTF-8 message text.

    The source position is kept as the record's origin so a reader of an
    at-least-once target can drop repeats.
    """
    return messages.select(
        "partition", "offset", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
        utf8(F.col(text)).alias("value"),
    )
