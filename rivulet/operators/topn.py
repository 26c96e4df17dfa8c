"""Top-N per window, per group and overall.

Counting happens before ranking, so a window's ranking sees one row per
distinct value rather than every reading. A rank filter over a window function
lets Catalyst insert a partial ``WindowGroupLimit`` before the shuffle, so each
map task forwards at most ``n`` rows per group and a hot group stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.lateness import lateness_class, watermark_before
from rivulet.operators.prefix import DEFAULT_BLOCK_ROWS
from rivulet.operators.windows import MICROS, event_time_us, sliding_starts_us


def window_top_n(
    df: DataFrame,
    n: int = 2,
    size_seconds: int = 10,
    slide_seconds: int = 5,
    delay_ms: int = 3000,
    value: str = "vc",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The ``n`` most frequent values per sliding event-time window, over all keys.

    A row counts in a window only if the watermark before it is below that
    window's last millisecond; being late for one window does not drop it from a
    later one. Ties rank by value ascending.
    """
    src = df.where(F.col("ts").isNotNull() & F.col(value).isNotNull()).select("seq", "ts", value)
    marked = watermark_before(src, delay_ms=delay_ms, block_rows=block_rows)
    size_us = size_seconds * MICROS
    windowed = marked.withColumn("_ws", F.explode(sliding_starts_us(event_time_us(), size_seconds, slide_seconds)))
    end_s = (F.col("_ws") + size_us) / MICROS
    counted = windowed.where(lateness_class(F.col("watermark_ms"), end_s) == "on_time")
    per_value = counted.groupBy((F.col("_ws") + size_us).alias("_we"), value).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("_we").orderBy(F.desc("count"), F.asc(value))
    ranked = per_value.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.timestamp_micros("_we").alias("window_end"), F.col("rank").cast("int"), value, "count")


def top_values(df: DataFrame, n: int = 2, value: str = "vc", positive_only: bool = True) -> DataFrame:
    """The ``n`` largest values overall as (rank, value); repeats take separate ranks.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own top
    ``n`` and only those meet, so the ranking window sees ``n`` rows.
    """
    src = df.where(F.col(value).isNotNull())
    if positive_only:
        src = src.where(F.col(value) > 0)
    top = src.select(value).orderBy(F.desc(value)).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc(value))).cast("int").alias("rank"), value)


def top_n_per_group(df: DataFrame, key: str = "id", n: int = 2, value: str = "vc", positive_only: bool = True) -> DataFrame:
    """Per group, the ``n`` largest values as (key, rank, value), repeats ranked apart."""
    src = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    if positive_only:
        src = src.where(F.col(value) > 0)
    w = Window.partitionBy(key).orderBy(F.desc(value))
    ranked = src.select(key, value, F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
    return ranked.select(key, F.col("rank").cast("int"), value)


def ranked_counts(counts: DataFrame, group: list[str], item: str, count: str, n: int) -> DataFrame:
    """Rank items per group by count descending then item ascending; keep ranks 1..n."""
    w = Window.partitionBy(*group).orderBy(F.desc(count), F.asc(item))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
