"""Stream forms of event-time windows, windowed top-N and interval joins.

These use Spark's own watermark: it advances between micro-batches to
``max(event time) - delay`` and an append-mode window is emitted once the
watermark passes its end. Rows later than the watermark are dropped by Spark
one batch after it moves, so results can differ from the per-row watermark of
the table jobs; the table jobs give the exact per-row semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_time(df: DataFrame, seconds: str = "ts", name: str = "event_time") -> DataFrame:
    """Add a timestamp event-time column from epoch seconds."""
    return df.withColumn(name, F.timestamp_seconds(F.col(seconds)))


def windowed_totals_stream(
    stream: DataFrame,
    size: str = "10 seconds",
    slide: str | None = None,
    delay: str = "3 seconds",
    key: str | None = "id",
    time_col: str = "event_time",
) -> DataFrame:
    """Per key and event-time window: rows and 64-bit level sum, emitted in append mode."""
    marked = stream.withWatermark(time_col, delay)
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    keys = ([F.col(key)] if key else []) + [win.alias("window")]
    counted = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("vc").cast("long")).alias("vc_sum")
    )
    return counted.select(
        *([key] if key else []), F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "rows", "vc_sum",
    )


def window_top_n_stream(
    stream: DataFrame, n: int = 2, size: str = "10 seconds", slide: str = "5 seconds", delay: str = "3 seconds",
    value: str = "vc", time_col: str = "event_time",
) -> DataFrame:
    """Per sliding window, the ``n`` most frequent values: two chained windowed aggregations.

    The first counts per (window, value); the second collects each window's
    (count, value) pairs and keeps the top ``n`` (count descending, value
    ascending). Both run in append mode under one watermark.
    """
    marked = stream.where(F.col(value).isNotNull()).withWatermark(time_col, delay)
    per_value = marked.groupBy(F.window(time_col, size, slide).alias("window"), value).agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = per_value.groupBy("window").agg(
        F.slice(
            F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col(value).alias("v")))), 1, n
        ).alias("top")
    )
    return ranked.select(
        F.col("window.end").alias("window_end"), F.posexplode("top").alias("pos", "t")
    ).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.v").alias(value),
        (-F.col("t.neg")).alias("count"),
    )


def interval_join_stream(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
    lower: str = "2 seconds", upper: str = "2 seconds", delay: str = "3 seconds",
) -> DataFrame:
    """Stream-stream inner join on ``key`` with ``right_time`` within [left - lower, left + upper].

    Both sides are watermarked, so Spark can drop join state older than the
    bound; the time-range condition is what lets it.
    """
    lw = left.withWatermark(left_time, delay).alias("l")
    rw = right.withWatermark(right_time, delay).alias("r")
    cond: Column = (F.col(f"l.{key}") == F.col(f"r.{key}")) & F.col(f"r.{right_time}").between(
        F.col(f"l.{left_time}") - F.expr(f"INTERVAL {lower}"), F.col(f"l.{left_time}") + F.expr(f"INTERVAL {upper}")
    )
    return lw.join(rw, cond, "inner")


def pay_timeout_alerts_stream(orders: DataFrame, timeout: str = "15 minutes", delay: str = "20 seconds") -> DataFrame:
    """Stream of orders created but not paid within ``timeout`` of creation.

    A watermarked left outer stream-stream join of creates with pays of the same
    order inside the timeout: once the watermark passes ``create + timeout`` Spark
    knows no pay can still match and emits the create with a null pay, which is
    the timeout alert. Orders paid in time produce matched rows, filtered out.
    """
    action = F.lower(F.trim("action"))
    timed = orders.withColumn("_t", F.timestamp_seconds("ts"))
    creates = timed.where(action == "create").select(
        F.col("order_id").alias("c_order"), F.col("_t").alias("create_time")
    ).withWatermark("create_time", delay)
    pays = timed.where(action == "pay").select(F.col("order_id").alias("p_order"), F.col("_t").alias("pay_time")).withWatermark(
        "pay_time", delay
    )
    cond = (F.col("c_order") == F.col("p_order")) & F.col("pay_time").between(
        F.col("create_time") - F.expr(f"INTERVAL {timeout}"), F.col("create_time") + F.expr(f"INTERVAL {timeout}")
    )
    joined = creates.join(pays, cond, "leftOuter")
    return joined.where(F.col("p_order").isNull()).select(F.col("c_order").alias("order_id"), "create_time")
