"""Window assigners and window computations on tables.

Time windows are half-open ``[start, end)`` and aligned to the epoch (plus an
optional offset). Assignment is arithmetic on the time column, so a tumbling
window is one projection and a sliding window one small ``explode``; the
aggregation is a group-by with map-side partial aggregation, which keeps a hot
key parallel until the final merge of per-partition partials.

Count windows and sessions depend on order within a key; they use the blocked
running scans of ``prefix`` so that no key's history is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import BLOCK, DEFAULT_BLOCK_ROWS, Agg, drop_blocks, running, with_blocks

MICROS = 1_000_000


def _micros(clock: str) -> Column:
    return F.unix_micros(F.col(clock))


def tumbling_start_us(time_us: Column, size_seconds: float, offset_seconds: float = 0) -> Column:
    """Start (epoch microseconds) of the tumbling window holding ``time_us``, in integer math."""
    size, offset = int(size_seconds * MICROS), int(offset_seconds * MICROS)
    t = time_us.cast("long")
    return t - F.pmod(t - F.lit(offset), F.lit(size).cast("long"))


def sliding_starts_us(time_us: Column, size_seconds: float, slide_seconds: float, offset_seconds: float = 0) -> Column:
    """Array of the starts (epoch µs) of every sliding window holding ``time_us``.

    When the size is a whole number of slides every candidate start holds the
    time, so the array is built directly; otherwise candidates are filtered.
    """
    size, slide = int(size_seconds * MICROS), int(slide_seconds * MICROS)
    last = tumbling_start_us(time_us, slide_seconds, offset_seconds)
    copies = -(-size // slide)
    starts = F.array(*[last - k * slide for k in range(copies)])
    if size % slide == 0:
        return starts
    return F.filter(starts, lambda s: s + size > time_us)


def _window_starts(time_us: Column, size_seconds: float, slide_seconds: float | None, offset_seconds: float) -> Column:
    if slide_seconds is None or slide_seconds == size_seconds:
        return tumbling_start_us(time_us, size_seconds, offset_seconds)
    return F.explode(sliding_starts_us(time_us, size_seconds, slide_seconds, offset_seconds))


def assign_windows(
    df: DataFrame,
    time_us: Column,
    size_seconds: float,
    slide_seconds: float | None = None,
    offset_seconds: float = 0,
) -> DataFrame:
    """Add ``window_start`` / ``window_end`` (timestamps); sliding windows copy the row."""
    size = int(size_seconds * MICROS)
    out = df.withColumn("_ws", _window_starts(time_us, size_seconds, slide_seconds, offset_seconds))
    return out.withColumn("window_start", F.timestamp_micros("_ws")).withColumn(
        "window_end", F.timestamp_micros(F.col("_ws") + size)
    ).drop("_ws")


def event_time_us(seconds: str = "ts") -> Column:
    """Epoch-seconds event time as microseconds."""
    return F.col(seconds).cast("long") * MICROS


def count_and_sum(value: str = "vc") -> list[Column]:
    """``rows`` (every row) and ``vc_sum`` (64-bit sum of non-null values, null if none)."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.col(value).cast("long")).alias("vc_sum")]


def keyed_windows(
    df: DataFrame,
    time_us: Column,
    size_seconds: float,
    slide_seconds: float | None = None,
    key: str | None = "id",
    aggs: list[Column] | None = None,
    offset_seconds: float = 0,
) -> DataFrame:
    """Group rows by key and time window and aggregate (default: rows and vc_sum).

    Rows are grouped by the window start as one 64-bit number; the start and
    end timestamps are formed after the aggregation, once per group.
    """
    src = df.where(F.col(key).isNotNull()) if key else df
    windowed = src.withColumn("_ws", _window_starts(time_us, size_seconds, slide_seconds, offset_seconds))
    keys = [key] if key else []
    grouped = windowed.groupBy(*keys, "_ws").agg(*(aggs or count_and_sum()))
    size = int(size_seconds * MICROS)
    rest = [c for c in grouped.columns if c not in (*keys, "_ws")]
    return grouped.select(
        *keys,
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + size).alias("window_end"),
        *rest,
    )


def window_all(df: DataFrame, size_seconds: float = 10, key: str = "id") -> DataFrame:
    """Windows over the whole input with no key: rows, vc_sum and distinct keys."""
    src = df.where(F.col("ts").isNotNull())
    aggs = count_and_sum() + [F.count_distinct(F.col(key)).alias("sensors")]
    return keyed_windows(src, event_time_us(), size_seconds, key=None, aggs=aggs)


def window_reduce(df: DataFrame, size_seconds: float = 10, key="id", clock="arrived", order="seq") -> DataFrame:
    """Per key and clock window: ts of the latest-arrived row and the summed level.

    The latest-arrived row is the one with the largest ``order``, found with a
    struct maximum, so a null ts of that row is kept rather than skipped.
    """
    src = df.where(F.col(key).isNotNull() & F.col("vc").isNotNull())
    aggs = [
        F.max(F.struct(F.col(order).alias("o"), F.col("ts").alias("ts"))).alias("_last"),
        F.sum(F.col("vc").cast("long")).alias("vc_sum"),
    ]
    out = keyed_windows(src, _micros(clock), size_seconds, key=key, aggs=aggs)
    return out.select(key, "window_start", "window_end", F.col("_last.ts").alias("ts_last"), "vc_sum")


def window_aggregate(
    df: DataFrame,
    aggs: list[Column],
    size_seconds: float = 10,
    key="id",
    clock="arrived",
    where: Column | None = None,
) -> DataFrame:
    """Per key and clock window, caller-supplied aggregate columns (an incremental aggregate)."""
    src = df.where(F.col(key).isNotNull())
    if where is not None:
        src = src.where(where)
    return keyed_windows(src, _micros(clock), size_seconds, key=key, aggs=aggs)


def window_collect(df: DataFrame, size_seconds: float = 10, key="id", clock="arrived", order="seq") -> DataFrame:
    """Per key and clock window: the row count and every row's ``order`` value, ascending."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list(F.col(order))).alias("seqs")]
    return window_aggregate(df, aggs, size_seconds, key, clock)


def window_aggregate_labelled(df: DataFrame, size_seconds: float = 10, key="id", clock="arrived") -> DataFrame:
    """Per key and clock window: true row count and vc_sum, labelled with formatted bounds."""
    out = window_aggregate(df, count_and_sum(), size_seconds, key, clock, where=F.col("vc").isNotNull())
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    return out.select(
        key,
        F.date_format("window_start", fmt).alias("window_start_text"),
        F.date_format("window_end", fmt).alias("window_end_text"),
        "rows",
        "vc_sum",
    )


def sessions(
    df: DataFrame,
    gap_seconds: float | None = 5,
    gap: Column | None = None,
    key: str = "id",
    clock: str = "arrived",
    block_micros: int = 60 * MICROS,
) -> DataFrame:
    """Per key, merge rows into sessions of activity on ``clock``.

    Each row spans ``[t, t + gap)`` (a fixed gap, or a per-row ``gap`` column in
    seconds). Rows starting at the same instant are first folded into one span,
    so the scans below see one row per (key, start). Spans are taken in time
    order; a span starts a new session when its
    start lies beyond the furthest end of all earlier spans of its key, so spans
    that overlap or touch merge. The furthest earlier end is a blocked running
    maximum and the session number a blocked running sum, both keyed, so a hot
    key stays spread over many tasks. Sessions end at their furthest span end.
    """
    gap_us = gap.cast("long") * MICROS if gap is not None else F.lit(int(gap_seconds * MICROS)).cast("long")
    src = df.where(F.col(key).isNotNull()).select(
        key, "vc", _micros(clock).alias("_start"), (_micros(clock) + gap_us).alias("_end")
    )
    # Placed by key and block before the first grouping, the rows need no further shuffle for the scans.
    placed = with_blocks(src, "_start", block_micros).repartition(key, BLOCK)
    blocked = placed.groupBy(key, BLOCK, "_start").agg(F.max("_end").alias("_end"), *count_and_sum())
    reach = running(blocked, [key], "_start", [Agg("_reach", "max", F.col("_end"))], exclusive=True)
    new = F.when(F.col("_reach").isNull() | (F.col("_start") > F.col("_reach")), 1).otherwise(0).cast("long")
    numbered = running(reach, [key], "_start", [Agg("_session", "sum", new)])
    grouped = drop_blocks(numbered).groupBy(key, "_session").agg(
        F.min("_start").alias("_s"),
        F.max("_end").alias("_e"),
        F.sum("rows").alias("rows"),
        F.sum("vc_sum").alias("vc_sum"),
    )
    return grouped.select(
        key,
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros("_e").alias("session_end"),
        "rows",
        "vc_sum",
    )


def count_windows(df: DataFrame, size: int = 5, key="id", order="seq", block_rows=DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per key, consecutive blocks of ``size`` rows in order; incomplete blocks are not emitted."""
    src = df.where(F.col(key).isNotNull()).select(order, key, "vc")
    pos = running(src, [key], order, [Agg("_n", "count", F.lit(1))], block_rows=block_rows)
    grouped = pos.groupBy(key, F.floor((F.col("_n") - 1) / size).cast("long").alias("block")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"),
        F.sum(F.col("vc").cast("long")).alias("vc_sum"),
    )
    return grouped.where(F.col("_rows") == size).select(key, "block", "first_seq", "last_seq", "vc_sum")


def sliding_count_windows(
    df: DataFrame, size: int = 5, slide: int = 2, key="id", order="seq", block_rows=DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Per key, at every ``slide``-th row, the sum over its last ``size`` rows (fewer at first).

    With running sums S(n) and non-null counts C(n) at position n, the window
    ending at n sums to S(n) - S(n - size); both come from blocked running scans
    and one equi-join on (key, position), which no key can skew.
    """
    src = df.where(F.col(key).isNotNull()).select(order, key, "vc")
    vc = F.col("vc").cast("long")
    pos = running(
        src,
        [key],
        order,
        [Agg("_n", "count", F.lit(1)), Agg("_s", "sum", F.coalesce(vc, F.lit(0))), Agg("_c", "count", vc)],
        block_rows=block_rows,
    )
    ends = pos.where(F.col("_n") % slide == 0)
    back = pos.select(
        key, (F.col("_n") + size).alias("_n"), F.col("_s").alias("_s0"), F.col("_c").alias("_c0")
    )
    joined = ends.join(back, [key, "_n"], "left")
    covered = F.coalesce(F.col("_c") - F.col("_c0"), F.col("_c"))
    total = F.coalesce(F.col("_s") - F.col("_s0"), F.col("_s"))
    return joined.select(
        key,
        F.col(order).alias("end_seq"),
        F.least(F.col("_n"), F.lit(size)).cast("int").alias("rows"),
        F.when(covered > 0, total).alias("vc_sum"),
    )


def global_window(
    df: DataFrame,
    fire: Callable[[Column, Column], Column] | None = None,
    key="id",
    order="seq",
    block_rows=DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One endless window per key that emits its running contents when ``fire`` says so.

    ``fire(rows, vc_sum)`` receives the running row count and level sum of the
    key's window after each row and returns a boolean column; the default fires
    on every 5th row, like a count trigger.
    """
    src = df.where(F.col(key).isNotNull()).select(order, key, "vc")
    vc = F.col("vc").cast("long")
    out = running(src, [key], order, [Agg("rows", "count", F.lit(1)), Agg("vc_sum", "sum", vc)], block_rows=block_rows)
    rule = fire or (lambda rows, total: rows % 5 == 0)
    return out.where(rule(F.col("rows"), F.col("vc_sum"))).select(
        key, F.col(order).alias("fired_at_seq"), F.col("rows").cast("long"), "vc_sum"
    )
