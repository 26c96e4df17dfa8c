"""Event-time watermarks, lateness classes, timers and idle-input reports on tables.

A watermark after a row is ``max(event time so far) - delay - 1 ms``. Published
after every row, it is the one deterministic choice, so a table replay gives each
row the watermark that was in force when it arrived. The prefix maximum over the
whole input comes from ``prefix.running`` with no key: blocks of consecutive
``seq`` run in parallel and only one row per block meets in a single task.

Classes of a row against its window ``[start, end)``, with ``last = end - 1 ms``
and ``W`` the watermark before the row: *on time* if ``W`` is null or
``W < last``; *tolerated* if ``last <= W < last + lateness``; *late* otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.partitioning import spread
from rivulet.operators.prefix import DEFAULT_BLOCK_ROWS, Agg, global_running_max, running


def watermark_before(
    df: DataFrame,
    delay_ms: int = 3000,
    order: str = "seq",
    event_seconds: str = "ts",
    name: str = "watermark_ms",
    inclusive: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    prior_max_ts: int | None = None,
) -> DataFrame:
    """Add the watermark (ms) in force before each row (after it, if ``inclusive``).

    ``1000 * max(event_seconds over earlier rows) - delay_ms - 1``; null when no
    earlier row has an event time. ``prior_max_ts`` is the largest event time of
    rows that came before all of ``df`` (earlier micro-batches of a stream).
    """
    out = global_running_max(
        df, order, F.col(event_seconds).cast("long"), "_max_ts", exclusive=not inclusive, block_rows=block_rows
    )
    top = F.col("_max_ts") if prior_max_ts is None else F.greatest(F.col("_max_ts"), F.lit(int(prior_max_ts)))
    return out.withColumn(name, top * 1000 - delay_ms - 1).drop("_max_ts")


def tumbling_bounds(event_seconds: Column, size_seconds: int, offset_seconds: int = 0) -> tuple[Column, Column]:
    """Start and end (epoch seconds) of the tumbling window holding ``event_seconds``."""
    t = event_seconds.cast("long")
    start = t - F.pmod(t - F.lit(offset_seconds), F.lit(size_seconds))
    return start, start + size_seconds


def lateness_class(watermark_ms: Column, window_end_seconds: Column, lateness_ms: int = 0) -> Column:
    """'on_time', 'tolerated' or 'late' for a row against its window's end."""
    last = window_end_seconds * 1000 - 1
    return (
        F.when(watermark_ms.isNull() | (watermark_ms < last), F.lit("on_time"))
        .when(watermark_ms < last + lateness_ms, F.lit("tolerated"))
        .otherwise(F.lit("late"))
    )


def watermarked_tumbling(
    df: DataFrame,
    size_seconds: int = 10,
    delay_ms: int = 3000,
    key: str = "id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Per key, tumbling event-time windows over the rows the watermark still admits.

    A row counts when the watermark before it is below its window's last
    millisecond; later rows are dropped, as a streaming engine would. Output: key,
    window_start, window_end, rows (null values included) and a 64-bit vc_sum.
    """
    src = df.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
    marked = watermark_before(src, delay_ms=delay_ms, block_rows=block_rows)
    start, end = tumbling_bounds(F.col("ts"), size_seconds)
    counted = marked.withColumn("_start", start).withColumn("_end", end).where(
        lateness_class(F.col("watermark_ms"), F.col("_end")) == "on_time"
    )
    return counted.groupBy(key, "_start", "_end").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("vc").cast("long")).alias("vc_sum")
    ).select(
        key,
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds("_end").alias("window_end"),
        "rows",
        "vc_sum",
    )


def window_time_span(
    df: DataFrame,
    size_seconds: int = 3,
    delay_ms: int = 100_000,
    key: str = "id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Per key and window: row count, earliest and latest event time of admitted rows."""
    src = df.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
    marked = watermark_before(src, delay_ms=delay_ms, block_rows=block_rows)
    start, end = tumbling_bounds(F.col("ts"), size_seconds)
    counted = marked.withColumn("_start", start).withColumn("_end", end).where(
        lateness_class(F.col("watermark_ms"), F.col("_end")) == "on_time"
    )
    return counted.groupBy(key, "_start", "_end").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("_tmin"), F.max("ts").alias("_tmax")
    ).select(
        key,
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds("_end").alias("window_end"),
        "rows",
        F.timestamp_seconds("_tmin").alias("t_min"),
        F.timestamp_seconds("_tmax").alias("t_max"),
    )


def classify_rows(
    df: DataFrame,
    size_seconds: int = 10,
    delay_ms: int = 3000,
    lateness_ms: int = 2000,
    key: str = "id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    prior_max_ts: int | None = None,
) -> DataFrame:
    """Each row with its window (``_start``, ``_end`` in seconds) and lateness ``class``."""
    src = df.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
    marked = watermark_before(src, delay_ms=delay_ms, block_rows=block_rows, prior_max_ts=prior_max_ts)
    start, end = tumbling_bounds(F.col("ts"), size_seconds)
    return (
        marked.withColumn("_start", start)
        .withColumn("_end", end)
        .withColumn("class", lateness_class(F.col("watermark_ms"), F.col("_end"), lateness_ms))
    )


def late_rows(
    df: DataFrame, size_seconds=10, delay_ms=3000, lateness_ms=2000, key="id", block_rows=DEFAULT_BLOCK_ROWS,
    prior_max_ts: int | None = None,
):
    """Rows that arrive after their window has closed for good (the late side output)."""
    classed = classify_rows(df, size_seconds, delay_ms, lateness_ms, key, block_rows, prior_max_ts)
    return classed.where(F.col("class") == "late").select(
        "seq", key, "ts", "vc", F.timestamp_seconds("_start").alias("window_start")
    )


def delay_costs(
    df: DataFrame, delays=(0, 1, 3, 10, 30, 100, 300, 1000, 3600), size_seconds=10, key="id", block_rows=DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """For each watermark delay (s, not negative): rows dropped, and windows left complete, incomplete or lost.

    All delays are judged in one pass, by how far the largest event time before a row
    lies behind the end of its window. Without rows, all counts are zero.
    """
    src = df.where(F.col(key).isNotNull() & F.col("ts").isNotNull()).select("seq", key, "ts")
    marked = global_running_max(src, "seq", F.col("ts"), "_max", block_rows=block_rows)
    _, end = tumbling_bounds(F.col("ts"), size_seconds)
    rows = marked.select(key, end.alias("_end"), F.coalesce(F.col("_max") - end, F.lit(-1)).alias("_over"))
    windows = spread(rows, key, "_end").groupBy(key, "_end").agg(
        F.min("_over").alias("_least"), F.max("_over").alias("_most"),
        *[F.count_if(F.col("_over") >= d).alias(f"_dropped{d}") for d in delays],
    )
    least, most = F.col("_least"), F.col("_most")
    costs = [
        F.struct(
            F.lit(d).cast("long").alias("delay_s"), F.coalesce(F.sum(f"_dropped{d}"), F.lit(0)).alias("dropped"),
            F.count_if(most < d).alias("complete"), F.count_if((most >= d) & (least < d)).alias("incomplete"),
            F.count_if(least >= d).alias("lost"),
        )
        for d in delays
    ]
    return windows.agg(F.array(*costs).alias("costs")).select(F.inline("costs"))


def allowed_lateness(
    df: DataFrame, size_seconds=10, delay_ms=3000, lateness_ms=2000, key="id", block_rows=DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Window results that fire on time, then are revised once per tolerated row.

    Revision 0 aggregates the window's on-time rows (if any). Revision k is the
    cumulative result after the window's k-th tolerated row in arrival order.
    """
    classed = classify_rows(df, size_seconds, delay_ms, lateness_ms, key, block_rows)
    return window_revisions(classed, key)


def window_revisions(classed: DataFrame, key: str = "id") -> DataFrame:
    """Revisions per window from classified rows (``class``, ``_start``, ``_end``, seq, vc).

    The on-time aggregate is a plain group-by; tolerated rows are few, and their
    cumulative sums are a running window per (key, window) over those rows only.
    Classified rows may come from a table or from a stream's staged batches.
    """
    classed = classed.where(F.col("class") != "late")
    vc = F.col("vc").cast("long")
    on_time = (
        classed.where(F.col("class") == "on_time")
        .groupBy(key, "_start", "_end")
        .agg(F.count(F.lit(1)).alias("_rows0"), F.sum(vc).alias("_sum0"))
    )
    tolerated = classed.where(F.col("class") == "tolerated").select(key, "_start", "_end", "seq", "vc")
    w = Window.partitionBy(key, "_start").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    revisions = (
        tolerated.withColumn("revision", F.row_number().over(Window.partitionBy(key, "_start").orderBy("seq")))
        .withColumn("_rows_t", F.count(F.lit(1)).over(w))
        .withColumn("_sum_t", F.sum(F.col("vc").cast("long")).over(w))
        .join(on_time, [key, "_start", "_end"], "left")
        .select(
            key,
            "_start",
            "_end",
            "revision",
            (F.coalesce(F.col("_rows0"), F.lit(0)) + F.col("_rows_t")).alias("rows"),
            F.when(F.col("_sum0").isNull() & F.col("_sum_t").isNull(), F.lit(None).cast("long"))
            .otherwise(F.coalesce(F.col("_sum0"), F.lit(0)) + F.coalesce(F.col("_sum_t"), F.lit(0)))
            .alias("vc_sum"),
        )
    )
    firsts = on_time.select(
        key, "_start", "_end", F.lit(0).alias("revision"), F.col("_rows0").alias("rows"), F.col("_sum0").alias("vc_sum")
    )
    out = firsts.unionByName(revisions)
    return out.select(
        key,
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds("_end").alias("window_end"),
        F.col("revision").cast("int"),
        F.col("rows").cast("long"),
        "vc_sum",
    )


def watermark_trace(
    df: DataFrame, delay_ms: int = 3000, block_rows: int = DEFAULT_BLOCK_ROWS, prior_max_ts: int | None = None
) -> DataFrame:
    """Every row with the watermark (ms) in force when it arrived."""
    marked = watermark_before(df.select("seq", "ts"), delay_ms=delay_ms, block_rows=block_rows, prior_max_ts=prior_max_ts)
    return marked.select("seq", "watermark_ms")


def next_at_or_after(
    queries: DataFrame,
    query_key: str,
    records: DataFrame,
    record_key: str,
    record_value: str,
    name: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """For each query, ``record_value`` of the record with the smallest key >= the query's.

    An as-of lookup run as one merged scan: queries and records are unioned on an
    integral position ``2 * key + tag`` (queries before records at equal keys) and
    a running ``last`` in descending position carries the next record back to each
    query. Positions are cut into blocks of ``block_rows`` key units, so the scan
    runs in parallel; ``block_rows`` must suit the key's unit and density.
    """
    q = queries.select("*", (F.col(query_key) * 2).alias("_pos"), F.lit(None).cast("long").alias("_rec"))
    r = records.select((F.col(record_key) * 2 + 1).alias("_pos"), F.col(record_value).cast("long").alias("_rec"))
    merged = q.unionByName(r, allowMissingColumns=True).withColumn("_neg", -F.col("_pos"))
    scanned = running(merged, [], "_neg", [Agg(name, "last", F.col("_rec"))], block_rows=block_rows * 2)
    return scanned.where(F.col("_rec").isNull() & F.col(query_key).isNotNull()).drop("_pos", "_rec", "_neg")


def timer_event_time(
    df: DataFrame,
    delay_seconds: int = 5,
    watermark_delay_ms: int = 3000,
    key="id",
    block_rows=DEFAULT_BLOCK_ROWS,
    lookup_block_seconds: int = 60,
) -> DataFrame:
    """Distinct per-key event-time timers ``ts + delay`` and the row after which each fires.

    The watermark after row s is ``1000 * max(ts up to s) - delay - 1``, so a timer
    for ``d`` fires after the first row whose running maximum reaches
    ``ceil((1000 d + delay + 1) / 1000)`` seconds, or after the timer's first
    registering row if that came later. Running-maximum records (the rows where
    the maximum rises) are looked up with ``next_at_or_after`` once for each second
    that timers need, in blocks of ``lookup_block_seconds`` of event time.
    """
    src = df.where(F.col(key).isNotNull() & F.col("ts").isNotNull()).select("seq", key, "ts")
    timers = src.groupBy(key, (F.col("ts") + delay_seconds).alias("_deadline")).agg(F.min("seq").alias("_first"))
    maxed = global_running_max(src, "seq", F.col("ts"), "_max", exclusive=False, block_rows=block_rows)
    records = maxed.groupBy("_max").agg(F.min("seq").alias("_at"))
    need_ms = F.col("_deadline") * 1000 + watermark_delay_ms + 1
    timers = timers.withColumn("_need", F.ceil(need_ms / 1000).cast("long"))
    seconds = timers.select("_need").distinct()
    reached = next_at_or_after(seconds, "_need", records, "_max", "_at", "_fire", block_rows=lookup_block_seconds)
    return timers.join(reached, "_need").select(
        key,
        F.timestamp_seconds("_deadline").alias("deadline"),
        F.when(F.col("_fire").isNotNull(), F.greatest("_fire", "_first")).alias("fired_after_seq"),
    )


def timer_processing_time(
    df: DataFrame, delay_seconds: int = 5, key="id", clock="arrived", block_micros: int = 60_000_000
) -> DataFrame:
    """Distinct per-key arrival-clock timers ``clock + delay`` and the first row at or after each.

    Rows are looked up on the arrival clock in microseconds; ``block_micros`` sets
    the span of clock time each parallel scan block covers.
    """
    src = df.where(F.col(key).isNotNull()).select("seq", key, F.unix_micros(F.col(clock)).alias("_us"))
    timers = src.select(key, (F.col("_us") + delay_seconds * 1_000_000).alias("_deadline")).distinct()
    records = src.groupBy("_us").agg(F.min("seq").alias("_at"))
    found = next_at_or_after(timers, "_deadline", records, "_us", "_at", "fired_after_seq", block_rows=block_micros)
    return found.select(key, F.timestamp_micros("_deadline").alias("deadline"), "fired_after_seq")


def idle_source_report(
    df: DataFrame, idle_seconds: int = 5, period_seconds: int = 60, source: str = "channel", clock: str = "arrived"
) -> DataFrame:
    """Per report time and input: last arrival, latest event time, idle flag, combined watermark.

    Report times are the whole periods from the first to the last arrival. Each
    input's state at a report time is a running aggregate over report periods:
    rows are pre-aggregated per (input, period), each input's periods from its
    first one to the last report time are generated, and running ``max`` over
    those periods gives the state. The watermark at a report time is the minimum
    of ``1000 * max_ts - 1`` over inputs that are not idle.
    """
    us = F.unix_micros(F.col(clock))
    period_us = period_seconds * 1_000_000
    rows = df.select(source, us.alias("_us"), "ts")
    report_of = (F.ceil(F.col("_us") / period_us) * period_us).cast("long")
    per_period = rows.groupBy(source, report_of.alias("_m")).agg(
        F.max("_us").alias("_last_us"), F.max("ts").alias("_max_ts")
    )
    bounds = rows.agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi")).select(
        (F.ceil(F.col("_lo") / period_us) * period_us).cast("long").alias("_lo_m"),
        (F.floor(F.col("_hi") / period_us) * period_us).cast("long").alias("_hi_m"),
    )
    firsts = per_period.groupBy(source).agg(F.min("_m").alias("_first_m"))
    start = F.greatest("_first_m", "_lo_m")
    # An input that first arrives after the last report time has no report; a null sequence gives no rows.
    reports = F.when(start <= F.col("_hi_m"), F.sequence(start, F.greatest(start, "_hi_m"), F.lit(period_us).cast("long")))
    grid = firsts.join(F.broadcast(bounds), how="inner", on=F.lit(True)).select(source, F.explode(reports).alias("_m"))
    w = Window.partitionBy(source).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    state = (
        grid.join(per_period, [source, "_m"], "left")
        .select(
            source,
            "_m",
            F.max("_last_us").over(w).alias("_last_us"),
            F.max("_max_ts").over(w).alias("max_ts"),
        )
        .withColumn("idle", F.col("_m") - F.col("_last_us") > idle_seconds * 1_000_000)
    )
    active = F.when(~F.col("idle") & F.col("max_ts").isNotNull(), F.col("max_ts") * 1000 - 1)
    wm = state.groupBy("_m").agg(F.min(active).alias("watermark_ms"))
    return state.join(wm, "_m").select(
        F.timestamp_micros("_m").alias("report_time"),
        source,
        F.timestamp_micros("_last_us").alias("last_arrived"),
        "max_ts",
        "idle",
        "watermark_ms",
    )
