"""Windows on an event clock that the slowest active channel sets: a step for ``streaming.staged``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.lateness import tumbling_bounds
from rivulet.operators.partitioning import spread
from rivulet.operators.prefix import BLOCK, Agg, running, with_blocks
from rivulet.streaming.staged import Earlier, all_rows, last_rows

TICKS_PER_BLOCK = 1 << 16


def channel_windows(
    batch: DataFrame, earlier: Earlier, size_seconds: int = 10, idle_seconds: int = 5, tick_micros: int = 200_000
) -> dict[str, DataFrame]:
    """Total each sensor's tumbling windows, dropping readings that come after the clock passed the window's end.

    At every tick of the arrival clock, each channel that sent a reading in the last
    ``idle_seconds`` has reached its largest ts so far. The event clock is the smallest of
    these, and never runs back. A reading is judged by the clock of the ticks before it.
    Micro-batches come in order of arrival.

    ``windows`` has the totals that are ``final``, and as state those that may still grow.
    More state: ``channels``, how far each channel is; ``clock``, the first tick that later
    readings may still touch, and what the clock reached before it.
    """
    rows = batch.where("id IS NOT NULL AND ts IS NOT NULL").select(
        "id", "ts", "vc", "channel", F.unix_micros("arrived").alias("at")
    )
    tick = F.expr(f"(at + pmod(-at, {tick_micros})) div {tick_micros}")  # the first one at or after the arrival
    rows = rows.withColumn("tick", tick)
    latest = [F.max("at").alias("at"), F.max("reached").alias("reached")]
    channels = earlier("channels", "channel int, at bigint, reached bigint").withColumn("tick", tick)
    known = rows.select("channel", "at", F.col("ts").alias("reached"), "tick").unionByName(channels)
    first_tick, clock = earlier("clock", "tick bigint, clock bigint").first() or (None, None)
    next_tick = rows.agg(F.max("tick")).first()[0]
    next_tick = first_tick if next_tick is None else next_tick

    # A channel's state holds from its tick to the next one with a reading, or until it is idle.
    ticks = with_blocks(known.groupBy("channel", "tick").agg(*latest), "tick", TICKS_PER_BLOCK)
    # The scan reads the ticks twice, and the state below once more: they are summed up and dealt once.
    ticks = earlier.hold(spread(ticks, "channel", BLOCK))
    tops = running(ticks, ["channel"], "tick", [Agg("top", "max", F.col("reached"))])
    following = F.lead("tick").over(Window.partitionBy("channel", BLOCK).orderBy("tick"))
    active_to = F.expr(f"(at + {int(idle_seconds * 1_000_000)}) div {tick_micros}")
    held = tops.withColumn("to", F.least(active_to, following - 1)).where("tick <= to")
    held = held.select("channel", "top", F.explode(F.sequence("tick", "to")).alias("tick"))
    slowest = held.groupBy("channel", "tick").agg(F.max("top").alias("top")).groupBy("tick").agg(F.min("top").alias("slowest"))
    if first_tick is not None:
        slowest = slowest.where(F.col("tick") >= first_tick)
    slowest = earlier.hold(slowest)
    clocks = running(slowest, [], "tick", [Agg("clock", "max", F.col("slowest"))], exclusive=True, block_rows=TICKS_PER_BLOCK)
    before = F.greatest("clock", F.lit(clock).cast("long"))

    start, end = tumbling_bounds(F.col("ts"), size_seconds)
    judged = rows.join(clocks.select("tick", before.alias("clock")), "tick").where(F.col("clock").isNull() | (F.col("clock") < end))
    new = judged.select("id", start.alias("start"), F.lit(1).cast("long").alias("rows"), F.col("vc").cast("long").alias("vc_sum"))
    growing = earlier("windows", "id string, start bigint, rows bigint, vc_sum bigint, final boolean").where("NOT final")
    totals = new.unionByName(growing.drop("final")).groupBy("id", "start").agg(F.sum("rows").alias("rows"), F.sum("vc_sum").alias("vc_sum"))

    if next_tick is not None:
        newest = slowest.where(F.col("tick") < next_tick).agg(F.max("slowest")).first()[0]
        clock = newest if clock is None else clock if newest is None else max(clock, newest)
    final = F.lit(False) if clock is None else F.col("start") + size_seconds <= clock
    state = [] if next_tick is None else [(next_tick, clock)]
    return {
        "windows": totals.withColumn("final", final),
        "channels": ticks.groupBy("channel").agg(*latest),
        "clock": batch.sparkSession.createDataFrame(state, "tick bigint, clock bigint"),
    }


def windows_so_far(spark: SparkSession, root: str) -> DataFrame:
    """The totals of all windows of ``channel_windows``, final or still growing."""
    rows = all_rows(spark, root, "windows").where("final").unionByName(last_rows(spark, root, "windows").where("NOT final"))
    return rows.select("id", F.timestamp_seconds("start").alias("window_start"), "rows", "vc_sum")
