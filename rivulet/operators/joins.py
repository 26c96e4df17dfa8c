"""Two-input joins: full-history, window, interval, interval with late outputs, as-of.

Equi-joins are left to Spark, which picks a broadcast or shuffled plan and, with
adaptive execution, splits skewed partitions. Interval joins add a time-bucket
key to the equality so one hot key does not become one giant join partition:
the left row is copied to the (usually one or two) buckets its interval touches,
the right row sits in one bucket, and the exact bound is a filter after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running


def floor_to(value: Column, size: int) -> Column:
    """``value`` rounded down to a multiple of ``size``, in 64-bit integers."""
    v = value.cast("long")
    return v - F.pmod(v, F.lit(size).cast("long"))


def full_history_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Every pair of rows with equal keys, whenever either side arrived."""
    return left.join(right, keys, "inner")


def window_join(
    left: DataFrame, right: DataFrame, key: str, left_seconds: str, right_seconds: str, size_seconds: int = 10
) -> DataFrame:
    """Pairs with equal key whose times fall in the same tumbling window; adds window_start."""
    lw = left.withColumn("_w", floor_to(F.col(left_seconds), size_seconds))
    rw = right.withColumn("_w", floor_to(F.col(right_seconds), size_seconds))
    return lw.join(rw, [key, "_w"], "inner").withColumn("window_start", F.timestamp_seconds("_w")).drop("_w")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower: int = -2,
    upper: int = 2,
    bucket: int = 60,
) -> DataFrame:
    """Pairs with equal key and ``left_time + lower <= right_time <= left_time + upper``.

    Times are integers (seconds). ``bucket`` is the width of the time buckets
    added to the join key; it should be at least ``upper - lower``.
    """
    lo = floor_to(F.col(left_time) + lower, bucket)
    hi = floor_to(F.col(left_time) + upper, bucket)
    lb = left.withColumn("_b", F.explode(F.sequence(lo, hi, F.lit(bucket).cast("long"))))
    rb = right.withColumn("_b", floor_to(F.col(right_time), bucket))
    cond = [
        lb[key] == rb[key],
        lb["_b"] == rb["_b"],
        rb[right_time] >= lb[left_time] + lower,
        rb[right_time] <= lb[left_time] + upper,
    ]
    joined = lb.join(rb, cond, "inner")
    return joined.select(lb[key].alias(key), *[lb[c] for c in left.columns if c != key], *[rb[c] for c in right.columns if c != key])


def _side_watermarks(merged: DataFrame, delay_ms: int, block_micros: int) -> DataFrame:
    """Per arrival instant, each side's watermark from rows arrived strictly earlier."""
    per_instant = merged.groupBy("_us").agg(
        F.max(F.when(F.col("_side") == "pay", F.col("_t"))).alias("_mp"),
        F.max(F.when(F.col("_side") == "receipt", F.col("_t"))).alias("_mr"),
    )
    scanned = running(
        per_instant,
        [],
        "_us",
        [Agg("_wp", "max", F.col("_mp")), Agg("_wr", "max", F.col("_mr"))],
        exclusive=True,
        block_rows=block_micros,
    )
    return scanned.select(
        "_us",
        (F.col("_wp") * 1000 - delay_ms - 1).alias("_wm_pay"),
        (F.col("_wr") * 1000 - delay_ms - 1).alias("_wm_receipt"),
    )


def interval_join_with_late(
    pays: DataFrame,
    receipts: DataFrame,
    lower: int = -2,
    upper: int = 2,
    delay_ms: int = 3000,
    block_micros: int = 1_000_000,
) -> DataFrame:
    """The payment-receipt interval join with per-side watermarks and late side outputs.

    Both inputs are merged on their shared arrival clock ``received``. For a row,
    each side's watermark is ``1000 * max(that side's event time over rows
    received strictly before it) - delay - 1``. A row is late when both exist and
    its event time is below the smaller one; late rows go to 'late_pay' or
    'late_receipt', the rest are interval-joined into 'pair' rows.
    """
    p = pays.select(
        F.lit("pay").alias("_side"), "tx_id", "order_id", F.col("pay_ts").alias("_t"), F.unix_micros("received").alias("_us")
    )
    r = receipts.select(
        F.lit("receipt").alias("_side"), "tx_id", F.lit(None).cast("long").alias("order_id"),
        F.col("receipt_ts").alias("_t"), F.unix_micros("received").alias("_us"),
    )
    merged = p.unionByName(r)
    marks = _side_watermarks(merged, delay_ms, block_micros)
    classed = merged.join(marks, "_us", "left").withColumn(
        "_late",
        F.col("_wm_pay").isNotNull()
        & F.col("_wm_receipt").isNotNull()
        & (F.col("_t") * 1000 < F.least("_wm_pay", "_wm_receipt")),
    )
    on_pay = classed.where((F.col("_side") == "pay") & ~F.col("_late")).select(
        "tx_id", "order_id", F.col("_t").alias("pay_ts")
    )
    on_receipt = classed.where((F.col("_side") == "receipt") & ~F.col("_late")).select(
        "tx_id", F.col("_t").alias("receipt_ts")
    )
    pairs = interval_join(on_pay, on_receipt, "tx_id", "pay_ts", "receipt_ts", lower, upper).select(
        F.lit("pair").alias("kind"), "tx_id", "order_id", "pay_ts", "receipt_ts"
    )
    late = classed.where(F.col("_late")).select(
        F.concat(F.lit("late_"), F.col("_side")).alias("kind"),
        "tx_id",
        "order_id",
        F.when(F.col("_side") == "pay", F.col("_t")).alias("pay_ts"),
        F.when(F.col("_side") == "receipt", F.col("_t")).alias("receipt_ts"),
    )
    return pairs.unionByName(late)


def rule_instants(rules: DataFrame, issued: str = "issued", order: str = "rule_id", value: str = "threshold") -> DataFrame:
    """One row per instant a rule was issued, with the winning value.

    Rules with a null value are ignored; among rules issued at the same instant
    the largest ``order`` wins.
    """
    valid = rules.where(F.col(value).isNotNull())
    return valid.groupBy(issued).agg(F.max_by(F.col(value), F.col(order)).alias(value))


def asof_threshold(
    data: DataFrame,
    rules: DataFrame,
    clock: str = "arrived",
    default: int = 0,
    block_micros: int = 1_000_000,
) -> DataFrame:
    """Add ``threshold``: the value of the rule in force at each row's ``clock`` (default 0).

    Rules and data are merged on the clock and a running ``last`` carries the latest
    rule forward, whatever the number of rules; rules sort before data at an equal
    instant, since a rule issued at the row's instant is in force. A task of the scan
    holds ``block_micros`` of the clock, whatever the range of all rows.
    """
    instants = rule_instants(rules)
    rows = data.select(
        "*", (F.unix_micros(F.col(clock)) * 2 + 1).alias("_pos"), F.lit(None).cast("int").alias("_rule"),
        F.lit(True).alias("_is_data"),
    )
    marks = instants.select(
        (F.unix_micros("issued") * 2).alias("_pos"), F.col("threshold").alias("_rule"), F.lit(False).alias("_is_data")
    )
    merged = rows.unionByName(marks, allowMissingColumns=True)
    scanned = running(merged, [], "_pos", [Agg("_in_force", "last", F.col("_rule"))], block_rows=2 * block_micros)
    return scanned.where(F.col("_is_data")).select(
        *data.columns, F.coalesce(F.col("_in_force"), F.lit(default)).alias("threshold")
    )
