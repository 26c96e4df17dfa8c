"""Alarms on live streams: orders that stay unpaid, and levels above a changing threshold.

Both are steps for ``streaming.staged``. Rows come in order of the arrival clock from one
micro-batch to the next, in any order within one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import asof_threshold
from rivulet.operators.partitioning import spread
from rivulet.operators.prefix import BLOCK, Agg, running, with_blocks
from rivulet.streaming.staged import Earlier, all_rows, last_rows

HOUR = 3600


def overdue_orders(batch: DataFrame, earlier: Earlier, timeout: int = 900, delay: int = 3) -> dict[str, DataFrame]:
    """Alert once for each order that event time shows to be unpaid ``timeout`` seconds after its creation.

    The time of an order created at ts is up when any row's event time exceeds
    ts + timeout + delay, or at once if that was so before the order came. A payment
    in time that has arrived by then cancels the alert, also one that came before its
    order. ``alerts`` has order_id, create_ts and alerted_at.

    State: ``creates`` keeps every order's deadline and whether it is settled, so that a
    repeated row alerts no second time; ``pays`` the earliest payment of each order;
    ``clock`` the largest event time.
    """
    action = F.lower(F.trim("action"))
    rows = batch.where(action.isin("create", "pay")).select(
        "order_id", action.alias("action"), "ts", F.unix_micros("received").alias("at")
    )
    known = earlier("creates", "order_id bigint, create_ts bigint, first_at bigint, settled boolean")
    new = rows.where("action = 'create'").select("order_id", F.col("ts").alias("create_ts"), F.col("at").alias("first_at"))
    creates = known.unionByName(new.withColumn("settled", F.lit(False))).groupBy("order_id", "create_ts").agg(
        F.min("first_at").alias("first_at"), F.bool_or("settled").alias("settled")
    )
    creates = earlier.hold(creates)
    clock = earlier("clock", "ts bigint, at bigint").union(rows.select("ts", "at"))

    # When was each needed event time reached? A running minimum of arrivals from the latest event time down.
    open_ = creates.where("NOT settled").withColumn("need", F.col("create_ts") + timeout + delay + 1)
    events = clock.groupBy("ts").agg(F.min("at").alias("at")).select((-2 * F.col("ts") - 1).alias("place"), "at")
    needs = open_.select((-2 * F.col("need")).alias("place")).distinct()
    scan = events.unionByName(needs, allowMissingColumns=True)
    reached = running(scan, [], "place", [Agg("reached_at", "min", F.col("at"))], block_rows=2 * HOUR)
    reached = reached.where("at IS NULL AND reached_at IS NOT NULL").select((-F.col("place") / 2).cast("long").alias("need"), "reached_at")
    due = earlier.hold(open_.join(reached, "need").withColumn("up_at", F.greatest("first_at", "reached_at")))

    paid = earlier("pays", "order_id bigint, pay_ts bigint, pay_at bigint").unionByName(
        rows.where("action = 'pay'").select("order_id", F.col("ts").alias("pay_ts"), F.col("at").alias("pay_at"))
    )
    d, p = due.alias("d"), paid.alias("p")
    in_time = (F.col("p.pay_ts") <= F.col("d.create_ts") + timeout) & (F.col("p.pay_at") <= F.col("d.up_at"))
    alerts = d.join(p, (F.col("d.order_id") == F.col("p.order_id")) & in_time, "left_anti")
    settled = due.select("order_id", "create_ts", F.lit(True).alias("up"))
    return {
        "alerts": alerts.select("order_id", "create_ts", F.timestamp_micros("up_at").alias("alerted_at")),
        "creates": creates.join(settled, ["order_id", "create_ts"], "left").select(
            "order_id", "create_ts", "first_at", (F.col("settled") | F.coalesce("up", F.lit(False))).alias("settled")
        ),
        "pays": paid.groupBy("order_id").agg(F.min("pay_ts").alias("pay_ts"), F.min("pay_at").alias("pay_at")),
        "clock": clock.agg(F.max("ts").alias("ts"), F.max("at").alias("at")),
    }


def level_alarms(batch: DataFrame, earlier: Earlier) -> dict[str, DataFrame]:
    """Alarms for unbroken runs of readings above the threshold last set on a control stream.

    ``batch`` holds readings (seq, id, vc, arrived) and control messages (rule_id,
    threshold, issued), each with nulls in the columns of the other. ``alarms`` has those
    that a reading at or below the threshold has cleared: id, raised_seq, cleared_seq,
    readings and peak_vc. State: ``open`` has the others, ``rule`` the threshold in force.
    """
    rules = earlier("rule", "rule_id bigint, threshold int, issued timestamp").unionByName(
        batch.where("issued IS NOT NULL AND threshold IS NOT NULL").select("rule_id", "threshold", "issued")
    )
    readings = batch.where("id IS NOT NULL AND vc IS NOT NULL").select("seq", "id", "vc", "arrived")
    high = F.col("vc") > F.col("threshold")
    judged = asof_threshold(readings, rules).select("seq", "id", "vc", high.alias("high"))
    # The scan below reads these rows twice, by sensor and block: they are judged and dealt once.
    judged = earlier.hold(spread(with_blocks(judged, "seq"), "id", BLOCK))
    # A run of high readings and the reading that clears it have one number.
    counted = running(judged, ["id"], "seq", [Agg("clears", "count", F.when(~F.col("high"), 1))])
    parts = counted.select(
        "id", F.when(F.col("high"), F.col("clears")).otherwise(F.col("clears") - 1).alias("run"),
        F.when(F.col("high"), F.col("seq")).alias("raised_seq"), F.when(~F.col("high"), F.col("seq")).alias("cleared_seq"),
        F.col("high").cast("long").alias("readings"), F.when(F.col("high"), F.col("vc")).alias("peak_vc"),
    )
    schema = "id string, raised_seq bigint, cleared_seq bigint, readings bigint, peak_vc int"
    before = earlier("open", schema).withColumn("run", F.lit(0).cast("long"))
    runs = parts.unionByName(before).groupBy("id", "run").agg(
        F.min("raised_seq").alias("raised_seq"), F.min("cleared_seq").alias("cleared_seq"),
        F.sum("readings").alias("readings"), F.max("peak_vc").alias("peak_vc"),
    ).where("readings > 0").drop("run")
    runs = earlier.hold(runs)
    latest = F.max(F.struct("issued", "rule_id", "threshold")).alias("r")
    return {
        "alarms": runs.where("cleared_seq IS NOT NULL"),
        "open": runs.where("cleared_seq IS NULL"),
        "rule": rules.agg(latest).where("r IS NOT NULL").select("r.rule_id", "r.threshold", "r.issued"),
    }


def alarms_so_far(spark: SparkSession, root: str) -> DataFrame:
    """All alarms that ``level_alarms`` raised; those still open have no cleared_seq."""
    return all_rows(spark, root, "alarms").unionByName(last_rows(spark, root, "open"))
