"""Settlement of provider receipts against payments as both stream in: a step for ``streaming.staged``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running
from rivulet.streaming.staged import Earlier, all_rows, last_rows

ROW = "side string, tx_id string, channel string, ts bigint, at bigint"
MINUTE = 60_000_000


def settle(batch: DataFrame, earlier: Earlier, within: int = 2, delay: int = 3) -> dict[str, DataFrame]:
    """Match each receipt with a payment of its tx_id at most ``within`` seconds away.

    ``batch`` has side ('pay' or 'receipt'), tx_id, channel, ts and received, and comes in
    order of ``received`` from one micro-batch to the next. A row is late if its ts is
    more than ``delay`` seconds behind what both sides had reached before it came; late
    rows go to ``late`` and match nothing. ``settled`` has every other receipt once, as
    matched, or as unmatched when no payment can match it any more.

    State: ``waiting`` holds the receipts still open and the payments that may yet be
    asked for, no more than event time reaches back; ``clock`` how far each side is.
    """
    rows = batch.select("side", "tx_id", "channel", "ts", F.unix_micros("received").alias("at"))
    pay_ts, receipt_ts = (F.max(F.when(F.col("side") == s, F.col("ts"))) for s in ("pay", "receipt"))
    instants = rows.groupBy("at").agg(pay_ts.alias("pay"), receipt_ts.alias("receipt"))
    clock = instants.unionByName(earlier("clock", "at bigint, pay bigint, receipt bigint"))
    # The clock of earlier micro-batches may end at an instant that goes on in this one.
    clock = clock.groupBy("at").agg(F.max("pay").alias("pay"), F.max("receipt").alias("receipt"))
    reached = [Agg(f"{side}_reached", "max", F.col(side)) for side in ("pay", "receipt")]
    marks = running(clock, [], "at", reached, exclusive=True, block_rows=MINUTE).drop("pay", "receipt")
    behind = F.least("pay_reached", "receipt_reached") - delay
    both = F.col("pay_reached").isNotNull() & F.col("receipt_reached").isNotNull()
    judged = rows.join(marks, "at").withColumn("late", both & (F.col("ts") < behind)).select(*rows.columns, "late")
    judged = earlier.hold(judged)

    known = judged.where("NOT late").drop("late").unionByName(earlier("waiting", ROW))
    receipts, payments = (known.where(F.col("side") == s) for s in ("receipt", "pay"))
    r, p = receipts.alias("r"), payments.alias("p")
    meets = (F.col("r.tx_id") == F.col("p.tx_id")) & F.col("p.ts").between(F.col("r.ts") - within, F.col("r.ts") + within)
    matched, rest = r.join(p, meets, "left_semi"), earlier.hold(r.join(p, meets, "left_anti"))
    ends = clock.agg(F.max("at").alias("at"), F.max("pay").alias("pay"), F.max("receipt").alias("receipt"))
    pay, receipt = ends.select("pay", "receipt").first()
    over = F.lit(False) if pay is None or receipt is None else F.col("ts") + within < min(pay, receipt) - delay
    return {
        "settled": matched.withColumn("status", F.lit("matched")).unionByName(rest.where(over).withColumn("status", F.lit("unmatched"))),
        "late": judged.where("late").drop("late"),
        "waiting": rest.where(~over).unionByName(payments.where(~over)),
        "clock": ends.where("at IS NOT NULL"),
    }


def hourly_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per UTC hour of their ts and channel: matched, unmatched (so far) and late."""
    found = all_rows(spark, root, "settled").unionByName(last_rows(spark, root, "waiting").withColumn("status", F.lit("unmatched")))
    rows = found.unionByName(all_rows(spark, root, "late").withColumn("status", F.lit("late"))).where("side = 'receipt'")
    hour = F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600)))
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("matched", "unmatched", "late")]
    return rows.groupBy(hour.alias("hour_start"), "channel").agg(*counts)


SETTLED_RECEIPTS_PER_HOUR_SQL = """
WITH rows AS (
  SELECT 'pay' AS side, tx_id, NULL AS channel, ts, received FROM order_events
  WHERE lower(trim(action)) = 'pay' AND tx_id <> ''
  UNION ALL SELECT 'receipt', tx_id, channel, ts, received FROM receipts
), marked AS (
  SELECT *, max(ts) FILTER (WHERE side = 'pay') OVER w AS p, max(ts) FILTER (WHERE side = 'receipt') OVER w AS r FROM rows
  WINDOW w AS (ORDER BY epoch_us(received) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (SELECT *, coalesce(ts < least(p, r) - 3 AND p IS NOT NULL AND r IS NOT NULL, false) AS late FROM marked),
met AS (
  SELECT *, NOT late AND EXISTS (
    SELECT 1 FROM judged p WHERE p.side = 'pay' AND NOT p.late AND p.tx_id = j.tx_id AND abs(p.ts - j.ts) <= 2) AS matched
  FROM judged j WHERE side = 'receipt'
)
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, channel, count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE NOT matched AND NOT late) AS unmatched, count(*) FILTER (WHERE late) AS late
FROM met GROUP BY ALL
"""
