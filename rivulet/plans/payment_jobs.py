"""Order and payment jobs: joins of payments with provider receipts, reconciliation, timeouts.

Payments are the order log's ``pay`` rows (action trimmed, any case) with a
non-empty payment id; receipts come from the payment provider. Both carry an
event time in epoch seconds and share the arrival clock ``received``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins as J
from rivulet.tables import load, payments, receipts


def join_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment paired with every receipt of the same payment id, no time limit."""
    pairs = J.full_history_join(payments(spark, folder), receipts(spark, folder), ["tx_id"])
    return pairs.select("tx_id", "order_id", "pay_ts", "receipt_ts", "channel")


_PAYS = """
pays AS (
  SELECT order_id, tx_id, ts AS pay_ts, received FROM order_events
  WHERE lower(trim(action)) = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
)"""

PAYMENT_RECEIPT_PAIRS_SQL = f"""
WITH {_PAYS}
SELECT p.tx_id, p.order_id, p.pay_ts, r.ts AS receipt_ts, r.channel FROM pays p JOIN receipts r ON r.tx_id = p.tx_id
"""


def join_window(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and receipts of one payment id in the same 10 s event-time window."""
    pairs = J.window_join(payments(spark, folder), receipts(spark, folder), "tx_id", "pay_ts", "receipt_ts", 10)
    return pairs.select("tx_id", "window_start", "order_id", "pay_ts", "receipt_ts")


SAME_WINDOW_PAYMENT_RECEIPT_PAIRS_SQL = f"""
WITH {_PAYS}
SELECT p.tx_id, make_timestamp(CAST(floor(p.pay_ts / 10.0) * 10 AS BIGINT) * 1000000) AS window_start,
       p.order_id, p.pay_ts, r.ts AS receipt_ts
FROM pays p JOIN receipts r ON r.tx_id = p.tx_id AND floor(p.pay_ts / 10.0) = floor(r.ts / 10.0)
"""


def join_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Payments paired with receipts of the same id within 2 s of event time, both ends included."""
    pairs = J.interval_join(payments(spark, folder), receipts(spark, folder), "tx_id", "pay_ts", "receipt_ts", -2, 2)
    return pairs.select("tx_id", "order_id", "pay_ts", "receipt_ts", "channel")


NEARBY_PAYMENT_RECEIPT_PAIRS_SQL = f"""
WITH {_PAYS}
SELECT p.tx_id, p.order_id, p.pay_ts, r.ts AS receipt_ts, r.channel
FROM pays p JOIN receipts r ON r.tx_id = p.tx_id AND r.ts BETWEEN p.pay_ts - 2 AND p.pay_ts + 2
"""


def join_interval_late(spark: SparkSession, folder: str, block_micros: int = 1_000_000) -> DataFrame:
    """The 2 s interval join with 3 s watermarks per side and late rows sent to side outputs."""
    return J.interval_join_with_late(
        payments(spark, folder), receipts(spark, folder), -2, 2, 3000, block_micros=block_micros
    )


INTERVAL_JOIN_WITH_LATE_SIDES_SQL = f"""
WITH {_PAYS},
merged AS (
  SELECT 'pay' AS side, tx_id, order_id, pay_ts AS t, epoch_us(received) AS us FROM pays
  UNION ALL
  SELECT 'receipt' AS side, tx_id, NULL AS order_id, ts AS t, epoch_us(received) AS us FROM receipts
), marked AS (
  SELECT *,
    1000 * max(CASE WHEN side = 'pay' THEN t END) OVER (ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - 3001 AS wp,
    1000 * max(CASE WHEN side = 'receipt' THEN t END) OVER (ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - 3001 AS wr
  FROM merged
), classed AS (
  SELECT *, coalesce(wp IS NOT NULL AND wr IS NOT NULL AND 1000 * t < least(wp, wr), false) AS late FROM marked
)
SELECT 'pair' AS kind, p.tx_id, p.order_id, p.t AS pay_ts, r.t AS receipt_ts
FROM classed p JOIN classed r
  ON p.side = 'pay' AND r.side = 'receipt' AND NOT p.late AND NOT r.late
 AND r.tx_id = p.tx_id AND r.t BETWEEN p.t - 2 AND p.t + 2
UNION ALL
SELECT 'late_' || side AS kind, tx_id, order_id,
       CASE WHEN side = 'pay' THEN t END AS pay_ts, CASE WHEN side = 'receipt' THEN t END AS receipt_ts
FROM classed WHERE late
"""


def payment_reconciliation(spark: SparkSession, folder: str, tolerance: int = 5) -> DataFrame:
    """Per payment id: payment and receipt counts and a status.

    'matched' when some payment and receipt lie within ``tolerance`` seconds,
    'out_of_time' when both exist but none do, else 'pay_only' or 'receipt_only'
    (the unmatched alerts). Counts are partial aggregates; the closeness test
    joins only distinct (id, time) pairs per side, in time buckets.
    """
    pays = payments(spark, folder)
    recs = receipts(spark, folder)
    pay_counts = pays.groupBy("tx_id").agg(F.count(F.lit(1)).alias("pays"))
    receipt_counts = recs.groupBy("tx_id").agg(F.count(F.lit(1)).alias("receipts"))
    close = (
        J.interval_join(
            pays.select("tx_id", "pay_ts").distinct(),
            recs.select("tx_id", "receipt_ts").distinct(),
            "tx_id",
            "pay_ts",
            "receipt_ts",
            -tolerance,
            tolerance,
        )
        .select("tx_id")
        .distinct()
        .withColumn("_close", F.lit(True))
    )
    both = pay_counts.join(receipt_counts, "tx_id", "full_outer").join(close, "tx_id", "left")
    status = (
        F.when(F.col("receipts").isNull(), F.lit("pay_only"))
        .when(F.col("pays").isNull(), F.lit("receipt_only"))
        .when(F.col("_close"), F.lit("matched"))
        .otherwise(F.lit("out_of_time"))
    )
    return both.select(
        "tx_id",
        F.coalesce("pays", F.lit(0)).cast("long").alias("pays"),
        F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        status.alias("status"),
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH {_PAYS},
pc AS (SELECT tx_id, count(*) AS pays FROM pays GROUP BY tx_id),
rc AS (SELECT tx_id, count(*) AS receipts FROM receipts GROUP BY tx_id),
close AS (SELECT DISTINCT p.tx_id FROM pays p JOIN receipts r ON r.tx_id = p.tx_id AND abs(p.pay_ts - r.ts) <= 5)
SELECT coalesce(pc.tx_id, rc.tx_id) AS tx_id, coalesce(pays, 0) AS pays, coalesce(receipts, 0) AS receipts,
       CASE WHEN receipts IS NULL THEN 'pay_only' WHEN pays IS NULL THEN 'receipt_only'
            WHEN close.tx_id IS NOT NULL THEN 'matched' ELSE 'out_of_time' END AS status
FROM pc FULL OUTER JOIN rc ON pc.tx_id = rc.tx_id LEFT JOIN close ON close.tx_id = coalesce(pc.tx_id, rc.tx_id)
"""


def order_pay_timeouts(spark: SparkSession, folder: str, timeout_seconds: int = 900) -> DataFrame:
    """Per order: earliest create and pay times and 'paid', 'late_paid', 'timeout' or 'no_create'."""
    orders = load(spark, folder, "order_events").withColumn("_action", F.lower(F.trim("action")))
    per_order = orders.where(F.col("_action").isin("create", "pay")).groupBy("order_id").agg(
        F.min(F.when(F.col("_action") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("_action") == "pay", F.col("ts"))).alias("pay_ts"),
    )
    status = (
        F.when(F.col("create_ts").isNull(), F.lit("no_create"))
        .when(F.col("pay_ts").isNull(), F.lit("timeout"))
        .when(F.col("pay_ts") - F.col("create_ts") <= timeout_seconds, F.lit("paid"))
        .otherwise(F.lit("late_paid"))
    )
    return per_order.select("order_id", "create_ts", "pay_ts", status.alias("status"))


ORDER_PAYMENT_STATUS_SQL = """
SELECT order_id, create_ts, pay_ts,
       CASE WHEN create_ts IS NULL THEN 'no_create' WHEN pay_ts IS NULL THEN 'timeout'
            WHEN pay_ts - create_ts <= 900 THEN 'paid' ELSE 'late_paid' END AS status
FROM (
  SELECT order_id, min(CASE WHEN lower(trim(action)) = 'create' THEN ts END) AS create_ts,
         min(CASE WHEN lower(trim(action)) = 'pay' THEN ts END) AS pay_ts
  FROM order_events WHERE lower(trim(action)) IN ('create', 'pay') GROUP BY order_id
)
"""
