"""Reports over the logs: broker topics, order funnels, the reach of ads and guessed passwords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running
from rivulet.tables import load, payments, receipts

HOUR = "timestamp_seconds(ts - pmod(ts, 3600))"


def broker_topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: records, gaps in the offsets, empty records and records sent again.

    A record is sent again if one with a smaller offset has its key and value. Values are
    compared by digest, so that they need not be shuffled.
    """
    place = ["topic", "partition"]
    records = load(spark, folder, "topic_records").select(*place, "offset", "timestamp", "key", F.sha2("value", 256).alias("digest"))
    offsets = records.groupBy(*place, "offset").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("digest").isNull()).alias("tombstones"), F.max("timestamp").alias("last_time")
    )
    totals = offsets.groupBy(*place).agg(
        F.sum("records").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.sum("tombstones").alias("tombstones"), F.max("last_time").alias("last_time"),
    )
    same = records.where("digest IS NOT NULL").groupBy(*place, "key", "digest", "offset").agg(F.count(F.lit(1)).alias("n"))
    same = same.groupBy(*place, "key", "digest").agg((F.sum("n") - F.min_by("n", "offset")).alias("again"))
    again = same.groupBy(*place).agg(F.sum("again").alias("again"))
    return totals.join(again, place, "left").select(
        *place, "records", "first_offset", "last_offset", "missing_offsets", "tombstones",
        F.coalesce("again", F.lit(0)).alias("repeats"), "last_time",
    )


TOPIC_PARTITIONS_SQL = """
WITH marked AS (
  SELECT *, value IS NOT NULL AND "offset" > min("offset") OVER (PARTITION BY topic, partition, key, value) AS again FROM topic_records
)
SELECT topic, partition, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets, count(*) - count(value) AS tombstones,
       count(*) FILTER (WHERE again) AS repeats, max(timestamp) AS last_time
FROM marked GROUP BY topic, partition
"""


def order_funnel_hourly(spark: SparkSession, folder: str, in_time: int = 900) -> DataFrame:
    """Per hour of new orders: how many were paid, in time, and confirmed by a receipt, and the median wait."""
    orders = load(spark, folder, "order_events").select("order_id", F.lower(F.trim("action")).alias("step"), "ts")
    confirmed = payments(spark, folder).join(receipts(spark, folder), "tx_id", "left_semi")
    confirmed = confirmed.select("order_id", F.lit("confirm").alias("step"), F.col("pay_ts").alias("ts"))
    steps = orders.where("step IN ('create', 'pay')").unionByName(confirmed)

    def first(step: str):
        return F.min(F.when(F.col("step") == step, F.col("ts")))

    each = steps.groupBy("order_id").agg(
        first("create").alias("ts"), (first("pay") - first("create")).alias("wait"), first("confirm").isNotNull().alias("confirmed")
    )
    return each.where("ts IS NOT NULL").groupBy(F.expr(HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("created"), F.count("wait").alias("paid"), F.count_if(F.col("wait") <= in_time).alias("paid_in_time"),
        F.count_if("confirmed").alias("confirmed"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").cast("long").alias("median_wait"),
    )


ORDER_FUNNEL_SQL = """
WITH steps AS (SELECT order_id, lower(trim(action)) AS step, ts, tx_id FROM order_events), each AS (
  SELECT order_id, min(ts) FILTER (WHERE step = 'create') AS ts, min(ts) FILTER (WHERE step = 'pay') AS pay_ts,
         coalesce(bool_or(step = 'pay' AND tx_id <> '' AND tx_id IN (SELECT tx_id FROM receipts)), false) AS confirmed
  FROM steps GROUP BY order_id
)
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, count(*) AS created, count(pay_ts) AS paid,
       count(*) FILTER (WHERE pay_ts - ts <= 900) AS paid_in_time, count(*) FILTER (WHERE confirmed) AS confirmed,
       quantile_disc(pay_ts - ts, 0.5) AS median_wait
FROM each WHERE ts IS NOT NULL GROUP BY 1
"""


def ad_reach_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and hour: distinct clicks, users, users new to the ad, and all users reached so far."""
    clicks = load(spark, folder, "ad_clicks").distinct()
    hours = clicks.groupBy("ad_id", "user_id", F.expr(HOUR).alias("hour_start")).agg(F.count(F.lit(1)).alias("clicks"))
    new = F.col("hour_start") == F.min("hour_start").over(Window.partitionBy("ad_id", "user_id"))
    counts = hours.withColumn("new", new).groupBy("ad_id", "hour_start").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"), F.count_if("new").alias("new_users")
    )
    return counts.withColumn("reach", F.sum("new_users").over(Window.partitionBy("ad_id").orderBy("hour_start")))


AD_REACH_SQL = """
WITH clicks AS (SELECT DISTINCT *, ts - ts % 3600 AS hour FROM ad_clicks),
marked AS (SELECT *, min(hour) OVER (PARTITION BY ad_id, user_id) AS first FROM clicks), hours AS (
  SELECT ad_id, hour, count(*) AS clicks, count(DISTINCT user_id) AS users,
         count(DISTINCT user_id) FILTER (WHERE hour = first) AS new_users
  FROM marked GROUP BY ad_id, hour
)
SELECT ad_id, make_timestamp(hour * 1000000) AS hour_start, clicks, users, new_users,
       CAST(sum(new_users) OVER (PARTITION BY ad_id ORDER BY hour) AS BIGINT) AS reach
FROM hours
"""


def login_break_ins(spark: SparkSession, folder: str, min_fails: int = 3, block_seconds: int = 3600) -> DataFrame:
    """Logins that succeeded after at least ``min_fails`` failures since the user's previous success.

    A failure belongs to the first success that is not before it. The successes before
    each moment are counted in blocks of time, so a user under attack is spread over tasks.
    """
    logins = load(spark, folder, "login_events").select("user_id", "ip", "ts", F.lower(F.trim("status")).alias("status"))
    logins = logins.where("status IN ('success', 'fail')").withColumn("ok", F.col("status") == "success")
    moments = logins.select("user_id", "ts", "ok").distinct().withColumn("at", F.col("ts") * 2 + F.col("ok").cast("int"))
    earlier = Agg("run", "count", F.when(F.col("ok"), 1), exclusive=True)
    runs = running(moments, ["user_id"], "at", [earlier], block_rows=2 * block_seconds)
    runs = runs.select("user_id", "ts", "ok", F.coalesce("run", F.lit(0)).alias("run"))
    fails = logins.where("NOT ok").select("user_id", "ts", "ip").distinct().join(runs.where("NOT ok"), ["user_id", "ts"])
    by_ip = fails.groupBy("user_id", "run", "ip").agg(F.count(F.lit(1)).alias("fails"), F.min("ts").alias("first_fail_ts"))
    found = by_ip.groupBy("user_id", "run").agg(
        F.sum("fails").alias("fails"), F.min("first_fail_ts").alias("first_fail_ts"), F.count(F.lit(1)).alias("fail_ips")
    )
    ends = runs.where("ok").select("user_id", "run", F.col("ts").alias("success_ts"))
    return found.where(F.col("fails") >= min_fails).join(ends, ["user_id", "run"]).select(
        "user_id", "success_ts", "fails", "first_fail_ts", "fail_ips"
    )


LOGINS_AFTER_FAILURES_SQL = """
WITH logins AS (SELECT DISTINCT user_id, ip, ts, lower(trim(status)) AS status FROM login_events),
wins AS (
  SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS previous
  FROM (SELECT DISTINCT user_id, ts FROM logins WHERE status = 'success')
)
SELECT w.user_id, w.ts AS success_ts, count(*) AS fails, min(f.ts) AS first_fail_ts, count(DISTINCT f.ip) AS fail_ips
FROM wins w JOIN logins f ON f.user_id = w.user_id AND f.status = 'fail' AND f.ts <= w.ts AND (w.previous IS NULL OR f.ts > w.previous)
GROUP BY w.user_id, w.ts HAVING count(*) >= 3
"""
