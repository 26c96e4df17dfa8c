"""Click-log and login-log jobs: hourly counts, top ads, abuse alerts, failed-login bursts.

Log exports repeat lines, so each job first drops identical rows (all columns
equal, nulls equal). Sliding windows are expanded after a per-slot count, not per
raw click, so the copy factor applies to aggregates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.joins import floor_to
from rivulet.operators.partitioning import spread
from rivulet.operators.prefix import previous_value
from rivulet.operators.topn import ranked_counts
from rivulet.tables import load


def distinct_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows with repeated log lines removed and the province normalised."""
    clicks = load(spark, folder, "ad_clicks").dropDuplicates(["user_id", "ad_id", "province", "city", "ts"])
    return clicks.withColumn("province", F.lower(F.trim("province")))


def ad_click_province_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct clicks per normalised province."""
    clicks = distinct_clicks(spark, folder)
    hour = floor_to(F.col("ts"), 3600)
    counted = clicks.groupBy("province", hour.alias("_h")).agg(F.count(F.lit(1)).alias("clicks"))
    return counted.select(
        "province",
        F.timestamp_seconds("_h").alias("window_start"),
        F.timestamp_seconds(F.col("_h") + 3600).alias("window_end"),
        "clicks",
    )


_DISTINCT_CLICKS = """
clicks AS (SELECT DISTINCT user_id, ad_id, province, city, ts FROM ad_clicks),
norm AS (SELECT user_id, ad_id, lower(trim(province)) AS province, city, ts FROM clicks)"""

HOURLY_CLICKS_PER_PROVINCE_SQL = f"""
WITH {_DISTINCT_CLICKS}
SELECT province, make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end,
       count(*) AS clicks
FROM (SELECT province, CAST(floor(ts / 3600.0) * 3600 AS BIGINT) AS h FROM norm) GROUP BY province, h
"""


def ad_click_top_ads(spark: SparkSession, folder: str, n: int = 3, size: int = 3600, slide: int = 300) -> DataFrame:
    """Every 5 minutes, the three most clicked ads per province over the last hour.

    Clicks are counted once per (province, ad, 5-minute slot). A window's count is
    summed at its latest slot with clicks, from the slots of the hour before, so the
    windows that share a slot need no grouping.
    """
    clicks = distinct_clicks(spark, folder)
    slot = floor_to(F.col("ts"), slide)
    per_slot = clicks.groupBy("province", "ad_id", slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_n"))
    span = size // slide * slide
    by_ad = Window.partitionBy("province", "ad_id").orderBy("_slot")
    recent = F.collect_list(F.struct("_slot", "_n")).over(by_ad.rangeBetween(slide - span, 0))
    last_end = F.least(F.col("_slot") + span, F.lead("_slot").over(by_ad))
    slots = spread(per_slot, "province", "ad_id").select(
        "province", "ad_id", recent.alias("_recent"), F.sequence(F.col("_slot") + slide, last_end, F.lit(slide).cast("long")).alias("_ends")
    )

    def counted(end: Column) -> Column:
        inside = F.filter("_recent", lambda s: s["_slot"] >= end - span)
        return F.struct(end.alias("_end"), F.aggregate(inside, F.lit(0).cast("long"), lambda n, s: n + s["_n"]).alias("clicks"))

    per_window = slots.select("province", "ad_id", F.inline(F.transform("_ends", counted)))
    ranked = ranked_counts(per_window, ["province", "_end"], "ad_id", "clicks", n)
    return ranked.select("province", F.timestamp_seconds("_end").alias("window_end"), "rank", "ad_id", "clicks")


TOP_ADS_PER_PROVINCE_HOUR_SQL = f"""
WITH {_DISTINCT_CLICKS},
ends AS (
  SELECT province, ad_id, CAST(floor(ts / 300.0) * 300 AS BIGINT) + 300 * k AS we
  FROM norm, range(1, 13) AS r(k)
), counted AS (SELECT province, we, ad_id, count(*) AS clicks FROM ends GROUP BY ALL)
SELECT province, make_timestamp(we * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, ad_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY province, we ORDER BY clicks DESC, ad_id ASC) AS rank FROM counted
) WHERE rank <= 3
"""


def ad_click_abuse_users(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """User and ad pairs with at least ``threshold`` distinct clicks in one UTC day."""
    clicks = distinct_clicks(spark, folder)
    day = F.to_date(F.timestamp_seconds("ts"))
    counted = clicks.groupBy("user_id", "ad_id", day.alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    return counted.where(F.col("clicks") >= threshold)


DAILY_CLICK_ABUSE_SQL = """
SELECT user_id, ad_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS clicks
FROM (SELECT DISTINCT user_id, ad_id, province, city, ts FROM ad_clicks)
GROUP BY ALL HAVING count(*) >= 100
"""


def login_fail_bursts(spark: SparkSession, folder: str, within: int = 2, block_seconds: int = 3600) -> DataFrame:
    """Users with two or more distinct failed logins within ``within`` seconds, and the first time.

    Failures are folded to one row per (user, second) with a count, so the scan
    order is unique; a burst ends at ``t`` when two failures share ``t`` or the
    user's previous failure time is at most ``within`` earlier. The previous
    time comes from a blocked keyed scan, so an attacked user's many failures
    spread over tasks.
    """
    logins = load(spark, folder, "login_events").dropDuplicates(["user_id", "ip", "status", "ts"])
    fails = logins.where(F.lower(F.trim("status")) == "fail")
    per_second = fails.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    prev = previous_value(per_second, ["user_id"], "ts", "ts", "_prev", block_rows=block_seconds)
    burst = (F.col("_n") >= 2) | (F.col("ts") - F.col("_prev") <= within)
    per_user = prev.groupBy("user_id").agg(
        F.sum("_n").alias("fails"), F.min(F.when(burst, F.col("ts"))).alias("first_burst_ts")
    )
    return per_user.where(F.col("first_burst_ts").isNotNull()).select(
        "user_id", F.col("fails").cast("long"), "first_burst_ts"
    )


FAILED_LOGIN_BURSTS_SQL = """
WITH f AS (SELECT DISTINCT user_id, ip, status, ts FROM login_events WHERE lower(trim(status)) = 'fail'),
per_ts AS (SELECT user_id, ts, count(*) AS n FROM f GROUP BY user_id, ts),
lagged AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS p FROM per_ts)
SELECT user_id, CAST(sum(n) AS BIGINT) AS fails, min(CASE WHEN n >= 2 OR ts - p <= 2 THEN ts END) AS first_burst_ts
FROM lagged GROUP BY user_id HAVING min(CASE WHEN n >= 2 OR ts - p <= 2 THEN ts END) IS NOT NULL
"""
