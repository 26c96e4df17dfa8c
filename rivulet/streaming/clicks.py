"""Fair click counts on a live click log: a step for ``streaming.staged``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running
from rivulet.streaming.staged import Earlier, last_rows

CLICK = "user_id bigint, ad_id bigint, province string, city string, ts bigint"
PAIR = ["user_id", "ad_id", "day"]
DAY, HOUR = 86_400, 3600


def blocked_pairs(clicks: DataFrame, limit: int) -> DataFrame:
    """(user_id, ad_id, day, blocked_ts): when a user's clicks on one ad reach the limit of a day.

    Clicks are counted per second and then summed up in blocks of an hour, so a pair
    that clicks all day is spread over many tasks.
    """
    day = F.to_date(F.timestamp_seconds("ts"))
    seconds = clicks.groupBy("user_id", "ad_id", day.alias("day"), "ts").count()
    busy = seconds.groupBy(*PAIR).agg(F.sum("count").alias("all")).where(F.col("all") >= limit).drop("all")
    counted = running(seconds.join(busy, PAIR), PAIR, "ts", [Agg("so_far", "sum", F.col("count"))], block_rows=HOUR)
    return counted.where(F.col("so_far") >= limit).groupBy(*PAIR).agg(F.min("ts").alias("blocked_ts"))


def limit_clicks(batch: DataFrame, earlier: Earlier, limit: int = 100) -> dict[str, DataFrame]:
    """Alert once for each user, ad and day with ``limit`` clicks or more.

    Repeated log lines count once. ``alerts`` has the pairs that the micro-batch takes
    over the limit. State: ``clicks`` are the distinct lines, and ``blocked`` the pairs
    over the limit with the time from which their clicks are ignored. Lines that come
    late can only make that time earlier.
    """
    clicks = earlier("clicks", CLICK).unionByName(batch.select("user_id", "ad_id", "province", "city", "ts")).distinct()
    clicks = earlier.hold(clicks)
    blocked = earlier.hold(blocked_pairs(clicks, limit))
    known = earlier("blocked", "user_id bigint, ad_id bigint, day date, blocked_ts bigint")
    return {"clicks": clicks, "blocked": blocked, "alerts": blocked.join(known, PAIR, "left_anti")}


def fair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fair and ignored clicks per province and UTC hour, after all lines so far."""
    clicks = last_rows(spark, root, "clicks").withColumn("day", F.to_date(F.timestamp_seconds("ts")))
    judged = clicks.join(last_rows(spark, root, "blocked"), PAIR, "left")
    ignored = F.coalesce(F.col("ts") > F.col("blocked_ts"), F.lit(False))
    hour = F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(HOUR)))
    return judged.groupBy(F.lower(F.trim("province")).alias("province"), hour.alias("window_start")).agg(
        F.count_if(~ignored).alias("clicks"), F.count_if(ignored).alias("ignored")
    )


FAIR_CLICKS_PER_HOUR_SQL = """
WITH clicks AS (SELECT DISTINCT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM ad_clicks),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, ad_id, day ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM clicks
), blocked AS (SELECT user_id, ad_id, day, min(ts) AS blocked_ts FROM counted WHERE n >= 100 GROUP BY ALL)
SELECT lower(trim(province)) AS province, make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       count(*) FILTER (WHERE blocked_ts IS NULL OR ts <= blocked_ts) AS clicks, count(*) FILTER (WHERE ts > blocked_ts) AS ignored
FROM clicks LEFT JOIN blocked USING (user_id, ad_id, day) GROUP BY ALL
"""
