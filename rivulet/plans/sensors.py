"""Jobs over sensor readings: projections, filters, routing, unions, group totals.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same result in plain SQL over
tables registered under their names; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rivulet.functions.aggregates import register_ratio_of_sums
from rivulet.functions.hashing import register_string_hash
from rivulet.functions.tables import register_top_values_per_group
from rivulet.operators import sets, topn, transforms
from rivulet.sources.collection import level_bands
from rivulet.session import scratch_path
from rivulet.tables import load, readings


def map_project(spark: SparkSession, folder: str) -> DataFrame:
    """Map each reading to its sensor id."""
    return transforms.project(readings(spark, folder), "seq", "id")


SENSOR_ID_PER_READING_SQL = "SELECT seq, id FROM readings"


def filter_rows(spark: SparkSession, folder: str, sensor: str = "s1") -> DataFrame:
    """The readings of one sensor, compared as exact text."""
    return transforms.filter_equals(readings(spark, folder), "id", sensor).select("seq", "id", "ts", "vc")


READINGS_OF_ONE_SENSOR_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 's1'"


def flat_map_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Zero, one or two text values per reading, depending on its sensor."""
    return transforms.flat_map_cases(readings(spark, folder))


VALUES_PER_SENSOR_CASE_SQL = """
SELECT seq, 0 AS pos, coalesce(CAST(vc AS VARCHAR), 'null') AS value FROM readings WHERE id = 's1'
UNION ALL
SELECT seq, 0 AS pos, coalesce(CAST(ts AS VARCHAR), 'null') AS value FROM readings WHERE id = 's2'
UNION ALL
SELECT seq, 1 AS pos, coalesce(CAST(vc AS VARCHAR), 'null') AS value FROM readings WHERE id = 's2'
"""


def route_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Route every reading to exactly one of 's1', 's2' or 'main', one output folder per route.

    The routed rows are written with one folder per route and read back; the
    route column of the result comes from the folder each row landed in.
    """
    out = scratch_path(spark, "routes")
    write_routes(transforms.route(readings(spark, folder)).select("seq", "route"), out)
    return spark.read.parquet(out).select("seq", F.col("route").cast("string"))


def write_routes(routed: DataFrame, path: str) -> None:
    """Write each route as its own output folder (``route=<name>``)."""
    routed.write.mode("overwrite").partitionBy("route").parquet(path)


ROUTE_PER_READING_SQL = """
SELECT seq, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route FROM readings
"""


def split_by_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Even and odd levels as two independent branches, each written as its own output.

    Each branch is its own filter over the readings and its own write; the
    result is the union of both outputs as read back, tagged with the branch.
    """
    out = scratch_path(spark, "branches")
    branches = transforms.split_by_filters(readings(spark, folder))
    for name, rows in branches.items():
        rows.select("seq", "vc").write.mode("overwrite").parquet(f"{out}/{name}")
    return sets.union_all(
        *[spark.read.parquet(f"{out}/{name}").select("seq", F.lit(name).alias("branch"), "vc") for name in branches]
    )


EVEN_ODD_BRANCHES_SQL = """
SELECT seq, 'even' AS branch, vc FROM readings WHERE vc % 2 = 0
UNION ALL
SELECT seq, 'odd' AS branch, vc FROM readings WHERE vc % 2 = 1
"""


def threshold_alerts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Write the main output (every reading) and the warnings (level above the limit); return the warnings.

    Both outputs come from one pass over the readings and are written as their
    own folders, ``main`` and ``warnings``, below a fresh folder of the
    checkpoint root.
    """
    out = scratch_path(spark, "threshold-alerts")
    main, warnings = transforms.threshold_alerts(readings(spark, folder), limit)
    main.write.mode("overwrite").parquet(f"{out}/main")
    warnings.select("seq", "id", "vc").write.mode("overwrite").parquet(f"{out}/warnings")
    return spark.read.parquet(f"{out}/warnings")


HIGH_LEVEL_WARNINGS_SQL = "SELECT seq, id, vc FROM readings WHERE vc > 10"


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total level per sensor as a 64-bit sum (partial sums per task, then merged)."""
    src = readings(spark, folder).where(F.col("id").isNotNull())
    return src.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"))


TOTAL_LEVEL_PER_SENSOR_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM readings WHERE id IS NOT NULL GROUP BY id
"""


def sql_over_stream(spark: SparkSession, folder: str, bound: int = 2, view: str = "readings_view") -> DataFrame:
    """Register the readings as a named view and select rows with ``ts > bound`` in SQL.

    The same text runs on a streaming view, where the result is append-only.
    """
    readings(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, ts, vc FROM {view} WHERE ts > {int(bound)}")


READINGS_AFTER_BOUND_SQL = "SELECT seq, id, ts, vc FROM readings WHERE ts > 2"


def readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop redelivered copies, keeping the first arrival of each distinct reading.

    One aggregate per copy group keeps the smallest (seq, arrived) pair; its
    partial form runs before the shuffle, so even a huge copy group moves as one
    row per task.
    """
    src = readings(spark, folder)
    first = F.min(F.struct(F.col("seq").alias("seq"), F.col("arrived").alias("arrived"))).alias("_first")
    kept = src.groupBy("id", "ts", "vc", "channel").agg(first)
    return kept.select(F.col("_first.seq").alias("seq"), "id", "ts", "vc", "channel", F.col("_first.arrived").alias("arrived"))


FIRST_ARRIVAL_OF_EACH_READING_SQL = """
SELECT seq, id, ts, vc, channel, arrived FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, vc, channel ORDER BY seq) AS rn FROM readings
) WHERE rn = 1
"""


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings plus readings parsed from raw sensor lines, duplicates kept."""
    typed = readings(spark, folder).select(
        F.lit("readings").alias("origin"), F.col("seq").alias("ref"), "id", "ts", "vc"
    )
    lines = transforms.valid_rows(transforms.parse_readings(load(spark, folder, "sensor_lines")))
    parsed = lines.select(F.lit("lines").alias("origin"), F.col("line_id").alias("ref"), "id", "ts", "vc")
    return sets.union_all(typed, parsed)


TYPED_AND_PARSED_READINGS_SQL = """
SELECT 'readings' AS origin, seq AS ref, id, ts, vc FROM readings
UNION ALL
SELECT 'lines' AS origin, line_id AS ref, f[1] AS id, CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INTEGER) AS vc
FROM (SELECT line_id, string_split(value, ',') AS f FROM sensor_lines)
WHERE len(f) >= 3 AND f[1] <> ''
  AND regexp_full_match(f[2], '^-?[0-9]+$') AND try_cast(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '^-?[0-9]+$') AND try_cast(f[3] AS INTEGER) IS NOT NULL
"""


def union_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric levels and text lines, each mapped by its own function to tagged text."""
    return sets.union_mapped(
        (
            "number",
            readings(spark, folder),
            lambda df: df.select(
                F.col("seq").alias("ref"),
                F.concat(F.lit("number: "), F.coalesce(F.col("vc").cast("string"), F.lit("null"))).alias("text"),
            ),
        ),
        (
            "text",
            load(spark, folder, "word_lines"),
            lambda df: df.select(F.col("line_id").alias("ref"), F.concat(F.lit("text: "), F.col("value")).alias("text")),
        ),
    )


TAGGED_TEXT_OF_LEVELS_AND_LINES_SQL = """
SELECT 'number' AS origin, seq AS ref, 'number: ' || coalesce(CAST(vc AS VARCHAR), 'null') AS text FROM readings
UNION ALL
SELECT 'text' AS origin, line_id AS ref, 'text: ' || value AS text FROM word_lines
"""


def udf_scalar_hash(spark: SparkSession, folder: str, view: str = "readings_view") -> DataFrame:
    """Fingerprint each sensor id with the registered 32-bit string hash, called from SQL."""
    name = register_string_hash(spark)
    readings(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, {name}(id) AS id_hash FROM {view}")


# Code points above U+FFFF are two UTF-16 code units (a surrogate pair).
SENSOR_ID_HASH_SQL = """
SELECT seq, id,
  CASE WHEN id IS NULL THEN NULL WHEN id = '' THEN 0 ELSE CAST((list_reduce(
    flatten(list_transform(string_split(id, ''), lambda ch: CASE WHEN unicode(ch) > 65535
      THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
      ELSE [unicode(ch)] END)),
    lambda h, c: (h * 31 + c) % 4294967296, CAST(0 AS BIGINT)) + 2147483648) % 4294967296 - 2147483648 AS INTEGER)
  END AS id_hash
FROM readings
"""


def _plus_one(batch, resource, task):
    plus = batch["vc"].astype("Int64") + 1
    return batch[["seq"]].assign(vc_plus_one=plus.astype("Int32"), task=task)


def map_with_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Add one to each level in a per-task mapper with setup, teardown and the task index.

    ``mapInPandas`` hands each task an iterator of Arrow batches; the mapper's
    setup runs before the first batch and its teardown after the last, even
    when a batch fails. Hashing the arrival position
    shares the rows out evenly, however few files they come from.
    """
    schema = StructType(
        [StructField("seq", LongType()), StructField("vc_plus_one", IntegerType()), StructField("task", IntegerType())]
    )
    src = readings(spark, folder).select("seq", "vc").repartition("seq")
    return transforms.map_with_setup(src, _plus_one, schema, setup=lambda task: {"task": task}, teardown=lambda r: r.clear())


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The two largest positive levels over all readings, with their ranks."""
    return topn.top_values(readings(spark, folder), n=2)


TWO_LARGEST_POSITIVE_LEVELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY vc DESC) AS INTEGER) AS rank, vc
FROM (SELECT vc FROM readings WHERE vc > 0 ORDER BY vc DESC LIMIT 2)
"""


def table_aggregate(spark: SparkSession, folder: str, view: str = "positive_level_candidates") -> DataFrame:
    """Per sensor, its two largest positive levels with ranks, from a named multi-row aggregate.

    The registered table function receives one sensor's rows at a time
    (``PARTITION BY id``) and emits ranked rows when the partition ends. A native
    rank filter runs first and, planned as a partial group limit before the
    shuffle, leaves at most two candidate rows per sensor and task, so a hot
    sensor reaches the function as a handful of rows.
    """
    name = register_top_values_per_group(spark)
    topn.top_n_per_group(readings(spark, folder), "id", 2).select("id", "vc").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, rank, vc FROM {name}(TABLE({view}) PARTITION BY id)")


TWO_LARGEST_POSITIVE_LEVELS_PER_SENSOR_SQL = """
SELECT id, CAST(rank AS INTEGER) AS rank, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rank
  FROM readings WHERE id IS NOT NULL AND vc > 0
) WHERE rank <= 2
"""


def udaf_weighted_avg(spark: SparkSession, folder: str, salts: int = 16, view: str = "weighted_scores_view") -> DataFrame:
    """Weighted average score per name with a registered aggregate called from SQL.

    Products are taken in 64 bits. Native sums per (name, salt) run first, so the
    registered aggregate, which cannot merge partial results itself, combines at
    most ``salts`` rows per name however skewed the names are.
    """
    name = register_ratio_of_sums(spark)
    load(spark, folder, "weighted_scores").createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT name, {name}(sw, w) AS weighted_avg FROM (
          SELECT name,
                 sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(score AS BIGINT) * weight END) AS sw,
                 sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(weight AS BIGINT) END) AS w
          FROM {view}
          GROUP BY name, pmod(xxhash64(score, weight), {int(salts)})
        ) GROUP BY name
        """
    )


WEIGHTED_AVERAGE_SCORE_PER_NAME_SQL = """
SELECT name,
       CASE WHEN sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(weight AS BIGINT) END) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(score AS BIGINT) * weight END) AS DOUBLE)
               / CAST(sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(weight AS BIGINT) END) AS DOUBLE)
       END AS weighted_avg
FROM weighted_scores GROUP BY name
"""


def source_collection(spark: SparkSession, folder: str) -> DataFrame:
    """A literal lookup table of level bands, joined to every reading and counted per band.

    Readings are counted per level first, so that only the distinct levels meet the
    bands. The band table comes from literal rows in the job; its size is fixed, so it
    is broadcast and matched with a range condition.
    """
    levels = readings(spark, folder).where(F.col("vc").isNotNull()).groupBy("vc").count()
    b = F.broadcast(level_bands(spark))
    last = (levels["vc"] == b["hi"]) & (b["hi"] == 2147483647)
    joined = levels.join(b, (levels["vc"] >= b["lo"]) & ((levels["vc"] < b["hi"]) | last), "right")
    return joined.groupBy("band", "lo", "hi").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("readings"))


READINGS_PER_LEVEL_BAND_SQL = """
WITH bands(band, lo, hi) AS (VALUES
  ('negative', -2147483648, 0), ('low', 0, 30), ('normal', 30, 70), ('high', 70, 101), ('spike', 101, 2147483647))
SELECT band, lo, hi, count(r.vc) AS readings
FROM bands LEFT JOIN readings r
  ON r.vc >= bands.lo AND (r.vc < bands.hi OR (r.vc = bands.hi AND bands.hi = 2147483647))
GROUP BY band, lo, hi
"""

