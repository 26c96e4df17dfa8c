"""Reading jobs against their reference SQL, on the test tables."""

from __future__ import annotations

import pytest

from rivulet.plans import sensors as S
from tests.oracle import assert_same

CASES = [
    (S.map_project, S.SENSOR_ID_PER_READING_SQL),
    (S.filter_rows, S.READINGS_OF_ONE_SENSOR_SQL),
    (S.flat_map_cases, S.VALUES_PER_SENSOR_CASE_SQL),
    (S.route_outputs, S.ROUTE_PER_READING_SQL),
    (S.split_by_filters, S.EVEN_ODD_BRANCHES_SQL),
    (S.threshold_alerts, S.HIGH_LEVEL_WARNINGS_SQL),
    (S.grouped_sum, S.TOTAL_LEVEL_PER_SENSOR_SQL),
    (S.sql_over_stream, S.READINGS_AFTER_BOUND_SQL),
    (S.readings_dedup, S.FIRST_ARRIVAL_OF_EACH_READING_SQL),
    (S.union_mapped, S.TAGGED_TEXT_OF_LEVELS_AND_LINES_SQL),
    (S.top_values, S.TWO_LARGEST_POSITIVE_LEVELS_SQL),
    (S.table_aggregate, S.TWO_LARGEST_POSITIVE_LEVELS_PER_SENSOR_SQL),
    (S.udaf_weighted_avg, S.WEIGHTED_AVERAGE_SCORE_PER_NAME_SQL),
    (S.source_collection, S.READINGS_PER_LEVEL_BAND_SQL),
    (S.union_all, S.TYPED_AND_PARSED_READINGS_SQL),
    (S.udf_scalar_hash, S.SENSOR_ID_HASH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_string_hash_goldens(spark):
    from pyspark.sql import functions as F

    from rivulet.functions.hashing import register_string_hash, string_hash, string_hash_python

    register_string_hash(spark)
    # Made-up texts for the test, including a non-ASCII letter and an emoji (a surrogate pair).
    texts = ["s1", "s2", "s3", "", "S12", " s7", "Véla", "x\U0001F600y", "a" * 40, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(string_hash(F.col("t")).alias("h")).collect()]
    assert got == [string_hash_python(t) for t in texts]
    assert got[:3] == [3614, 3615, 3616]


def test_registered_hash_is_native(spark, odd):
    plan = S.udf_scalar_hash(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_map_with_setup(spark, odd):
    from pyspark.sql import functions as F

    out = S.map_with_setup(spark, odd)
    src = spark.read.parquet(f"{odd}/readings.parquet")
    n = out.rdd.getNumPartitions()
    assert out.count() == src.count()
    joined = out.join(src.select("seq", "vc"), "seq")
    assert joined.where(~F.col("vc_plus_one").eqNullSafe(F.col("vc") + 1)).count() == 0
    assert out.where((F.col("task") < 0) | (F.col("task") >= n)).count() == 0


def test_python_table_function_matches_sql_one(spark, odd):
    from rivulet.functions.tables import register_split_words, register_split_words_python

    sql_name, py_name = register_split_words(spark), register_split_words_python(spark)
    spark.read.parquet(f"{odd}/word_lines.parquet").createOrReplaceTempView("wl")
    a = spark.sql(f"SELECT l.line_id, t.* FROM wl l, LATERAL {sql_name}(l.value) t")
    b = spark.sql(f"SELECT l.line_id, t.* FROM wl l, LATERAL {py_name}(l.value) t")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_threshold_alerts_writes_main_output(spark, odd):
    warnings = S.threshold_alerts(spark, odd)
    folder = warnings.inputFiles()[0].rsplit("/warnings/", 1)[0]
    main = spark.read.parquet(f"{folder}/main")
    src = spark.read.parquet(f"{odd}/readings.parquet")
    assert main.exceptAll(src.select(*main.columns)).count() == 0 and main.count() == src.count()
