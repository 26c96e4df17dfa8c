"""Row-wise operators: parsing, projection, filtering, fan-out and routing.

All of these are narrow transformations (no shuffle) built from Spark column
expressions, so they run inside whole-stage codegen and work unchanged on
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_INTEGER_TEXT = r"\A-?[0-9]+\z"


def _integer_field(text: Column, type_name: str) -> Column:
    """The field as an integer when it is an optional '-' and ASCII digits in range."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def parse_readings(df: DataFrame, line: str = "value") -> DataFrame:
    """Parse comma lines ``id,ts,vc`` into typed columns plus a rejection reason.

    The line is split on every comma with no quoting and no trimming. It is valid
    when it has at least 3 fields, the first is non-empty, the second is an
    integer within BIGINT and the third an integer within INT; later fields are
    ignored. Adds ``id``, ``ts``, ``vc`` (null unless valid) and ``reason`` (null
    when valid, else the first failed check).
    """
    fields = F.split(F.col(line), ",", -1)
    f_id, f_ts, f_vc = (F.get(fields, i) for i in range(3))
    ts = _integer_field(f_ts, "bigint")
    vc = _integer_field(f_vc, "int")
    reason = (
        F.when(F.col(line).isNull(), F.lit("null line"))
        .when(F.size(fields) < 3, F.lit("fewer than 3 fields"))
        .when(f_id == "", F.lit("empty id"))
        .when(ts.isNull(), F.lit("time is not a BIGINT integer"))
        .when(vc.isNull(), F.lit("level is not an INT integer"))
    )
    parsed = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return parsed.select(
        "*",
        F.when(ok, f_id).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows that ``parse_readings`` accepted, without the reason column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rows that ``parse_readings`` rejected: the ``keep`` columns and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    """One output row per input row with the given columns (a map)."""
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def flat_map_cases(df: DataFrame, key: str = "id") -> DataFrame:
    """Zero, one or two text values per row chosen by the key.

    ``s1`` yields its level; ``s2`` yields its time then its level; other keys
    yield nothing. Nulls are written as the text ``null``.
    """

    def as_text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    values = (
        F.when(F.col(key) == "s1", F.array(as_text("vc")))
        .when(F.col(key) == "s2", F.array(as_text("ts"), as_text("vc")))
        .otherwise(F.array().cast("array<string>"))
    )
    return df.select("seq", F.posexplode(values).alias("pos", "value"))


def split_by_filters(df: DataFrame, value: str = "vc") -> dict[str, DataFrame]:
    """Independent branches 'even' (value % 2 == 0) and 'odd' (value % 2 == 1).

    The remainder keeps the sign, so negative odd values and nulls match neither.
    """
    return {
        "even": df.where(F.col(value) % 2 == 0),
        "odd": df.where(F.col(value) % 2 == 1),
    }


def route(df: DataFrame, key: str = "id", routes: tuple[str, ...] = ("s1", "s2"), default: str = "main") -> DataFrame:
    """Add ``route``: the first route equal to the key, otherwise ``default``."""
    expr = None
    for name in routes:
        expr = (F.when if expr is None else expr.when)(F.col(key) == name, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn("route", expr)


def threshold_alerts(df: DataFrame, limit: int = 10, value: str = "vc") -> tuple[DataFrame, DataFrame]:
    """The main output (every row unchanged) and the warnings (value > limit)."""
    return df, df.where(F.col(value) > limit)


def map_with_setup(
    df: DataFrame,
    map_batch: Callable[[pd.DataFrame, object, int], pd.DataFrame],
    schema: StructType | str,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """A per-task mapper with setup, teardown and the task index.

    ``setup(task)`` runs once per task before its first batch and returns a
    resource; ``map_batch(batch, resource, task)`` maps each Arrow batch (as
    pandas); ``teardown(resource)`` runs once after the last batch, also when a
    batch fails. ``map_batch`` decides the output rows; keeping one per input
    row is up to it.
    """

    def mapper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield map_batch(batch, resource, task)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(mapper, schema)
