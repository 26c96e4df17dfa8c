"""Unions of inputs of one type, and of inputs mapped from different types."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*inputs: DataFrame) -> DataFrame:
    """N-way union by column name with no de-duplication; inputs must share a schema."""
    return reduce(lambda a, b: a.unionByName(b), inputs)


def union_mapped(*branches: tuple[str, DataFrame, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Map each input with its own function to one shape, tag it with its origin, union."""
    mapped = [fn(df).withColumn("origin", F.lit(origin)) for origin, df, fn in branches]
    first = mapped[0]
    return union_all(*[m.select("origin", *[c for c in first.columns if c != "origin"]) for m in mapped])
