"""User aggregate functions registered by name for SQL.

``ratio_of_sums(numerator, denominator)`` is a grouped-aggregate pandas UDF.
Pandas aggregates cannot merge partial results, so callers pre-aggregate with
native sums per (group, salt) and let the UDF combine at most ``salts`` rows
per group; applied to raw rows it gives the same answer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

RATIO_OF_SUMS_NAME = "ratio_of_sums"


@pandas_udf(DoubleType())
def ratio_of_sums(numerator: pd.Series, denominator: pd.Series) -> float | None:
    """``sum(numerator) / sum(denominator)`` over rows where both are present.

    Null when no row has both or the denominator sums to zero.
    """
    both = numerator.notna() & denominator.notna()
    if not both.any():
        return None
    den = int(denominator[both].astype("int64").sum())
    if den == 0:
        return None
    return float(int(numerator[both].astype("int64").sum())) / float(den)


def register_ratio_of_sums(spark: SparkSession, name: str = RATIO_OF_SUMS_NAME) -> str:
    """Register the aggregate for SQL use and return its name."""
    spark.udf.register(name, ratio_of_sums)
    return name
