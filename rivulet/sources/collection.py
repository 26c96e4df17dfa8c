"""Small literal tables: rules and lookups whose size is fixed by the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

LEVEL_BAND_SCHEMA = StructType(
    [StructField("band", StringType()), StructField("lo", IntegerType()), StructField("hi", IntegerType())]
)

# Water-level bands as [lo, hi): names and bounds of the lookup. The last band holds its upper bound too.
LEVEL_BANDS = [
    ("negative", -2147483648, 0),
    ("low", 0, 30),
    ("normal", 30, 70),
    ("high", 70, 101),
    ("spike", 101, 2147483647),
]


def from_rows(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A table from literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def level_bands(spark: SparkSession) -> DataFrame:
    """The level-band lookup table."""
    return from_rows(spark, LEVEL_BANDS, LEVEL_BAND_SCHEMA)
