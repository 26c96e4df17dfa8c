"""The classic 32-bit string hash (``h = 31 * h + c`` over UTF-16 code units).

It is defined as a SQL function, so Catalyst inlines it as an ordinary
expression: no Python runs per row, and it is callable from SQL and, through
``call_function``, from the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STRING_HASH_NAME = "string_hash32"

UNITS_HASH_NAME = "utf16_hex_hash32"

# The text is encoded as UTF-16BE and its hex digits are read four at a time
# (one code unit each); the fold stays below 2^37, so 64-bit arithmetic is exact
# before the final reduction to a signed 32-bit value. The hex text is a
# parameter of a helper function, so it is computed once per value.
UNITS_HASH_BODY = """
CAST((aggregate(
        sequence(0, length(hx) DIV 4 - 1),
        CAST(0 AS BIGINT),
        (h, i) -> (h * 31 + CAST(conv(substring(hx, i * 4 + 1, 4), 16, 10) AS BIGINT)) % 4294967296)
      + 2147483648) % 4294967296 - 2147483648 AS INT)
"""

STRING_HASH_BODY = f"""
CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE {UNITS_HASH_NAME}(hex(encode(s, 'UTF-16BE'))) END
"""


def register_string_hash(spark: SparkSession, name: str = STRING_HASH_NAME) -> str:
    """Register the hash as a temporary SQL function and return its name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {UNITS_HASH_NAME}(hx STRING) RETURNS INT RETURN {UNITS_HASH_BODY}"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STRING_HASH_BODY}")
    return name


def string_hash(text: Column, name: str = STRING_HASH_NAME) -> Column:
    """Call the registered hash from the DataFrame API."""
    return F.call_function(name, text)


def string_hash_python(text: str | None) -> int | None:
    """The same hash in plain Python, for checking the SQL function."""
    if text is None:
        return None
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h
