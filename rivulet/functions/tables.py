"""Table functions: one input value in, zero or more rows out, joined laterally.

``split_words`` is a SQL table function, so a lateral call plans as a native
``Generate``; the Python UDTF of the same shape is kept for callers who need
Python logic and as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SPLIT_WORDS_NAME = "split_words"

# Java-style split on single spaces: trailing empty pieces are dropped, an empty
# line gives one empty word and a line of spaces only gives none.
SPLIT_WORDS_BODY = """
SELECT pos, word, CAST(char_length(word) AS INT) AS length
FROM (
  SELECT posexplode(
    CASE WHEN line = '' THEN array('')
         WHEN regexp_replace(line, ' +$', '') = '' THEN CAST(array() AS ARRAY<STRING>)
         ELSE split(regexp_replace(line, ' +$', ''), ' ', -1) END) AS (pos, word)
)
"""


def register_split_words(spark: SparkSession, name: str = SPLIT_WORDS_NAME) -> str:
    """Register ``name(line) -> TABLE(pos, word, length)`` as a temporary SQL function."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) "
        f"RETURNS TABLE (pos INT, word STRING, length INT) RETURN {SPLIT_WORDS_BODY}"
    )
    return name


SPLIT_WORDS_ARRAY_NAME = "split_words_array"

SPLIT_WORDS_ARRAY_BODY = """
transform(
  CASE WHEN line = '' THEN array('')
       WHEN regexp_replace(line, ' +$', '') = '' THEN CAST(array() AS ARRAY<STRING>)
       ELSE split(regexp_replace(line, ' +$', ''), ' ', -1) END,
  (w, i) -> named_struct('pos', i, 'word', w, 'length', CAST(char_length(w) AS INT)))
"""


def register_split_words_array(spark: SparkSession, name: str = SPLIT_WORDS_ARRAY_NAME) -> str:
    """Register ``name(line) -> ARRAY<STRUCT<pos, word, length>>``, the rows as one array.

    A left lateral join of a table function is decorrelated into a join on the
    whole input value; projecting ``name(line)`` and then ``LATERAL VIEW OUTER
    inline`` over it keeps the same rows as a narrow ``Generate`` with outer
    semantics.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) "
        f"RETURNS ARRAY<STRUCT<pos: INT, word: STRING, length: INT>> RETURN {SPLIT_WORDS_ARRAY_BODY}"
    )
    return name


@udtf(
    returnType=StructType(
        [StructField("pos", IntegerType()), StructField("word", StringType()), StructField("length", IntegerType())]
    )
)
class SplitWordsUDTF:
    """Python form of ``split_words`` with the same rows."""

    def eval(self, line: str | None):
        if line is None:
            return
        if line == "":
            yield 0, "", 0
            return
        pieces = line.split(" ")
        while pieces and pieces[-1] == "":
            pieces.pop()
        for pos, word in enumerate(pieces):
            yield pos, word, len(word)


def register_split_words_python(spark: SparkSession, name: str = "split_words_py") -> str:
    """Register the Python UDTF under ``name``."""
    spark.udtf.register(name, SplitWordsUDTF)
    return name


@udtf(
    returnType=StructType(
        [StructField("id", StringType()), StructField("rank", IntegerType()), StructField("vc", IntegerType())]
    )
)
class TopValuesPerGroup:
    """A multi-row aggregate: the ``n`` largest values of one group, ranked.

    Called with a table argument partitioned by the group key; it keeps only
    ``n`` values in memory and emits them when the partition ends.
    """

    n = 2

    def __init__(self):
        self.key = None
        self.top: list[int] = []

    def eval(self, row):
        self.key = row["id"]
        value = row["vc"]
        if value is None or value <= 0:
            return
        self.top = sorted(self.top + [value], reverse=True)[: self.n]

    def terminate(self):
        for rank, value in enumerate(self.top, start=1):
            yield self.key, rank, value


def register_top_values_per_group(spark: SparkSession, name: str = "top_values_per_group") -> str:
    """Register the multi-row aggregate under ``name`` for SQL use."""
    spark.udtf.register(name, TopValuesPerGroup)
    return name
