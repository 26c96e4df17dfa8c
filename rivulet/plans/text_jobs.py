"""Text jobs over lines of prose: tokens, word counts and a lateral table function.

Tokenizing is one ``posexplode`` per line, narrow and codegen-friendly; counts
are a group-by with map-side partial counts, so frequent words such as "the"
leave every task as one partial row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.tables import register_split_words, register_split_words_array
from rivulet.functions.text import tokenize as tokens_of
from rivulet.functions.text import space_tokens, whitespace_tokens, word_tokens
from rivulet.operators.prefix import Agg, running
from rivulet.operators.windows import MICROS, tumbling_start_us
from rivulet.session import scratch_path
from rivulet.tables import load


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "word_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's ordered lower-case word tokens, one row per token."""
    return tokens_of(word_lines(spark, folder), "words")


_WORDS = "list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda x: x <> '')"

LOWER_CASE_WORD_TOKENS_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT line_id, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token
  FROM (SELECT line_id, {_WORDS} AS toks FROM word_lines)
)
"""


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each lower-case word over all lines."""
    words = lines.select(F.explode(word_tokens(F.col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write a ``word: count`` line per lower-case word of all text lines; return the counts read back."""
    out = scratch_path(spark, "word-counts")
    write_word_counts(word_counts(word_lines(spark, folder)), out)
    return read_word_counts(spark, out)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write one UTF-8 ``word: count`` line per word into the folder ``path``."""
    lines = counts.select(F.format_string("%s: %d", "word", "count").alias("value"))
    lines.write.mode("overwrite").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts that ``write_word_counts`` wrote; words hold no colon."""
    parts = F.split(F.col("value"), ": ")
    return spark.read.text(path).select(parts[0].alias("word"), parts[1].cast("long").alias("count"))


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read every file under ``input_path`` as lines, count words, write ``word: count`` lines."""
    lines = spark.read.schema("value STRING").text(input_path)
    counts = word_counts(lines)
    write_word_counts(counts, output_path)
    return counts


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS}) AS word FROM word_lines) GROUP BY word
"""


def space_token_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each single-space-separated token (empty tokens included)."""
    tokens = lines.select(F.explode(space_tokens(F.col(text))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def word_count_running(spark: SparkSession, folder: str, lines_per_block: int = 1024) -> DataFrame:
    """Every lower-case word occurrence with its word's count so far, in line and position order.

    A word's occurrences are counted before each line by a blocked keyed scan, so a very
    frequent word is counted in many tasks, and then within the line by position.
    """
    return running_word_counts(tokens_of(word_lines(spark, folder), "words"), lines_per_block)


def running_word_counts(tokens: DataFrame, lines_per_block: int = 1024) -> DataFrame:
    """The running count of each token of (line_id, pos, token), for lines of any length."""
    per_line = tokens.groupBy("token", "line_id").agg(F.count(F.lit(1)).alias("_here"))
    earlier = running(
        per_line, ["token"], "line_id", [Agg("_before", "sum", F.col("_here"))], exclusive=True, block_rows=lines_per_block
    )
    in_line = F.row_number().over(Window.partitionBy("token", "line_id").orderBy("pos"))
    counted = tokens.withColumn("_nth", in_line).join(earlier, ["token", "line_id"])
    count = F.coalesce("_before", F.lit(0)) + F.col("_nth")
    return counted.select("line_id", "pos", F.col("token").alias("word"), count.cast("long").alias("count"))


RUNNING_WORD_COUNTS_SQL = f"""
SELECT line_id, pos, token AS word, row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS count
FROM ({LOWER_CASE_WORD_TOKENS_SQL})
"""


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final single-space token counts over all lines (the running count's last state)."""
    return space_token_counts(word_lines(spark, folder))


_SPACE_STRIPPED = "regexp_replace(value, ' +$', '')"
_SPACE_SPLIT = (
    f"CASE WHEN value = '' THEN [''] WHEN {_SPACE_STRIPPED} = '' THEN CAST([] AS VARCHAR[]) "
    f"ELSE string_split({_SPACE_STRIPPED}, ' ') END"
)

SPACE_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS count FROM (SELECT unnest({_SPACE_SPLIT}) AS token FROM word_lines) GROUP BY token
"""


def word_count_windowed(spark: SparkSession, folder: str, size: int = 5, offset: int = 1) -> DataFrame:
    """Whitespace token counts per 5 s window of arrival time, windows offset by 1 s."""
    lines = word_lines(spark, folder)
    start = tumbling_start_us(F.unix_micros("received"), size, offset)
    tokens = lines.select(start.alias("_ws"), F.explode(whitespace_tokens(F.col("value"))).alias("token"))
    counted = tokens.groupBy("_ws", "token").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + size * MICROS).alias("window_end"),
        "token",
        "count",
    )


_WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"
_WS_STRIPPED = f"regexp_replace(value, '{_WS_CLASS}+$', '')"
_WS_SPLIT = (
    f"CASE WHEN value = '' THEN [''] WHEN {_WS_STRIPPED} = '' THEN CAST([] AS VARCHAR[]) "
    f"ELSE regexp_split_to_array({_WS_STRIPPED}, '{_WS_CLASS}') END"
)

WINDOWED_WHITESPACE_TOKEN_COUNTS_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, token, count(*) AS count
FROM (
  SELECT CAST(floor((epoch_us(received) - 1000000) / 5000000.0) * 5000000 + 1000000 AS BIGINT) AS ws,
         unnest({_WS_SPLIT}) AS token
  FROM word_lines
) GROUP BY ws, token
"""


def udtf_lateral_inner(spark: SparkSession, folder: str, view: str = "word_lines_view") -> DataFrame:
    """The registered space-splitting table function joined laterally to each line."""
    name = register_split_words(spark)
    word_lines(spark, folder).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT l.line_id, t.pos, t.word, t.length FROM {view} AS l, LATERAL {name}(l.value) AS t"
    )


def udtf_lateral_left(spark: SparkSession, folder: str, view: str = "word_lines_view") -> DataFrame:
    """The same splitting in a left lateral join: lines without words keep one null row.

    The registered function returns the rows as an array; ``LATERAL VIEW OUTER
    inline`` joins them to their line as a narrow generator, where a ``LEFT JOIN
    LATERAL`` would be rewritten into a join on the whole line text.
    """
    name = register_split_words_array(spark)
    word_lines(spark, folder).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT l.line_id, t.pos, t.new_word, t.new_length "
        f"FROM (SELECT line_id, {name}(value) AS words FROM {view}) AS l "
        f"LATERAL VIEW OUTER inline(l.words) t AS pos, new_word, new_length"
    )


_SPACE_WORDS = f"""
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, {_SPACE_SPLIT} AS w FROM word_lines)
"""

SPACE_SPLIT_WORDS_WITH_LENGTH_SQL = f"SELECT line_id, pos, word, CAST(length(word) AS INTEGER) AS length FROM ({_SPACE_WORDS})"

SPACE_SPLIT_WORDS_KEEPING_EMPTY_LINES_SQL = f"""
SELECT l.line_id, w.pos, w.word AS new_word, CAST(length(w.word) AS INTEGER) AS new_length
FROM word_lines l LEFT JOIN ({_SPACE_WORDS}) w ON w.line_id = l.line_id
"""
