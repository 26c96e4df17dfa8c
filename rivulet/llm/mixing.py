"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix is counted in equal blocks of words. Sources, and then the shards of each
source, win blocks by the highest quotients ``votes / (2 k + 1)``. A shard lays its
documents end to end in seeded order and takes its quota of consecutive blocks from
a seeded start, going round again where the quota exceeds the shard. So whole
documents are taken, apart from the two at the ends of a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import written
from rivulet.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
VOLUME = 1.5
MOST_COPIES = 2
BLOCK_WORDS = 8
SHARD_WORDS = 1 << 20


def apportion(
    parties: DataFrame, votes: str, seats: str, group: Sequence[str] = (), name: str = "quota"
) -> DataFrame:
    """Give each group's ``seats`` to its rows by Sainte-Laguë, as column ``name``.

    ``seats`` holds the group's total on each of its rows. Rounding votes over a
    divisor gives every row the seats it is sure of; only the few quotients near the
    last seat are ranked, at most two for each row on average. Equal quotients go to
    the row that comes first by its other columns. Rows without votes get none.
    """
    keys = Window.partitionBy(*[F.col(c) for c in group])
    total, n = F.sum(votes).over(keys), F.count(F.lit(1)).over(keys)
    rows = parties.withColumn("_total", total.cast("double")).withColumn("_n", n.cast("double"))

    def rounded(at_seats: Column) -> Column:
        share = F.col(votes) * at_seats / F.col("_total")
        return F.when((F.col("_total") > 0) & (at_seats > 0), F.floor(share + 0.5)).otherwise(0).cast("long")

    rows = rows.withColumn("_sure", rounded(F.col(seats) - F.col("_n") / 2 - 1e-6)).withColumn(
        "_most", rounded(F.col(seats) + F.col("_n") / 2 + 1) + 1
    )
    rows = rows.withColumn("_open", F.col(seats) - F.sum("_sure").over(keys))
    claims = F.when(F.col(votes) > 0, F.sequence(F.col("_sure"), F.col("_most"))).otherwise(
        F.array(F.lit(None).cast("long"))
    )
    claimed = rows.withColumn("_k", F.explode(claims))
    quotient = F.col(votes) / (2 * F.col("_k") + 1)
    order = [quotient.desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in parties.columns]]
    rank = F.row_number().over(keys.orderBy(*order))
    won = (F.col("_k").isNotNull() & (rank <= F.col("_open"))).cast("long")
    return (
        claimed.withColumn("_won", won)
        .groupBy(*parties.columns, "_sure")
        .agg(F.sum("_won").alias("_more"))
        .select(*parties.columns, (F.col("_sure") + F.col("_more")).alias(name))
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``volume`` times all sizes. None gets more than ``most`` times its size; what is
    over is shared again by weight. That fills every source to the same level per
    weight, and the level is the largest one any set of full sources asks for.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(most))
    by_need = everything.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * float(volume)
    rows = rows.withColumn("_level", (wanted - full) / open_weight)
    level = F.max("_level").over(everything)
    return rows.withColumn("target", F.least(F.col("_cap"), level * F.col("_weight"))).drop(
        "_weight", "_cap", "_level"
    )


def mix(
    documents: DataFrame,
    key: str = "doc_id",
    size: str = "size",
    weights: Sequence[float] = WEIGHTS,
    volume: float = VOLUME,
    most: int = MOST_COPIES,
    seed: int = 17,
) -> DataFrame:
    """Add source_size, target, taken, and taken_from to documents with a ``size``.

    ``taken`` counts the document's words in the mix, repeats included: whole passes
    over the document, then a rest of consecutive words from word ``taken_from``. The
    same rows and seed give the same mix. Sources of no words take none, a null
    source is a source, and an empty table gives no rows.
    """
    if not 0 <= volume <= most:
        raise ValueError("the volume must lie between 0 and the most copies of a document")
    sizes = documents.groupBy("source").agg(F.sum(size).cast("long").alias("source_size"))
    targets = source_targets(sizes, weights, volume, most)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = apportion(targets.withColumn("_seats", seats), "target", "_seats", name="_blocks").select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        "_blocks",
        F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1)).alias("_shards"),
    )
    order = F.xxhash64(F.lit(seed), F.col(key))
    placed = (
        documents.withColumn("_order", order)
        .join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_shard", F.pmod(F.xxhash64("_order"), F.col("_shards")))
    )
    shard_sizes = placed.groupBy("_source", "_shard", "_blocks").agg(F.sum(size).cast("long").alias("_words"))
    quotas = apportion(shard_sizes, "_words", "_blocks", ["_source"]).select(
        F.col("_source").alias("_s"), F.col("_shard").alias("_h"), "_words", "quota"
    )
    in_shard = Window.partitionBy("_source", "_shard").orderBy("_order", key, size)
    laid = placed.withColumn(
        "_end", F.sum(size).over(in_shard.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).join(quotas, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")))

    begin, end, words = F.col("_end") - F.col(size), F.col("_end"), F.col("_words")
    taken = F.least(F.col("quota") * BLOCK_WORDS, words * most)
    laid = laid.withColumn("_passes", F.when(words > 0, F.floor(taken / words)).otherwise(0).cast("long"))
    laid = laid.withColumn("_run", taken - F.col("_passes") * words)
    blocks = F.greatest(F.floor(words / BLOCK_WORDS), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), F.col("_s"), F.col("_h")), blocks) * BLOCK_WORDS
    laid = laid.withColumn("_start", start)
    stop = F.col("_start") + F.col("_run")
    ahead = F.greatest(F.least(end, stop) - F.greatest(begin, F.col("_start")), F.lit(0))
    around = F.greatest(F.least(end, stop - words) - begin, F.lit(0))
    return laid.select(
        *documents.columns,
        "source_size",
        F.col("target").cast("double").alias("target"),
        (F.col("_passes") * F.col(size) + ahead + around).cast("long").alias("taken"),
        F.when(around > 0, F.lit(0)).otherwise(F.greatest(F.col("_start") - begin, F.lit(0))).alias("taken_from"),
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    A document that a run cuts appears once more with only the words taken, their
    white space kept and ``n_chars``, if there is one, set anew. Columns may have any names.
    """
    whole = F.struct(*documents.columns).alias("document")
    drawn = mix(documents.select(whole, "doc_id", "source", word_count(F.col("text")).alias("size")), **settings)
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0)
    passes = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0)
    copies = F.concat(
        F.array_repeat(F.lit(False), passes.cast("int")), F.array_repeat(F.lit(True), F.signum(rest).cast("int"))
    )
    rows = drawn.withColumn("_rest", rest.cast("int")).withColumn("_cut", F.explode(copies))
    text = F.col("document.text")
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.array_join(F.slice(pieces, (F.col("taken_from") + 1).cast("int"), F.col("_rest")), "")
    changed = {"text": F.when(F.col("_cut"), part).otherwise(text)}
    if "n_chars" in documents.columns:
        length = F.when(F.col("_cut"), F.length(part)).otherwise(F.col("document.n_chars"))
        changed["n_chars"] = length.cast(documents.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in documents.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times all documents takes from each."""
    documents = load(spark, folder, "documents")
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
