"""Sharding by rendezvous hashing of stable record keys over weighted shards.

Every (key, shard) pair gets a pseudo-random score and the record goes to the
shard with the highest one. A new shard only wins records over, so no record moves
between old shards, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.tables import load

SLOT_BLOCKS = 512


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard number (from 0) of ``key`` among shards of the given weights.

    The score is ``-weight / ln(u)`` with u uniform in (0, 1) from a hash of key and
    shard; ties go to the smaller shard. Shards of weight 0 get nothing. A null key
    is a key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def scored(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(-shard).alias("back"))

    entries = [scored(i, w) for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*entries) if len(entries) > 1 else entries[0]
    return -best["back"]


def with_slots(df: DataFrame, shard: str, key: str, slot: str = "slot", blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    A shard's rows are dealt to ``blocks`` groups by a hash of the key, numbered
    within their group, and moved up by the sizes of the groups before, so that no
    task sorts a whole shard.
    """
    group = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(blocks)).cast("int")
    grouped = df.withColumn("_group", group)
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy(shard, "_group").count().select(
        shard, "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(key)) - 1
    numbered = grouped.withColumn("_within", within).join(starts, [shard, "_group"])
    return numbered.select(*df.columns, (F.col("_start") + F.col("_within")).cast("long").alias(slot))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Place documents in ``shards`` equal shards by document id.

    Returns doc_id, size (UTF-8 bytes of the text plus one; null text has none),
    text_crc32, law (``key``), shard, slot (gapless from 0 in the shard) and
    grown_shard, the shard if there were one more. Repeated rows share a shard and
    have slots of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight equal shards."""
    return shard_documents(load(spark, folder, "documents"))
