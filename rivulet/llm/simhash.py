"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has one bit for each bit position of the shingle hashes: the majority.
Two fingerprints link at ``radius`` or fewer differing bits. Covering hashing finds
every such pair: bit i gets a vector of radius + 1 bits, and for each non-zero vector v
a mask keeps the bits whose vector has an odd product with v. For any ``radius``
positions some v is even on all of them, so a pair that differs there alone agrees on
that whole mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import written
from rivulet.tables import load

BITS = 64
SEED = 42
RADIUS = 3
SHINGLE_WORDS = 3
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    A-Z are lower-cased and words split at ASCII white space. Fewer words than a
    shingle make one shingle of them all; no words, or a null text, give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, zip(*runs)))
    values = np.fromiter(hashes, np.uint64, len(runs[-1]))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(values), 1 << 14):
        bits = np.unpackbits(values[at : at + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(values), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """(key, fingerprint) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x.as_py(), shingle_words) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(marks, pa.int64())], names=[key, "fingerprint"])

    key_type = dict(documents.dtypes)[key]
    rows = documents.select(key, F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(hashed, f"`{key}` {key_type}, fingerprint bigint")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """The 2^(radius + 1) - 1 masks, as signed numbers of ``bits`` bits."""
    vectors = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(bits) if (v & (i % vectors + 1)).bit_count() % 2)
        masks.append(mask - (1 << bits) if mask >> (bits - 1) else mask)
    return masks


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``values`` which chains of near pairs connect, and no others."""
    bits = values.view(np.uint64)  # signed numbers would be counted by their absolute value
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
    open_ = np.ones(len(values), bool)
    left, right = [], []
    for root in range(len(values)):
        if not open_[root]:
            continue
        open_[root] = False
        frontier = [root]
        while frontier:
            at = frontier.pop()
            found = np.flatnonzero(near[at] & open_)
            open_[found] = False
            left.append(np.full(len(found), values[at]))
            right.append(values[found])
            frontier.extend(found.tolist())
    if not left:
        return values[:0], values[:0]
    return np.concatenate(left), np.concatenate(right)


def links(marks: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all fingerprints which chains of near pairs join.

    ``marks`` holds distinct fingerprints. Those that agree on a mask meet in blocks:
    a bucket of more than ``block`` is split, and every two of its blocks are compared
    in a task of their own, so no bucket is cut short or held whole. Of a block's near
    pairs only a spanning forest is returned.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    keys = marks.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bucket")
    )
    sizes = keys.groupBy("mask", "bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / block).cast("int")
    met = keys.join(sizes, ["mask", "bucket"]).withColumn("parts", parts)
    met = met.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select(
        "fingerprint", "mask", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    blocks = met.groupBy("mask", "bucket", "low", "high").agg(F.collect_list("fingerprint").alias("members"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [spanning_links(x.values.to_numpy(), radius) for x in batch["members"] if len(x.values) > 1]
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side)) for side in zip(*pairs)], names=["a", "b"]
                )

    return blocks.select("members").mapInArrow(compared, "a bigint, b bigint").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of each node's connected component.

    Alternates two steps until nothing changes: a node's larger neighbours, and then
    its smaller ones, are linked to its smallest neighbour. The number of links never
    grows and rounds grow with the logarithm of the component, not with its length.
    """

    def small(pairs: DataFrame, key: str, other: str) -> DataFrame:
        return pairs.groupBy(key).agg(F.min(other).alias("least"))

    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = small(both, "a", "b").select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = small(large, "a", "b")
        joined = large.join(least, "a")
        pairs = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(pairs.union(joined.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, key: str = "doc_id"
) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    ``component_id`` is the smallest key that chains of linked fingerprints reach, the
    document's own included. Equal fingerprints, zero too, are one node however many
    documents share them. Repeated rows stay; an empty table gives no rows.
    """
    marks = written(fingerprints(documents, shingle_words, key), "fingerprints")
    nodes = marks.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    roots = components(links(nodes.select("fingerprint"), radius))
    reached = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = reached.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = reached.join(firsts, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(load(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
