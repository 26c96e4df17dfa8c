"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns
the unit vectors, and each goes to its nearest signed axis. Every table has its own
rotation. A query looks into the buckets of its nearest axes in every table, and all
it meets there is ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import written
from rivulet.tables import load

TABLES = 4
PROBED_SHARE = 0.25
BLOCK = 4096
NEIGHBOURS = 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; its length is a power of two."""
    n = x.shape[1]
    width = 1
    while width < n:
        pairs = x.reshape(len(x), n // (2 * width), 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        width *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, probes: int, seed: int = 7) -> np.ndarray:
    """For each row the ``probes`` nearest signed axes, nearest first, after ``table``'s rotation."""
    n = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), n))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, n))
    for row in signs:
        x = hadamard(x * row)
    return np.argsort(-np.concatenate([x, -x], axis=1), axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def hashed(rows: DataFrame, tables: int, probed: float | None) -> DataFrame:
    """(id, vector, table, bucket): each vector at its own axis, or at the probed share of axes."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"])
            axes = 2 << max(0, vectors.shape[1] - 1).bit_length()
            probes = 1 if probed is None else max(1, int(np.ceil(axes * probed)))
            found = [nearest_axes(vectors, t, probes) for t in range(tables)]
            lists = pa.ListArray.from_arrays(
                np.arange(0, len(vectors) * tables * probes + 1, tables * probes, dtype=np.int32),
                pa.array(np.concatenate([a + t * axes for t, a in enumerate(found)], axis=1).ravel().astype(np.int32)),
            )
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists], names=["id", "vector", "places"])

    placed = rows.mapInArrow(buckets, "id bigint, vector array<float>, places array<int>")
    return placed.select("id", "vector", F.explode("places").alias("bucket"))


def _blocked(rows: DataFrame, block: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a block number, and the number of blocks of each bucket."""
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(f"{name}s"))
    dealt = rows.join(sizes, "bucket").withColumn(name, F.pmod(F.xxhash64("id"), F.col(f"{name}s")).cast("int"))
    return dealt.drop(f"{name}s"), sizes


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    tables: int = TABLES,
    probed: float = PROBED_SHARE,
    block: int = BLOCK,
) -> DataFrame:
    """The ``k`` rows of largest inner product found for each query, but for itself.

    Both tables have ``id`` and ``vector`` of one length. Returns query_id, rank,
    vec_id and score; equal scores go to the smaller id. A bucket of more than
    ``block`` rows or queries is compared block by block, in as many tasks as it
    needs. Queries that met fewer than ``k`` rows are asked again at every axis, which
    meets all rows. Vectors that are null, zero or not finite take no part, nor do those of
    another length than most (equal counts: the longer). Rows that share an id are one. The hash
    sees directions only, so recall is lower where vector lengths differ much.
    """
    rows = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<float>")).where(usable(F.col("vector")))
    queries = queries.select(F.col("id").cast("long"), F.col("vector").cast("array<float>"))
    queries = queries.where(usable(F.col("vector")))
    length = F.size("vector").alias("length")
    usual = rows.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows, queries = (df.where(length == (usual["length"] if usual else 0)) for df in (rows, queries))
    found = written(_search(rows, queries, k, tables, probed, block), "neighbours")
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = queries.join(served, "id", "left_anti")
    if short.isEmpty():
        return found
    rest = _search(rows, short, k, 1, 1.0, block)
    return found.join(served.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)


def _search(rows: DataFrame, queries: DataFrame, k: int, tables: int, probed: float, block: int) -> DataFrame:
    """The best ``k`` of the rows that share a bucket with each query."""
    index, row_blocks = _blocked(hashed(rows, tables, None), block, "row_block")
    probes, query_blocks = _blocked(hashed(queries, tables, probed), block, "query_block")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    index = index.join(query_blocks.withColumnRenamed("query_blocks", "blocks"), "bucket").withColumn("query_block", every)
    probes = probes.join(row_blocks.withColumnRenamed("row_blocks", "blocks"), "bucket").withColumn("row_block", every)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, vectors = left["id"].to_numpy(), _matrix(left["vector"])
            asked, wanted = right["id"].to_numpy(), _matrix(right["vector"])
            for at in range(0, len(asked), 256):
                near = wanted[at : at + 256] @ vectors.T
                near[asked[at : at + 256, None] == ids[None, :]] = -np.inf
                kth = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                # Fast products may differ in the last bits for equal vectors: the last place is settled exactly.
                q, r = np.nonzero((near >= kth[:, None] - 1e-9 * (1 + np.abs(kth[:, None]))) & (near > -np.inf))
                exact = (wanted[at + q] * vectors[r]).sum(axis=1)
                order = np.lexsort([ids[r], -exact, q])
                q, r, exact = q[order], r[order], exact[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                best = place < k
                found.append((asked[at + q[best]], ids[r[best]], exact[best]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    cell = ["bucket", "row_block", "query_block"]
    met = index.groupBy(*cell).cogroup(probes.groupBy(*cell)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    rows = load(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where(F.col("id") % 20 == 0))
