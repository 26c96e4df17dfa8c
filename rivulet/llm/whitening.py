"""Whitened principal components by Chebyshev-filtered subspace iteration.

The covariance matrix is never built. A pass over the data multiplies it with a narrow
block of directions: every task sums Xᵀ(XQ) over its centred rows, and the sums are added
up. Between passes a Chebyshev polynomial grows large on the wanted end of the spectrum
and stays small on the rest, so the block turns towards the largest eigenvalues. QR and a
Rayleigh-Ritz step then read the eigenvectors off the block, until their residuals
certify them.

Entries are first put on a grid of whole numbers. Sums are then exact in any order, and
repeated vectors are recognised and counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import written
from rivulet.tables import load

COMPONENTS = 16
STEPS_PER_UNIT = 64
ORIGIN = 1_000_000
SPARE = 24
DEGREE = 8
RESIDUAL = 1e-13
ROUNDS = 60


@dataclass(frozen=True)
class Whitening:
    """The fit: number of vectors, their sums, total variance, eigenvalues and unit eigenvectors (columns)."""

    n: int
    sums: np.ndarray
    trace: float
    eigenvalues: np.ndarray
    eigenvectors: np.ndarray
    identity_error: float


def on_grid(vector: Column) -> Column:
    """The entries as whole numbers: floor of ``STEPS_PER_UNIT`` times each, plus ``ORIGIN``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + ORIGIN)


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bound = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < bound)), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each centred row, exactly."""
    return n * x - sums


def _added(cells: DataFrame, kind: type) -> np.ndarray:
    """Each cell's sum over all tasks, in the order of the cells."""
    rows = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    return np.array(rows["value"].to_pylist(), kind)


def vector_sums(vectors: DataFrame) -> np.ndarray:
    """The number of vectors and then their sum in each dimension."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                values = np.concatenate([[len(x)], x.sum(axis=0)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["cell", "value"])

    return _added(vectors.mapInArrow(summed, "cell bigint, value bigint"), np.int64)


def covariance_times(vectors: DataFrame, n: int, sums: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix times a block of directions, and its trace, in one pass."""

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, trace = np.zeros(block.shape), 0.0
        for batch in batches:
            if batch.num_rows:
                x = _deviations(_matrix(batch["x"]), n, sums) / n
                total += x.T @ (x @ block)
                trace += np.square(x).sum()
        values = np.append(total.ravel(), trace) / n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["cell", "value"])

    added = _added(vectors.mapInArrow(multiplied, "cell bigint, value double"), np.float64)
    return added[:-1].reshape(block.shape), float(added[-1])


def fit(vectors: DataFrame, components: int = COMPONENTS, seed: int = 3) -> Whitening | None:
    """The largest principal components of the column ``x``, or None if nothing varies.

    ``vectors`` should be a written table, since every pass reads it. Directions without
    variance are left out. The driver holds as many directions as ``components`` and
    ``SPARE`` say, never the data.
    """
    counted = vector_sums(vectors)
    if len(counted) < 2:
        return None
    n, sums = int(counted[0]), counted[1:]
    width = min(len(sums), components + SPARE)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(sums), width)))[0]
    before = np.inf
    for _ in range(ROUNDS):
        image, trace = covariance_times(vectors, n, sums, block)
        if trace == 0:
            return None
        # Rayleigh-Ritz: the best eigenvectors within the block, largest first.
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = min(components, int((values > len(sums) * np.finfo(float).eps * values[0]).sum()))
        off = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        if off < RESIDUAL or (off < 1e3 * RESIDUAL and off > before / 2):
            break
        before = off
        # Damp what lies between zero and the block's smallest value; 1 is the scale at the largest.
        middle = max(values[-1], np.finfo(float).eps * values[0]) / 2
        scale = first = middle / (middle - values[0])
        previous, block = block, (image - middle * block) * (scale / middle)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            image, _ = covariance_times(vectors, n, sums, block)
            previous, block = block, (image - middle * block) * (2 * following / middle) - scale * following * previous
            scale = following
        block = np.linalg.qr(block)[0]
    else:
        raise ArithmeticError(f"the components still change by {off:.1e} after {ROUNDS} rounds")
    values, block = values[:wanted], block[:, :wanted]
    scaled = block / np.sqrt(values)
    spread = scaled.T @ covariance_times(vectors, n, sums, scaled)[0]
    return Whitening(n, sums, trace, values, block, float(np.abs(spread - np.eye(wanted)).max()))


def project(rows: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened): the squared length of n·x - S, null beyond BIGINT, and all components."""

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _deviations(_matrix(batch["x"]), model.n, model.sums)
            exact = away if np.square(away.astype(float)).sum(axis=1).max() < 2**62 else away.astype(object)
            lengths = [v if v < 2**63 else None for v in (exact * exact).sum(axis=1).tolist()]
            whitened = away / model.n @ (model.eigenvectors / np.sqrt(model.eigenvalues))
            columns = [batch["id"], pa.array(lengths, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "deviation", "whitened"])

    return rows.select("id", "x").mapInArrow(projected, f"id {dict(rows.dtypes)['id']}, deviation bigint, whitened array<double>")


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of ``rows`` (id, vector).

    Vectors that are null or hold a null or non-finite entry take no part, nor do those
    of another length than most (equal counts: the longer). Repeated vectors weigh once
    in the fit, and each of their rows is returned. Rows without variance, one alone or
    an empty table, have no components and give no rows.
    """
    rows = rows.where(finite(F.col("vector"))).select("id", on_grid(F.col("vector")).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.first()
    rows = written(rows.where(F.size("x") == (usual["length"] if usual else 0)), "grid-vectors")
    model = fit(written(rows.select("x").distinct(), "distinct-vectors"), components) if usual else None
    if model is None:
        model = Whitening(1, np.zeros(0), 1.0, np.zeros(0), np.zeros((0, 0)), 0.0)
        rows = rows.limit(0)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.eigenvalues]).cast("array<double>")
    found = project(rows, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 largest whitened components of every embedding."""
    rows = load(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(rows).withColumnRenamed("id", "vec_id")
