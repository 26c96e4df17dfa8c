"""Whitened components against numpy's eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.llm import whitening

SCHEMA = "id bigint, vector array<float>, component string"


@pytest.mark.parametrize("size,dimensions,components", [(500, 90, 5), (40, 6, 16), (30, 50, 16)])
def test_components_equal_eigenvectors(spark, size, dimensions, components):
    """More dimensions than the block is wide, fewer than components, and fewer vectors than dimensions."""
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(size, dimensions)) * np.linspace(3, 0.5, dimensions)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(np.concatenate([vectors, vectors[:7]]))]
    odd = [(9001, None, None), (9002, [None] * dimensions, None), (9003, [float("nan")] * dimensions, None), (9004, [1.0], None)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), components).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    away = size * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((away / size).T @ (away / size) / size)
    kept = min(components, int((values > 1e-9 * values[-1]).sum()))
    values, axes = values[::-1][:kept], axes[:, ::-1][:, :kept]
    want = away / size @ axes / np.sqrt(values)
    assert len(got) == (size + 7) * kept and set(got["n"]) == {size}
    assert got["identity_error"].max() < 1e-9
    table = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    want = np.concatenate([want, want[:7]])
    np.testing.assert_allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-7)
    assert dict(zip(got["id"], got["deviation"]))[3] == int((away[3] ** 2).sum())
    share = got.drop_duplicates("component").sort_values("component")["explained"]
    np.testing.assert_allclose(share, values / np.square(away / size).sum() * size, rtol=1e-9)


def test_nothing_to_whiten(spark):
    """An empty table, one vector and equal vectors have no components."""
    for rows in ([], [(1, [1.0, 2.0], "x")], [(i, [1.0, 2.0], None) for i in range(4)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
