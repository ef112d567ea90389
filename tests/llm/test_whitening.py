"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.whitening import pivoted_cholesky, principal_components, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string, n string, at string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "a", "b", "c") for i, v in vectors], SCHEMA).repartition(3)


def test_whitened_values_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    mixed = (rng.normal(size=(300, 10)) * 0.5 ** np.arange(10)) @ rng.normal(size=(10, 10))
    vectors = [(i, v) for i, v in enumerate(mixed.astype(np.float32).tolist())]
    vectors += [(i + 500, mixed[i].astype(np.float32).tolist()) for i in range(20)]  # repeated vectors
    broken = [None, [], [float("nan")] * 10, [float("inf"), *[0.0] * 9], [None, *[0.0] * 9], [1.0]]
    found = whiten_vectors(table(spark, vectors + list(enumerate(broken, 900))), components=8).toPandas()

    grid = np.floor(1024 * np.array([v for _, v in vectors])) + 100_000
    n, sums = len(grid), grid.sum(axis=0)
    centred = (n * grid - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert wide.index.tolist() == [i for i, _ in vectors] and wide.columns.tolist() == list(range(1, 9))
    want = centred @ axes / np.sqrt(values)
    signs = np.sign((wide.to_numpy() * want).sum(axis=0))
    np.testing.assert_allclose(wide.to_numpy() * signs, want, atol=1e-8)
    one = found[found["component"] == 1].sort_values("vec_id")
    assert one["deviation"].tolist() == ((n * grid - sums).astype(np.int64) ** 2).sum(axis=1).tolist()
    explained = found.groupby("component")["explained"].first().to_numpy()
    np.testing.assert_allclose(explained, values / np.linalg.eigvalsh(centred.T @ centred / n).sum(), rtol=1e-9)
    assert set(found["n"]) == {n} and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_vectors_that_span_little_have_few_components(spark):
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(9)]
    assert set(whiten_vectors(table(spark, line)).toPandas()["component"]) == {1}
    assert whiten_vectors(table(spark, [(i, [1.0, 2.0]) for i in range(5)])).count() == 0
    assert whiten_vectors(table(spark, [])).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    far = [(i, [2_000_000.0 * (i % 2), 0.5 * i]) for i in range(4)]
    assert [r.deviation for r in whiten_vectors(table(spark, far)).collect()] == [None] * 8


@pytest.mark.parametrize("rank", [1, 5, 12])
def test_small_variances_are_found_beside_large_ones(rank):
    rng = np.random.default_rng(rank)
    axes = np.linalg.qr(rng.normal(size=(12, 12)))[0][:, :rank]
    variances = 10.0 ** -np.arange(rank)
    matrix = axes * variances @ axes.T
    factor = pivoted_cholesky(matrix)
    np.testing.assert_allclose(factor @ factor.T, matrix, atol=1e-14)
    found, directions = principal_components(matrix, rank)
    np.testing.assert_allclose(found, variances, rtol=1e-4)
    np.testing.assert_allclose(directions.T @ directions, np.eye(rank), atol=1e-12)
