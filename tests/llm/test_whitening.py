"""Whitened embeddings against a plain computation, exact sums included. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from aquifer.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def _vectors(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, v in rows], SCHEMA)


def _random(count: int, size: int, seed: int = 3) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(count, size)) @ draw.normal(size=(size, size)) + 5).astype(np.float32)


@pytest.mark.parametrize("scale", [1, 1 << 10, 1 << 34])
def test_cross_products_are_exact(scale):
    steps = np.floor(_random(333, 7) * scale).astype(np.int64)
    found = whitening.cross_products(steps)
    rows = [[1, *map(int, row)] for row in steps]
    assert found.tolist() == [[sum(row[i] * row[j] for row in rows) for j in range(8)] for i in range(8)]


def test_components_are_uncorrelated_and_of_equal_variance(spark):
    values = _random(700, 9)
    rows = [(i, v) for i, v in enumerate(values)]
    odd = [(900, None), (901, [math.nan] * 9), (902, [1.0, None] * 4 + [1.0]), (903, [math.inf] * 9), (904, [1.0, 2.0]), (905, []), (906, [1e30] * 9)]
    vectors = _vectors(spark, rows + odd + [(3, values[3]), (None, values[4])])
    found = whitening.transform(vectors, whitening.fit(vectors, components=5)).toPandas()
    assert len(found) == 702 * 5 and set(found.vec_id.dropna()) == set(range(700))
    x = np.floor(np.vstack([values, values[3:5]]).astype(float) * 64).astype(int)
    n, sums = len(x), x.sum(0)
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    once = found.drop_duplicates(["vec_id", "component"]).dropna(subset=["vec_id"]).set_index(["vec_id", "component"]).sort_index()
    assert [int(d) for d in once.xs(1, level="component").deviation] == ((n * x[:700] - sums) ** 2).sum(1).tolist()
    assert once.loc[0].explained.to_numpy() == pytest.approx(variances[:5] / variances.sum())
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    whitened = np.stack([found[found.component == k + 1].whitened.to_numpy() for k in range(5)])
    assert np.cov(whitened, bias=True) == pytest.approx(np.eye(5), abs=1e-9)


def test_flat_directions_have_no_component(spark):
    vectors = _vectors(spark, [(i, [i, 2 * i, 7]) for i in range(50)])
    assert {r.component for r in whitening.transform(vectors, whitening.fit(vectors)).collect()} == {1}
    for rows in ([], [(1, [1, 2])], [(1, None)]):
        vectors = _vectors(spark, rows)
        assert whitening.transform(vectors, whitening.fit(vectors)).isEmpty()


def test_large_deviations_stay_exact():
    steps = np.array([[1 << 39, 5], [-(1 << 39), 7]])
    n, sums = 10**6, [10**9, -3]
    expected = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in steps]
    found = whitening._deviations(steps, n, sums).to_pylist()
    assert [value is None and wanted >= 10**38 or int(value) == wanted for value, wanted in zip(found, expected)] == [True, True]
