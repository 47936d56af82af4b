"""The nearest-row join against brute force: many cells, many copies, and fewer rows than neighbours."""

from __future__ import annotations

import numpy as np
import pytest

from clustermart.operators.neighbours import CellTree, nearest_rows
from clustermart.plans.similar import similar_rows
from clustermart.spec import FEATURE_COLUMNS

FEATURES = ["x", "y", "z"]


def _check(spark, points: np.ndarray, k: int, cell_rows: int) -> None:
    rows = spark.createDataFrame([(f"r{i:04}", *map(float, p)) for i, p in enumerate(points)], "id string, x double, y double, z double")
    found = nearest_rows(rows, "id", FEATURES, k, cell_rows).orderBy("id", "rank").collect()
    n = min(k, len(points) - 1)
    assert [(r.id, r["rank"]) for r in found] == [(f"r{i:04}", j + 1) for i in range(len(points)) for j in range(n)]
    distance = np.linalg.norm(points[:, None] - points[None], axis=2)
    for i in range(len(points)):
        own = found[i * n : i * n + n]
        near = [int(r.similar[1:]) for r in own]
        assert len({i, *near}) == n + 1
        np.testing.assert_allclose([r.distance for r in own], distance[i, near], atol=1e-12)
        np.testing.assert_allclose([r.distance for r in own], np.sort(np.delete(distance[i], i))[:n], atol=1e-12)


def test_equals_brute_force_over_many_cells(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(500, 3)), rng.normal(50, 9, (30, 3)), np.tile([1.0, 2.0, 3.0], (60, 1))])
    points[:100, 1] = 0.0
    _check(spark, points, 4, 20)


@pytest.mark.parametrize("n", [1, 2, 5])
def test_few_rows_have_all_others(spark, n):
    _check(spark, np.arange(3.0 * n).reshape(n, 3), 4, 20)


def test_cells_keep_enough_rows():
    rng = np.random.default_rng(2)
    points = np.round(rng.exponential(size=(5_000, 2)), 1)
    tree = CellTree.learn(points, 50, 7)
    sizes = np.unique(tree.cells(points), return_counts=True)[1]
    assert sizes.min() >= 7 and len(sizes) > 50


def test_no_products_have_no_similar_ones(spark):
    empty = spark.createDataFrame([], "code string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    assert similar_rows(empty).columns == ["code", "rank", "similar_code", "distance"]
    assert similar_rows(empty).count() == 0
