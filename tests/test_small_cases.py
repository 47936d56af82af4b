"""Small cases with answers worked out by hand."""

from __future__ import annotations

import pytest

from clustermart.functions.codes import strip_whitespace
from clustermart.operators.silhouette import mean_silhouette
from clustermart.plans.revisions import _n_wanted


def _score(spark, points):
    rows = spark.createDataFrame(points, "x double, y double, label int")
    return mean_silhouette(rows, ["x", "y"], "label").first().silhouette


def test_equal_vectors_under_two_labels_score_zero(spark):
    assert _score(spark, [(0.1, 0.7, i % 2) for i in range(7)]) == 0.0


def test_a_large_common_offset_does_not_change_the_silhouette(spark):
    near = [(0.0, 0.0, 0), (0.1, 0.0, 0), (0.5, 0.5, 1), (0.6, 0.5, 1), (0.2, 0.1, 1)]
    far = [(x + 1e6, y + 1e6, label) for x, y, label in near]
    assert _score(spark, far) == pytest.approx(_score(spark, near), abs=1e-6)


def test_missing_nutriments_count_as_none_without_ansi(spark):
    rows = spark.createDataFrame(
        [(None,), ([("fat", 1.0), ("salt", 1.0)],)], "nutriments array<struct<name:string,value:double>>"
    )
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert sorted(r[0] for r in rows.select(_n_wanted()).collect()) == [0, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_final_line_break_protects_the_space_before_it(spark):
    rows = spark.createDataFrame([("123 \n",), (" 123\t",)], "code string")
    assert {r[0] for r in rows.select(strip_whitespace(rows.code)).collect()} == {"123 \n", "123"}
