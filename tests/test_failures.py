"""Jobs fail loudly on inputs they cannot answer, and give empty answers where that is right."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from clustermart.plans import centres, general, keyed
from clustermart.plans.stages import train
from clustermart.session import run_dir
from clustermart.spec import FEATURE_COLUMNS

WIDE = T.StructType([T.StructField("code", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS])


def _folder(spark, tmp_path, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    return str(tmp_path)


def test_statistics_and_scaling_need_clean_rows(spark, tmp_path):
    base = _folder(spark, tmp_path, keyed_products=([("a", 5000.0, 1.0, 1.0, 1.0, 1.0), ("b", None, 1.0, 1.0, 1.0, 1.0)], WIDE))
    with pytest.raises(PySparkException):
        keyed.feature_statistics(spark, base).collect()
    with pytest.raises(ValueError):
        keyed.standardize_features(spark, base)


def test_single_row_has_no_deviation(spark, tmp_path):
    base = _folder(spark, tmp_path, keyed_products=([("a", 10.0, 1.0, 2.0, 3.0, 4.0)], WIDE))
    rows = keyed.feature_statistics(spark, base).collect()
    assert all(r.n_rows == 1 and r.stddev is None for r in rows)
    z = keyed.standardize_features(spark, base).collect()[0]
    assert [z[f"z_{c}"] for c in FEATURE_COLUMNS] == [0.0] * 5


def test_silhouette_needs_two_clusters(spark, tmp_path):
    centre_schema = T.StructType(
        [T.StructField("centre_id", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
    )
    base = _folder(
        spark,
        tmp_path,
        keyed_products=([("a", 10.0, 1.0, 1.0, 1.0, 1.0), ("b", 12.0, 1.0, 1.0, 1.0, 1.0)], WIDE),
        initial_centres=([(0, 11.0, 1.0, 1.0, 1.0, 1.0), (1, 900.0, 90.0, 90.0, 90.0, 90.0)], centre_schema),
    )
    with pytest.raises(ValueError):
        centres.silhouette_for_initial_centres(spark, base)


def test_vectors_of_different_lengths_fail(spark, tmp_path):
    schema = "vec_id bigint, embedding array<float>, label int"
    base = _folder(spark, tmp_path, embeddings=([(1, [1.0, 2.0], 0), (2, [1.0], 1), (3, [1.0, 2.0], 1)], schema))
    with pytest.raises(ValueError):
        general.silhouette_of_embedding_labels(spark, base)


def test_training_refuses_missing_features(spark):
    work = run_dir(spark, "bad_training")
    spark.createDataFrame(
        [("a", 1.0, None, 1.0, 1.0, 1.0), ("b", 2.0, 2.0, 2.0, 2.0, 2.0), ("c", 3.0, 3.0, 3.0, 3.0, 3.0)], WIDE
    ).write.parquet(f"{work}/model_input")
    with pytest.raises(Exception):
        train(spark, f"{work}/model_input", f"{work}/m", f"{work}/x", f"{work}/p", 2, 2, 42, 5, 1e-4)

