"""Scaling, silhouette, k selection, Lloyd's iterations and MLlib training."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from clustermart.operators.kmeans import Candidate, select_best, sweep_k
from clustermart.operators.silhouette import mean_silhouette
from clustermart.plans import centres, stages
from clustermart.spec import FEATURE_COLUMNS


def _one_column(spark, values, labels=None):
    if labels is None:
        return spark.createDataFrame([(float(v),) for v in values], "x double")
    return spark.createDataFrame([(float(v), int(l)) for v, l in zip(values, labels)], "x double, label int")


def test_silhouette_known_values(spark):
    two = _one_column(spark, [0, 1, 10, 11], [0, 0, 1, 1])
    assert mean_silhouette(two, ["x"], "label").collect()[0].silhouette == pytest.approx(0.9899502512437189, abs=1e-12)
    three = _one_column(spark, [0, 1, 10, 11, 30], [0, 0, 1, 1, 2])
    row = mean_silhouette(three, ["x"], "label").collect()[0]
    assert row.silhouette == pytest.approx(0.7919602009949751, abs=1e-12)
    assert (row.n_rows, row.n_clusters) == (5, 3)
    with pytest.raises(ValueError):
        mean_silhouette(_one_column(spark, [0, 1], [0, 0]), ["x"], "label")


def test_best_k_prefers_smaller_k_and_skips_nan():
    cands = [Candidate(k, s, 1, None) for k, s in [(2, 0.5), (3, 0.7), (4, 0.7), (5, float("nan"))]]
    assert select_best(cands).k == 3
    with pytest.raises(RuntimeError):
        select_best([Candidate(2, float("nan"), 1, None)])


def test_sweep_rejects_empty_range(spark):
    with pytest.raises(ValueError):
        sweep_k(_one_column(spark, [1, 2]), 3, 2, 42, 5, 1e-4)


def _clean_matrix(base):
    con = duckdb.connect()
    where = centres._CLEAN_SQL
    x = np.array(
        con.sql(f"SELECT {', '.join(FEATURE_COLUMNS)} FROM '{base}/keyed_products.parquet' WHERE {where}").fetchall()
    )
    c = np.array(
        con.sql(f"SELECT {', '.join(FEATURE_COLUMNS)} FROM '{base}/initial_centres.parquet' ORDER BY centre_id").fetchall()
    )
    return x, c


def _lloyd(z, c, max_iter=50, tol=1e-4):
    c = c.copy()
    for rounds in range(1, max_iter + 1):
        lab = ((z[:, None, :] - c[None, :, :]) ** 2).sum(2).argmin(1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = z[lab == j].mean(0)
        shift = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if shift <= tol:
            break
    return c, rounds, ((z[:, None, :] - c[None, :, :]) ** 2).sum(2).argmin(1)


def _silhouette(z, lab):
    d = ((z[:, None, :] - z[None, :, :]) ** 2).sum(2)
    out = []
    for i in range(len(z)):
        own = lab[i]
        m = (lab == own).sum()
        if m == 1:
            out.append(0.0)
            continue
        a = d[i, lab == own].sum() / (m - 1)
        b = min(d[i, lab == k].mean() for k in np.unique(lab) if k != own)
        out.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(out))


def test_lloyd_matches_brute_force(spark, sf_small):
    x, c = _clean_matrix(sf_small)
    m, s = x.mean(0), x.std(0, ddof=1)
    want, rounds, lab = _lloyd((x - m) / s, (c - m) / s)
    got = centres.lloyd_from_initial_centres(spark, sf_small).orderBy("centre_id").collect()
    assert [r.rounds for r in got] == [rounds] * len(c)
    assert [r.n_rows for r in got] == np.bincount(lab, minlength=len(c)).tolist()
    for r, w in zip(got, want * s + m):
        assert [r[f] for f in FEATURE_COLUMNS] == pytest.approx(w.tolist(), rel=1e-9, abs=1e-9)


def test_sweep_from_given_centres_matches_brute_force(spark, sf_small):
    x, c = _clean_matrix(sf_small)
    m, s = x.mean(0), x.std(0, ddof=1)
    z, cz = (x - m) / s, (c - m) / s
    got = {r.k: r for r in centres.sweep_k_from_initial_centres(spark, sf_small).collect()}
    scores = {}
    for k in range(2, 9):
        _, rounds, lab = _lloyd(z, cz[:k])
        scores[k] = _silhouette(z, lab) if len(np.unique(lab)) > 1 else float("nan")
        assert got[k].rounds == rounds
        assert got[k].silhouette == pytest.approx(scores[k], abs=1e-9)
    best = max((k for k in scores if not math.isnan(scores[k])), key=lambda k: (scores[k], -k))
    assert [k for k, r in got.items() if r.best] == [best]


def test_fixed_k_laws(spark, sf_small):
    out = stages.fit_kmeans_fixed_k(spark, sf_small).collect()
    clean = spark.read.parquet(os.path.join(sf_small, "keyed_products.parquet")).where(
        " AND ".join(f"{c} BETWEEN 0 AND {hi} AND NOT isnan({c})" for c, hi in zip(FEATURE_COLUMNS, [1000, 100, 100, 100, 100]))
    )
    assert sum(r.n_rows for r in out) == clean.count()
    assert all(1 <= r.iterations <= 50 for r in out)
    assert len({r.cluster for r in out}) == len(out) <= 4


def test_training_saves_a_model_that_rescores_the_same(spark, sf_small):
    from clustermart.operators.kmeans import load_model
    from clustermart.plans.common import keyed_products
    from clustermart.plans.stages import _trained
    from clustermart.sources import read_current

    result = _trained(spark, sf_small)
    metrics = read_current(spark, result.metrics_path).orderBy("k").collect()
    assert [r.k for r in metrics] == list(range(2, 9))
    assert all(1 <= r.iterations <= 50 for r in metrics)
    predictions = read_current(spark, result.predictions_path)
    assert predictions.select("prediction").distinct().count() >= 2
    model = load_model(spark, result.model_path)
    rescored = model.transform(keyed_products(spark, sf_small).join(predictions.select("code"), "code"))
    joined = rescored.select("code", F.col("prediction").alias("again")).join(predictions, "code")
    assert joined.where(F.col("again") != F.col("prediction")).count() == 0
    assert joined.count() == predictions.count()


def test_training_is_repeatable_and_scoring_agrees(spark, sf_small):
    first = {r.code: r.prediction for r in stages.train_best_model(spark, sf_small).collect()}
    second = {r.code: r.prediction for r in stages.train_best_model(spark, sf_small).collect()}
    scored = {r.code: r.prediction for r in stages.score_products_with_model(spark, sf_small).collect()}
    assert first == second
    assert all(scored[code] == p for code, p in first.items())
