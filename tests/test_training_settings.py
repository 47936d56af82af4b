"""Training on chosen features, scoring with a saved model, and even partitions of training rows."""

from __future__ import annotations

from clustermart.operators.kmeans import load_model
from clustermart.plans.common import LEAST_PARTITIONS, keyed_products, spread
from clustermart.plans.stages import run_pipeline, score, train
from clustermart.session import run_dir
from clustermart.sources import read_current, scan_keyed_table
from clustermart.spec import FEATURE_COLUMNS, PipelineConfig, features_named


def _products(spark):
    """Made-up products in two groups that differ in fat, proteins and sugars."""
    rows = [(f"{i:03}", 100.0 * (i % 7), 80.0 * (i % 2) + i % 3, 10.0, 50.0 * (i % 2), 5.0 + i % 2) for i in range(60)]
    return spark.createDataFrame(rows, "code string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))


def test_three_features_decide_and_the_saved_model_scores_alike(spark):
    work = run_dir(spark, "three_features")
    _products(spark).write.parquet(f"{work}/input")
    chosen = ("fat", "proteins", "sugars")
    result = train(spark, f"{work}/input", f"{work}/model", f"{work}/metrics", f"{work}/out", 2, 3, features=chosen)
    assert load_model(spark, result.model_path).stages[0].getInputCols() == list(chosen)
    written = read_current(spark, result.predictions_path)
    assert written.columns == ["code", *FEATURE_COLUMNS, "prediction"]
    predicted = {r.code: r.prediction for r in written.collect()}
    if result.best_k == 2:
        assert len({(int(code) % 2, p) for code, p in predicted.items()}) == 2
    dirty = spark.createDataFrame([("bad", None, 1.0, 1.0, 1.0, 1.0)], _products(spark).schema)
    scored = score(spark, result.model_path, _products(spark).unionByName(dirty))
    assert {r.code: r.prediction for r in scored.collect()} == predicted


def test_partitions_depend_only_on_the_rows(spark, sf_small):
    rows = keyed_products(spark, sf_small)
    one, many = (spread(rows.repartition(n)).rdd.glom().collect() for n in (1, 5))
    assert len(one) == LEAST_PARTITIONS and all(one)
    assert [[r.code for r in part] for part in one] == [[r.code for r in part] for part in many]


def test_other_nutrients_pass_through_all_stages(spark):
    """Made-up records: salty products, salt-free ones, and some that cleaning must drop."""
    entries = lambda salt, fiber: [("salt", salt), ("dietary-fiber", fiber), ("fat", 1.0)]
    rows = [(f"{i:03}", i, entries(40.0 * (i % 2) + i % 3, 1.0 + i % 5)) for i in range(60)]
    rows += [("over", 1, entries(101.0, 1.0)), ("missing", 1, [("salt", 1.0)]), ("other", 1, [("fat", 1.0)])]
    schema = "code string, rev int, nutriments array<struct<name: string, `100g`: double>>"
    work = run_dir(spark, "other_nutrients")
    spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2024-01-01' last_modified_t").write.parquet(f"{work}/source")
    config = PipelineConfig(f"{work}/source", work, max_k=3, nutrients=features_named(["salt", "dietary-fiber"]))
    clusters = run_pipeline(spark, config)
    assert clusters.columns == ["code", "salt", "dietary_fiber", "prediction"]
    assert sorted(r.code for r in clusters.collect()) == [f"{i:03}" for i in range(60)]
    stored = scan_keyed_table(spark, config.raw_table)
    assert stored.columns == ["code", "salt", "dietary_fiber"] and stored.count() == 62
    scored = score(spark, config.model_path, stored, config.nutrients)
    assert {r.code: r.prediction for r in scored.collect()} == {r.code: r.prediction for r in clusters.collect()}
