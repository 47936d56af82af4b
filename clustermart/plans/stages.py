"""The four batch stages, ingest, prepare, train and publish, and the jobs built on them.

- ingest: nested product records to the keyed wide product table (upsert by code).
- prepare: the keyed table, cleaned and capped by seeded sampling, to the model-input dataset.
- train: standardize, fit k-means for each k, keep the best silhouette; save the model
  (scaling and centres as one pipeline), one metrics record per k, and the predictions.
- publish: the predictions upserted into the keyed cluster table.

Each stage reads what the previous one wrote, so any stage can be rerun alone.
Only statistics, centres and metrics are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.operators.clean import clean, filter_ranges
from clustermart.operators.kmeans import (
    PREDICTION,
    SCALED,
    Candidate,
    centres_of,
    fit_kmeans,
    load_model,
    metrics_frame,
    pipeline,
    prepare_features,
    project_predictions,
    save_model,
    select_best,
    sweep_k,
)
from clustermart.operators.sampling import sample_capped
from clustermart.plans.common import food_products, keyed_products, spread
from clustermart.plans.reshape import newest_nutrient_rows
from clustermart.session import run_dir, table_path
from clustermart.sources import (
    adopt_dataset,
    create_keyed_table,
    read_current,
    replace_parquet,
    scan_keyed_table,
    upsert_keyed_table,
    write_metrics,
)
from clustermart.spec import (
    FEATURE_COLUMNS,
    FEATURES,
    LABEL_NUTRIENTS,
    MAX_ITER,
    MAX_K,
    MIN_K,
    ROW_CAP,
    SEED,
    TOLERANCE,
    FeatureSpec,
    PipelineConfig,
    features_named,
)

log = logging.getLogger(__name__)


def product_schema(features: Sequence[FeatureSpec] = FEATURES) -> T.StructType:
    """The keyed product table: the code and one column per feature."""
    return T.StructType([T.StructField("code", T.StringType()), *(T.StructField(f.column, T.DoubleType()) for f in features)])


def cluster_schema(features: Sequence[FeatureSpec] = FEATURES) -> T.StructType:
    """The keyed cluster table: the product's columns and its cluster."""
    return T.StructType([*product_schema(features), T.StructField(PREDICTION, T.IntegerType())])


PRODUCT_TABLE_SCHEMA = product_schema()
CLUSTER_TABLE_SCHEMA = cluster_schema()


def _count_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def ingest(
    spark: SparkSession,
    source: DataFrame,
    table_root: str,
    row_cap: int | None = None,
    seed: int = SEED,
    features: Sequence[FeatureSpec] = FEATURES,
) -> dict[str, int]:
    """Reshape nested records into wide rows and upsert them into the keyed product table.

    Extra source columns and struct fields are ignored. If more than
    ``row_cap`` codes qualify, exactly ``row_cap`` of them are kept, chosen by
    a seeded hash of the code. Returns the source and written row counts.
    """
    schema = product_schema(features)
    create_keyed_table(spark, table_root, schema)
    # One row per product, far smaller than the records: kept so that counting
    # it for the cap and writing it do not reshape the records twice.
    wide = newest_nutrient_rows(source, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        capped = sample_capped(wide, row_cap, seed, key="code")
        counted, obs = _count_rows(capped, "ingest_written")
        upsert_keyed_table(spark, table_root, counted.select(*schema.fieldNames()), note="ingest")
        written = int(obs.get["rows"])
    finally:
        wide.unpersist()
    counts = {"source": source.count(), "written": written}
    log.info("ingest: %s", counts)
    return counts


def model_input(
    raw: DataFrame, row_cap: int | None = None, seed: int = SEED, features: Sequence[FeatureSpec] = FEATURES
) -> tuple[DataFrame, dict[str, int], DataFrame]:
    """Clean a keyed table and cap it by seeded sampling.

    Returns the sampled rows, the raw and cleaned counts, and the persisted
    cleaned rows they are drawn from, which the caller unpersists when done.
    """
    cleaned = clean(raw, features=features).persist(StorageLevel.MEMORY_AND_DISK)
    n_clean = cleaned.count()
    sample = sample_capped(cleaned, row_cap, seed, key="code", count=n_clean)
    return sample, {"raw": raw.count(), "cleaned": n_clean}, cleaned


def prepare(
    spark: SparkSession,
    table_root: str | None,
    model_input_path: str,
    row_cap: int | None = None,
    seed: int = SEED,
    raw: DataFrame | None = None,
    features: Sequence[FeatureSpec] = FEATURES,
) -> dict[str, int]:
    """Clean the keyed product table, cap it, and replace the model-input dataset.

    Returns the raw, cleaned and sampled row counts.
    """
    if raw is None:
        raw = scan_keyed_table(spark, table_root, product_schema(features))
    sample, counts, cleaned = model_input(raw, row_cap, seed, features)
    try:
        counted, obs = _count_rows(sample, "prepare_sampled")
        replace_parquet(spark, model_input_path, counted)
        counts["sampled"] = int(obs.get["rows"])
    finally:
        cleaned.unpersist()
    log.info("prepare: %s", counts)
    return counts


@dataclass
class TrainResult:
    """The chosen k, every candidate, and where the model, metrics and predictions went."""

    best_k: int
    candidates: list[Candidate]
    model_path: str
    metrics_path: str
    predictions_path: str


def train(
    spark: SparkSession,
    model_input_path: str,
    model_path: str,
    metrics_path: str,
    predictions_path: str,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> TrainResult:
    """Fit k-means for every k, keep the best silhouette, save model, metrics and predictions.

    Clusters are formed on ``features``; the predictions keep all product
    features that the input holds.
    Fails on NULL or NaN features, on empty input and when no model wins.
    """
    stored = read_current(spark, model_input_path)
    columns = [f.name for f in stored.schema if f.name in features or f.dataType == T.DoubleType()]
    scaled, asm, scaler = prepare_features(spread(stored.select("code", *columns)), features)
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates = sweep_k(scaled, min_k, max_k, seed, max_iter, tol)
        best = select_best(candidates)
        save_model(spark, pipeline(asm, scaler, best.model), model_path)
        write_metrics(spark, metrics_path, metrics_frame(spark, candidates))
        predictions = project_predictions(best.model.transform(scaled), "code", columns)
        replace_parquet(spark, predictions_path, predictions)
    finally:
        scaled.unpersist()
    for c in candidates:
        log.info("k=%d silhouette=%.6f iterations=%d", c.k, c.silhouette, c.iterations)
    return TrainResult(best.k, candidates, model_path, metrics_path, predictions_path)


def score(spark: SparkSession, model_path: str, products: DataFrame, features: Sequence[FeatureSpec] = FEATURES) -> DataFrame:
    """Assign every product fit for clustering to a cluster of the saved model; nothing is trained."""
    columns = [f.column for f in features]
    rows = filter_ranges(products, features).select("code", *columns)
    return project_predictions(load_model(spark, model_path).transform(rows), "code", columns)


def publish_predictions(
    spark: SparkSession, predictions_path: str, table_root: str, features: Sequence[FeatureSpec] = FEATURES
) -> dict[str, int]:
    """Upsert a predictions dataset into the keyed cluster table; returns the rows read."""
    schema = cluster_schema(features)
    predictions = read_current(spark, predictions_path).select(*schema.fieldNames())
    create_keyed_table(spark, table_root, schema)
    counted, obs = _count_rows(predictions, "publish_read")
    upsert_keyed_table(spark, table_root, counted.dropDuplicates(["code"]), note="publish")
    counts = {"predictions": int(obs.get["rows"])}
    log.info("publish: %s", counts)
    return counts


STAGE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def record_counts(spark: SparkSession, path: str, counts: dict[str, int]) -> None:
    """Append one (run_at, stage, n_rows) row per count to the run's count table."""
    import datetime as dt

    run_at = dt.datetime.now(dt.timezone.utc).isoformat()
    rows = [(run_at, stage, int(n)) for stage, n in counts.items()]
    spark.createDataFrame(rows, STAGE_COUNT_SCHEMA).coalesce(1).write.mode("append").json(path)


def run_pipeline(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Run ingest, prepare, train and publish in one session; returns the published table.

    The row counts of every stage are appended to ``<work_dir>/stage_counts``.
    """
    source = spark.read.parquet(config.source_path)
    read = ingest(spark, source, config.raw_table, config.row_cap, config.seed, config.nutrients)
    counts = {f"ingest_{k}": v for k, v in read.items()}
    prepared = prepare(
        spark, config.raw_table, config.model_input_path, config.row_cap, config.seed, features=config.nutrients
    )
    counts.update({f"prepare_{k}": v for k, v in prepared.items()})
    train(
        spark,
        config.model_input_path,
        config.model_path,
        config.metrics_path,
        config.predictions_path,
        config.min_k,
        config.max_k,
        config.seed,
        config.max_iter,
        config.tolerance,
        config.features or [f.column for f in config.nutrients],
    )
    published = publish_predictions(spark, config.predictions_path, config.clusters_table, config.nutrients)
    counts.update({f"publish_{k}": v for k, v in published.items()})
    record_counts(spark, f"{config.work_dir}/stage_counts", counts)
    return scan_keyed_table(spark, config.clusters_table, cluster_schema(config.nutrients))


# Jobs over a data folder.


def ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest all product records into an empty keyed product table and return its rows."""
    root = run_dir(spark, "product_raw")
    ingest(spark, food_products(spark, base_dir), root, row_cap=ROW_CAP)
    return scan_keyed_table(spark, root, PRODUCT_TABLE_SCHEMA)


def prepare_model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and cap the keyed product table into a fresh model-input dataset and return it."""
    path = run_dir(spark, "model_input")
    prepare(spark, None, path, row_cap=ROW_CAP, raw=keyed_products(spark, base_dir))
    return read_current(spark, path)


def _trained(spark: SparkSession, base_dir: str, row_cap: int | None = None) -> TrainResult:
    work = run_dir(spark, "training")
    prepare(spark, None, f"{work}/model_input", row_cap=row_cap, raw=keyed_products(spark, base_dir))
    return train(
        spark, f"{work}/model_input", f"{work}/model", f"{work}/metrics", f"{work}/model_output"
    )


def train_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepare the model input, train for k = 2..8, and return the written predictions."""
    result = _trained(spark, base_dir, ROW_CAP)
    return read_current(spark, result.predictions_path)


def score_products_with_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the saved best model and assign every clean keyed product to a cluster."""
    result = _trained(spark, base_dir, ROW_CAP)
    return score(spark, result.model_path, keyed_products(spark, base_dir))


def best_model_cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster of the best trained model: product count and mean nutrient values."""
    result = _trained(spark, base_dir)
    predictions = read_current(spark, result.predictions_path)
    return predictions.groupBy(PREDICTION).agg(
        F.lit(result.best_k).alias("k"),
        F.count(F.lit(1)).alias("n_products"),
        *[F.avg(c).alias(c) for c in FEATURE_COLUMNS],
        F.min("code").alias("smallest_code"),
    )


def _scaled_clean_rows(spark: SparkSession, base_dir: str):
    rows = spread(filter_ranges(keyed_products(spark, base_dir)).select("code", *FEATURE_COLUMNS))
    return prepare_features(rows, FEATURE_COLUMNS)


def fit_kmeans_fixed_k(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Fit k-means with ``k`` clusters on the standardized clean products and describe each cluster."""
    scaled, _, scaler = _scaled_clean_rows(spark, base_dir)
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, iterations = fit_kmeans(scaled, k, SEED, MAX_ITER, TOLERANCE)
        sizes = {
            int(r[PREDICTION]): int(r["n"])
            for r in model.transform(scaled).groupBy(PREDICTION).agg(F.count(F.lit(1)).alias("n")).collect()
        }
    finally:
        scaled.unpersist()
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    rows = []
    for cluster, centre in enumerate(centres_of(model)):
        if sizes.get(cluster, 0) == 0:
            continue
        raw = [float(z * s + m) for z, s, m in zip(centre, std, mean)]
        rows.append((cluster, sizes[cluster], *raw, iterations))
    schema = "cluster int, n_rows bigint, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", iterations int"
    return spark.createDataFrame(rows, schema)


def sweep_k_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit k-means for every k from 2 to 8 with seed 42; each k's silhouette and iterations."""
    sample, _, cleaned = model_input(keyed_products(spark, base_dir))
    try:
        scaled, _, _ = prepare_features(spread(sample.select("code", *FEATURE_COLUMNS)), FEATURE_COLUMNS)
        scaled = scaled.select(SCALED).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            candidates = sweep_k(scaled, MIN_K, MAX_K, SEED, MAX_ITER, TOLERANCE)
        finally:
            scaled.unpersist()
    finally:
        cleaned.unpersist()
    return metrics_frame(spark, candidates)


def run_all_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ingest, prepare, train and publish from the product records to the cluster table."""
    config = PipelineConfig(source_path=table_path(base_dir, "food_products"), work_dir=run_dir(spark, "pipeline"))
    return run_pipeline(spark, config)


def cluster_by_label_nutrients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on the four nutrients that front-of-pack labels rate, instead of the usual five features."""
    source, work = table_path(base_dir, "food_products"), run_dir(spark, "label_nutrients")
    return run_pipeline(spark, PipelineConfig(source, work, nutrients=features_named(LABEL_NUTRIENTS)))


def create_product_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make sure the keyed product and cluster tables exist, leaving existing rows untouched.

    The given keyed product table stands for an existing product table and is
    registered as such without copying; the cluster table is created empty.
    Returns the product table's rows afterwards.
    """
    work = run_dir(spark, "tables")
    products, clusters = f"{work}/product_raw", f"{work}/product_clusters"
    adopt_dataset(spark, products, table_path(base_dir, "keyed_products"), note="existing product table")
    create_keyed_table(spark, products, PRODUCT_TABLE_SCHEMA)
    create_keyed_table(spark, clusters, CLUSTER_TABLE_SCHEMA)
    return scan_keyed_table(spark, products, PRODUCT_TABLE_SCHEMA)
