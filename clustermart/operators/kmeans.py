"""MLlib k-means: assembly, scaling, fitting, scoring, the k sweep and model I/O.

Training packs the features into a vector (refusing NULL and NaN), scales
them to zero mean and unit sample deviation, fits k-means for each k with
Spark's default k-means|| initialization, and scores each fit by the mean
silhouette under squared Euclidean distance. The chosen model is saved as one
pipeline (assembler, scaler, k-means) that scores unscaled rows.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW = "raw_features"
SCALED = "scaled_features"
PREDICTION = "prediction"


def assembler(columns: Sequence[str]) -> VectorAssembler:
    """A vector assembler that fails on NULL or NaN features."""
    return VectorAssembler(inputCols=list(columns), outputCol=RAW, handleInvalid="error")


def fit_scaler(assembled: DataFrame) -> StandardScalerModel:
    """Mean and sample standard deviation of the raw vectors; fails on empty input."""
    if assembled.isEmpty():
        raise ValueError("cannot fit a scaler on an empty input")
    return StandardScaler(inputCol=RAW, outputCol=SCALED, withMean=True, withStd=True).fit(assembled)


def prepare_features(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, VectorAssembler, StandardScalerModel]:
    """Assemble and standardize; returns the scaled rows and the two fitted stages."""
    asm = assembler(columns)
    assembled = asm.transform(df)
    scaler = fit_scaler(assembled)
    return scaler.transform(assembled), asm, scaler


def fit_kmeans(df: DataFrame, k: int, seed: int, max_iter: int, tol: float) -> tuple[KMeansModel, int]:
    """Fit Euclidean k-means on the scaled vectors; returns the model and its iteration count."""
    model = KMeans(
        k=k,
        seed=seed,
        featuresCol=SCALED,
        predictionCol=PREDICTION,
        maxIter=max_iter,
        tol=tol,
        distanceMeasure="euclidean",
    ).fit(df)
    return model, int(model.summary.numIter)


def silhouette(predictions: DataFrame, features_col: str = SCALED, prediction_col: str = PREDICTION) -> float:
    """Mean silhouette under squared Euclidean distance."""
    return float(
        ClusteringEvaluator(
            featuresCol=features_col,
            predictionCol=prediction_col,
            metricName="silhouette",
            distanceMeasure="squaredEuclidean",
        ).evaluate(predictions)
    )


@dataclass
class Candidate:
    """One fitted k: its silhouette, its iteration count and the model."""

    k: int
    silhouette: float
    iterations: int
    model: KMeansModel


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("silhouette", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
    ]
)


def sweep_k(
    scaled: DataFrame,
    min_k: int,
    max_k: int,
    seed: int,
    max_iter: int,
    tol: float,
    concurrent_fits: int = 4,
) -> list[Candidate]:
    """Fit and score every k in ``min_k..max_k`` over one frame, which the caller persists.

    The fits are independent, so up to ``concurrent_fits`` of them run as
    concurrent Spark jobs sharing the cached vectors; each fit's result depends
    only on its k, the seed and the data, not on the others.
    """
    if min_k > max_k:
        raise ValueError("min_k must not exceed max_k")
    scaled.count()
    data = scaled.select(SCALED)

    def one(k: int) -> Candidate:
        model, iterations = fit_kmeans(data, k, seed, max_iter, tol)
        return Candidate(k, silhouette(model.transform(data)), iterations, model)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
        return list(pool.map(inheritable_thread_target(scaled.sparkSession)(one), range(min_k, max_k + 1)))


def select_best(candidates: Sequence[Candidate]) -> Candidate:
    """The highest silhouette; the smaller k wins a tie and NaN never wins."""
    best = None
    for c in sorted(candidates, key=lambda c: c.k):
        if math.isnan(c.silhouette):
            continue
        if best is None or c.silhouette > best.silhouette:
            best = c
    if best is None:
        raise RuntimeError("no k-means model was trained")
    return best


def metrics_frame(spark: SparkSession, candidates: Sequence[Candidate]) -> DataFrame:
    """One metrics record per k: k, silhouette and iterations."""
    return spark.createDataFrame([(c.k, c.silhouette, c.iterations) for c in candidates], METRICS_SCHEMA)


def pipeline(asm: VectorAssembler, scaler: StandardScalerModel, model: KMeansModel) -> PipelineModel:
    """The three fitted stages as one model that scores unscaled rows."""
    return PipelineModel(stages=[asm, scaler, model])


def save_model(spark: SparkSession, model: PipelineModel, root: str) -> int:
    """Save the pipeline as the next version under ``root``; earlier versions stay."""
    from clustermart.sources import log_version, new_version

    version, path = new_version(spark, root)
    model.write().save(path)
    log_version(spark, root, version, path, "pipeline-model", note="model")
    return version


def load_model(spark: SparkSession, root: str) -> PipelineModel:
    """Load the current saved pipeline under ``root``."""
    from clustermart.sources import current_path

    path, _ = current_path(spark, root)
    return PipelineModel.load(path)


def centres_of(model: KMeansModel) -> list[list[float]]:
    """The fitted centres, in the model's cluster order, as plain lists."""
    return [list(map(float, c)) for c in model.clusterCenters()]


def assign_clusters(df: DataFrame, model: PipelineModel | KMeansModel) -> DataFrame:
    """Add the index of the nearest centre as ``prediction``."""
    return model.transform(df)


def project_predictions(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Keep the key, the unscaled features and the prediction."""
    return df.select(key, *features, F.col(PREDICTION).cast("int").alias(PREDICTION))
