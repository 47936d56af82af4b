"""Estimates for the nutrient values that products lack.

A forest per nutrient learns from the products that state it. It sees their
other nutrients, their category tags and the words of their names. Products are
dealt to folds by a hash of the code, and each fold is estimated by forests
trained on the other folds alone, so a product's own value never shapes its
estimate, and the error against known values is an honest one.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.functions import in_range, revision_key
from clustermart.operators.reshape import filter_valid_key, first_entry, has_entry
from clustermart.plans.common import food_products, spread
from clustermart.session import run_dir
from clustermart.spec import FEATURES, SEED, FeatureSpec

# Nutriments that tell something about the five features but are no features themselves, with their ranges.
HELPERS: tuple[FeatureSpec, ...] = (
    FeatureSpec("energy-kj", "energy_kj", 0.0, 4184.0),
    FeatureSpec("saturated-fat", "saturated_fat", 0.0, 100.0),
    FeatureSpec("fiber", "fiber", 0.0, 100.0),
    FeatureSpec("salt", "salt", 0.0, 100.0),
)

FOLDS = 2
WORD_BUCKETS = 256
TREES = 10
DEPTH = 10
#: Forests of larger tables are grown one after another: one keeps all cores busy, and its binned rows (about 1 KB each)
#: then stay in memory, where those of several would be read from disk at every level.
SIDE_BY_SIDE_ROWS = 2_000_000
#: Stands for a missing input; below every range, so that a tree can tell it from all values.
ABSENT = -1.0


def product_facts(records: DataFrame) -> DataFrame:
    """One row per valid code: its usable nutrient values, and the words of its newest tags and name.

    A value is the newest record's that holds an entry of that name; it is NULL
    when absent, NaN or out of range. One aggregation, combined before the shuffle.
    """
    known = (*FEATURES, *HELPERS)
    sides = [x for f in known for x in (
        first_entry("nutriments", f.source_name).alias(f.column), has_entry("nutriments", f.source_name).alias(f"has_{f.column}")
    )]
    rows = filter_valid_key(records).select(
        "code", "categories_tags", "product_name", revision_key(F.col("last_modified_t"), F.col("rev")).alias("age"), *sides
    )
    newest = rows.groupBy("code").agg(
        *[F.max_by(f.column, F.when(F.col(f"has_{f.column}"), F.col("age"))).alias(f.column) for f in known],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("age"))).alias(c) for c in ("categories_tags", "product_name")],
    )
    usable = [F.when(in_range(F.col(f.column), f.low, f.high), F.col(f.column)).alias(f.column) for f in known]
    tags = F.coalesce(F.filter("categories_tags", lambda t: t.isNotNull()), F.array().cast("array<string>"))
    name = F.split(F.lower(F.coalesce("product_name", F.lit(""))), r"\s+")
    return newest.select("code", *usable, F.concat(tags, name).alias("words"))


def _fold(folds: int) -> Column:
    return F.pmod(F.xxhash64("code", F.lit(SEED)), F.lit(folds))


def _fit(rows: DataFrame, feature: FeatureSpec) -> PipelineModel:
    inputs = [f"in_{f.column}" for f in (*FEATURES, *HELPERS) if f != feature]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[*inputs, "tags"], outputCol="inputs"),
            RandomForestRegressor(
                featuresCol="inputs", labelCol=feature.column, predictionCol=f"estimate_{feature.column}",
                numTrees=TREES, maxDepth=DEPTH, seed=SEED,
            ),
        ]
    ).fit(rows.where(F.col(feature.column).isNotNull()))


def estimate_features(facts: DataFrame, features: Sequence[FeatureSpec] = FEATURES, folds: int = FOLDS) -> DataFrame:
    """Per code and feature, the known value and an estimate that its own value took no part in.

    Estimates lie in the feature's range and are never NULL: where no other
    fold knows the feature, the middle of its range stands in.
    """
    inputs = [F.coalesce(f.column, F.lit(ABSENT)).alias(f"in_{f.column}") for f in (*FEATURES, *HELPERS)]
    # Stored once, for training and for the estimates, which are made when the result is read.
    path = f"{run_dir(facts.sparkSession, 'estimates')}/facts"
    facts.write.parquet(path)
    stored = facts.sparkSession.read.parquet(path).select("*", *inputs, _fold(folds).alias("fold"))
    hashing = HashingTF(inputCol="words", outputCol="tags", numFeatures=WORD_BUCKETS, binary=True)
    rows = hashing.transform(spread(stored)).drop("words").persist(StorageLevel.MEMORY_AND_DISK)

    def model(task: tuple[int, FeatureSpec]) -> PipelineModel | None:
        fold, feature = task
        if not any(r[feature.column] for r in known if r.fold != fold):
            return None
        return _fit(rows.where(F.col("fold") != fold), feature)

    tasks = [(fold, feature) for fold in range(folds) for feature in features]
    try:
        counts = [F.count(f.column).alias(f.column) for f in features]
        known = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), *counts).collect()
        with ThreadPoolExecutor(len(features) if sum(r.n for r in known) < SIDE_BY_SIDE_ROWS else 1) as pool:
            models = dict(zip(tasks, pool.map(model, tasks)))
    finally:
        rows.unpersist()

    def estimated(fold: int) -> DataFrame:
        part = hashing.transform(stored.where(F.col("fold") == fold))
        for feature in features:
            name, fitted = f"estimate_{feature.column}", models[fold, feature]
            middle = F.lit((feature.low + feature.high) / 2)
            part = part.withColumn(name, middle) if fitted is None else fitted.transform(part).drop("inputs")
        cells = [
            F.struct(
                F.lit(f.source_name).alias("feature"),
                F.col(f.column).alias("value"),
                F.greatest(F.lit(f.low), F.least(F.lit(f.high), f"estimate_{f.column}")).alias("estimate"),
            )
            for f in features
        ]
        return part.select("code", F.inline(F.array(*cells)))

    return reduce(DataFrame.unionByName, [estimated(fold) for fold in range(folds)])


def estimate_missing_nutrients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known and estimated values of the five features for every valid code of the product records."""
    return estimate_features(product_facts(food_products(spark, base_dir, ("name", "100g"))))
