"""Clusters for products that lack some features.

Cleaning drops a product when any of its features is missing. Such products
still get a cluster of the latest training run: the nearest cluster centre,
measured over the features they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.functions import in_range, is_missing
from clustermart.functions.literals import sql_double, sql_ident
from clustermart.operators.centres import MAX_LITERAL_CENTRES
from clustermart.plans.common import cluster_batches, keyed_products
from clustermart.spec import FEATURE_COLUMNS, FEATURES

_PRESENT_SQL = {f.column: f"({f.column} IS NOT NULL AND NOT isnan({f.column}))" for f in FEATURES}
_COUNT_SQL = " + ".join(f"{p}::INTEGER" for p in _PRESENT_SQL.values())

# Every candidate against every centre, over the features it has.
INCOMPLETE_ASSIGNMENT_SQL = f"""
WITH b AS (SELECT DISTINCT code, {", ".join(FEATURE_COLUMNS)}, prediction FROM cluster_batches
           WHERE batch_id = (SELECT max(batch_id) FROM cluster_batches)),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in FEATURE_COLUMNS)} FROM b),
m AS (SELECT prediction, {", ".join(f"avg({c}) AS m_{c}" for c in FEATURE_COLUMNS)} FROM b GROUP BY prediction),
k AS (SELECT *, {_COUNT_SQL} AS n_features FROM keyed_products),
c AS (SELECT * FROM k WHERE n_features BETWEEN 1 AND 4
      AND {" AND ".join(f"(NOT {_PRESENT_SQL[f.column]} OR {f.column} BETWEEN {f.low} AND {f.high})" for f in FEATURES)}),
d AS (SELECT c.code, c.n_features, m.prediction, sqrt({" + ".join(
  f"CASE WHEN {_PRESENT_SQL[c]} AND s_{c} > 0 THEN (({c} - m_{c}) / s_{c}) ^ 2 ELSE 0 END" for c in FEATURE_COLUMNS)}) AS distance
  FROM c, m, s)
SELECT code, n_features, prediction, distance
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY distance, prediction) AS rn FROM d) WHERE rn = 1
"""


def latest_run(batches: DataFrame) -> DataFrame:
    """The rows of the run with the largest batch_id, each code once."""
    latest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(latest)).dropDuplicates(["code"])


def assign_by_present_features(products: DataFrame, run: DataFrame) -> DataFrame:
    """The nearest cluster of ``run`` for products that lack one or more, but not all, features.

    Centres are the clusters' means. The distance is Euclidean in units of the
    run's sample deviations and leaves out missing features and those that
    don't vary; ties go to the smaller cluster number. The features that a
    product has must be in range. An empty run assigns nothing.
    """
    spread = run.agg(*[F.stddev_samp(c).alias(c) for c in FEATURE_COLUMNS]).first()
    centres = run.groupBy("prediction").agg(*[F.avg(c).alias(c) for c in FEATURE_COLUMNS]).limit(MAX_LITERAL_CENTRES + 1).collect()
    if len(centres) > MAX_LITERAL_CENTRES:
        raise ValueError(f"more than {MAX_LITERAL_CENTRES} clusters can't be applied as literals")

    missing = {f.column: is_missing(F.col(f.column)) for f in FEATURES}
    n_features = sum((~m).cast("int") for m in missing.values())
    candidate = (n_features > 0) & (n_features < len(FEATURES)) & F.lit(bool(centres))
    for f in FEATURES:
        candidate &= missing[f.column] | in_range(F.col(f.column), f.low, f.high)
    varying = [c for c in FEATURE_COLUMNS if spread[c]]
    # A missing feature takes part as NULL, which adds nothing.
    present = [F.when(~missing[c], F.col(c)).alias(c) for c in varying]
    rows = products.where(candidate).select("code", n_features.alias("n_features"), *present)

    def distance(centre) -> str:
        gaps = (f"(({sql_ident(c)} - {sql_double(centre[c])}) / {sql_double(spread[c])})" for c in varying)
        return " + ".join(["0D", *(f"coalesce({g} * {g}, 0D)" for g in gaps)])

    each = ", ".join(f"named_struct('d2', {distance(c)}, 'prediction', {c.prediction})" for c in centres)
    nearest = F.expr(f"array_min(array({each}))" if centres else "named_struct('d2', 0D, 'prediction', 0)")
    return rows.select("code", "n_features", nearest.alias("nearest")).select(
        "code", "n_features", F.col("nearest.prediction").cast("int").alias("prediction"), F.sqrt("nearest.d2").alias("distance")
    )


def assign_incomplete_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run's clusters for the keyed products that cleaning drops for missing features."""
    return assign_by_present_features(keyed_products(spark, base_dir), latest_run(cluster_batches(spark, base_dir)))
