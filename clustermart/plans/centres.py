"""Reproducible clustering from the given starting centres.

The clean keyed rows are standardized with their own mean and sample
standard deviation, and the given centres are standardized alike. Rows are
labelled with the nearest centre (ties to the smaller id); Lloyd's iterations
move the centres to their members' means. Centres and per-cluster statistics
are a few numbers per cluster, so they travel to the driver and back into the
plan as literals, and no step ever pairs rows with each other.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.operators.centres import LloydResult, lloyd_many, nearest
from clustermart.operators.features import Standardizer, fit_standardizer
from clustermart.operators.silhouette import add_silhouette, cluster_stats
from clustermart.plans.common import initial_centres, spread
from clustermart.plans.keyed import clean_rows
from clustermart.spec import FEATURE_COLUMNS, MAX_ITER, MAX_K, MIN_K, TOLERANCE

Z = [f"z_{c}" for c in FEATURE_COLUMNS]

_CLEAN_SQL = " AND ".join(
    f"{f} BETWEEN 0 AND {hi} AND NOT isnan({f})"
    for f, hi in zip(FEATURE_COLUMNS, [1000, 100, 100, 100, 100])
)

# Clean rows and centres in standardized units, with every row's nearest centre.
NEAREST_CENTRE_SQL = f"""
WITH c AS (SELECT * FROM keyed_products WHERE {_CLEAN_SQL}),
s AS (SELECT {", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURE_COLUMNS)} FROM c),
zr AS (SELECT c.*, {", ".join(
    f"CASE WHEN coalesce(s_{f}, 0) = 0 THEN 0.0 ELSE (c.{f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURE_COLUMNS)}
       FROM c, s),
zc AS (SELECT centre_id, {", ".join(
    f"CASE WHEN coalesce(s_{f}, 0) = 0 THEN 0.0 ELSE (i.{f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURE_COLUMNS)}
       FROM initial_centres i, s),
d AS (SELECT zr.*, zc.centre_id, {" + ".join(f"(zr.z_{f} - zc.z_{f}) ^ 2" for f in FEATURE_COLUMNS)} AS d2
      FROM zr, zc),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY d2, centre_id) AS rn FROM d)
SELECT * FROM r WHERE rn = 1
"""

ASSIGNMENT_SQL = f"SELECT code, centre_id, sqrt(d2) AS distance FROM ({NEAREST_CENTRE_SQL}) a"

CENTRE_PROFILES_SQL = f"""
SELECT centre_id, count(*) AS n_rows,
  {", ".join(f"avg({f}) AS {f}" for f in FEATURE_COLUMNS)}, sum(d2) AS sse
FROM ({NEAREST_CENTRE_SQL}) a GROUP BY centre_id
"""

FARTHEST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d2 DESC, code) AS INTEGER) AS rank, code, centre_id,
       sqrt(d2) AS distance, {", ".join(FEATURE_COLUMNS)}
FROM ({NEAREST_CENTRE_SQL}) a
ORDER BY d2 DESC, code LIMIT 20
"""

# Brute-force silhouette over all pairs of rows (squared Euclidean distance).
_PAIRWISE_SQL = f"""
WITH a AS ({NEAREST_CENTRE_SQL}),
p AS (
  SELECT x.code, x.centre_id AS own, y.centre_id AS other,
         sum({" + ".join(f"(x.z_{f} - y.z_{f}) ^ 2" for f in FEATURE_COLUMNS)}) AS total,
         count(*) FILTER (WHERE x.code <> y.code) AS n_other
  FROM a x, a y GROUP BY x.code, x.centre_id, y.centre_id
),
m AS (
  SELECT code, own,
    max(CASE WHEN own = other THEN total / nullif(n_other, 0) END) AS a,
    min(CASE WHEN own <> other THEN total / n_other END) AS b,
    max(CASE WHEN own = other THEN n_other END) AS m_other
  FROM p GROUP BY code, own
),
s AS (
  SELECT code, own,
    CASE WHEN coalesce(m_other, 0) = 0 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM m
)
"""

SILHOUETTE_PAIRWISE_SQL = _PAIRWISE_SQL + """
SELECT avg(s) AS silhouette, count(*) AS n_rows, count(DISTINCT own) AS n_clusters FROM s
"""

SILHOUETTE_PER_CLUSTER_PAIRWISE_SQL = _PAIRWISE_SQL + """
SELECT own AS centre_id, count(*) AS n_rows, avg(s) AS silhouette, count(*) FILTER (WHERE s < 0) AS n_negative
FROM s GROUP BY own
"""


def _starting_centres(spark: SparkSession, base_dir: str) -> dict[int, list[float]]:
    # The starting centres are a small fixed table (a few rows), read whole.
    rows = initial_centres(spark, base_dir).select("centre_id", *FEATURE_COLUMNS).collect()
    return {int(r["centre_id"]): [float(r[c]) for c in FEATURE_COLUMNS] for r in rows}


def standardized_clean_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Standardizer]:
    """Clean keyed rows with their unscaled features and z columns, and the scaler used."""
    rows = clean_rows(spark, base_dir)
    scaler = fit_standardizer(rows, FEATURE_COLUMNS)
    return rows.select("code", *FEATURE_COLUMNS, *scaler.z_columns("z_")), scaler


def labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized clean rows with ``centre_id`` and squared distance ``d2`` of the nearest given centre."""
    z, scaler = standardized_clean_rows(spark, base_dir)
    centres = {cid: scaler.scale(c) for cid, c in _starting_centres(spark, base_dir).items()}
    near = nearest(Z, centres)
    return z.withColumn("_n", near).select(*z.columns, F.col("_n.id").alias("centre_id"), F.col("_n.d2").alias("d2"))


def assign_to_initial_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean product with its nearest given centre and the distance to it."""
    return labelled_rows(spark, base_dir).select("code", "centre_id", F.sqrt("d2").alias("distance"))


def cluster_profiles_initial_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per given centre with members: size, mean unscaled features and squared-distance sum."""
    return labelled_rows(spark, base_dir).groupBy("centre_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(c).alias(c) for c in FEATURE_COLUMNS],
        F.sum("d2").alias("sse"),
    )


def farthest_from_centre(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` clean products farthest from their nearest given centre, ranked.

    A top-n: each partition keeps its own n best and only those are merged.
    """
    top = labelled_rows(spark, base_dir).orderBy(F.desc("d2"), F.asc("code")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("d2"), F.asc("code")))
    return top.select(
        rank.cast("int").alias("rank"),
        "code",
        "centre_id",
        F.sqrt("d2").alias("distance"),
        *FEATURE_COLUMNS,
    )


def _silhouette_rows(labelled: DataFrame, label: str = "centre_id") -> tuple[DataFrame, int]:
    stats = cluster_stats(labelled, [F.col(c) for c in Z], label)
    return add_silhouette(labelled, [f"`{c}`" for c in Z], label, stats), len(stats)


def silhouette_for_initial_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the assignment to the given centres."""
    scored, n_clusters = _silhouette_rows(labelled_rows(spark, base_dir))
    return scored.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_rows")).select(
        "silhouette", "n_rows", F.lit(n_clusters).cast("long").alias("n_clusters")
    )


def silhouette_per_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The silhouette of the given-centre assignment, per cluster, with its negative members."""
    scored, _ = _silhouette_rows(labelled_rows(spark, base_dir))
    return scored.groupBy("centre_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("s").alias("silhouette"),
        F.count(F.when(F.col("s") < 0, 1)).alias("n_negative"),
    )


def lloyd_from_initial_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lloyd's k-means from the eight given centres until they settle (at most 50 rounds).

    One row per centre: the rows nearest its final position, the position in
    unscaled units, and the number of rounds run.
    """
    z, scaler = standardized_clean_rows(spark, base_dir)
    z = spread(z).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = {cid: scaler.scale(c) for cid, c in _starting_centres(spark, base_dir).items()}
        result = lloyd_many(z, Z, {0: starts}, MAX_ITER, TOLERANCE)[0]
        near = nearest(Z, result.centres)
        counts = {
            int(r["cid"]): int(r["n"])
            for r in z.select(near["id"].alias("cid")).groupBy("cid").agg(F.count(F.lit(1)).alias("n")).collect()
        }
    finally:
        z.unpersist()
    rows = [
        (cid, counts.get(cid, 0), *scaler.unscale(result.centres[cid]), result.rounds)
        for cid in sorted(result.centres)
    ]
    schema = T.StructType(
        [T.StructField("centre_id", T.LongType()), T.StructField("n_rows", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
        + [T.StructField("rounds", T.IntegerType())]
    )
    return spark.createDataFrame(rows, schema)


def _best_k(scores: dict[int, float]) -> int | None:
    best = None
    for k in sorted(scores):
        s = scores[k]
        if s is None or math.isnan(s):
            continue
        if best is None or s > scores[best]:
            best = k
    return best


def sweep_k_from_initial_centres(
    spark: SparkSession, base_dir: str, min_k: int = MIN_K, max_k: int = MAX_K
) -> DataFrame:
    """For each k, Lloyd's k-means from the first k given centres, scored by silhouette.

    All k run side by side: each round is one scan for every k still moving,
    and the silhouettes of all k take two more scans in total.
    """
    z, scaler = standardized_clean_rows(spark, base_dir)
    z = spread(z).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        given = _starting_centres(spark, base_dir)
        ids = sorted(given)
        starts = {k: {cid: scaler.scale(given[cid]) for cid in ids[:k]} for k in range(min_k, max_k + 1)}
        results: dict[int, LloydResult] = lloyd_many(z, Z, starts, MAX_ITER, TOLERANCE)
        coords = [F.col(c) for c in Z]
        labelled = z.select(
            *coords, *[nearest(Z, results[k].centres)["id"].alias(f"label_{k}") for k in results]
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = _stats_per_k(labelled, list(results))
            scored = labelled
            for k in results:
                if len(stats[k]) >= 2:
                    scored = add_silhouette(scored, [f"`{c}`" for c in Z], f"label_{k}", stats[k], out=f"s_{k}")
                else:
                    scored = scored.withColumn(f"s_{k}", F.lit(float("nan")))
            s_cols = [F.avg(f"s_{k}").alias(f"s_{k}") for k in results]
            row = scored.agg(*s_cols).collect()[0]
        finally:
            labelled.unpersist()
    finally:
        z.unpersist()
    scores = {k: row[f"s_{k}"] for k in results}
    best = _best_k(scores)
    rows = [(k, scores[k], results[k].rounds, k == best) for k in sorted(results)]
    schema = "k int, silhouette double, rounds int, best boolean"
    return spark.createDataFrame(rows, schema)


def _stats_per_k(labelled: DataFrame, ks: list[int]):
    """Cluster statistics for every k at once: one aggregation over (k, label)."""
    from clustermart.operators.silhouette import ClusterStats

    coords = [F.col(c) for c in Z]
    norm = None
    for x in coords:
        norm = x * x if norm is None else norm + x * x
    pairs = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"label_{k}").alias("label")) for k in ks])
    ).alias("p")
    rows = (
        labelled.select(*coords, norm.alias("_q"), pairs)
        .groupBy("p.k", "p.label")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_q").alias("q"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(Z)])
        .collect()
    )
    out: dict[int, list] = {k: [] for k in ks}
    for r in rows:
        n = int(r["n"])
        mean = tuple(r[f"s{i}"] / n for i in range(len(Z)))
        out[r["k"]].append(ClusterStats(r["label"], n, mean, max(r["q"] / n - sum(m * m for m in mean), 0.0)))
    return {k: sorted(v, key=lambda s: s.label) for k, v in out.items()}
