"""Mean silhouette under squared Euclidean distance, in O(rows x clusters).

For a point x and a cluster C with n members, the mean squared distance from
x to C's members is ``|x - mean(C)|^2`` plus C's variance. Per-cluster
counts, means and variances are one aggregation with one row per
cluster; they come back to the driver and enter the per-row formula as
literals, so no pair of rows is ever formed.

For x in cluster A of size m: ``a = d(x, A) * m / (m - 1)`` (the mean over the
other members), ``b`` is the smallest ``d(x, B)`` over the other clusters, and
``s = (b - a) / max(a, b)``, 0 when m = 1 or a = b.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermart.functions.literals import sql_double, sql_ident

DEFAULT_MAX_CLUSTERS = 10_000


@dataclass(frozen=True)
class ClusterStats:
    """Size, mean vector and variance (mean squared distance from the mean) of one cluster."""

    label: object
    n: int
    mean: tuple[float, ...]
    variance: float


def cluster_stats(
    df: DataFrame,
    coords: Sequence[Column],
    label_col: str,
    max_clusters: int = DEFAULT_MAX_CLUSTERS,
) -> list[ClusterStats]:
    """Per-cluster statistics; fails when there are more than ``max_clusters`` clusters."""
    rows = (
        df.groupBy(label_col)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.avg(x).alias(f"_m{i}") for i, x in enumerate(coords)],
            *[F.var_pop(x).alias(f"_v{i}") for i, x in enumerate(coords)],
        )
        .limit(max_clusters + 1)
        .collect()
    )
    if len(rows) > max_clusters:
        raise ValueError(f"more than {max_clusters} clusters")
    out = []
    for r in rows:
        n = int(r["_n"])
        mean = tuple(r[f"_m{i}"] for i in range(len(coords)))
        out.append(ClusterStats(r[label_col], n, mean, sum(r[f"_v{i}"] for i in range(len(coords)))))
    return sorted(out, key=lambda s: s.label)


def add_silhouette(
    df: DataFrame,
    coords: Sequence[str],
    label: str,
    stats: Sequence[ClusterStats],
    out: str = "s",
) -> DataFrame:
    """Add each row's silhouette value ``out`` given the clusters' statistics.

    ``coords`` are SQL expressions of the point's coordinates (column names or
    element accesses). Squared distances no larger than the rounding of a
    cluster's mean count as 0.
    """
    if len(stats) < 2:
        raise ValueError("the silhouette needs at least two clusters")
    xs = [f"({c})" for c in coords]
    lab = sql_ident(label)
    tmp = f"_sil_{out}"

    def lit(value) -> str:
        return sql_double(value) if isinstance(value, float) else repr(int(value))

    dists = []
    for i, st in enumerate(stats):
        gaps = " + ".join(f"power({x} - {sql_double(m)}, 2)" for x, m in zip(xs, st.mean))
        rounding = sql_double(1e-28 * sum(m * m for m in st.mean))
        distance = f"{gaps} + {sql_double(st.variance)}"
        dists.append(F.expr(f"CASE WHEN {distance} > {rounding} THEN {distance} ELSE 0D END").alias(f"{tmp}_d{i}"))
    with_d = df.select("*", *dists)
    own_a = " ".join(
        f"WHEN {lab} = {lit(st.label)} THEN `{tmp}_d{i}` * {st.n}D / {max(st.n - 1, 1)}D" for i, st in enumerate(stats)
    )
    own_n = " ".join(f"WHEN {lab} = {lit(st.label)} THEN {st.n}" for st in stats)
    others = ", ".join(f"CASE WHEN {lab} <> {lit(st.label)} THEN `{tmp}_d{i}` END" for i, st in enumerate(stats))
    with_ab = with_d.select(
        "*",
        F.expr(f"CASE {own_a} END").alias(f"{tmp}_a"),
        F.expr(f"least({others})").alias(f"{tmp}_b"),
        F.expr(f"CASE {own_n} END").alias(f"{tmp}_n"),
    )
    a, b, n = F.col(f"{tmp}_a"), F.col(f"{tmp}_b"), F.col(f"{tmp}_n")
    s = F.when(n == F.lit(1), F.lit(0.0)).when(a == b, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return with_ab.select(*df.columns, s.alias(out))


def with_silhouette(
    df: DataFrame,
    coords: Sequence[str],
    label_col: str,
    out: str = "s",
    max_clusters: int = DEFAULT_MAX_CLUSTERS,
) -> tuple[DataFrame, list[ClusterStats]]:
    """Add each row's silhouette value; also return the cluster statistics used."""
    stats = cluster_stats(df, [F.expr(c) for c in coords], label_col, max_clusters)
    return add_silhouette(df, coords, label_col, stats, out), stats


def mean_silhouette(df: DataFrame, coords: Sequence[str], label_col: str) -> DataFrame:
    """One row: ``silhouette`` (mean of s), ``n_rows`` and ``n_clusters``."""
    scored, stats = with_silhouette(df, coords, label_col)
    return scored.agg(
        F.avg("s").alias("silhouette"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("silhouette", "n_rows", F.lit(len(stats)).cast("long").alias("n_clusters"))
