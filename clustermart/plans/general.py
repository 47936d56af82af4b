"""The reshaping and scoring operators applied to other tables.

The long-to-wide rule and the silhouette scorer are not tied to nutrition
columns: here they reshape event rows per user and score a stored labelling
of embedding vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.operators.reshape import pivot_first
from clustermart.operators.silhouette import mean_silhouette
from clustermart.sources import read_table

# The event types that become columns, in column order.
EVENT_TYPES = ("click", "view", "purchase", "signup", "error")

FIRST_EVENT_VALUES_SQL = f"""
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND event_type IN {EVENT_TYPES}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, event_type ORDER BY event_id, value ASC NULLS FIRST) AS rn
      FROM e)
SELECT user_id, {", ".join(f"max(value) FILTER (WHERE event_type = '{t}') AS {t}" for t in EVENT_TYPES)}
FROM r WHERE rn = 1 GROUP BY user_id
"""

# Brute-force silhouette over all pairs of usable embedding rows.
EMBEDDING_SILHOUETTE_SQL = """
WITH u AS (
  SELECT row_number() OVER () AS rid, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings
  WHERE embedding IS NOT NULL AND label IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
),
p AS (
  SELECT x.rid, x.label AS own, y.label AS other,
         sum(list_distance(x.v, y.v) ^ 2) AS total,
         count(*) FILTER (WHERE x.rid <> y.rid) AS n_other
  FROM u x, u y GROUP BY x.rid, x.label, y.label
),
m AS (
  SELECT rid, own,
    max(CASE WHEN own = other THEN total / nullif(n_other, 0) END) AS a,
    min(CASE WHEN own <> other THEN total / n_other END) AS b,
    max(CASE WHEN own = other THEN n_other END) AS m_other
  FROM p GROUP BY rid, own
)
SELECT avg(CASE WHEN coalesce(m_other, 0) = 0 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
       count(*) AS n_rows, count(DISTINCT own) AS n_clusters
FROM m
"""


def pivot_user_event_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user with the first value of each of five event types, by event_id."""
    events = read_table(spark, base_dir, "events").where(F.col("user_id").isNotNull())
    return pivot_first(events, "user_id", "event_type", "value", EVENT_TYPES, "event_id")


def usable_vectors(df: DataFrame, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """Rows with a label and a vector free of NULL and NaN, and the common vector length.

    Fails when the vectors differ in length.
    """
    ok = df.where(
        F.col(vector_col).isNotNull()
        & F.col(label_col).isNotNull()
        & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x))
    )
    sizes = ok.agg(F.min(F.size(vector_col)).alias("lo"), F.max(F.size(vector_col)).alias("hi")).collect()[0]
    if sizes["lo"] is None:
        raise ValueError("no usable vectors")
    if sizes["lo"] != sizes["hi"]:
        raise ValueError(f"vectors differ in length: {sizes['lo']} to {sizes['hi']}")
    return ok, int(sizes["lo"])


def silhouette_of_vectors(df: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of a labelling of stored, unscaled vectors."""
    ok, dim = usable_vectors(df, vector_col, label_col)
    coords = [f"CAST(`{vector_col}`[{i}] AS DOUBLE)" for i in range(dim)]
    return mean_silhouette(ok, coords, label_col)


def silhouette_of_embedding_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the stored labels of the embeddings table by mean silhouette."""
    return silhouette_of_vectors(read_table(spark, base_dir, "embeddings"), "embedding", "label")
