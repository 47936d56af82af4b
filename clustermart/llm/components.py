"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermart.llm.common import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one, then its smaller ones likewise."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(least.select("u", F.col("m").alias("v"))).filter("u > v").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """For every node ``u`` with a smaller node in its component, the component's smallest node ``v``.

    ``edges`` has two columns of one orderable type. Alternating star steps
    shrink each component to a star in a number of rounds that grows with the
    logarithm of its size; every round is one aggregation and one join per
    step, and its result is written to shared storage.
    """
    current = stored(edges.toDF("u", "v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct(), "edges")
    mark = None
    while True:
        new = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == mark or not new[0]:
            return current
        mark, current = new, stored(_stars(current), "edges")
