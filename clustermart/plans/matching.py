"""Cluster numbers that keep their meaning from run to run.

Every training run numbers its clusters anew. Here each run's clusters are
paired with those of the run before so that as many products as possible stay
together, and paired clusters share a lasting group number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.plans.batches import latest_per_code
from clustermart.plans.common import cluster_batches
from clustermart.session import run_dir
from clustermart.sources import write_rows
from clustermart.spec import FEATURE_COLUMNS

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("n_products", T.LongType()),
        T.StructField("previous_prediction", T.IntegerType()),
        T.StructField("n_shared", T.LongType()),
        T.StructField("group_id", T.LongType()),
    ]
)


def best_pairs(shared: Mapping[tuple[int, int], int]) -> dict[int, int]:
    """Pair left with right numbers, each at most once, so that the sum of ``shared`` over the pairs is largest.

    Pairs are added one at a time. Each time, the chain of exchanges that gains
    most is sought: a free left number takes a right one, whose former partner
    takes another, and so on to a free right number.
    """
    right_of: dict[int, int] = {}
    left_of: dict[int, int] = {}
    while True:
        gain = {left: 0 for left, _ in shared if left not in right_of}
        reached: dict[int, tuple[int, int]] = {}  # right number: the chain's gain, the left number that takes it
        changed = True
        while changed:
            changed = False
            for (left, right), n in shared.items():
                if left not in gain or right_of.get(left) == right:
                    continue
                total = gain[left] + n
                if right not in reached or total > reached[right][0]:
                    reached[right] = (total, left)
                    changed = True
                    if right in left_of:
                        gain[left_of[right]] = total - shared[left_of[right], right]
        ends = [(total, right) for right, (total, _) in reached.items() if right not in left_of and total > 0]
        if not ends:
            return right_of
        right = max(ends)[1]
        while right is not None:
            left = reached[right][1]
            left_of[right], right_of[left], right = left, right, right_of.get(left)


def match_runs(batches: DataFrame) -> DataFrame:
    """One row per run and cluster: its size, its partner in the run before and its lasting group number.

    Rows without a code or a cluster don't count. Products are counted on the
    executors; only the counts per pair of clusters, a few per run, reach the driver.
    """
    spark = batches.sparkSession
    rows = batches.select("batch_id", "code", "prediction").dropna().dropDuplicates(["batch_id", "code"])
    sizes = defaultdict(dict)
    for r in rows.groupBy("batch_id", "prediction").count().collect():
        sizes[r.batch_id][r.prediction] = r["count"]
    runs = sorted(sizes)
    if not runs:
        return spark.createDataFrame([], MATCH_SCHEMA)

    following = F.create_map(*[F.lit(x) for pair in zip(runs, [*runs[1:], None]) for x in pair])
    before = rows.select(following[F.col("batch_id")].alias("batch_id"), "code", F.col("prediction").alias("previous"))
    both = rows.join(before.where("batch_id IS NOT NULL"), ["batch_id", "code"])
    shared = defaultdict(dict)
    for r in both.groupBy("batch_id", "prediction", "previous").count().collect():
        shared[r.batch_id][r.prediction, r.previous] = r["count"]

    out, groups, fresh = [], {}, 0
    for run in runs:
        pairs, earlier, groups = best_pairs(shared[run]), groups, {}
        for cluster, size in sorted(sizes[run].items()):
            partner = pairs.get(cluster)
            if partner is None:
                groups[cluster], fresh = fresh, fresh + 1
            else:
                groups[cluster] = earlier[partner]
            out.append((run, cluster, size, partner, shared[run].get((cluster, partner), 0), groups[cluster]))
    return spark.createDataFrame(out, MATCH_SCHEMA)


def with_groups(batches: DataFrame, matches: DataFrame) -> DataFrame:
    """The published table: each product's newest row, with the group number of its cluster."""
    groups = matches.select("batch_id", "prediction", "group_id")
    products = latest_per_code(batches).join(groups, ["batch_id", "prediction"], "left")
    return products.select("code", *FEATURE_COLUMNS, "prediction", "batch_id", "group_id")


def match_clusters_across_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match the clusters of all runs, and write the published products with their group numbers."""
    batches = cluster_batches(spark, base_dir)
    matches = match_runs(batches)
    write_rows(with_groups(batches, matches), run_dir(spark, "grouped_clusters"))
    return matches
