"""Clusters matched across runs: the best pairing, lasting group numbers and the published table."""

from __future__ import annotations

from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from clustermart.plans.common import cluster_batches
from clustermart.plans.matching import best_pairs, match_runs, with_groups

SIDE = 5


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.tuples(st.integers(0, SIDE - 1), st.integers(0, SIDE - 1)), st.integers(1, 9)))
def test_pairs_share_as_many_products_as_any_pairing(shared):
    pairs = best_pairs(shared)
    assert len(set(pairs.values())) == len(pairs)
    best = max(sum(shared.get((i, j), 0) for i, j in enumerate(order)) for order in permutations(range(SIDE)))
    assert sum(shared[pair] for pair in pairs.items()) == best


def test_groups_follow_the_products(spark):
    # Run 3 swaps the numbers of run 1 and adds a cluster; run 7 drops one. The repeated row counts once.
    runs = {1: {"a": 0, "b": 0, "c": 1}, 3: {"a": 1, "b": 1, "c": 0, "d": 2}, 7: {"d": 0, "a": 5, "e": 5}}
    rows = [(run, code, cluster) for run, products in runs.items() for code, cluster in products.items()]
    batches = spark.createDataFrame([*rows, rows[0], (7, "f", None)], "batch_id long, code string, prediction int")
    assert sorted(tuple(r) for r in match_runs(batches).collect()) == [
        (1, 0, 2, None, 0, 0),
        (1, 1, 1, None, 0, 1),
        (3, 0, 1, 1, 1, 1),
        (3, 1, 2, 0, 2, 0),
        (3, 2, 1, None, 0, 2),
        (7, 0, 1, 2, 1, 2),
        (7, 5, 2, 1, 1, 0),
    ]
    assert match_runs(batches.limit(0)).count() == 0


def test_every_published_product_has_the_group_of_its_cluster(spark, odd_dir):
    batches = cluster_batches(spark, odd_dir)
    matches = match_runs(batches)
    assert matches.groupBy("batch_id", "group_id").count().where("count > 1").isEmpty()
    table = with_groups(batches, matches)
    assert table.count() == batches.select("code").distinct().count()
    assert table.where("group_id IS NULL").isEmpty()
