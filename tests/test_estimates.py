"""Estimated nutrient values: always in range, better than the median, and blind to the product's own value."""

from __future__ import annotations

from pyspark.sql import functions as F

from clustermart.plans.common import food_products
from clustermart.plans.estimates import estimate_features, product_facts
from clustermart.spec import FEATURES

FAT = FEATURES[1]


def test_estimates_beat_the_median_and_ignore_the_own_value(spark, sf_mid):
    facts = product_facts(food_products(spark, sf_mid))
    rows = {r.code: r for r in estimate_features(facts, [FAT]).collect()}
    assert len(rows) == facts.count()
    assert all(FAT.low <= r.estimate <= FAT.high for r in rows.values())
    known = sorted(r.value for r in rows.values() if r.value is not None)
    median = known[len(known) // 2]
    error = sum(abs(r.estimate - r.value) for r in rows.values() if r.value is not None)
    assert error <= 0.6 * sum(abs(v - median) for v in known)

    code = next(c for c, r in rows.items() if r.value is not None)
    changed = facts.withColumn("fat", F.when(F.col("code") == code, F.lit(99.0)).otherwise(F.col("fat")))
    again = estimate_features(changed, [FAT]).where(F.col("code") == code).first()
    assert again.value == 99.0
    assert again.estimate == rows[code].estimate


def test_without_known_values_the_middle_of_the_range_stands_in(spark, sf_small):
    facts = product_facts(food_products(spark, sf_small))
    none = facts.limit(5).withColumn("fat", F.lit(None).cast("double"))
    assert [r.estimate for r in estimate_features(none, [FAT]).collect()] == [50.0] * 5
    assert estimate_features(facts.limit(0), [FAT]).count() == 0


def test_the_estimates_read_stored_facts(spark, sf_small):
    """The records are reshaped once, not once more for each fold when the estimates are read."""
    facts = product_facts(food_products(spark, sf_small)).limit(50)
    plan = estimate_features(facts, [FAT])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
