"""Seeded sampling: sizes, independence from feature values and from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clustermart.operators.sampling import sample_capped
from clustermart.plans import keyed
from clustermart.spec import FEATURE_COLUMNS


def test_fraction_sample_size_and_rows(spark, sf_mid):
    clean = keyed.clean_rows(spark, sf_mid)
    n = clean.count()
    sample = keyed.sample_products_fraction(spark, sf_mid)
    k = sample.count()
    assert abs(k - 0.25 * n) <= 4 * math.sqrt(0.1875 * n)
    assert sample.select("code").distinct().count() == k
    assert sample.join(clean, ["code", *FEATURE_COLUMNS], "left_anti").count() == 0
    again = keyed.sample_products_fraction(spark, sf_mid)
    assert sorted(r.code for r in sample.collect()) == sorted(r.code for r in again.collect())


def test_sample_does_not_depend_on_feature_values(spark, sf_mid):
    clean = keyed.clean_rows(spark, sf_mid)
    shifted = clean.select("code", *[(F.col(c) / 2).alias(c) for c in FEATURE_COLUMNS])
    from clustermart.operators.sampling import sample_fraction

    a = {r.code for r in sample_fraction(clean, 0.25, 42, key="code").collect()}
    b = {r.code for r in sample_fraction(shifted, 0.25, 42, key="code").collect()}
    assert a == b


def test_capped_sample_is_exact_and_stable(spark, sf_mid):
    clean = keyed.clean_rows(spark, sf_mid)
    cap = 500
    picks = []
    for parts in (1, 4, 9):
        rows = sample_capped(clean.repartition(parts), cap, 42, key="code").collect()
        assert len(rows) == cap and len({r.code for r in rows}) == cap
        picks.append(sorted(r.code for r in rows))
    assert picks[0] == picks[1] == picks[2]


def test_prepare_above_the_cap_writes_exactly_the_cap(spark, sf_mid):
    from clustermart.plans.common import keyed_products
    from clustermart.plans.stages import prepare
    from clustermart.session import run_dir
    from clustermart.sources import read_current

    raw = keyed_products(spark, sf_mid)
    cap = 700
    picks = []
    for parts in (1, 5):
        root = run_dir(spark, "prepare_cap")
        counts = prepare(spark, None, root, row_cap=cap, seed=42, raw=raw.repartition(parts))
        rows = read_current(spark, root)
        assert counts["sampled"] == cap == rows.count()
        assert counts["cleaned"] > cap
        assert rows.select("code").distinct().count() == cap
        assert rows.join(keyed.clean_rows(spark, sf_mid), ["code", *FEATURE_COLUMNS], "left_anti").count() == 0
        picks.append(sorted(r.code for r in rows.collect()))
    assert picks[0] == picks[1]


def test_ingest_above_the_cap_keeps_exactly_the_cap(spark, sf_mid):
    from clustermart.plans.common import food_products
    from clustermart.plans.reshape import newest_nutrient_rows
    from clustermart.plans.stages import PRODUCT_TABLE_SCHEMA, ingest
    from clustermart.session import run_dir
    from clustermart.sources import scan_keyed_table

    source = food_products(spark, sf_mid)
    cap = 500
    root = run_dir(spark, "ingest_cap")
    counts = ingest(spark, source, root, row_cap=cap, seed=42)
    table = scan_keyed_table(spark, root, PRODUCT_TABLE_SCHEMA)
    assert counts["written"] == cap == table.count() == table.select("code").distinct().count()
    wide = newest_nutrient_rows(source).select("code", *[F.col(c).alias(f"w_{c}") for c in FEATURE_COLUMNS])
    joined = table.join(wide, "code")
    assert joined.count() == cap
    differs = F.lit(False)
    for c in FEATURE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"w_{c}"))
    assert joined.where(differs).count() == 0
    again = run_dir(spark, "ingest_cap")
    ingest(spark, source.repartition(3), again, row_cap=cap, seed=42)
    codes = sorted(r.code for r in table.collect())
    assert codes == sorted(r.code for r in scan_keyed_table(spark, again).collect())
