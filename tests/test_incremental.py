"""Incremental loads and publishing resume where they stopped and apply each input once."""

from __future__ import annotations

import pyspark.sql.functions as F
from clustermart.plans.common import food_products
from clustermart.plans.merge import INCREMENTAL_TABLE_SQL, apply_exports
from clustermart.plans.stages import PRODUCT_TABLE_SCHEMA
from clustermart.session import run_dir, table_path
from clustermart.sources import adopt_dataset, scan_keyed_table
from tests.oracle import assert_same, duck


def test_exports_resume_after_a_stop(spark, sf_small):
    source = food_products(spark, sf_small)
    exports = sorted(r[0] for r in source.select("exported_at").distinct().collect())
    root = run_dir(spark, "incremental")
    adopt_dataset(spark, root, table_path(sf_small, "keyed_products"))
    # The first run stops after the first third of the exports.
    first = apply_exports(spark, source.where(F.col("exported_at") <= exports[len(exports) // 3]), root, 25)
    rest = apply_exports(spark, source, root, 40)
    assert len(first) + len(rest) == len(exports)
    assert not set(first) & set(rest)
    assert_same(scan_keyed_table(spark, root, PRODUCT_TABLE_SCHEMA), duck(sf_small), INCREMENTAL_TABLE_SQL)
    assert apply_exports(spark, source, root) == []
    assert_same(scan_keyed_table(spark, root, PRODUCT_TABLE_SCHEMA), duck(sf_small), INCREMENTAL_TABLE_SQL)
