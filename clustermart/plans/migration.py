"""Moving the keyed product table between outside stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustermart.session import run_dir, table_path
from clustermart.sources import read_table
from clustermart.sources.outside import OutsideTable, append_missing
from clustermart.spec import FEATURE_COLUMNS

MIGRATED_TABLE_SQL = f"""
SELECT * FROM revisioned_products
UNION ALL BY NAME
SELECT code, {", ".join(FEATURE_COLUMNS)}, NULL::TIMESTAMPTZ AS last_modified_t, NULL::INTEGER AS rev
FROM keyed_products WHERE code NOT IN (SELECT code FROM revisioned_products)
"""


def migrate(spark: SparkSession, old: OutsideTable, new: OutsideTable) -> DataFrame:
    """Add the products that only ``old`` holds to ``new``, with no revision, and return ``new`` as read back."""
    append_missing(spark, old.read(spark), new)
    return new.read(spark)


def migrate_keyed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move the keyed products into an ORC table that starts with the revisioned products."""
    new = OutsideTable("orc", {"path": run_dir(spark, "migrated_products"), "compression": "zstd"})
    new.append(read_table(spark, base_dir, "revisioned_products"))
    return migrate(spark, OutsideTable("parquet", {"path": table_path(base_dir, "keyed_products")}), new)
