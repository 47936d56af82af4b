"""Merging product records into a table that remembers which revision each row holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.functions import revision_key, valid_code
from clustermart.operators.reshape import first_entry, has_wanted_entry
from clustermart.plans.common import food_products
from clustermart.session import run_dir
from clustermart.sources import read_table
from clustermart.sources.parts import SplitTable
from clustermart.spec import FEATURE_COLUMNS, FEATURES, WANTED_NAMES

REVISION = ("last_modified_t", "rev")

_WANTED_SQL = ", ".join(f"'{n}'" for n in WANTED_NAMES)
_VALUES_SQL = ", ".join(
    f"""CAST(list_filter(nutriments, lambda x: x.name = '{f.source_name}')[1]."100g" AS DOUBLE) AS {f.column}""" for f in FEATURES
)

# Each code's newest record with a wanted entry against its stored row; the stored row wins a tie.
NEWER_MERGED_SQL = f"""
WITH v AS (
  SELECT * FROM food_products WHERE code IS NOT NULL AND trim(code, ' ') <> ''
    AND len(list_filter(nutriments, lambda x: x IS NOT NULL AND x.name IN ({_WANTED_SQL}))) > 0
),
a AS (
  SELECT code, {_VALUES_SQL}, last_modified_t, rev, 0 AS stored FROM v
  UNION ALL SELECT code, {", ".join(FEATURE_COLUMNS)}, last_modified_t, rev, 1 FROM revisioned_products
)
SELECT code, {", ".join(FEATURE_COLUMNS)}, last_modified_t, rev FROM (
  SELECT *, row_number() OVER (PARTITION BY code
    ORDER BY last_modified_t DESC NULLS LAST, rev DESC NULLS LAST, stored DESC) AS rn FROM a
) WHERE rn = 1
"""


def newest_records(records: DataFrame) -> DataFrame:
    """Per valid code, the values and the revision of its newest record with a wanted entry."""
    row = F.struct(*[first_entry("nutriments", f.source_name).alias(f.column) for f in FEATURES], *REVISION)
    rows = records.where(valid_code(F.col("code")) & has_wanted_entry()).select("code", row.alias("row"), revision_key(*map(F.col, REVISION)).alias("age"))
    return rows.groupBy("code").agg(F.max_by("row", "age").alias("row")).select("code", "row.*")


def merge_newer_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all product records into the stored table, in which a late, older revision replaces nothing."""
    stored = read_table(spark, base_dir, "revisioned_products")
    table = SplitTable(spark, run_dir(spark, "revisioned_products"), stored.schema, REVISION)
    table.fill(stored)
    table.merge(newest_records(food_products(spark, base_dir)))
    return table.read()
