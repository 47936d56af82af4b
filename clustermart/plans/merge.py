"""Loading product records into an existing keyed product table.

A load builds one wide row per valid code (see :mod:`clustermart.plans.reshape`)
and upserts it: the built row replaces the code's whole stored row, NULLs
included, or is inserted; all other rows stay. Upserts never delete, so
products that disappear from the source keep their stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.operators.reshape import filter_valid_key, has_wanted_entry, pivot_newest, wanted_entries
from clustermart.plans.common import food_products, keyed_products
from clustermart.plans.reshape import NEWEST_NUTRIENT_PIVOT_SQL, SOURCE_SLOTS_SQL, newest_nutrient_rows
from clustermart.plans.stages import PRODUCT_TABLE_SCHEMA
from clustermart.session import run_dir, table_path
from clustermart.sources import adopt_dataset, applied_markers, scan_keyed_table, upsert_keyed_table
from clustermart.spec import FEATURE_COLUMNS, FEATURES

_FEATURES_SQL = ", ".join(FEATURE_COLUMNS)

MERGED_TABLE_SQL = f"""
WITH b AS ({NEWEST_NUTRIENT_PIVOT_SQL})
SELECT code, {_FEATURES_SQL} FROM keyed_products WHERE code NOT IN (SELECT code FROM b)
UNION ALL SELECT code, {_FEATURES_SQL} FROM b
"""

INCREMENTAL_TABLE_SQL = f"""
WITH w AS (
  SELECT * FROM ({SOURCE_SLOTS_SQL}) s
  WHERE nutrient_name IN ('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars')
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY code, exported_at, nutrient_name
                               ORDER BY last_modified_t DESC, rev DESC, pos) AS rn
  FROM w
),
p AS (
  SELECT code, exported_at,
    max(nutrient_value) FILTER (WHERE nutrient_name = 'energy-kcal') AS energy_kcal,
    max(nutrient_value) FILTER (WHERE nutrient_name = 'fat') AS fat,
    max(nutrient_value) FILTER (WHERE nutrient_name = 'carbohydrates') AS carbohydrates,
    max(nutrient_value) FILTER (WHERE nutrient_name = 'proteins') AS proteins,
    max(nutrient_value) FILTER (WHERE nutrient_name = 'sugars') AS sugars
  FROM r WHERE rn = 1 GROUP BY code, exported_at
),
l AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY exported_at DESC) AS rn FROM p)
SELECT code, {_FEATURES_SQL} FROM l WHERE rn = 1
UNION ALL
SELECT code, {_FEATURES_SQL} FROM keyed_products WHERE code NOT IN (SELECT code FROM l)
"""

_WANTED_LIST = "('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars')"

CHANGE_SET_SQL = f"""
WITH b AS ({NEWEST_NUTRIENT_PIVOT_SQL}),
j AS (
  SELECT b.code, k.code IS NULL AS is_new,
    list_filter([{", ".join(
        f"CASE WHEN k.code IS NULL OR b.{c} IS DISTINCT FROM k.{c} THEN '{c}' END" for c in FEATURE_COLUMNS)}],
      lambda x: x IS NOT NULL) AS changed
  FROM b LEFT JOIN keyed_products k USING (code)
)
SELECT code, CASE WHEN is_new THEN 'insert' WHEN len(changed) = 0 THEN 'unchanged' ELSE 'update' END AS action,
       changed
FROM j
"""

MISSING_FROM_SOURCE_SQL = f"""
WITH f AS (
  SELECT code, bool_or(coalesce(len(list_filter(nutriments,
    lambda x: x IS NOT NULL AND x.name IN {_WANTED_LIST})), 0) > 0) AS w
  FROM food_products GROUP BY code
)
SELECT k.code, {", ".join(f"k.{c}" for c in FEATURE_COLUMNS)}, f.w IS NOT NULL AS in_source
FROM keyed_products k LEFT JOIN f ON k.code = f.code
WHERE NOT coalesce(f.w, false)
"""


def merge_records(spark: SparkSession, source: DataFrame, table_root: str) -> int:
    """Upsert one load of product records into the keyed product table; returns the new version."""
    return upsert_keyed_table(spark, table_root, newest_nutrient_rows(source), note="merge")


def merge_into_keyed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all product records into the given keyed product table and return the result.

    The stored table is registered as the first version without copying; the
    merge is written as a new version, so the old one stays readable until the
    new one is complete.
    """
    root = run_dir(spark, "product_raw")
    adopt_dataset(spark, root, table_path(base_dir, "keyed_products"), note="existing product table")
    merge_records(spark, food_products(spark, base_dir), root)
    return scan_keyed_table(spark, root, PRODUCT_TABLE_SCHEMA)


def newest_rows_per_export(source: DataFrame) -> DataFrame:
    """Per valid code and export, the wide row built from that export's records only."""
    entries = wanted_entries(filter_valid_key(source), ["code", "rev", "last_modified_t", "exported_at"])
    return pivot_newest(entries, extra_group=["exported_at"])


def apply_exports(
    spark: SparkSession,
    source: DataFrame,
    table_root: str,
    exports_per_commit: int | None = None,
) -> list[str]:
    """Apply the daily exports not yet recorded in the table's log, in ascending order.

    Each export's row for a code replaces the code's whole stored row. Pending
    exports are merged ``exports_per_commit`` at a time (all at once by
    default): the combined effect of several exports is, per code, the row of
    the latest export that touched it, built in one aggregation. Each commit
    records the exports it applied, so a rerun or a restart after a stop
    resumes at the first export not yet applied and applies each export once.
    Returns the markers of the exports applied by this call.
    """
    done = applied_markers(spark, table_root)
    # Exports are named by their timestamp in epoch microseconds, whatever the
    # time zone of the driver; one per daily export, a short list.
    export_id = F.unix_micros("exported_at")
    exports = sorted(r[0] for r in source.select(export_id.alias("e")).distinct().collect() if r[0] is not None)
    pending = [e for e in exports if f"export:{e}" not in done]
    step = exports_per_commit or max(len(pending), 1)
    applied: list[str] = []
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        # Compared as timestamps, so that the filter reaches the scan.
        wanted = F.col("exported_at").isin([F.timestamp_micros(F.lit(e)) for e in group])
        per_export = newest_rows_per_export(source.where(wanted))
        latest = per_export.groupBy("code").agg(
            *[F.max_by(c, "exported_at").alias(c) for c in FEATURE_COLUMNS]
        )
        markers = [f"export:{e}" for e in group]
        upsert_keyed_table(spark, table_root, latest, applied=markers, note="exports")
        applied += markers
    return applied


def ingest_exports_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every daily export in order to the given keyed product table and return the result."""
    root = run_dir(spark, "product_raw")
    adopt_dataset(spark, root, table_path(base_dir, "keyed_products"), note="existing product table")
    apply_exports(spark, food_products(spark, base_dir), root)
    return scan_keyed_table(spark, root, PRODUCT_TABLE_SCHEMA)


def change_set(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Per built code: 'insert', 'update' or 'unchanged', and the features that would change.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    """
    s = stored.select("code", *[F.col(c).alias(f"_old_{c}") for c in FEATURE_COLUMNS], F.lit(True).alias("_stored"))
    j = built.join(s, "code", "left")
    is_new = F.col("_stored").isNull()
    flags = [
        F.when(is_new | ~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c))
        for c in FEATURE_COLUMNS
    ]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    action = F.when(is_new, F.lit("insert")).when(F.size(changed) == 0, F.lit("unchanged")).otherwise(F.lit("update"))
    return j.select("code", action.alias("action"), changed.alias("changed"))


def upsert_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview what merging all product records into the keyed table would change."""
    return change_set(newest_nutrient_rows(food_products(spark, base_dir)), keyed_products(spark, base_dir))


def products_missing_from_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed products that no product record holds with any clustering nutrient.

    The records are first reduced to one flag row per code, so the join sees
    each code once however hot it is in the source.
    """
    flags = (
        food_products(spark, base_dir)
        .groupBy("code")
        .agg(F.max(has_wanted_entry(FEATURES).cast("int")).alias("_wanted"))
    )
    keyed = keyed_products(spark, base_dir)
    return (
        keyed.join(flags, "code", "left")
        .where(F.coalesce(F.col("_wanted"), F.lit(0)) == 0)
        .select("code", *FEATURE_COLUMNS, F.col("_wanted").isNotNull().alias("in_source"))
    )
