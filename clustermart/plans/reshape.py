"""Reshaping product records into keyed wide rows, and the reports around it.

Product records are nested: a code, revision metadata and an array of
nutriment structs. A code is valid unless NULL or only U+0020 spaces; codes
stay untrimmed. The wide row of a code holds, per clustering nutrient, the
value from the newest record holding that nutrient (latest last_modified_t,
then highest rev), its first such entry in array order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.functions import code_reason, valid_code
from clustermart.operators.clean import filter_ranges
from clustermart.operators.reshape import (
    filter_valid_key,
    pivot_newest,
    unnest_attributes,
    wanted_entries,
)
from clustermart.plans.common import food_products
from clustermart.session import run_dir
from clustermart.sources import write_rows
from clustermart.spec import FEATURES, FeatureSpec

REVISION = ["code", "rev", "last_modified_t"]

# Valid source rows, one row per array slot (pos is 0-based); NULL and empty
# arrays give one slot with NULL pos, name and value.
SOURCE_SLOTS_SQL = """
WITH v AS (
  SELECT * FROM food_products WHERE code IS NOT NULL AND trim(code, ' ') <> ''
)
SELECT v.code, v.rev, v.last_modified_t, v.exported_at,
       CASE WHEN coalesce(len(v.nutriments), 0) = 0 THEN NULL ELSE g.i - 1 END::INTEGER AS pos,
       v.nutriments[g.i].name AS nutrient_name,
       CAST(v.nutriments[g.i]."100g" AS DOUBLE) AS nutrient_value,
       v.nutriments[g.i] IS NULL AS null_element
FROM v, LATERAL (SELECT unnest(range(1, greatest(coalesce(len(v.nutriments), 0), 1) + 1)) AS i) g
"""

UNNESTED_NUTRIMENTS_SQL = f"""
SELECT code, rev, last_modified_t, pos, nutrient_name, nutrient_value
FROM ({SOURCE_SLOTS_SQL}) s
"""

WANTED_ENTRIES_SQL = f"""
SELECT code, rev, last_modified_t, pos, nutrient_name, nutrient_value
FROM ({SOURCE_SLOTS_SQL}) s
WHERE nutrient_name IN ('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars')
"""

NEWEST_NUTRIENT_PIVOT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY code, nutrient_name ORDER BY last_modified_t DESC, rev DESC, pos) AS rn
  FROM ({WANTED_ENTRIES_SQL}) w
)
SELECT code,
  max(nutrient_value) FILTER (WHERE nutrient_name = 'energy-kcal') AS energy_kcal,
  max(nutrient_value) FILTER (WHERE nutrient_name = 'fat') AS fat,
  max(nutrient_value) FILTER (WHERE nutrient_name = 'carbohydrates') AS carbohydrates,
  max(nutrient_value) FILTER (WHERE nutrient_name = 'proteins') AS proteins,
  max(nutrient_value) FILTER (WHERE nutrient_name = 'sugars') AS sugars
FROM r WHERE rn = 1
GROUP BY code
"""

CLEAN_WIDE_PRODUCTS_SQL = f"""
SELECT * FROM ({NEWEST_NUTRIENT_PIVOT_SQL}) p
WHERE energy_kcal BETWEEN 0 AND 1000 AND NOT isnan(energy_kcal)
  AND fat BETWEEN 0 AND 100 AND NOT isnan(fat)
  AND carbohydrates BETWEEN 0 AND 100 AND NOT isnan(carbohydrates)
  AND proteins BETWEEN 0 AND 100 AND NOT isnan(proteins)
  AND sugars BETWEEN 0 AND 100 AND NOT isnan(sugars)
"""

INVALID_CODE_ROWS_SQL = """
SELECT code,
       CASE WHEN code IS NULL THEN 'null' WHEN code = '' THEN 'empty' ELSE 'blank' END AS reason,
       rev, last_modified_t, exported_at,
       CAST(len(nutriments) AS INTEGER) AS n_entries
FROM food_products
WHERE code IS NULL OR trim(code, ' ') = ''
"""

CODES_WITHOUT_WANTED_SQL = """
SELECT code,
       count(*) AS n_rows,
       count(*) FILTER (WHERE nutriments IS NULL) AS n_null_arrays,
       count(*) FILTER (WHERE len(nutriments) = 0) AS n_empty_arrays
FROM food_products
WHERE code IS NOT NULL AND trim(code, ' ') <> ''
GROUP BY code
HAVING NOT bool_or(coalesce(len(list_filter(nutriments,
  lambda x: x IS NOT NULL AND x.name IN ('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars'))), 0) > 0)
"""

NUTRIENT_NAME_PROFILE_SQL = f"""
SELECT nutrient_name,
       count(*) AS n_entries,
       count(DISTINCT code) AS n_products,
       count(*) FILTER (WHERE nutrient_value IS NULL) AS n_null_values,
       coalesce(nutrient_name IN ('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars'), false) AS wanted
FROM ({SOURCE_SLOTS_SQL}) s
WHERE pos IS NOT NULL AND NOT null_element
GROUP BY nutrient_name
"""

NEAR_MISS_NAMES_SQL = f"""
WITH n AS (
  SELECT code, nutrient_name,
         lower(regexp_replace(nutrient_name, '^[ \\t\\xA0]+|[ \\t\\xA0]+$', '', 'g')) AS folded
  FROM ({SOURCE_SLOTS_SQL}) s
  WHERE nutrient_name IS NOT NULL
)
SELECT nutrient_name, folded AS matches, count(*) AS n_entries, count(DISTINCT code) AS n_products
FROM n
WHERE nutrient_name NOT IN ('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars')
  AND folded IN ('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars')
GROUP BY nutrient_name, folded
"""

CONFLICTING_ENTRIES_SQL = f"""
SELECT code, nutrient_name,
       count(*) AS n_entries,
       count(DISTINCT nutrient_value) + max(CASE WHEN nutrient_value IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       min(nutrient_value) FILTER (WHERE NOT isnan(nutrient_value)) AS min_value,
       max(nutrient_value) FILTER (WHERE NOT isnan(nutrient_value)) AS max_value
FROM ({WANTED_ENTRIES_SQL}) w
GROUP BY code, nutrient_name
HAVING count(DISTINCT nutrient_value) + max(CASE WHEN nutrient_value IS NULL THEN 1 ELSE 0 END) >= 2
"""

NUTRIENT_COMPLETENESS_SQL = f"""
WITH p AS ({NEWEST_NUTRIENT_PIVOT_SQL}),
l AS (
  SELECT 'energy-kcal' AS nutrient_name, energy_kcal AS v FROM p
  UNION ALL SELECT 'fat', fat FROM p
  UNION ALL SELECT 'carbohydrates', carbohydrates FROM p
  UNION ALL SELECT 'proteins', proteins FROM p
  UNION ALL SELECT 'sugars', sugars FROM p
)
SELECT nutrient_name,
       count(*) AS n_products,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS n_present,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) / count(*) AS share_present
FROM l GROUP BY nutrient_name
"""


def _valid_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_valid_key(food_products(spark, base_dir))


def newest_nutrient_rows(source: DataFrame, features: Sequence[FeatureSpec] = FEATURES) -> DataFrame:
    """One wide row per valid code with a wanted entry, each nutrient from its newest record."""
    entries = wanted_entries(filter_valid_key(source), REVISION, features)
    return pivot_newest(entries, features=features)


def invalid_code_rows_of(source: DataFrame) -> DataFrame:
    """Source rows whose code is missing or blank, with the reason."""
    n = F.col("nutriments").getField("name")
    return source.where(~valid_code(F.col("code"))).select(
        "code",
        code_reason(F.col("code")).alias("reason"),
        "rev",
        "last_modified_t",
        "exported_at",
        F.when(n.isNull(), F.lit(None)).otherwise(F.size(n)).cast("int").alias("n_entries"),
    )


def invalid_code_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine source rows whose code is missing or blank, written to their own table."""
    path = run_dir(spark, "quarantine_invalid_codes")
    write_rows(invalid_code_rows_of(food_products(spark, base_dir)), path)
    return spark.read.parquet(path)


def unnest_nutriments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid products' nutriments, one row per element; NULL or empty arrays give one empty row."""
    return unnest_attributes(_valid_source(spark, base_dir), REVISION)


def wanted_nutrient_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long rows of the five clustering nutrients, matched exactly."""
    return wanted_entries(_valid_source(spark, base_dir), REVISION)


def pivot_nutrients(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per valid code holding the five nutrient values, uncapped."""
    return newest_nutrient_rows(food_products(spark, base_dir))


def ingest_and_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows of all products, keeping only those fit for clustering; no cap."""
    return filter_ranges(newest_nutrient_rows(food_products(spark, base_dir)))


def products_without_wanted_nutrients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid codes none of whose records holds an entry for a clustering nutrient."""
    names = list(f.source_name for f in FEATURES)
    arr = F.col("nutriments").getField("name")
    wanted_here = F.coalesce(F.exists(arr, lambda n: n.isin(names)), F.lit(False))
    return (
        _valid_source(spark, base_dir)
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(arr.isNull(), 1)).alias("n_null_arrays"),
            F.count(F.when(F.size(arr) == 0, 1)).alias("n_empty_arrays"),
            F.max(wanted_here.cast("int")).alias("_wanted"),
        )
        .where(F.col("_wanted") == 0)
        .drop("_wanted")
    )


def nutrient_name_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per stored nutriment name, with the names the clustering uses flagged.

    Counted per (name, code) first and then per name, so each step is a hash
    aggregation that combines hot codes before shuffling.
    """
    names = list(f.source_name for f in FEATURES)
    source = filter_valid_key(food_products(spark, base_dir, ["name", "100g"]))
    elements = source.select("code", F.explode("nutriments").alias("e")).where(F.col("e").isNotNull())
    per_code = elements.groupBy(F.col("e.name").alias("nutrient_name"), "code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("e.`100g`").isNull(), 1)).alias("nulls"),
    )
    return per_code.groupBy("nutrient_name").agg(
        F.sum("n").alias("n_entries"),
        F.count(F.lit(1)).alias("n_products"),
        F.sum("nulls").alias("n_null_values"),
    ).withColumn("wanted", F.coalesce(F.col("nutrient_name").isin(names), F.lit(False)))


def near_miss_nutrient_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that match a clustering nutrient only after trimming white space and lower-casing."""
    from clustermart.functions import strip_whitespace

    names = list(f.source_name for f in FEATURES)
    long = unnest_attributes(_valid_source(spark, base_dir), ["code"], outer=False)
    folded = F.lower(strip_whitespace(F.col("nutrient_name")))
    misses = long.where(~F.col("nutrient_name").isin(names) & folded.isin(names)).select(
        "code", "nutrient_name", folded.alias("matches")
    )
    per_code = misses.groupBy("nutrient_name", "matches", "code").agg(F.count(F.lit(1)).alias("n"))
    return per_code.groupBy("nutrient_name", "matches").agg(
        F.sum("n").alias("n_entries"), F.count(F.lit(1)).alias("n_products")
    )


def conflicting_nutrient_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes and nutrients whose records hold two or more different values.

    Values are first grouped per (code, name, value), where Spark's grouping
    treats NULL as one value and every NaN as one value, then per (code, name).
    """
    entries = wanted_entries(_valid_source(spark, base_dir), ["code"])
    per_value = entries.groupBy("code", "nutrient_name", "nutrient_value").agg(F.count(F.lit(1)).alias("n"))
    usable = F.when(~F.isnan("nutrient_value"), F.col("nutrient_value"))
    return (
        per_value.groupBy("code", "nutrient_name")
        .agg(
            F.sum("n").alias("n_entries"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min(usable).alias("min_value"),
            F.max(usable).alias("max_value"),
        )
        .where(F.col("n_distinct") >= 2)
    )


def nutrient_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per nutrient, the share of reshaped products whose value is neither NULL nor NaN."""
    wide = newest_nutrient_rows(food_products(spark, base_dir))
    aggs = [F.count(F.lit(1)).alias("n_products")]
    for f in FEATURES:
        present = F.col(f.column).isNotNull() & ~F.isnan(f.column)
        aggs.append(F.count(F.when(present, 1)).alias(f.column))
    totals = wide.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(f.source_name).alias("nutrient_name"), F.col(f.column).alias("n_present")) for f in FEATURES])
    ).alias("r")
    return totals.select("n_products", rows).select(
        "r.nutrient_name",
        "n_products",
        "r.n_present",
        (F.col("r.n_present") / F.col("n_products")).alias("share_present"),
    )


__all__ = [
    "conflicting_nutrient_entries",
    "ingest_and_clean",
    "invalid_code_rows",
    "near_miss_nutrient_names",
    "newest_nutrient_rows",
    "nutrient_completeness",
    "nutrient_name_profile",
    "pivot_nutrients",
    "products_without_wanted_nutrients",
    "unnest_nutriments",
    "wanted_nutrient_entries",
]
