"""Cleaning, checking and scaling the keyed wide product table.

A keyed row is clean when energy_kcal lies in 0..1000 and fat,
carbohydrates, proteins and sugars in 0..100, bounds inclusive; NULL, NaN and
infinities fail and -0.0 passes. These jobs filter, quarantine, profile,
standardize and sample the table; none of them shuffles more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.functions import value_class
from clustermart.operators.clean import clean, drop_incomplete, filter_ranges, rejected
from clustermart.operators.features import assemble_features, feature_statistics as stats_rows
from clustermart.operators.features import fit_standardizer
from clustermart.operators.sampling import sample_fraction
from clustermart.plans.common import keyed_products
from clustermart.session import run_dir
from clustermart.sources import write_rows
from clustermart.spec import FEATURE_COLUMNS, FEATURES, SEED

_CLEAN_SQL = """
energy_kcal BETWEEN 0 AND 1000 AND NOT isnan(energy_kcal)
AND fat BETWEEN 0 AND 100 AND NOT isnan(fat)
AND carbohydrates BETWEEN 0 AND 100 AND NOT isnan(carbohydrates)
AND proteins BETWEEN 0 AND 100 AND NOT isnan(proteins)
AND sugars BETWEEN 0 AND 100 AND NOT isnan(sugars)
"""

_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURE_COLUMNS)

# Keyed rows whose five features all lie in range (duplicates kept as they are).
IN_RANGE_ROWS_SQL = f"SELECT * FROM keyed_products WHERE {_CLEAN_SQL}"

COMPLETE_ROWS_SQL = f"SELECT * FROM keyed_products WHERE {_COMPLETE_SQL}"

# With unique codes the dedup keeps every row, so cleaning is the range test.
CLEAN_ROWS_SQL = f"SELECT * FROM (SELECT DISTINCT ON (code) * FROM keyed_products) WHERE {_CLEAN_SQL}"

REJECTED_ROWS_SQL = """
WITH f AS (
  SELECT *,
    [CASE WHEN NOT coalesce(energy_kcal BETWEEN 0 AND 1000 AND NOT isnan(energy_kcal), false) THEN 'energy_kcal' END,
     CASE WHEN NOT coalesce(fat BETWEEN 0 AND 100 AND NOT isnan(fat), false) THEN 'fat' END,
     CASE WHEN NOT coalesce(carbohydrates BETWEEN 0 AND 100 AND NOT isnan(carbohydrates), false) THEN 'carbohydrates' END,
     CASE WHEN NOT coalesce(proteins BETWEEN 0 AND 100 AND NOT isnan(proteins), false) THEN 'proteins' END,
     CASE WHEN NOT coalesce(sugars BETWEEN 0 AND 100 AND NOT isnan(sugars), false) THEN 'sugars' END] AS flags
  FROM keyed_products
)
SELECT code, energy_kcal, fat, carbohydrates, proteins, sugars,
       list_filter(flags, lambda x: x IS NOT NULL) AS failed_features,
       coalesce(energy_kcal IS NULL OR isnan(energy_kcal) OR fat IS NULL OR isnan(fat)
         OR carbohydrates IS NULL OR isnan(carbohydrates) OR proteins IS NULL OR isnan(proteins)
         OR sugars IS NULL OR isnan(sugars), false) AS missing
FROM f WHERE len(list_filter(flags, lambda x: x IS NOT NULL)) > 0
"""


def _violation_sql(column: str, high: float) -> str:
    return f"""
SELECT '{column}' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE {column} IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan({column})) AS n_nan,
  count(*) FILTER (WHERE isinf({column})) AS n_infinite,
  count(*) FILTER (WHERE isfinite({column}) AND {column} < 0) AS n_below,
  count(*) FILTER (WHERE isfinite({column}) AND {column} > {high}) AS n_above,
  count(*) FILTER (WHERE {column} = 0 OR {column} = {high}) AS n_on_bound,
  count(*) FILTER (WHERE {column} > 0 AND {column} < {high}) AS n_inside
FROM keyed_products"""


RANGE_VIOLATIONS_SQL = " UNION ALL ".join(_violation_sql(f.column, f.high) for f in FEATURES)

FEATURE_VECTORS_SQL = f"""
SELECT code, [energy_kcal, fat, carbohydrates, proteins, sugars] AS features
FROM keyed_products WHERE {_COMPLETE_SQL}
"""

FEATURE_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n_rows, avg({c}) AS mean, stddev_samp({c}) AS stddev "
    f"FROM keyed_products WHERE {_CLEAN_SQL}"
    for c in FEATURE_COLUMNS
)

STANDARDIZED_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM keyed_products WHERE {_CLEAN_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in FEATURE_COLUMNS)} FROM c)
SELECT code, {", ".join(
    f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}" for c in FEATURE_COLUMNS)}
FROM c, s
"""


# General Atwater factors, kcal per gram: fat 9, carbohydrates 4, proteins 4.
ATWATER_KCAL_PER_GRAM = {"fat": 9.0, "carbohydrates": 4.0, "proteins": 4.0}
# A product is implausible when stated and estimated energy differ by more than
# both 20 % of the larger of the two and 20 kcal.
ENERGY_RELATIVE_TOLERANCE = 0.2
ENERGY_ABSOLUTE_TOLERANCE = 20.0

ENERGY_MISMATCH_SQL = f"""
WITH c AS (
  SELECT code, energy_kcal, 9.0 * fat + 4.0 * carbohydrates + 4.0 * proteins AS estimated_kcal
  FROM keyed_products WHERE {_CLEAN_SQL}
)
SELECT code, energy_kcal, estimated_kcal, energy_kcal - estimated_kcal AS difference,
       CASE WHEN greatest(energy_kcal, estimated_kcal) = 0 THEN 0.0
            ELSE (energy_kcal - estimated_kcal) / greatest(energy_kcal, estimated_kcal) END AS relative_difference
FROM c
WHERE abs(energy_kcal - estimated_kcal) > {ENERGY_ABSOLUTE_TOLERANCE}
  AND abs(energy_kcal - estimated_kcal) > {ENERGY_RELATIVE_TOLERANCE} * greatest(energy_kcal, estimated_kcal)
"""


# Clean rows whose sugars exceed their carbohydrates (sugars are part of them).
SUGARS_ABOVE_CARBOHYDRATES_SQL = f"""
SELECT code, carbohydrates, sugars, sugars - carbohydrates AS excess
FROM keyed_products WHERE {_CLEAN_SQL} AND sugars > carbohydrates
"""


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed rows that pass the range test."""
    return filter_ranges(keyed_products(spark, base_dir))


def range_check_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed products whose five features all lie inside their ranges."""
    return clean_rows(spark, base_dir)


def drop_incomplete_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed products with no NULL or NaN feature; infinite and out-of-range values stay."""
    return drop_incomplete(keyed_products(spark, base_dir), FEATURE_COLUMNS)


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full preparation cleaning: one row per code, all features present and in range."""
    return clean(keyed_products(spark, base_dir))


def rejected_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed products that fail cleaning, with the failing features, written to their own table."""
    path = run_dir(spark, "rejected_products")
    write_rows(rejected(keyed_products(spark, base_dir)), path)
    return spark.read.parquet(path)


def range_violation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, how the keyed values fall against the cleaning range, in one pass."""
    classes = ["null", "nan", "infinite", "below", "above", "on_bound", "inside"]
    keyed = keyed_products(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in FEATURES:
        cls = value_class(F.col(f.column), f.low, f.high)
        aggs += [F.count(F.when(cls == F.lit(c), 1)).alias(f"{f.column}__{c}") for c in classes]
    wide = keyed.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.column).alias("feature"),
                    *[F.col(f"{f.column}__{c}").alias(f"n_{c}") for c in classes],
                )
                for f in FEATURES
            ]
        )
    ).alias("r")
    return wide.select("n_rows", rows).select("r.feature", "n_rows", *[f"r.n_{c}" for c in classes])


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete product's five features as one ordered array; a missing value fails the job."""
    complete = drop_incomplete(keyed_products(spark, base_dir), FEATURE_COLUMNS)
    return assemble_features(complete, FEATURE_COLUMNS).select("code", "features")


def feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each feature over the clean products."""
    out = stats_rows(clean_rows(spark, base_dir), FEATURE_COLUMNS)
    none = F.raise_error(F.lit("no clean products to describe"))
    return out.withColumn("n_rows", F.when(F.col("n_rows") == 0, none.cast("long")).otherwise(F.col("n_rows")))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean product's features scaled to zero mean and unit sample deviation."""
    rows = clean_rows(spark, base_dir)
    scaler = fit_standardizer(rows, FEATURE_COLUMNS)
    return rows.select("code", *scaler.z_columns("z_"))


def sample_products_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded sample of the clean products, each kept independently with probability 0.25.

    Whether a product is kept depends only on its code and the seed.
    """
    return sample_fraction(clean_rows(spark, base_dir), 0.25, SEED, key="code")


def energy_consistency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean products whose stated energy disagrees with the energy their macronutrients imply.

    The estimate uses the general Atwater factors (9 kcal/g fat, 4 kcal/g
    carbohydrates and proteins). A product is listed when the two differ by more
    than 20 % of the larger and by more than 20 kcal: values the range test
    accepts but that are unlikely to be right, such as kJ typed as kcal.
    """
    rows = clean_rows(spark, base_dir)
    estimate = None
    for column, factor in ATWATER_KCAL_PER_GRAM.items():
        term = F.col(column) * F.lit(factor)
        estimate = term if estimate is None else estimate + term
    with_estimate = rows.select("code", "energy_kcal", estimate.alias("estimated_kcal"))
    difference = F.col("energy_kcal") - F.col("estimated_kcal")
    larger = F.greatest("energy_kcal", "estimated_kcal")
    return with_estimate.where(
        (F.abs(difference) > F.lit(ENERGY_ABSOLUTE_TOLERANCE))
        & (F.abs(difference) > F.lit(ENERGY_RELATIVE_TOLERANCE) * larger)
    ).select(
        "code",
        "energy_kcal",
        "estimated_kcal",
        difference.alias("difference"),
        F.when(larger == 0, F.lit(0.0)).otherwise(difference / larger).alias("relative_difference"),
    )


def sugars_above_carbohydrates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean products whose sugars exceed their carbohydrates.

    Sugars are a part of carbohydrates, so such rows hold a data error that the
    cleaning keeps, because it checks each feature against its range only.
    """
    rows = clean_rows(spark, base_dir).where(F.col("sugars") > F.col("carbohydrates"))
    return rows.select("code", "carbohydrates", "sugars", (F.col("sugars") - F.col("carbohydrates")).alias("excess"))
