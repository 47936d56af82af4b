"""Reports on codes, revisions and exports of the product records.

These monitor the raw feed: repeated and late rows, white-space variants of
codes, the newest revision of each product, and row counts per export and per
reshaping stage. Every count is built from hash aggregations that combine
rows of hot codes before they are shuffled; windows only ever run over
pre-aggregated rows (one per code and export), never over raw rows of a code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clustermart.functions import is_clean, strip_whitespace, valid_code
from clustermart.operators.reshape import filter_valid_key
from clustermart.plans.common import food_products, keyed_products
from clustermart.spec import WANTED_NAMES

_VALID_SQL = "code IS NOT NULL AND trim(code, ' ') <> ''"

LATEST_REVISION_SQL = f"""
WITH v AS (SELECT * FROM food_products WHERE {_VALID_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, rev DESC,
                               exported_at DESC, product_name DESC NULLS LAST) AS rn
  FROM v
),
c AS (SELECT code, count(*) AS n_rows, count(DISTINCT rev) AS n_revisions FROM v GROUP BY code)
SELECT r.code, r.rev, r.last_modified_t, r.exported_at, r.product_name, c.n_rows, c.n_revisions
FROM r JOIN c USING (code) WHERE rn = 1
"""

WHITESPACE_VARIANTS_SQL = f"""
WITH c AS (SELECT code, count(*) AS n_rows FROM food_products WHERE {_VALID_SQL} GROUP BY code),
s AS (SELECT code, regexp_replace(code, '^[ \\t\\xA0]+|[ \\t\\xA0]+$', '', 'g') AS stripped, n_rows FROM c)
SELECT s.code, s.stripped, s.n_rows, EXISTS (SELECT 1 FROM c WHERE c.code = s.stripped) AS stripped_exists
FROM s WHERE s.code <> s.stripped AND s.stripped <> ''
"""

DUPLICATE_CODES_SQL = f"""
WITH v AS (SELECT * FROM food_products WHERE {_VALID_SQL}),
d AS (SELECT code, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM v) GROUP BY code),
c AS (SELECT code, count(*) AS n_rows, count(DISTINCT rev) AS n_revisions FROM v GROUP BY code)
SELECT c.code, c.n_rows, c.n_revisions, c.n_rows - d.n_distinct_rows AS n_exact_repeats,
       c.n_rows / (SELECT count(*) FROM food_products) AS share
FROM c JOIN d USING (code) WHERE c.n_rows > 1
"""

LATE_ROWS_SQL = f"""
WITH v AS (SELECT DISTINCT code, rev, last_modified_t, exported_at FROM food_products WHERE {_VALID_SQL})
SELECT a.code, a.rev, a.last_modified_t, a.exported_at,
       (SELECT max(b.last_modified_t) FROM v b WHERE b.code = a.code AND b.exported_at < a.exported_at) AS newest_seen
FROM v a
WHERE EXISTS (SELECT 1 FROM v b WHERE b.code = a.code AND b.last_modified_t > a.last_modified_t
              AND b.exported_at < a.exported_at)
"""

_WANTED_LIST = "('energy-kcal', 'fat', 'carbohydrates', 'proteins', 'sugars')"

EXPORT_COUNTS_SQL = f"""
WITH f AS (
  SELECT exported_at, code, {_VALID_SQL} AS valid,
         coalesce(len(nutriments), 0) AS n_entries,
         coalesce(len(list_filter(nutriments, lambda x: x IS NOT NULL AND x.name IN {_WANTED_LIST})), 0) AS n_wanted
  FROM food_products
)
SELECT exported_at,
       count(*) AS n_rows,
       count(*) FILTER (WHERE valid) AS n_valid,
       coalesce(sum(n_entries) FILTER (WHERE valid), 0) AS n_entries,
       coalesce(sum(n_wanted) FILTER (WHERE valid), 0) AS n_wanted,
       count(DISTINCT code) FILTER (WHERE valid AND n_wanted > 0) AS n_products
FROM f GROUP BY exported_at
"""

STAGE_COUNTS_SQL = f"""
WITH f AS (
  SELECT code, {_VALID_SQL} AS valid,
         greatest(coalesce(len(nutriments), 0), 1) AS slots,
         coalesce(len(list_filter(nutriments, lambda x: x IS NOT NULL AND x.name IN {_WANTED_LIST})), 0) AS n_wanted
  FROM food_products
)
SELECT 'source' AS stage, count(*) AS n_rows FROM f
UNION ALL SELECT 'valid_code', count(*) FROM f WHERE valid
UNION ALL SELECT 'entries', coalesce(sum(slots), 0) FROM f WHERE valid
UNION ALL SELECT 'wanted', coalesce(sum(n_wanted), 0) FROM f WHERE valid
UNION ALL SELECT 'pivoted', count(DISTINCT code) FROM f WHERE valid AND n_wanted > 0
UNION ALL SELECT 'raw', count(*) FROM keyed_products
UNION ALL SELECT 'cleaned', count(*) FROM keyed_products
  WHERE energy_kcal BETWEEN 0 AND 1000 AND NOT isnan(energy_kcal)
    AND fat BETWEEN 0 AND 100 AND NOT isnan(fat)
    AND carbohydrates BETWEEN 0 AND 100 AND NOT isnan(carbohydrates)
    AND proteins BETWEEN 0 AND 100 AND NOT isnan(proteins)
    AND sugars BETWEEN 0 AND 100 AND NOT isnan(sugars)
"""


def _n_wanted(array_col: str = "nutriments") -> F.Column:
    """Non-NULL elements whose name is one of the clustering nutrients."""
    names = F.col(array_col).getField("name")
    wanted = F.size(F.filter(names, lambda n: n.isin(list(WANTED_NAMES))))
    return F.when(names.isNull(), F.lit(0)).otherwise(wanted)


def _n_elements(array_col: str = "nutriments") -> F.Column:
    arr = F.col(array_col).getField("name")
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def latest_product_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid code's newest revision, with its row and revision counts.

    Newest is the latest last_modified_t, then the highest rev, then the latest
    exported_at. Rows are combined per (code, rev) and then per code, so a hot
    code is reduced before each shuffle.
    """
    valid = filter_valid_key(food_products(spark, base_dir))
    per_rev = valid.groupBy("code", "rev").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("last_modified_t", "exported_at", "product_name")).alias("b"),
    )
    per_code = per_rev.groupBy("code").agg(
        F.sum("n").alias("n_rows"),
        F.count("rev").alias("n_revisions"),
        F.max(F.struct("b.last_modified_t", "rev", "b.exported_at", "b.product_name")).alias("t"),
    )
    return per_code.select(
        "code",
        "t.rev",
        "t.last_modified_t",
        "t.exported_at",
        "t.product_name",
        F.col("n_rows").cast("long"),
        F.col("n_revisions").cast("long"),
    )


def whitespace_code_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes that differ from another only by surrounding spaces, tabs or non-breaking spaces."""
    counts = (
        filter_valid_key(food_products(spark, base_dir).select("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("stripped", strip_whitespace(F.col("code")))
        .where(F.col("stripped") != F.lit(""))
    )
    # The window groups the distinct codes sharing one non-empty stripped form:
    # the clean code and its few white-space variants.
    same_form = Window.partitionBy("stripped")
    flagged = counts.withColumn("stripped_exists", F.max(F.col("code") == F.col("stripped")).over(same_form))
    return flagged.where(F.col("code") != F.col("stripped")).select("code", "stripped", "n_rows", "stripped_exists")


def duplicate_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid codes with more than one source row: rows, revisions, exact repeats and share.

    Exact repeats compare every column; grouping by all columns treats NULL as
    equal to NULL and NaN as equal to NaN.
    """
    source = food_products(spark, base_dir)
    total = source.count()
    valid = filter_valid_key(source)
    distinct_rows = valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("n"))
    per_rev = distinct_rows.groupBy("code", "rev").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"))
    per_code = per_rev.groupBy("code").agg(
        F.sum("n").alias("n_rows"),
        F.count("rev").alias("n_revisions"),
        F.sum("d").alias("d"),
    )
    return per_code.where(F.col("n_rows") > 1).select(
        "code",
        F.col("n_rows").cast("long"),
        F.col("n_revisions").cast("long"),
        (F.col("n_rows") - F.col("d")).cast("long").alias("n_exact_repeats"),
        (F.col("n_rows") / F.lit(float(total))).alias("share"),
    )


def late_revision_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that arrived after a newer revision of the same product had already arrived.

    The newest last_modified_t seen before each export is a running maximum
    over one pre-aggregated row per (code, export), so its window holds at
    most one row per export for any code, however hot.
    """
    valid = filter_valid_key(food_products(spark, base_dir)).select("code", "rev", "last_modified_t", "exported_at")
    per_export = valid.groupBy("code", "exported_at").agg(F.max("last_modified_t").alias("m"))
    earlier = (
        Window.partitionBy("code")
        .orderBy(F.unix_micros("exported_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = per_export.select("code", "exported_at", F.max("m").over(earlier).alias("newest_seen"))
    candidates = valid.distinct()
    return (
        candidates.join(seen, ["code", "exported_at"])
        .where(F.col("newest_seen") > F.col("last_modified_t"))
        .select("code", "rev", "last_modified_t", "exported_at", "newest_seen")
    )


def export_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows through each reshaping stage, per daily export."""
    source = food_products(spark, base_dir)
    per_code = source.groupBy("exported_at", "code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_n_elements()).alias("entries"),
        F.sum(_n_wanted()).alias("wanted"),
    )
    ok = valid_code(F.col("code"))
    return per_code.groupBy("exported_at").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce(F.sum(F.when(ok, F.col("entries"))), F.lit(0)).cast("long").alias("n_entries"),
        F.coalesce(F.sum(F.when(ok, F.col("wanted"))), F.lit(0)).cast("long").alias("n_wanted"),
        F.count(F.when(ok & (F.col("wanted") > 0), 1)).alias("n_products"),
    )


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows at each stage of ingest and preparation, as (stage, n_rows)."""
    source = food_products(spark, base_dir)
    slots = F.greatest(_n_elements(), F.lit(1))
    per_code = source.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(slots).alias("slots"),
        F.sum(_n_wanted()).alias("wanted"),
    )
    ok = valid_code(F.col("code"))
    food = per_code.agg(
        F.sum("n").alias("source"),
        F.sum(F.when(ok, F.col("n"))).alias("valid_code"),
        F.sum(F.when(ok, F.col("slots"))).alias("entries"),
        F.sum(F.when(ok, F.col("wanted"))).alias("wanted"),
        F.count(F.when(ok & (F.col("wanted") > 0), 1)).alias("pivoted"),
    )
    food_rows = food.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("stage"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("n_rows"))
                    for name in ["source", "valid_code", "entries", "wanted", "pivoted"]
                ]
            )
        ).alias("s")
    ).select("s.*")
    keyed = keyed_products(spark, base_dir).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(is_clean(), 1)).alias("cleaned"),
    )
    keyed_rows = keyed.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("stage"), F.col(name).alias("n_rows")) for name in ["raw", "cleaned"]])
        ).alias("s")
    ).select("s.*")
    return food_rows.unionByName(keyed_rows)
