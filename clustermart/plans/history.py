"""How each product's nutrient values changed over its revisions.

A period is a run of neighbouring revisions with one value. Periods are found
in two steps, so that a code with a large share of all revisions is never
ordered in one task: first within each day, then over the first and last
periods of the days, of which a code has few however often it was saved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clustermart.operators.reshape import filter_valid_key, first_entry, has_entry
from clustermart.plans.common import food_products
from clustermart.spec import WANTED_NAMES

DAY = 86_400_000_000  # microseconds

_WANTED_SQL = ", ".join(f"'{n}'" for n in WANTED_NAMES)

# Gaps and islands over the ordered revisions of each code and nutrient.
NUTRIENT_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM food_products WHERE code IS NOT NULL AND trim(code, ' ') <> ''),
e AS (
  SELECT code, last_modified_t, rev, w.nutrient,
         list_filter(nutriments, lambda x: x IS NOT NULL AND x.name = w.nutrient) AS own
  FROM v, (SELECT unnest([{_WANTED_SQL}]) AS nutrient) w
),
r AS (
  SELECT code, nutrient, last_modified_t, rev, max(CAST(own[1]."100g" AS DOUBLE)) AS value
  FROM e WHERE len(own) > 0 GROUP BY ALL
),
f AS (
  SELECT *, row_number() OVER o = 1 OR value IS DISTINCT FROM lag(value) OVER o AS new
  FROM r WINDOW o AS (PARTITION BY code, nutrient ORDER BY last_modified_t, rev)
),
p AS (SELECT *, sum(new::INTEGER) OVER (PARTITION BY code, nutrient ORDER BY last_modified_t, rev) AS period FROM f),
g AS (
  SELECT code, nutrient, period, arg_min(struct_pack(v := value), (last_modified_t, rev)).v AS value,
         min(last_modified_t) AS valid_from, arg_min(rev, (last_modified_t, rev)) AS rev, count(*) AS n_revisions
  FROM p GROUP BY code, nutrient, period
)
SELECT code, nutrient, value, valid_from, rev,
       lead(valid_from) OVER (PARTITION BY code, nutrient ORDER BY period) AS valid_to, n_revisions
FROM g
"""


def revision_values(records: DataFrame) -> DataFrame:
    """One row per valid code, nutrient and revision that states the nutrient.

    Of rows equal in time and revision number the largest value counts. The
    values stay side by side until repeated rows are combined.
    """
    sides = [x for i, name in enumerate(WANTED_NAMES) for x in (
        has_entry("nutriments", name).alias(f"has{i}"), first_entry("nutriments", name).alias(f"value{i}")
    )]
    rows = filter_valid_key(records).select("code", "last_modified_t", "rev", *sides)
    merged = rows.groupBy("code", "last_modified_t", "rev").agg(
        *[F.max(c).alias(c) for i in range(len(WANTED_NAMES)) for c in (f"has{i}", f"value{i}")]
    )
    cells = F.array(*[
        F.struct(F.lit(name).alias("nutrient"), F.col(f"has{i}").alias("has"), F.col(f"value{i}").alias("value"))
        for i, name in enumerate(WANTED_NAMES)
    ])
    long = merged.select("code", "last_modified_t", "rev", F.explode(cells).alias("c")).where("c.has")
    return long.select("code", F.col("c.nutrient").alias("nutrient"), "last_modified_t", "rev", F.col("c.value").alias("value"))


def _periods(rows: DataFrame, group: list[str], order: list[str], new: Column) -> DataFrame:
    """Number the periods of each group; ``new`` says where one begins."""
    return rows.withColumn("period", F.sum(F.coalesce(new, F.lit(True)).cast("int")).over(Window.partitionBy(*group).orderBy(*order)))


def value_periods(revisions: DataFrame) -> DataFrame:
    """Periods of equal values per code and nutrient, from rows with one value per revision.

    NULL equals NULL and NaN equals NaN. A period's ``valid_to`` is the start
    of the next one, NULL for the last.
    """
    key = ["code", "nutrient"]
    daily = [*key, "day"]
    order = ["last_modified_t", "rev"]
    rows = revisions.withColumn("day", F.floor(F.unix_micros("last_modified_t") / DAY))

    within = Window.partitionBy(*daily).orderBy(*order)
    changed = F.when(F.row_number().over(within) > 1, ~F.col("value").eqNullSafe(F.lag("value").over(within)))
    runs = _periods(rows.withColumn("new", changed), daily, order, F.col("new")).groupBy(*daily, "period").agg(
        F.min(F.struct(*order, "value")).alias("start"), F.count("*").alias("n")
    )
    by_period = Window.partitionBy(*daily).orderBy("period")
    runs = runs.withColumn("next", F.lead("start").over(by_period)["last_modified_t"])
    runs = runs.withColumn("first", F.col("period") == 1).withColumn("last", F.lead("period").over(by_period).isNull())

    # Only a day's first and last period can go on in another day.
    edges = runs.where("first or last")
    over_days = Window.partitionBy(*key).orderBy("day", "period")
    goes_on = F.col("first") & F.lag("last").over(over_days) & F.col("start.value").eqNullSafe(F.lag("start").over(over_days)["value"])
    edges = edges.withColumn("new", ~F.coalesce(goes_on, F.lit(False)))
    edges = edges.withColumn("next", F.coalesce("next", F.lead("start").over(over_days)["last_modified_t"]))
    joined = _periods(edges.drop("period").withColumnRenamed("start", "begin"), key, ["begin"], F.col("new"))
    joined = joined.groupBy(*key, "period").agg(
        F.min("begin").alias("start"), F.sum("n").alias("n"), F.max_by("next", "begin").alias("next")
    )
    columns = ["code", "nutrient", "start", "n", "next"]
    return runs.where("not first and not last").select(*columns).unionByName(joined.select(*columns)).select(
        "code",
        "nutrient",
        F.col("start.value").alias("value"),
        F.col("start.last_modified_t").alias("valid_from"),
        F.col("start.rev").alias("rev"),
        F.col("next").alias("valid_to"),
        F.col("n").alias("n_revisions"),
    )


def build_nutrient_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which value of each nutrient held from when to when, per valid code."""
    return value_periods(revision_values(food_products(spark, base_dir, ["name", "100g"])))
