"""Nutritionally similar products, as candidates for substitutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermart.operators.features import fit_standardizer
from clustermart.operators.neighbours import nearest_rows
from clustermart.plans.keyed import clean_rows
from clustermart.spec import FEATURE_COLUMNS

SIMILAR = 5


def similar_rows(clean: DataFrame, n: int = SIMILAR) -> DataFrame:
    """The ``n`` nearest other products of every clean product in standardized units; an empty table has none."""
    if clean.isEmpty():
        return clean.sparkSession.createDataFrame([], "code string, rank int, similar_code string, distance double")
    scaler = fit_standardizer(clean, FEATURE_COLUMNS)
    scaled = clean.select("code", *scaler.z_columns())
    found = nearest_rows(scaled, "code", [c for c in scaled.columns if c != "code"], n)
    return found.select("code", F.col("rank").cast("int").alias("rank"), F.col("similar").alias("similar_code"), "distance")


def similar_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every clean product the five nutritionally most similar other products."""
    return similar_rows(clean_rows(spark, base_dir))
