"""Readers for the input tables of a data folder."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clustermart.session import table_path
from clustermart.sources import read_table, scan_parquet

#: Partitions of cached training rows: at least so many, and more from so many rows each.
LEAST_PARTITIONS = 8
ROWS_PER_PARTITION = 200_000


def spread(rows: DataFrame, key: str = "code") -> DataFrame:
    """Deal rows evenly to partitions that depend only on the rows, not on files or on the cluster.

    Every core then has work in each pass over the cached rows, and seeding,
    which goes by partition, picks the same rows everywhere.
    """
    n = max(LEAST_PARTITIONS, math.ceil(rows.count() / ROWS_PER_PARTITION))
    return rows.repartition(n, key).sortWithinPartitions(*rows.columns)


def food_products(spark: SparkSession, base_dir: str, entry_fields: Sequence[str] | None = None) -> DataFrame:
    """Nested product records, as delivered by the daily exports.

    With ``entry_fields`` the nutriment structs hold only these fields, and
    only these are read, even by a job that tests whole elements for NULL.
    """
    records = read_table(spark, base_dir, "food_products")
    if entry_fields is None:
        return records
    entry = T.StructType([f for f in records.schema["nutriments"].dataType.elementType if f.name in entry_fields])
    fields = [T.StructField(f.name, T.ArrayType(entry)) if f.name == "nutriments" else f for f in records.schema]
    return scan_parquet(spark, table_path(base_dir, "food_products"), T.StructType(fields))


def keyed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed wide product table."""
    return read_table(spark, base_dir, "keyed_products")


def cluster_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster assignments written by successive training runs."""
    return read_table(spark, base_dir, "cluster_batches")


def initial_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starting centres for reproducible clustering, in raw units."""
    return read_table(spark, base_dir, "initial_centres")
