"""Cleaning of keyed feature tables: dedup, range test and NULL/NaN drop.

The preparation order is dedup by key, then the range test, then the NULL
drop. On a table with repeated keys the dedup can keep an invalid row and so
lose the product; the order is kept on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermart.functions import failed_features, is_clean, is_missing, passes_range
from clustermart.spec import FEATURES, FeatureSpec


def filter_ranges(df: DataFrame, features: Sequence[FeatureSpec] = FEATURES) -> DataFrame:
    """Keep rows whose features all lie inside their inclusive ranges."""
    return df.where(is_clean(features))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns``; infinities stay."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~F.coalesce(is_missing(F.col(c)), F.lit(True))
    return df.where(keep)


def dedup_by_key(df: DataFrame, key: str = "code", order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key.

    Without ``order_by`` any row of a key may be kept (a hash aggregate with
    map-side combining). With ``order_by`` (column names, ascending, NULL
    first), the first row in that order is kept: one ``min`` over a struct of
    the order columns and the row, which is also combined map-side, so a key
    holding a large share of the rows never lands whole in one task.
    """
    if order_by is None:
        return df.dropDuplicates([key])
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], row)
    return df.groupBy(key).agg(F.min(ordered).alias("_m")).select("_m._row.*")


def clean(df: DataFrame, key: str = "code", features: Sequence[FeatureSpec] = FEATURES) -> DataFrame:
    """The full preparation cleaning: one row per key, every feature present and in range."""
    columns = [f.column for f in features]
    return drop_incomplete(filter_ranges(dedup_by_key(df, key), features), columns)


def rejected(df: DataFrame, features: Sequence[FeatureSpec] = FEATURES) -> DataFrame:
    """Rows with at least one failing feature, with the failing names and a missing flag."""
    missing = F.lit(False)
    for f in features:
        missing = missing | is_missing(F.col(f.column))
    any_fail = F.lit(False)
    for f in features:
        any_fail = any_fail | ~passes_range(F.col(f.column), f.low, f.high)
    return df.where(any_fail).select(
        *df.columns,
        failed_features(features).alias("failed_features"),
        missing.alias("missing"),
    )
