"""Range and completeness tests on feature columns.

Bounds are inclusive. NULL, NaN and both infinities fail the range test;
``-0.0`` equals ``0.0`` and passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clustermart.spec import FEATURES, FeatureSpec


def in_range(value: Column, low: float, high: float) -> Column:
    """True when the value lies in [low, high]; False for NaN and infinities, NULL for NULL.

    Written as plain comparisons so that, used as a filter, the bounds reach
    the Parquet scan; a NULL result drops the row like False.
    """
    return (value >= F.lit(low)) & (value <= F.lit(high)) & ~F.isnan(value)


def passes_range(value: Column, low: float, high: float) -> Column:
    """Like :func:`in_range` but never NULL, for use in projections."""
    return F.coalesce(in_range(value, low, high), F.lit(False))


def is_clean(features: Sequence[FeatureSpec] = FEATURES) -> Column:
    """True when every feature lies inside its range (NULL, which filters like False, for NULLs)."""
    test = None
    for spec in features:
        one = in_range(F.col(spec.column), spec.low, spec.high)
        test = one if test is None else test & one
    return test


def is_missing(value: Column) -> Column:
    """True for NULL or NaN."""
    return value.isNull() | F.isnan(value)


def failed_features(features: Sequence[FeatureSpec] = FEATURES) -> Column:
    """The names of the features that fail their range, in feature order."""
    flags = [
        F.when(~passes_range(F.col(spec.column), spec.low, spec.high), F.lit(spec.column))
        for spec in features
    ]
    return F.filter(F.array(*flags), lambda name: name.isNotNull())


def value_class(value: Column, low: float, high: float) -> Column:
    """Classify a value against a range: null, nan, infinite, below, above, on_bound, inside."""
    infinite = (value == F.lit(float("inf"))) | (value == F.lit(float("-inf")))
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.isnan(value), F.lit("nan"))
        .when(infinite, F.lit("infinite"))
        .when(value < F.lit(low), F.lit("below"))
        .when(value > F.lit(high), F.lit("above"))
        .when((value == F.lit(low)) | (value == F.lit(high)), F.lit("on_bound"))
        .otherwise(F.lit("inside"))
    )
