"""Row caps and seeded sampling.

Spark's ``sample`` picks different rows under different partitioning and a
plain ``limit`` favours early partitions. The keyed modes here instead give
every key a pseudo-random 64-bit hash of (seed, key), so the choice depends
only on the key and the seed: never on feature values or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 2**64
_LOW = -(2**63)


def key_hash(key: str, seed: int) -> Column:
    """A signed 64-bit hash of (seed, key), uniform over the long range."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.col(key))


def _threshold(fraction: float) -> int:
    return _LOW + int(fraction * _SPAN)


def limit_rows(df: DataFrame, n: int | None, order_by: list | None = None) -> DataFrame:
    """Keep at most ``n`` rows; with ``order_by``, the first ``n`` in that order."""
    if n is None:
        return df
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Seeded Bernoulli sample without replacement.

    With ``key``, a row is kept when its key hash falls below ``fraction`` of
    the hash range, so the same keys are kept under any partitioning.
    """
    if fraction >= 1.0:
        return df
    if fraction <= 0.0:
        return df.limit(0)
    if key is None:
        return df.sample(False, fraction, seed)
    return df.where(key_hash(key, seed) < F.lit(_threshold(fraction)))


def sample_capped(
    df: DataFrame,
    max_rows: int | None,
    seed: int,
    key: str | None = None,
    oversampling: float = 1.2,
    count: int | None = None,
) -> DataFrame:
    """Pass inputs of at most ``max_rows`` rows through; otherwise cap them by sampling.

    Without ``key`` this oversamples by ``oversampling`` and cuts to the cap,
    as a Bernoulli sample followed by a limit. With ``key`` it returns exactly
    ``max_rows`` rows, those with the smallest key hashes: a hash prefilter
    keeps about ``oversampling`` times the cap (widened if it undershoots) and
    only those few rows take part in the final top-n, so no step ever holds
    more than a small multiple of the cap.
    """
    n = df.count() if count is None else count
    if max_rows is None or n <= max_rows:
        return df
    fraction = min(1.0, oversampling * max_rows / n)
    if key is None:
        return df.sample(False, fraction, seed).limit(max_rows)
    hashed = df.withColumn("_h", key_hash(key, seed))
    while True:
        candidates = hashed.where(F.col("_h") < F.lit(_threshold(fraction))) if fraction < 1.0 else hashed
        if fraction >= 1.0 or candidates.count() >= max_rows:
            break
        fraction = min(1.0, fraction * 1.5)
    return candidates.orderBy("_h", key).limit(max_rows).drop("_h")
