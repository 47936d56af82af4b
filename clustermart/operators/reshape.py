"""Long-to-wide reshaping of nested product records.

Product records carry an array of nutriment structs. These operators validate
the key, flatten the array, keep the wanted names and pivot them back into one
wide row per key. Each is a plain function that composes with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermart.functions import revision_key, valid_code
from clustermart.spec import FEATURES, FeatureSpec

NUTRIENT_NAME = "nutrient_name"
NUTRIENT_VALUE = "nutrient_value"


def filter_valid_key(df: DataFrame, key: str = "code") -> DataFrame:
    """Drop rows whose key is NULL, empty or only U+0020 spaces; keep the key untrimmed."""
    return df.where(valid_code(F.col(key)))


def _entry_arrays(array_col: str, name_field: str, value_field: str) -> Column:
    # Taking the two fields as arrays before exploding lets the Parquet scan read
    # only those two leaves of the nested struct.
    names = F.col(array_col).getField(name_field)
    values = F.col(array_col).getField(value_field)
    return F.arrays_zip(names.alias("n"), values.alias("v"))


def unnest_attributes(
    df: DataFrame,
    carry: Sequence[str],
    array_col: str = "nutriments",
    name_field: str = "name",
    value_field: str = "100g",
    outer: bool = True,
) -> DataFrame:
    """One row per array element with its 0-based ``pos``, name and value as double.

    With ``outer``, a NULL or empty array yields one row whose ``pos``, name and
    value are NULL. A NULL element yields a row with NULL name and value. The
    value is cast leniently: text that is not a number becomes NULL.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = df.select(*carry, explode(_entry_arrays(array_col, name_field, value_field)).alias("pos", "e"))
    return extract_attribute(exploded.withColumn("pos", F.col("pos").cast("int")), "e", "n", "v")


def extract_attribute(
    df: DataFrame,
    struct_col: str,
    name_field: str = "name",
    value_field: str = "100g",
) -> DataFrame:
    """Replace a struct column by its name field and its value field cast to double.

    The cast is lenient (``try_cast``): a value that is not a number becomes
    NULL instead of failing the job under ANSI mode.
    """
    entry = F.col(struct_col)
    others = [c for c in df.columns if c != struct_col]
    return df.select(
        *others,
        entry.getField(name_field).alias(NUTRIENT_NAME),
        entry.getField(value_field).try_cast("double").alias(NUTRIENT_VALUE),
    )


def rename_features(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename source nutrient names to column names, by default ``energy-kcal`` to ``energy_kcal``."""
    if mapping is None:
        mapping = {f.source_name: f.column for f in FEATURES if f.source_name != f.column}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def filter_attributes(df: DataFrame, names: Sequence[str], name_col: str = NUTRIENT_NAME) -> DataFrame:
    """Keep rows whose name equals one of ``names`` exactly (case, spaces and accents matter)."""
    return df.where(F.col(name_col).isin(list(names)))


def wanted_entries(
    df: DataFrame,
    carry: Sequence[str],
    features: Sequence[FeatureSpec] = FEATURES,
    array_col: str = "nutriments",
) -> DataFrame:
    """Long rows of the wanted nutriments only, ready to be pivoted."""
    long = unnest_attributes(df, carry, array_col=array_col, outer=False)
    return filter_attributes(long, [f.source_name for f in features])


def has_wanted_entry(features: Sequence[FeatureSpec] = FEATURES, array_col: str = "nutriments") -> Column:
    """True when the row's array holds a non-NULL element with a wanted name."""
    names = [f.source_name for f in features]
    return F.coalesce(
        F.exists(F.col(array_col).getField("name"), lambda n: n.isin(names)),
        F.lit(False),
    )


def has_entry(array_col: str, name: str) -> Column:
    """Whether the row's array holds a non-NULL element named exactly ``name``."""
    return F.coalesce(F.array_contains(F.col(array_col).getField("name"), F.lit(name)), F.lit(False))


def first_entry(array_col: str, name: str, value_field: str = "100g") -> Column:
    """The value, as double, of the row's first element named exactly ``name``; NULL without one."""
    values = F.col(array_col).getField(value_field)
    return F.get(values, F.array_position(F.col(array_col).getField("name"), F.lit(name)) - 1).try_cast("double")


def pivot_newest(
    entries: DataFrame,
    key: str = "code",
    features: Sequence[FeatureSpec] = FEATURES,
    ts_col: str = "last_modified_t",
    rev_col: str = "rev",
    extra_group: Sequence[str] = (),
) -> DataFrame:
    """Long to wide: per key and name, the value of the newest row holding that name.

    Newest means the latest ``ts_col``, then the highest ``rev_col``; within that
    row the first entry in array order wins. NULL and NaN values are kept, and a
    name the key never holds gives NULL. Each name is one conditional
    ``max_by`` over a packed decimal ordering key, so the whole pivot is a
    single hash aggregation with map-side partial aggregation: one shuffle, and
    a hot key is combined before it is shuffled.
    """
    keyed = entries.select(
        key,
        *extra_group,
        NUTRIENT_NAME,
        NUTRIENT_VALUE,
        revision_key(F.col(ts_col), F.col(rev_col), F.col("pos")).alias("_order"),
    )
    cells = [
        F.max_by(F.col(NUTRIENT_VALUE), F.when(F.col(NUTRIENT_NAME) == F.lit(f.source_name), F.col("_order"))).alias(
            f.column
        )
        for f in features
    ]
    return keyed.groupBy(key, *extra_group).agg(*cells)


def pivot_first(
    df: DataFrame,
    key: str,
    name_col: str,
    value_col: str,
    names: Sequence[str],
    order_col: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide: per key and name, the value of the row with the smallest ``order_col``.

    Among rows with equal order the smallest value wins, NULL before all
    numbers and NaN after them; rows without an order come last. Only rows with
    a listed name count, and a key appears when it has at least one. One
    aggregation with one shuffle: each task sends a single row per key.
    """
    first = F.struct(F.col(order_col).isNull(), F.col(order_col), F.col(value_col).alias("value"))
    cells = [
        F.min(F.when(F.col(name_col) == F.lit(n), first)).getField("value").alias(c)
        for n, c in zip(names, columns or names)
    ]
    return df.where(F.col(name_col).isin(list(names))).groupBy(key).agg(*cells)
