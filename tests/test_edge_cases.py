"""Edge cases on small hand-built rows: codes, arrays, names, values, ranges and upserts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from clustermart.operators.clean import clean, drop_incomplete, filter_ranges, rejected
from clustermart.operators.reshape import pivot_first
from clustermart.operators.sampling import sample_capped, sample_fraction
from clustermart.plans.reshape import newest_nutrient_rows
from clustermart.session import run_dir
from clustermart.sources import (
    adopt_dataset,
    create_keyed_table,
    scan_keyed_table,
    upsert_keyed_table,
)
from clustermart.spec import FEATURE_COLUMNS

NUTRIMENT = T.StructType([T.StructField("name", T.StringType()), T.StructField("100g", T.StringType())])
RECORD = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("last_modified_t", T.TimestampType()),
        T.StructField("rev", T.IntegerType()),
        T.StructField("nutriments", T.ArrayType(NUTRIMENT)),
    ]
)
WIDE = T.StructType([T.StructField("code", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS])

T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 2, 1)
ALL_FIVE = [("energy-kcal", "100"), ("fat", "1"), ("carbohydrates", "2"), ("proteins", "3"), ("sugars", "4"), ("salt", "1")]


def _wide(spark, rows):
    out = newest_nutrient_rows(spark.createDataFrame(rows, RECORD)).collect()
    return {r.code: r for r in out}


def test_code_validity_and_exact_codes(spark):
    rows = [
        ("001", T1, 1, ALL_FIVE),
        (None, T1, 1, [("fat", "1")]),
        ("", T1, 1, [("fat", "1")]),
        ("  ", T1, 1, [("fat", "1")]),
        (" 001", T1, 1, [("fat", "2")]),
        ("\t", T1, 1, [("fat", "3")]),
        (" 001", T1, 0, [("fat", "5")]),
        ("\u00a0001", T1, 1, [("fat", "6")]),
    ]
    wide = _wide(spark, rows)
    assert set(wide) == {"001", " 001", "\t", "\u00a0001"}
    assert wide["001"].energy_kcal == 100.0 and wide["001"].sugars == 4.0
    assert wide[" 001"].fat == 2.0 and wide[" 001"].energy_kcal is None
    assert wide["\t"].fat == 3.0


def test_arrays_names_and_values(spark):
    rows = [
        ("002", T1, 1, None),
        ("003", T1, 1, []),
        ("004", T1, 1, [("Fat", "1"), ("energy", "2"), ("fat ", "3")]),
        ("005", T1, 1, [("fat", "abc")]),
        ("006", T1, 1, [("fat", None), ("fat", "5")]),
        ("009", T1, 1, [None, ("sugars", "NaN"), ("fat", "Infinity")]),
    ]
    wide = _wide(spark, rows)
    assert set(wide) == {"005", "006", "009"}
    assert wide["005"].fat is None
    assert wide["006"].fat is None
    assert math.isnan(wide["009"].sugars) and math.isinf(wide["009"].fat)


def test_newest_revision_wins_per_name(spark):
    rows = [
        ("007", T1, 1, [("fat", "1"), ("sugars", "9")]),
        ("007", T2, 1, [("sugars", "2")]),
        ("008", T1, 1, [("fat", "9")]),
        ("008", T1, 2, [("fat", "4")]),
        ("008", T1, 2, [("fat", "4")]),
        ("010", T2, 1, [("fat", None)]),
        ("010", T1, 5, [("fat", "7")]),
    ]
    wide = _wide(spark, rows)
    assert (wide["007"].fat, wide["007"].sugars) == (1.0, 2.0)
    assert wide["008"].fat == 4.0
    assert wide["010"].fat is None


def _keyed(spark, rows):
    return spark.createDataFrame(rows, WIDE)


def test_range_bounds_and_missing_values(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        ("lo", 0.0, 0.0, 0.0, 0.0, 0.0),
        ("hi", 1000.0, 100.0, 100.0, 100.0, 100.0),
        ("negzero", -0.0, -0.0, 1.0, 1.0, 1.0),
        ("e_over", 1000.01, 1.0, 1.0, 1.0, 1.0),
        ("f_over", 1.0, 100.01, 1.0, 1.0, 1.0),
        ("p_under", 1.0, 1.0, 1.0, -0.01, 1.0),
        ("null", None, 1.0, 1.0, 1.0, 1.0),
        ("nan", 1.0, nan, 1.0, 1.0, 1.0),
        ("inf", 1.0, 1.0, inf, 1.0, 1.0),
        ("sugar_gt_carb", 10.0, 1.0, 10.0, 1.0, 50.0),
    ]
    df = _keyed(spark, rows)
    assert {r.code for r in filter_ranges(df).collect()} == {"lo", "hi", "negzero", "sugar_gt_carb"}
    assert {r.code for r in drop_incomplete(df, FEATURE_COLUMNS).collect()} == {
        r[0] for r in rows if r[0] not in ("null", "nan")
    }
    bad = {r.code: (r.failed_features, r.missing) for r in rejected(df).collect()}
    assert bad["e_over"] == (["energy_kcal"], False)
    assert bad["nan"] == (["fat"], True)
    assert bad["inf"] == (["carbohydrates"], False)
    assert "negzero" not in bad


def test_dedup_keeps_one_row_and_can_lose_the_product(spark):
    rows = [("a", 1.0, 1.0, 1.0, 1.0, 1.0), ("a", 1.0, 1.0, 1.0, 1.0, 1.0), ("b", 5000.0, 1.0, 1.0, 1.0, 1.0)]
    out = clean(_keyed(spark, rows)).collect()
    assert [r.code for r in out] == ["a"]


def test_capped_sample_sizes_and_partitioning(spark):
    ten = _keyed(spark, [(f"c{i}", 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(10)])
    assert sample_capped(ten, 10, 42, key="code").count() == 10
    eleven = _keyed(spark, [(f"c{i}", 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(11)])
    assert sample_capped(eleven, 10, 42, key="code").count() == 10
    many = _keyed(spark, [(f"c{i}", 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(1000)])
    picks = [
        sorted(r.code for r in sample_capped(many.repartition(n), 10, 42, key="code").collect()) for n in (1, 3, 7)
    ]
    assert len(picks[0]) == 10 and picks[0] == picks[1] == picks[2]
    frac = [sorted(r.code for r in sample_fraction(many.repartition(n), 0.25, 42, key="code").collect()) for n in (1, 5)]
    assert frac[0] == frac[1]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("fat", T.DoubleType())])
    root = run_dir(spark, "upsert_case")
    assert create_keyed_table(spark, root, schema)
    upsert_keyed_table(spark, root, spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], schema))
    batch = spark.createDataFrame([("b", 20.0), ("c", None), ("d", 4.0)], schema)
    upsert_keyed_table(spark, root, batch)
    expected = {("a", 1.0), ("b", 20.0), ("c", None), ("d", 4.0)}
    assert {tuple(r) for r in scan_keyed_table(spark, root).collect()} == expected
    upsert_keyed_table(spark, root, batch)
    upsert_keyed_table(spark, root, spark.createDataFrame([], schema))
    assert not create_keyed_table(spark, root, schema)
    assert {tuple(r) for r in scan_keyed_table(spark, root).collect()} == expected


def test_adopted_table_is_not_copied_and_stays_readable(spark, tmp_path):
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("fat", T.DoubleType())])
    existing = str(tmp_path / "existing")
    spark.createDataFrame([("a", 1.0)], schema).write.parquet(existing)
    root = run_dir(spark, "adopt_case")
    assert adopt_dataset(spark, root, existing)
    assert not adopt_dataset(spark, root, existing)
    upsert_keyed_table(spark, root, spark.createDataFrame([("a", 2.0)], schema))
    assert [tuple(r) for r in spark.read.parquet(existing).collect()] == [("a", 1.0)]
    assert [tuple(r) for r in scan_keyed_table(spark, root).collect()] == [("a", 2.0)]


def test_first_value_pivot_tie_rules(spark):
    schema = "user_id long, event_type string, value double, event_id long"
    rows = [
        (1, "click", 5.0, 10),
        (1, "click", None, 10),
        (1, "view", float("nan"), 3),
        (1, "view", 2.0, 3),
        (1, "view", 1.0, 4),
        (2, "Click", 1.0, 1),
        (3, "error", 7.0, 2),
    ]
    out = {r.user_id: r for r in pivot_first(spark.createDataFrame(rows, schema), "user_id", "event_type", "value", ["click", "view", "error"], "event_id").collect()}
    assert set(out) == {1, 3}
    assert out[1].click is None and out[1].view == 2.0 and out[1].error is None
    assert out[3].error == 7.0


def test_ordered_dedup_keeps_the_first_row(spark):
    from clustermart.operators.clean import dedup_by_key

    rows = [("a", 3.0, 1.0, 1.0, 1.0, 1.0), ("a", 1.0, 2.0, 1.0, 1.0, 1.0), ("b", None, 5.0, 1.0, 1.0, 1.0), ("b", 2.0, 6.0, 1.0, 1.0, 1.0)]
    out = {r.code: r for r in dedup_by_key(_keyed(spark, rows), "code", ["energy_kcal"]).collect()}
    assert out["a"].fat == 2.0
    assert out["b"].fat == 5.0
    assert dedup_by_key(_keyed(spark, rows), "code").count() == 2


def test_replacing_a_dataset_leaves_plain_parquet_and_keeps_the_earlier_rows(spark):
    from clustermart.sources import read_current, replace_parquet

    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("fat", T.DoubleType())])
    root = run_dir(spark, "replace_case")
    assert replace_parquet(spark, root, spark.createDataFrame([("a", 1.0)], schema)) is None
    assert [tuple(r) for r in spark.read.parquet(root).collect()] == [("a", 1.0)]
    # The new rows may come from the dataset that they replace.
    earlier = replace_parquet(spark, root, spark.read.parquet(root).selectExpr("'b' AS code", "fat + 1 AS fat"))
    assert [tuple(r) for r in spark.read.parquet(root).collect()] == [("b", 2.0)]
    assert [tuple(r) for r in read_current(spark, root).collect()] == [("b", 2.0)]
    assert [tuple(r) for r in spark.read.parquet(earlier).collect()] == [("a", 1.0)]


def test_replacing_refuses_a_folder_that_is_no_dataset(spark, tmp_path):
    from clustermart.sources import replace_parquet

    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(ValueError, match="no finished dataset"):
        replace_parquet(spark, str(tmp_path), spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_stages_run_twice_leave_datasets_any_reader_can_open(spark, sf_small):
    from clustermart.plans.common import keyed_products
    from clustermart.plans.stages import prepare, train

    work = run_dir(spark, "stages_twice")
    for _ in range(2):
        prepare(spark, None, f"{work}/input", raw=keyed_products(spark, sf_small))
        train(spark, f"{work}/input", f"{work}/model", f"{work}/metrics", f"{work}/predictions", max_k=2)
    rows, predictions = (spark.read.parquet(f"{work}/{name}") for name in ("input", "predictions"))
    assert rows.count() == rows.select("code").distinct().count() == predictions.count() > 0
    assert "prediction" in predictions.columns
