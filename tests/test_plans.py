"""Physical plans: pruned nested reads, one shuffle for the pivot, hash aggregates, no Python UDFs."""

from __future__ import annotations

import pytest

from clustermart.plans import centres, general, keyed, merge, reshape, revisions
from clustermart.plans.common import food_products


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_pivot_reads_two_struct_fields_and_shuffles_once(spark, sf_small):
    plan = _plan(reshape.pivot_nutrients(spark, sf_small))
    assert plan.count("Exchange") == 1
    assert "SortAggregate" not in plan
    assert "nutriments:array<struct<name:string,100g:float>>" in plan
    for unused in ("product_name", "brands", "ingredients_text", "serving"):
        assert unused not in plan


def test_code_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(reshape.wanted_nutrient_entries(spark, sf_small))
    assert "PushedFilters: [IsNotNull(code)]" in plan


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (reshape.products_without_wanted_nutrients, "name:string"),
        (revisions.export_stage_counts, "name:string"),
        (revisions.stage_row_counts, "name:string"),
        (reshape.nutrient_name_profile, "name:string,100g:float"),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_only_needed_entry_fields_are_read(spark, sf_small, query, fields):
    assert f"nutriments:array<struct<{fields}>>" in _plan(query(spark, sf_small)).split("ReadSchema", 1)[1]


def test_export_filter_reaches_the_scan(spark, sf_small, monkeypatch):
    """Loading some exports does not read the row groups that hold only others."""
    plans = []
    monkeypatch.setattr(merge, "upsert_keyed_table", lambda s, root, rows, **_: plans.append(_plan(rows)))
    monkeypatch.setattr(merge, "applied_markers", lambda *_: set())
    merge.apply_exports(spark, food_products(spark, sf_small), "unused", exports_per_commit=3)
    assert plans
    assert all("In(exported_at, [" in p or "GreaterThanOrEqual(exported_at" in p or "EqualTo(exported_at" in p for p in plans)


def test_first_value_pivot_shuffles_once(spark, sf_small):
    assert _plan(general.pivot_user_event_values(spark, sf_small)).count("Exchange") == 1


def test_range_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(keyed.range_check_products(spark, sf_small))
    assert "GreaterThanOrEqual(energy_kcal,0.0)" in plan
