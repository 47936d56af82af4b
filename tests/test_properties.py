"""Properties checked on generated rows against plain-Python models of the rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from clustermart.plans.reshape import newest_nutrient_rows
from clustermart.session import run_dir
from clustermart.sources import create_keyed_table, scan_keyed_table, upsert_keyed_table
from clustermart.spec import FEATURES

NUTRIMENT = T.StructType([T.StructField("name", T.StringType()), T.StructField("100g", T.FloatType())])
RECORD = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("last_modified_t", T.TimestampType()),
        T.StructField("rev", T.IntegerType()),
        T.StructField("nutriments", T.ArrayType(NUTRIMENT)),
    ]
)
NAMES = [f.source_name for f in FEATURES] + ["Fat", "salt", None]
BASE = dt.datetime(2026, 1, 1)

values = st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 99.0, float("nan")]))
entry = st.one_of(st.none(), st.tuples(st.sampled_from(NAMES), values))
record = st.tuples(
    st.sampled_from(["a", " a", "b", "", "  ", None]),
    st.integers(0, 3),
    st.integers(0, 2),
    st.one_of(st.none(), st.lists(entry, max_size=5)),
)


def _valid(code):
    return code is not None and code.strip(" ") != ""


def _model(rows):
    """Per valid code and name: the value from the newest row holding it, first in array order."""
    best = {}
    for i, (code, day, rev, arr) in enumerate(rows):
        if not _valid(code) or not arr:
            continue
        for pos, e in enumerate(arr):
            if e is None or e[0] not in {f.source_name for f in FEATURES}:
                continue
            key = (day, rev, -pos)
            slot = (code, e[0])
            if slot not in best or key > best[slot][0]:
                best[slot] = (key, e[1])
    out = {}
    for (code, name), (_, v) in best.items():
        out.setdefault(code, {})[name] = v
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def _distinct_revisions(rows):
    """Keep one row per (code, day, rev): equal revisions of a code hold equal contents."""
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1], r[2]), r)
    return list(seen.values())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, max_size=12).map(_distinct_revisions), parts=st.integers(1, 4))
def test_pivot_matches_the_rule_under_any_partitioning(spark, rows, parts):
    data = [(c, BASE + dt.timedelta(days=d), r, a) for c, d, r, a in rows]
    df = spark.createDataFrame(data, RECORD).repartition(parts)
    got = {r.code: r for r in newest_nutrient_rows(df).collect()}
    want = _model(rows)
    assert set(got) == set(want)
    for code, names in want.items():
        for f in FEATURES:
            assert _same(got[code][f.column], names.get(f.source_name))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    batches=st.lists(
        st.dictionaries(st.sampled_from(["a", "b", "c", " a", "d"]), st.one_of(st.none(), st.floats(0, 10)), max_size=4),
        max_size=3,
    )
)
def test_upserts_match_a_dictionary(spark, batches):
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("fat", T.DoubleType())])
    root = run_dir(spark, "upsert_property")
    create_keyed_table(spark, root, schema)
    model: dict[str, float | None] = {}
    for batch in batches:
        upsert_keyed_table(spark, root, spark.createDataFrame(list(batch.items()), schema))
        model.update(batch)
    assert {r.code: r.fat for r in scan_keyed_table(spark, root).collect()} == model


def _value_order(v):
    """NULL before all numbers, NaN after them."""
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v)


event = st.tuples(
    st.integers(1, 3),
    st.sampled_from(["click", "view", "error", "Click", "view "]),
    st.one_of(st.none(), st.sampled_from([1.0, -2.0, 3.5, float("nan")])),
    st.integers(0, 4),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(event, max_size=14), parts=st.integers(1, 3))
def test_first_value_pivot_matches_the_rule(spark, rows, parts):
    from clustermart.operators.reshape import pivot_first

    types = ["click", "view", "error"]
    df = spark.createDataFrame(rows, "user_id long, event_type string, value double, event_id long").repartition(parts)
    got = {r.user_id: r for r in pivot_first(df, "user_id", "event_type", "value", types, "event_id").collect()}
    want: dict[int, dict[str, tuple]] = {}
    for user, kind, value, eid in rows:
        if kind not in types:
            continue
        cell = want.setdefault(user, {})
        key = (eid, _value_order(value))
        if kind not in cell or key < cell[kind][0]:
            cell[kind] = (key, value)
    assert set(got) == set(want)
    for user, cells in want.items():
        for kind in types:
            expected = cells[kind][1] if kind in cells else None
            assert _same(got[user][kind], expected)
