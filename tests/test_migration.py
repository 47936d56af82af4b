"""Tables in outside stores: appending what is missing, once, with every value kept."""

from __future__ import annotations

import math

import pytest

from clustermart.session import run_dir
from clustermart.sources.outside import OutsideTable, append_missing

SCHEMA = "code string, fat double, rev int"


@pytest.mark.parametrize("source,options", [("orc", {}), ("json", {"compression": "gzip"}), ("parquet", {"compression": "zstd"})])
def test_only_missing_rows_are_appended(spark, source, options):
    schema = spark.createDataFrame([], SCHEMA).schema
    target = OutsideTable(source, {"path": run_dir(spark, "outside"), **options}, schema)
    target.append(spark.createDataFrame([("a", None, None), (" b", 2.0, 7)], SCHEMA))
    old = [("a", 1.0), ("b", math.nan), ("c\t", math.inf), ("d", None), (None, 5.0), ("B", -1.0), ("B", -1.0)]
    products = spark.createDataFrame(old, "code string, fat double").selectExpr("*", "'x' AS note")

    # A first run that stopped after some rows, a complete one, and one more.
    append_missing(spark, products.where("code = 'b'"), target)
    for _ in range(2):
        append_missing(spark, products, target)
        rows = {r.code: (str(r.fat), r.rev) for r in target.read(spark).collect()}
        assert target.read(spark).count() == len(rows)
        assert rows == {
            "a": ("None", None), " b": ("2.0", 7), "b": ("nan", None), "c\t": ("inf", None), "d": ("None", None), "B": ("-1.0", None),
        }
