"""Nutrient histories: periods worked out by hand, and a code saved many times a day."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from clustermart.plans.history import revision_values, value_periods

RECORD = "code string, last_modified_t timestamp, rev int, nutriments array<struct<name: string, `100g`: double>>"
NAN = float("nan")


def _at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12) + dt.timedelta(seconds=second)


def _history(spark, rows):
    out = value_periods(revision_values(spark.createDataFrame(rows, RECORD))).orderBy("code", "nutrient", "valid_from", "rev")
    return [tuple(None if v is None else "nan" if v != v else v for v in r) for r in out.collect()]


def test_periods_worked_out_by_hand(spark):
    values = [(1, 1, 5.0), (2, 2, 5.0), (3, 3, None), (3, 4, None), (5, 5, NAN), (6, 6, NAN), (7, 7, 0.0), (8, 8, -0.0), (9, 9, 5.0)]
    rows = [("a", _at(day), rev, [("fat", v), ("fat", 99.0), None]) for day, rev, v in values]
    rows += rows[:3]  # repeated rows change nothing
    rows += [("a", _at(4), 44, [("Fat", 1.0)]), ("a", _at(4), 45, None), ("  ", _at(1), 1, [("fat", 1.0)])]
    random.Random(1).shuffle(rows)
    assert _history(spark, rows) == [
        ("a", "fat", 5.0, _at(1), 1, _at(3), 2),
        ("a", "fat", None, _at(3), 3, _at(5), 2),
        ("a", "fat", "nan", _at(5), 5, _at(7), 2),
        ("a", "fat", 0.0, _at(7), 7, _at(9), 2),
        ("a", "fat", 5.0, _at(9), 9, None, 1),
    ]


def test_code_saved_many_times_a_day(spark):
    """Periods start, end and go on within days and across them."""
    draw = random.Random(2)
    times = [(_at(day, second), second) for day in range(1, 9) for second in range(draw.choice([1, 2, 3, 40]))]
    for odds in (0.1, 0.9):
        state, rows = 1.0, []
        for time, rev in times:
            state = draw.choice([1.0, 2.0]) if draw.random() < odds else state
            rows.append(("placeholder", time, rev, [("sugars", state)]))
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda r: r[3][0][1])]
        starts = [run[0][1] for run in runs[1:]] + [None]
        expected = [("placeholder", "sugars", r[0][3][0][1], r[0][1], r[0][2], end, len(r)) for r, end in zip(runs, starts, strict=True)]
        assert _history(spark, rows) == expected
