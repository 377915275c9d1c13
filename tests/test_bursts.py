"""Bursts against the best choice of runs found by trying all."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtide.operators.bursts import heaviest_runs, interest_bursts


def best_total(values: list[int]) -> float:
    mean, cost = sum(values) / len(values), math.log(len(values))
    weight = lambda a, b: sum(v * math.log(2) - mean for v in values[a:b]) - cost
    edges = range(len(values) + 1)
    choices = (c for k in range(0, len(values) + 2, 2) for c in combinations(edges, k))
    return max(sum(weight(a, b) for a, b in zip(c[::2], c[1::2])) for c in choices)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 100), min_size=1, max_size=9))
def test_runs_have_the_largest_total(values):
    runs = heaviest_runs(values)
    mean, cost = sum(values) / len(values), math.log(len(values))
    assert sum(w for *_, w in runs) == pytest.approx(max(best_total(values), 0) if mean else 0, abs=1e-9)
    for a, b, weight in runs:
        assert weight == pytest.approx(sum(v * math.log(2) - mean for v in values[a : b + 1]) - cost) and weight > 0
    assert all(a[1] < b[0] for a, b in zip(runs, runs[1:]))


def test_years_are_judged_alone(spark):
    day = lambda year, week: dt.datetime(year, 1, 1) + dt.timedelta(7 * week)
    rows = [("a", day(2019, w), 90 if w in (3, 4) else 5) for w in range(30)] + [("a", day(2020, w), 50) for w in range(30)] + [("b", day(2020, 1), 0)]
    points = spark.createDataFrame(rows, "keyword string, ts timestamp_ntz, value int")
    found = interest_bursts(points).collect()
    assert [tuple(r)[:3] for r in found] == [("a", day(2019, 3), day(2019, 4))]
    assert interest_bursts(points.limit(0)).isEmpty()
