"""Forecasts and related keywords against plain calculations over all curves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest

from searchtide.operators import curves
from searchtide.plans import jobs

POINTS = "keyword string, ts timestamp_ntz, value int"


def points_of(spark, series: dict[str, list], first_year: int):
    """One point in the middle of each month that has a value."""
    day = lambda m: dt.datetime(first_year + m // 12, m % 12 + 1, 15)
    return spark.createDataFrame([(k, day(m), int(v)) for k, s in series.items() for m, v in enumerate(s) if v is not None], POINTS)


def archived_curves(spark, folder: str) -> dict[str, dict]:
    """Keyword to month to mean value, straight from the archive's rows."""
    points = {}
    for r in spark.read.parquet(f"{folder}/observations.parquet").where("geo = 'VN' and cat = 0 and gprop = ''").collect():
        if r.value is not None:
            points[r.keyword, r.ts] = max(r.value, points.get((r.keyword, r.ts), 0))
    months = defaultdict(lambda: defaultdict(list))
    for (keyword, ts), value in points.items():
        months[keyword][ts.year, ts.month].append(value)
    return {k: {m: mean(v) for m, v in s.items()} for k, s in months.items()}


def likeness_of(series: dict[str, list]) -> dict[tuple, float]:
    names = [k for k, s in series.items() if None not in s and len(set(s)) > 1]
    found = np.corrcoef([series[k] for k in names])
    return {(a, b): found[i, j] for i, a in enumerate(names) for j, b in enumerate(names) if a != b}


def check_related(rows, series: dict[str, list], share: float) -> None:
    """True likenesses, at most five a keyword, and ``share`` of the best ones."""
    true, got = likeness_of(series), defaultdict(list)
    for keyword, related, likeness in rows:
        assert likeness == pytest.approx(true[keyword, related], abs=1e-6) and likeness >= 0.9
        got[keyword].append((likeness, related))
    best = defaultdict(list)
    for (keyword, _), likeness in true.items():
        if likeness >= 0.9:
            best[keyword].append(likeness)
    wanted = hit = 0
    for keyword, likenesses in best.items():
        top = sorted(likenesses, reverse=True)[:5]
        assert len(got[keyword]) <= 5 and len({r for _, r in got[keyword]}) == len(got[keyword])
        wanted += len(top)
        hit += sum(likeness >= top[-1] - 1e-6 for likeness, _ in got[keyword])
    assert set(got) <= set(best) and hit >= share * wanted > 0


def test_related_keywords_of_the_archive(spark, data_root):
    for size in ("sf0.01", "sf0.1"):
        found = archived_curves(spark, f"{data_root}/{size}")
        months = [(y, m) for y in range(2017, 2022) for m in range(1, 13)]
        series = {k: [s.get(m) for m in months] for k, s in found.items()}
        check_related(jobs.related_keywords(spark, f"{data_root}/{size}").collect(), series, 0.95)


def test_related_keywords_in_a_large_group(spark, monkeypatch):
    """Equal curves, near copies over several parts, and curves without any likeness."""
    monkeypatch.setattr(curves, "PART_ROWS", 20)
    rng = np.random.default_rng(3)
    base = rng.integers(20, 80, 24)
    series = {f"equal {i}": base.tolist() for i in range(30)}
    series |= {f"near {i}": (base + rng.integers(-4, 5, 24)).tolist() for i in range(60)}
    series |= {f"other {i}": rng.integers(0, 100, 24).tolist() for i in range(20)}
    series |= {"flat": [7] * 24, "gap": [*base[:-1].tolist(), None]}
    rows = curves.related_keywords(points_of(spark, series, 2019), 2019, 2).collect()
    check_related(rows, series, 0.95)
    equal = [r for r in rows if r.keyword.startswith("equal")]
    assert len(equal) == 150 and all(r.related.startswith("equal") for r in equal)


def test_no_points_relate_nothing(spark):
    none = spark.createDataFrame([], POINTS)
    assert curves.related_keywords(none, 2019, 2).isEmpty() and curves.forecast_interest(none, 2021).isEmpty()


def test_forecast_is_the_median_of_past_years_and_level(spark):
    rng = np.random.default_rng(5)
    series = {f"k{i}": rng.integers(0, 101, 36).tolist() for i in range(20)}
    series["new"] = [None] * 24 + rng.integers(0, 101, 12).tolist()
    series["some"] = [None if m % 5 == 0 and m < 24 else m for m in range(36)]
    series["ended"] = [*range(35), None]
    got = {(r.keyword, r.month): r.expected for r in curves.forecast_interest(points_of(spark, series, 2018), 2021).collect()}
    want = {}
    for keyword, s in series.items():
        if None in s[24:]:
            continue
        years = [[v for v in s[m::12] if v is not None] for m in range(12)]
        level = mean(median(v) for v in years)
        want |= {(keyword, dt.date(2021, m + 1, 1)): median([*v, v[-1], level]) for m, v in enumerate(years)}
    assert got == pytest.approx(want)


def test_forecast_beats_repeating_the_last_year(spark, data_root):
    known = archived_curves(spark, f"{data_root}/sf0.1")
    errors, repeated = [], []
    for keyword, month, expected in jobs.forecast_interest(spark, f"{data_root}/sf0.1").collect():
        assert 0 <= expected <= 100
        if (true := known[keyword].get((2021, month.month))) is not None:
            errors.append(abs(expected - true))
            repeated.append(abs(known[keyword][2020, month.month] - true))
    assert mean(errors) <= 0.95 * mean(repeated)
