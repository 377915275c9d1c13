"""Levels, rescaled series and bridge requests against direct solutions."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from searchtide.operators import scale
from searchtide.operators.scale import fit_scale
from searchtide.plans import comparison, jobs
from tests.compare import duck

PLACES_SQL = """
WITH r AS (SELECT * FROM fetch_requests WHERE start_date = DATE '2020-01-01' AND end_date = DATE '2020-12-31'
                                         AND geo = 'VN' AND cat = 0 AND gprop = ''),
a AS (SELECT DISTINCT request_id, ts, points FROM fetch_responses),
p AS (SELECT r.request_id, keywords, points, ts, unnest(range(1, len(keywords) + 1)) AS i FROM r JOIN a USING (request_id))
SELECT request_id, i, keywords[i] AS keyword, ts, points[i] AS value FROM p WHERE keywords[i] IS NOT NULL AND points[i] IS NOT NULL
"""


def direct_fit(places: list[tuple[int, str, float]]) -> tuple[dict, dict]:
    """keyword -> (group_id, level) and request -> factor, by one least-squares solution per group."""
    group = {r: r for r, _, _ in places}
    of_keyword: dict[str, int] = {}
    changed = True
    while changed:
        changed = False
        for r, k, _ in places:
            low = min(group[r], of_keyword.get(k, group[r]))
            changed |= (group[r], of_keyword.get(k)) != (low, low)
            group[r] = of_keyword[k] = low
    levels, factors = {}, {}
    for g in set(group.values()):
        own = [p for p in places if group[p[0]] == g]
        keys, asked = sorted({k for _, k, _ in own}), sorted({r for r, _, _ in own})
        a = np.zeros((len(own), len(keys) + len(asked)))
        for row, (r, k, _) in enumerate(own):
            a[row, keys.index(k)] = a[row, len(keys) + asked.index(r)] = 1
        x = np.linalg.lstsq(a, np.log([t for *_, t in own]), rcond=None)[0]
        shift = math.log(100) - max(x[: len(keys)])
        levels |= {k: (g, math.exp(v + shift)) for k, v in zip(keys, x)}
        factors |= {r: math.exp(v - shift) for r, v in zip(asked, x[len(keys) :])}
    return levels, factors


def answers(tables_dir):
    rows = duck(tables_dir).execute(PLACES_SQL).fetchall()
    totals: dict[tuple, int] = {}
    for r, i, k, _, value in rows:
        totals[r, i, k] = totals.get((r, i, k), 0) + value
    return rows, {place: t for place, t in totals.items() if t > 0}


def test_several_groups_with_cycles_and_a_frequent_keyword(spark):
    draw = np.random.default_rng(5)
    places = [(r, f"k{k}", float(draw.integers(1, 900))) for r in range(40) for k in draw.integers(0, 25, 4)]
    places += [(r, "everywhere", float(draw.integers(1, 900))) for r in range(40)]
    places += [(r, f"far{r + i}", float(10 + r * i)) for r in range(100, 160) for i in (0, 1)] + [(500, "alone", 7.0)]
    levels, factors = fit_scale(spark.createDataFrame(places, "request_id long, keyword string, total double"))
    expected, expected_factors = direct_fit(places)
    found = {r["keyword"]: (r["group_id"], r["level"]) for r in levels.collect()}
    assert found.keys() == expected.keys() and found["alone"] == (500, pytest.approx(100))
    assert all(found[k] == (g, pytest.approx(level, rel=1e-6)) for k, (g, level) in expected.items())
    assert {r["request_id"]: r["factor"] for r in factors.collect()} == pytest.approx(expected_factors, rel=1e-6)


def test_mixed_requests_gain_no_links_while_they_are_solved(spark, monkeypatch):
    draw = np.random.default_rng(8)
    places = [(r, f"k{k}", float(draw.integers(1, 900))) for r in range(80) for k in draw.choice(80, 5, replace=False)]
    sizes, stage = [], scale.materialize

    def counted(df, name):
        staged = stage(df, name)
        if name == "scale_links":
            sizes.append(staged.count())
        return staged

    monkeypatch.setattr(scale, "materialize", counted)
    levels, _ = fit_scale(spark.createDataFrame(places, "request_id long, keyword string, total double"))
    expected, _ = direct_fit(places)
    assert {r["keyword"]: (r["group_id"], pytest.approx(r["level"], rel=1e-6)) for r in levels.collect()} == expected
    assert sizes == sorted(sizes, reverse=True)


@pytest.mark.parametrize("size", [3.0, 0.0])
def test_closely_knit_networks_settle_in_few_jobs(spark, size):
    draw = np.random.default_rng(4)
    ring = [(i, (i + d) % 120) for i in range(120) for d in (-2, -1, 1, 2)]
    apart = [(i, j) for i in range(200, 206) for j in range(200, 206) if i != j]
    values = draw.normal(size=206) * size
    links = [(f"k{i}", f"k{j}", 1.0, float(values[i] - values[j] + draw.normal() * 1e-17)) for i, j in ring + apart]
    frame = spark.createDataFrame(links, "node string, other string, weight double, gap double")
    spark.sparkContext.setJobGroup("settle", "settle a network")
    try:
        found = {int(r["node"][1:]): r for r in scale.settle(frame).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.keys() == {i for i, _ in ring + apart} and len({r["root"] for r in found.values()}) == 2
    for first, nodes in ((0, range(120)), (200, range(200, 206))):
        assert len({found[i]["root"] for i in nodes}) == 1
        assert [found[i]["value"] - found[first]["value"] for i in nodes] == pytest.approx([values[i] - values[first] for i in nodes], abs=1e-6)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("settle")) < 30


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_answers_on_one_scale(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    rows, totals = answers(path)
    levels, factors = direct_fit([(r, k, t) for (r, _, k), t in totals.items()])
    found = jobs.common_scale(spark, path).collect()
    assert {r["keyword"]: (r["group_id"], pytest.approx(r["level"], rel=1e-6)) for r in found} == levels and len(found) == len(levels)

    expected: dict[tuple, list] = {}
    for r, i, k, ts, value in rows:
        if (r, i, k) in totals:
            expected.setdefault((levels[k][0], k, ts), []).append(value / factors[r])
    series = {(r["group_id"], r["keyword"], r["ts"]): r["interest"] for r in jobs.rescale_and_rank(spark, path).collect()}
    assert series == pytest.approx({key: sum(v) / len(v) for key, v in expected.items()}, rel=1e-6)


@pytest.mark.parametrize("groups", [0, 1, 2, 5, 6, 9, 10, 23])
def test_bridges_link_all_groups_with_fewest_requests(spark, groups):
    levels = [(f"k{g}-{i}", 10 * g, 100.0 - i) for g in range(groups) for i in range(2)]
    plan = comparison.plan_bridge_requests(spark.createDataFrame(levels, "keyword string, group_id long, level double"), "2020-01-01", "2020-12-31").collect()
    assert sorted(r["batch_no"] for r in plan) == list(range(1, math.ceil(max(groups - 1, 0) / 4) + 1))
    linked = {0}
    for row in sorted(plan, key=lambda r: r["batch_no"]):
        assert 2 <= len(set(row["group_ids"])) == len(row["keywords"]) <= 5 and linked & set(row["group_ids"])
        assert row["keywords"] == [f"k{g // 10}-0" for g in row["group_ids"]] and row["start_date"] == dt.date(2020, 1, 1)
        linked |= set(row["group_ids"])
    assert linked == {0} | {10 * g for g in range(groups)}
