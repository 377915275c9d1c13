"""Parameterised variants against DuckDB at sf0.01: slice filters, year-scoped
totals and peaks, the in-year peak scope, and batches of one keyword."""

from __future__ import annotations

import pytest

from searchtide.operators import aggregate
from searchtide.operators import catalog as cat_ops
from searchtide.plans import jobs, reports
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def facts(spark, sf01):
    return jobs.facts(spark, sf01)


def test_slice_with_every_filter(facts, con):
    got = aggregate.slice_trends(facts, year=2020, month=3, keyword="trà sữa mây", category="Ẩm thực_Du lịch")
    sql = (
        "SELECT id, keyword, date, value, trend_type FROM trend_facts WHERE year(date) = 2020 AND month(date) = 3 "
        "AND keyword = 'trà sữa mây' AND trend_type = 'Ẩm thực_Du lịch'"
    )
    assert_same(got, con, sql)
    assert got.count() > 0


def test_slice_by_month_only_skips_null_dates(facts, con):
    sql = "SELECT id, keyword, date, value, trend_type FROM trend_facts WHERE month(date) = 7"
    assert_same(aggregate.slice_trends(facts, month=7), con, sql)


def test_year_scoped_totals(facts, con):
    sql = (
        "SELECT keyword, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts "
        "WHERE date >= DATE '2019-01-01' AND date < DATE '2020-01-01' GROUP BY keyword"
    )
    assert_same(aggregate.keyword_totals(facts, 2019), con, sql)


def test_year_scoped_peak_months(facts, con):
    sql = reports.PEAK_MONTH_ALL_KEYWORDS_SQL.replace(
        "WHERE date IS NOT NULL", "WHERE date >= DATE '2018-01-01' AND date < DATE '2019-01-01'"
    )
    assert_same(reports.peak_month_all_keywords(facts, 2018), con, sql)


def test_peaks_within_the_year(facts, con):
    sql = reports.TOP_KEYWORDS_WITH_PEAK_SQL.replace(
        "FROM trend_facts WHERE date IS NOT NULL GROUP BY 1, 2",
        "FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY 1, 2",
    )
    assert_same(reports.top_keywords_with_peak(facts, 2020, 10, peak_scope="year"), con, sql)


def test_requests_of_one_keyword(spark, sf01, con):
    plan = cat_ops.plan_requests(cat_ops.unpivot_catalog(jobs.catalog(spark, sf01)), "2020-01-01", "2020-12-31", 1)
    sql = cat_ops.PLAN_REQUESTS_SQL.replace("// 5 + 1", "// 1 + 1")
    assert_same(plan, con, sql)
