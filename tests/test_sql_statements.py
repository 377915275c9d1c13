"""Every query with a SQL statement of its result matches DuckDB at sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from searchtide.operators import aggregate, catalog, dedup, series
from searchtide.plans import backfill, jobs, loads, programs, reports
from tests.compare import assert_same, duck

CASES = {
    "read_trend_facts": (jobs.read_trend_facts, aggregate.READ_TREND_FACTS_SQL),
    "slice_trends": (jobs.slice_trends, aggregate.SLICE_TRENDS_SQL),
    "keyword_totals": (jobs.keyword_totals, aggregate.KEYWORD_TOTALS_SQL),
    "keyword_category_totals": (jobs.keyword_category_totals, aggregate.KEYWORD_CATEGORY_TOTALS_SQL),
    "keyword_month_totals": (jobs.keyword_month_totals, aggregate.KEYWORD_MONTH_TOTALS_SQL),
    "keyword_year_totals": (jobs.keyword_year_totals, aggregate.KEYWORD_YEAR_TOTALS_SQL),
    "category_month_totals": (jobs.category_month_totals, aggregate.CATEGORY_MONTH_TOTALS_SQL),
    "keyword_peak_total": (jobs.keyword_peak_total, aggregate.KEYWORD_PEAK_TOTAL_SQL),
    "distinct_categories": (jobs.distinct_categories, aggregate.DISTINCT_CATEGORIES_SQL),
    "category_keywords": (jobs.category_keywords, aggregate.CATEGORY_KEYWORDS_SQL),
    "keep_positive": (jobs.keep_positive, dedup.KEEP_POSITIVE_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first, dedup.DEDUP_KEEP_FIRST_SQL),
    "compact_trend_facts": (jobs.compact_trend_facts, loads.COMPACT_TREND_FACTS_SQL),
    "unify_spellings": (jobs.unify_spellings, dedup.UNIFY_SPELLINGS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, dedup.DUPLICATE_KEY_REPORT_SQL),
    "observation_conflicts": (jobs.observation_conflicts, dedup.OBSERVATION_CONFLICTS_SQL),
    "keyword_variants": (jobs.keyword_variants, dedup.KEYWORD_VARIANTS_SQL),
    "top_keywords": (jobs.top_keywords, reports.TOP_KEYWORDS_SQL),
    "top_keyword_categories": (jobs.top_keyword_categories, reports.TOP_KEYWORD_CATEGORIES_SQL),
    "top_keywords_with_peak": (jobs.top_keywords_with_peak, reports.TOP_KEYWORDS_WITH_PEAK_SQL),
    "monthly_matrix": (jobs.monthly_matrix, reports.MONTHLY_MATRIX_SQL),
    "category_month_matrix": (jobs.category_month_matrix, reports.CATEGORY_MONTH_MATRIX_SQL),
    "pivot_month_sums": (jobs.pivot_month_sums, reports.PIVOT_MONTH_SUMS_SQL),
    "top_chart_data": (jobs.top_chart_data, reports.TOP_CHART_DATA_SQL),
    "compare_years": (jobs.compare_years, reports.COMPARE_YEARS_SQL),
    "top_keywords_all_peaks": (jobs.top_keywords_all_peaks, reports.TOP_KEYWORDS_ALL_PEAKS_SQL),
    "top_keywords_each_year": (jobs.top_keywords_each_year, reports.TOP_KEYWORDS_EACH_YEAR_SQL),
    "top_keywords_per_category": (jobs.top_keywords_per_category, reports.TOP_KEYWORDS_PER_CATEGORY_SQL),
    "peak_month_all_keywords": (jobs.peak_month_all_keywords, reports.PEAK_MONTH_ALL_KEYWORDS_SQL),
    "peak_months_with_ties": (jobs.peak_months_with_ties, reports.PEAK_MONTHS_WITH_TIES_SQL),
    "monthly_mean_matrix": (jobs.monthly_mean_matrix, reports.MONTHLY_MEAN_MATRIX_SQL),
    "keyword_growth": (jobs.keyword_growth, reports.KEYWORD_GROWTH_SQL),
    "approx_top_keywords": (jobs.approx_top_keywords, reports.TOP_KEYWORDS_SQL),
    "read_catalog": (jobs.read_catalog, catalog.READ_CATALOG_SQL),
    "unpivot_catalog": (jobs.unpivot_catalog, catalog.UNPIVOT_CATALOG_SQL),
    "complete_catalog_rows": (jobs.complete_catalog_rows, catalog.COMPLETE_CATALOG_ROWS_SQL),
    "plan_requests": (jobs.plan_requests, catalog.PLAN_REQUESTS_SQL),
    "shared_keywords": (jobs.shared_keywords, catalog.SHARED_KEYWORDS_SQL),
    "catalog_coverage": (jobs.catalog_coverage, catalog.CATALOG_COVERAGE_SQL),
    "select_series": (jobs.select_series, series.SELECT_SERIES_SQL),
    "melt_responses": (jobs.melt_responses, series.MELT_RESPONSES_SQL),
    "conform_trends": (jobs.conform_trends, series.CONFORM_TRENDS_SQL),
    "category_series": (jobs.category_series, series.CATEGORY_SERIES_SQL),
    "empty_requests": (jobs.empty_requests, series.EMPTY_REQUESTS_SQL),
    "clean_legacy_keywords": (jobs.clean_legacy_keywords, loads.CLEAN_LEGACY_KEYWORDS_SQL),
    "migrate_legacy_facts": (jobs.migrate_legacy_facts, loads.MIGRATE_LEGACY_FACTS_SQL),
    "load_full": (jobs.load_full, loads.LOAD_FULL_SQL),
    "load_incremental": (jobs.load_incremental, loads.LOAD_INCREMENTAL_SQL),
    "accumulate_loads": (jobs.accumulate_loads, loads.ACCUMULATE_LOADS_SQL),
    "refresh_stored_keywords": (jobs.refresh_stored_keywords, loads.REFRESH_STORED_KEYWORDS_SQL),
    "plan_backfill": (jobs.plan_backfill, backfill.PLAN_BACKFILL_SQL),
    "load_positive": (jobs.load_positive, loads.LOAD_POSITIVE_SQL),
    "load_from_responses": (jobs.load_from_responses, loads.LOAD_FROM_RESPONSES_SQL),
    "stage2_reload_and_rank": (jobs.stage2_reload_and_rank, programs.STAGE2_RELOAD_AND_RANK_SQL),
    "stage3_reload_and_reports": (jobs.stage3_reload_and_reports, programs.STAGE3_RELOAD_AND_REPORTS_SQL),
    "tied_peak_reports": (jobs.tied_peak_reports, programs.TIED_PEAK_REPORTS_SQL),
    "legacy_refresh_top_ten": (jobs.legacy_refresh_top_ten, programs.LEGACY_REFRESH_TOP_TEN_SQL),
    "refresh_and_report": (jobs.refresh_and_report, programs.REFRESH_AND_REPORT_SQL),
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, sf01, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, odd_con, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_con, sql)
