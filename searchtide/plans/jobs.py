"""Jobs over a directory of tables, one per query.

Every job takes the session and the folder holding the tables as
``<name>.parquet``, runs one query with its usual parameters over the whole
tables, writes the outputs the query is defined to produce (reports, new
table versions, quarantined rows) under a fresh folder of the shared output
location, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.operators import aggregate as agg
from searchtide.operators import catalog as catalog_ops
from searchtide.operators import bursts, curves, dedup, series
from searchtide.operators.ids import max_id
from searchtide.plans import approx, backfill, comparison, loads, programs, reports, sheets
from searchtide.schema import FACT_SCHEMA, LEGACY_COLUMNS, OBSERVATION_SCHEMA, RESPONSE_SCHEMA
from searchtide.session import clears_staging, latest_output, new_output_path, resumable_path
from searchtide.sources import logs
from searchtide.sources.catalog import read_catalog as read_catalog_table
from searchtide.sources.catalog import read_sheet, write_sheet
from searchtide.sources.facts import read_legacy_trends, read_trends, write_table_version
from searchtide.sources.reports import write_report, write_report_by_category, write_rows
from searchtide.streaming import facts as stream_facts
from searchtide.streaming import series as stream_series
from searchtide.streaming.common import read_stream, single_file_glob

REPORT_YEAR = 2020
PRIOR_YEAR = 2019


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's fact table, read with the fact schema."""
    return read_trends(spark, table_path(tables_dir, "trend_facts"))


def stored_facts(spark: SparkSession, tables_dir: str, out: str | None) -> DataFrame:
    """The fact table as earlier loads into ``out`` left it, else the folder's."""
    newest = latest_output(spark, out, "trend_facts") if out else None
    return read_trends(spark, newest) if newest else facts(spark, tables_dir)


def legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's legacy fact table."""
    return read_legacy_trends(spark, table_path(tables_dir, "legacy_facts"))


# Scans and simple aggregates -------------------------------------------------


def read_trend_facts(spark, tables_dir):
    """Every stored fact row, read with the declared fact schema."""
    return facts(spark, tables_dir)


def slice_trends(spark, tables_dir, year=None, month=None, keyword=None, category=None):
    """Fact rows meeting every given filter (all rows when none is given)."""
    return agg.slice_trends(facts(spark, tables_dir), year, month, keyword, category)


def keyword_totals(spark, tables_dir, year=None):
    """Total interest per keyword, all time unless a year is given."""
    return agg.keyword_totals(facts(spark, tables_dir), year)


def keyword_category_totals(spark, tables_dir):
    """Total interest per keyword and category over all dates."""
    return agg.keyword_category_totals(facts(spark, tables_dir))


def keyword_month_totals(spark, tables_dir, year=None):
    """Total interest per keyword and calendar month."""
    return agg.keyword_month_totals(facts(spark, tables_dir), year)


def keyword_year_totals(spark, tables_dir):
    """Total interest per keyword and calendar year."""
    return agg.keyword_year_totals(facts(spark, tables_dir))


def category_month_totals(spark, tables_dir, year=REPORT_YEAR):
    """Total interest per category, keyword and 'MM/yyyy' month of a year."""
    return agg.category_month_totals(facts(spark, tables_dir), year)


def keyword_peak_total(spark, tables_dir, year=REPORT_YEAR):
    """Each keyword's largest monthly total within a year."""
    return agg.keyword_peak_total(facts(spark, tables_dir), year)


def distinct_categories(spark, tables_dir):
    """The categories present in the fact table."""
    return agg.distinct_categories(facts(spark, tables_dir))


def category_keywords(spark, tables_dir):
    """Each category's keywords over all dates."""
    return agg.category_keywords(facts(spark, tables_dir))


def keep_positive(spark, tables_dir):
    """Fact rows with a positive value and a keyword other than NaN."""
    return dedup.keep_positive(facts(spark, tables_dir))


def dedup_keep_first(spark, tables_dir):
    """The fact table without later duplicates of keyword, date and category."""
    return dedup.dedup_keep_first(facts(spark, tables_dir))


def duplicate_key_report(spark, tables_dir):
    """Profile of repeated fact keys and the row each would keep."""
    return dedup.duplicate_key_report(facts(spark, tables_dir))


def keyword_variants(spark, tables_dir):
    """Keywords stored under spellings that differ in case, outer blanks or form."""
    return dedup.keyword_variants(facts(spark, tables_dir))


def unify_spellings(spark, tables_dir, out=None):
    """The fact table with one spelling per keyword, and the spellings replaced."""
    path = new_output_path(spark, "unify_spellings", out)
    stored = facts(spark, tables_dir)
    replaced = write_rows(dedup.replaced_spellings(stored), f"{path}/replaced_spellings")
    return write_table_version(dedup.unify_spellings(stored, replaced, dedup.first_rows_by_year), f"{path}/trend_facts")


def compact_trend_facts(spark, tables_dir, out=None):
    """Write the fact table keeping only the first row per key, to a new location.

    The restart step for a load that stopped between append and dedup; the
    output is partitioned by year and its re-read is returned.
    """
    path = new_output_path(spark, "compact_trend_facts", out)
    return write_table_version(dedup.first_rows_by_year(facts(spark, tables_dir)), f"{path}/trend_facts")


# Reports ---------------------------------------------------------------------


def top_keywords(spark, tables_dir, n=10, out=None):
    """All-time keyword ranking, written as a report table."""
    path = new_output_path(spark, "top_keywords", out)
    return write_report(reports.top_keywords(facts(spark, tables_dir), n), f"{path}/top_keywords", order=["stt"])


def top_keyword_categories(spark, tables_dir, n=10, out=None):
    """All-time (keyword, category) ranking, written as a report table."""
    path = new_output_path(spark, "top_keyword_categories", out)
    return write_report(
        reports.top_keyword_categories(facts(spark, tables_dir), n), f"{path}/top_keyword_categories", order=["stt"]
    )


def top_keywords_with_peak(spark, tables_dir, year=REPORT_YEAR, n=10, peak_scope="all", out=None):
    """The flagship report: a year's top keywords and their peak months."""
    path = new_output_path(spark, "top_keywords_with_peak", out)
    rep = reports.top_keywords_with_peak(facts(spark, tables_dir), year, n, peak_scope)
    return write_report(rep, f"{path}/top_ten", order=["stt"])


def monthly_matrix(spark, tables_dir, year=REPORT_YEAR, out=None):
    """Per category keyword-by-month matrix, one output per category."""
    path = new_output_path(spark, "monthly_matrix", out)
    return write_report_by_category(reports.monthly_matrix(facts(spark, tables_dir), year), f"{path}/monthly_matrix")


def category_month_matrix(spark, tables_dir, year=REPORT_YEAR):
    """Per category keyword-by-month matrix of the category's own sums."""
    return reports.category_month_matrix(facts(spark, tables_dir), year)


def pivot_month_sums(spark, tables_dir, year=REPORT_YEAR):
    """Keyword by twelve month sums of one year."""
    return reports.pivot_month_sums(facts(spark, tables_dir), year)


def top_chart_data(spark, tables_dir, year=REPORT_YEAR, n=5, pad=200):
    """Ranking and padded axis bounds of the top-n chart."""
    return reports.top_chart_data(facts(spark, tables_dir), year, n, pad)


def compare_years(spark, tables_dir, year_a=REPORT_YEAR, year_b=PRIOR_YEAR, n=5, out=None):
    """Two years' top keywords side by side, written as a report table."""
    path = new_output_path(spark, "compare_years", out)
    return write_report(
        reports.compare_years(facts(spark, tables_dir), year_a, year_b, n), f"{path}/compare_years", order=["stt"]
    )


def top_keywords_all_peaks(spark, tables_dir, year=REPORT_YEAR, n=10):
    """A year's top keywords with every tied peak month."""
    return reports.top_keywords_all_peaks(facts(spark, tables_dir), year, n)


def top_keywords_each_year(spark, tables_dir, n=10):
    """Every year's top keywords in one run."""
    return reports.top_keywords_each_year(facts(spark, tables_dir), n)


def top_keywords_per_category(spark, tables_dir, year=REPORT_YEAR, n=10):
    """Each category's own top keywords of a year."""
    return reports.top_keywords_per_category(facts(spark, tables_dir), year, n)


def peak_month_all_keywords(spark, tables_dir, year=None):
    """One peak month per keyword."""
    return reports.peak_month_all_keywords(facts(spark, tables_dir), year)


def peak_months_with_ties(spark, tables_dir, year=REPORT_YEAR):
    """Every month tied for a keyword's peak within a year."""
    return reports.peak_months_tied(facts(spark, tables_dir), year)


def keyword_growth(spark, tables_dir):
    """Year-over-year change of every keyword's total."""
    return reports.keyword_growth(facts(spark, tables_dir))


def monthly_mean_matrix(spark, tables_dir, year=REPORT_YEAR):
    """Keyword by month of the mean per-category monthly sum."""
    return reports.monthly_mean_matrix(facts(spark, tables_dir), year)


# Catalog, request log and archive -------------------------------------------

LOAD_START = "2020-01-01"
LOAD_END = "2020-12-31"
# Ranges of successive loads; the last one overlaps the one before.
LOAD_RANGES = (("2019-01-01", "2019-12-31"), ("2020-01-01", "2020-12-31"), ("2020-07-01", "2021-06-30"))


def catalog(spark, tables_dir):
    """The folder's wide keyword catalog."""

    return read_catalog_table(spark, table_path(tables_dir, "keyword_catalog"))


def requests(spark, tables_dir):
    """The folder's request log."""

    return logs.read_requests(spark, table_path(tables_dir, "fetch_requests"))


def responses(spark, tables_dir):
    """The folder's logged answers."""

    return logs.read_responses(spark, table_path(tables_dir, "fetch_responses"))


def observations(spark, tables_dir):
    """The folder's archive of collected series."""

    return logs.read_observations(spark, table_path(tables_dir, "observations"))


def read_catalog(spark, tables_dir):
    """The wide catalog, every cell as text, columns tied to their headers."""
    return catalog(spark, tables_dir)


def unpivot_catalog(spark, tables_dir):
    """(trend_type, category_no, row_no, keyword) per non-null catalog cell."""
    return catalog_ops.unpivot_catalog(catalog(spark, tables_dir))


def complete_catalog_rows(spark, tables_dir):
    """Catalog rows with a keyword in every category column."""
    return catalog_ops.complete_catalog_rows(catalog(spark, tables_dir))


def plan_requests(spark, tables_dir, start=LOAD_START, end=LOAD_END, batch_size=5):
    """Fetch requests of ``batch_size`` keywords per category, in catalog order."""
    return catalog_ops.plan_requests(catalog_ops.unpivot_catalog(catalog(spark, tables_dir)), start, end, batch_size)


def plan_backfill(spark, tables_dir, start="2019-01-01", end="2020-12-31"):
    """Months each catalog keyword lacks in the fact table, as requests to send."""
    return backfill.plan_backfill(catalog_ops.unpivot_catalog(catalog(spark, tables_dir)), facts(spark, tables_dir), start, end)


def shared_keywords(spark, tables_dir):
    """Keywords the catalog lists under more than one category."""
    return catalog_ops.shared_keywords(catalog_ops.unpivot_catalog(catalog(spark, tables_dir)))


def catalog_coverage(spark, tables_dir, start=LOAD_START, end=LOAD_END):
    """Archived points per catalog cell in a range; 0 exposes missing series."""
    return catalog_ops.catalog_coverage(catalog_ops.unpivot_catalog(catalog(spark, tables_dir)), observations(spark, tables_dir), start, end)


def select_series(spark, tables_dir):
    """Archived points of every logged request's keywords and timeframe."""
    return series.select_series(requests(spark, tables_dir), observations(spark, tables_dir))


def melt_responses(spark, tables_dir):
    """Logged answers as one row per request, keyword position and time."""
    return series.melt_responses(requests(spark, tables_dir), responses(spark, tables_dir))


def conform_trends(spark, tables_dir, sanitize=True, out=None):
    """Answered points shaped as fact rows; misfit keywords quarantined."""
    path = new_output_path(spark, "conform_trends", out)
    accepted, rejected = loads.conform_answers(requests(spark, tables_dir), responses(spark, tables_dir), sanitize)
    write_rows(rejected, f"{path}/quarantine")
    return accepted


def category_series(spark, tables_dir, start=LOAD_START, end=LOAD_END):
    """Every category's batched series of one timeframe, one value per cell."""
    return series.category_series(requests(spark, tables_dir), responses(spark, tables_dir), start, end)


def category_series_sheets(spark, tables_dir, start=LOAD_START, end=LOAD_END, out=None):
    """Wide tables per category, a column per keyword; returns where each keyword stands."""
    path = new_output_path(spark, "category_series_sheets", out)
    return sheets.write_category_sheets(requests(spark, tables_dir), responses(spark, tables_dir), start, end, path)


def empty_requests(spark, tables_dir):
    """Requests without answers, and whether a later identical one was answered."""
    return series.empty_requests(requests(spark, tables_dir), responses(spark, tables_dir))


@clears_staging
def common_scale(spark, tables_dir, start=LOAD_START, end=LOAD_END, out=None):
    """Keywords of different requests on one scale, through those they share."""
    path = new_output_path(spark, "common_scale", out)
    levels = comparison.common_scale(requests(spark, tables_dir), responses(spark, tables_dir), start, end)
    return write_rows(levels, f"{path}/levels")


@clears_staging
def rescale_and_rank(spark, tables_dir, start=LOAD_START, end=LOAD_END, n=10, out=None):
    """Series that compare across requests, and each group's top keywords."""
    path = new_output_path(spark, "rescale_and_rank", out)
    series_ = comparison.rescaled_series(requests(spark, tables_dir), responses(spark, tables_dir), start, end)
    written = write_rows(series_, f"{path}/series")
    write_rows(comparison.top_keywords_of_groups(written, n), f"{path}/top_keywords")
    return written


def plan_bridge_requests(spark, tables_dir, start=LOAD_START, end=LOAD_END):
    """The fewest further requests that put all keywords on one scale."""
    return comparison.plan_bridge_requests(common_scale(spark, tables_dir, start, end), start, end)


def interest_bursts(spark, tables_dir, start="1900-01-01", end="2999-12-31"):
    """Periods in which each keyword was clearly above its usual interest."""
    return bursts.interest_bursts(series.series_points(observations(spark, tables_dir), start, end))


def forecast_interest(spark, tables_dir, year=2021):
    """Expected interest of every keyword in each month of a coming year."""
    points = series.series_points(observations(spark, tables_dir), f"{year - 3}-01-01", f"{year - 1}-12-31")
    return curves.forecast_interest(points, year)


@clears_staging
def related_keywords(spark, tables_dir, first_year=2017, years=5, out=None):
    """For every keyword, those whose interest rises and falls with it."""
    path = new_output_path(spark, "related_keywords", out)
    points = series.series_points(observations(spark, tables_dir), f"{first_year}-01-01", f"{first_year + years - 1}-12-31")
    return write_rows(curves.related_keywords(points, first_year, years), f"{path}/related_keywords")


def observation_conflicts(spark, tables_dir):
    """Archived points held more than once, and how their values differ."""
    return dedup.observation_conflicts(observations(spark, tables_dir))


# Loads -------------------------------------------------------------------------


@clears_staging
def load_incremental(spark, tables_dir, start=LOAD_START, end=LOAD_END, out=None):
    """Append a range of catalog series and keep the first row per key.

    Loads with the same ``out`` build on each other; every load writes a new
    version of the table, so none overwrites what it reads.
    """
    path = new_output_path(spark, "load_incremental", out)
    table, rejected = loads.load_incremental(
        catalog(spark, tables_dir), observations(spark, tables_dir), stored_facts(spark, tables_dir, out), start, end,
        keep=dedup.first_rows_by_year,
    )
    write_rows(rejected, f"{path}/quarantine")
    return write_table_version(table, f"{path}/trend_facts")


@clears_staging
def accumulate_loads(spark, tables_dir, ranges=LOAD_RANGES, year=REPORT_YEAR, out=None):
    """Build a fact table from nothing, range by range, then report from it.

    Each run goes on from the newest table under ``out``, so stored rows keep
    their ids and values, and calling this again adds nothing.
    """
    place = resumable_path(spark, "accumulate_loads", out)
    for start, end in ranges:
        newest = latest_output(spark, place, "trend_facts")
        table = read_trends(spark, newest) if newest else spark.createDataFrame([], FACT_SCHEMA)
        path = new_output_path(spark, "accumulate_loads", place)
        # Every stored version is free of duplicates, so only new keys are added.
        table, rejected = loads.load_incremental(
            catalog(spark, tables_dir), observations(spark, tables_dir), table, start, end, assume_clean=True
        )
        write_rows(rejected, f"{path}/quarantine")
        table = write_table_version(table, f"{path}/trend_facts")
    write_report(reports.top_keywords_with_peak(table, year), f"{path}/top_keywords_with_peak", order=["stt"])
    return table


@clears_staging
def refresh_stored_keywords(spark, tables_dir, start="2021-01-01", end="2021-12-31", out=None):
    """Load a new period for every keyword the fact table holds; the added rows.

    The table's own categories and keywords become the catalog of the load.
    """
    path = new_output_path(spark, "refresh_stored_keywords", out)
    stored = stored_facts(spark, tables_dir, out)
    write_sheet(catalog_ops.keyword_sheet(stored), f"{path}/keyword_sheet")
    table, rejected = loads.load_incremental(
        read_sheet(spark, f"{path}/keyword_sheet"), observations(spark, tables_dir), stored, start, end,
        keep=dedup.first_rows_by_year,
    )
    write_rows(rejected, f"{path}/quarantine")
    return write_table_version(table, f"{path}/trend_facts").where(F.col("id") > max_id(stored))


@clears_staging
def load_full(spark, tables_dir, start=LOAD_START, end=LOAD_END, out=None):
    """Replace the fact table with a range of every catalog keyword's series."""
    path = new_output_path(spark, "load_full", out)
    rows, rejected = loads.load_full(catalog(spark, tables_dir), observations(spark, tables_dir), start, end)
    write_rows(rejected, f"{path}/quarantine")
    return write_table_version(rows, f"{path}/trend_facts")


@clears_staging
def load_positive(spark, tables_dir, start=LOAD_START, end=LOAD_END, out=None):
    """The older loader's appended rows; the legacy table gets a new version."""
    path = new_output_path(spark, "load_positive", out)
    old = legacy(spark, tables_dir)
    new = loads.load_positive(catalog(spark, tables_dir), observations(spark, tables_dir), old, start, end)
    written = write_rows(new, f"{path}/appended")
    write_table_version(old.unionByName(written), f"{path}/legacy_facts", LEGACY_COLUMNS)
    return written


@clears_staging
def load_from_responses(spark, tables_dir, out=None):
    """Load logged answers into the fact table, first stored row winning."""
    path = new_output_path(spark, "load_from_responses", out)
    table, rejected = loads.load_from_responses(
        requests(spark, tables_dir), responses(spark, tables_dir), stored_facts(spark, tables_dir, out),
        keep=dedup.first_rows_by_year,
    )
    write_rows(rejected, f"{path}/quarantine")
    return write_table_version(table, f"{path}/trend_facts")


def clean_legacy_keywords(spark, tables_dir):
    """Legacy rows with plain keywords and unpadded categories."""
    return loads.clean_legacy_keywords(legacy(spark, tables_dir))


def migrate_legacy_facts(spark, tables_dir, out=None):
    """Merge the legacy table into the fact table, written to a new location."""
    path = new_output_path(spark, "migrate_legacy_facts", out)
    merged = loads.migrate_legacy_facts(legacy(spark, tables_dir), facts(spark, tables_dir), dedup.first_rows_by_year)
    return write_table_version(merged, f"{path}/trend_facts")


# Programs -----------------------------------------------------------------------


@clears_staging
def refresh_and_report(spark, tables_dir, start=LOAD_START, end=LOAD_END, year=REPORT_YEAR, out=None):
    """Incremental load, then the five reports of the menu program."""
    path = new_output_path(spark, "refresh_and_report", out)
    return programs.refresh_and_report(
        spark, catalog(spark, tables_dir), observations(spark, tables_dir), facts(spark, tables_dir),
        start, end, year, path,
    )


@clears_staging
def stage2_reload_and_rank(spark, tables_dir, start=LOAD_START, end=LOAD_END, n=10, out=None):
    """Full reload of one range, then the (keyword, category) ranking."""
    path = new_output_path(spark, "stage2_reload_and_rank", out)
    return programs.stage2_reload_and_rank(catalog(spark, tables_dir), observations(spark, tables_dir), start, end, path, n)


@clears_staging
def stage3_reload_and_reports(spark, tables_dir, start="2019-01-01", end="2020-12-31", year=REPORT_YEAR, out=None):
    """Two-year full reload, monthly matrix, and both years' chart data."""
    path = new_output_path(spark, "stage3_reload_and_reports", out)
    return programs.stage3_reload_and_reports(
        catalog(spark, tables_dir), observations(spark, tables_dir), start, end, year, path
    )


@clears_staging
def tied_peak_reports(spark, tables_dir, year=REPORT_YEAR, n=5, out=None):
    """Mean matrix of a year and both years' top-n with tied peak months."""
    path = new_output_path(spark, "tied_peak_reports", out)
    return programs.tied_peak_reports(facts(spark, tables_dir), year, path, n)


@clears_staging
def legacy_refresh_top_ten(spark, tables_dir, start=LOAD_START, end=LOAD_END, out=None):
    """Append positive values to the legacy table, then rank all its keywords."""
    path = new_output_path(spark, "legacy_refresh_top_ten", out)
    return programs.legacy_refresh_top_ten(
        catalog(spark, tables_dir), observations(spark, tables_dir), legacy(spark, tables_dir), start, end, path
    )


def approx_top_keywords(spark, tables_dir, n=10):
    """All-time top keywords, found without totalling every keyword."""
    return approx.approx_top_keywords(facts(spark, tables_dir), n)


# Streams --------------------------------------------------------------------


def _stream_of(spark, tables_dir, name, schema):
    return read_stream(spark, single_file_glob(table_path(tables_dir, name)), schema)


def stream_dedup_facts(spark, tables_dir, out=None):
    """Stream the fact table and keep its deduplicated version current."""

    path = resumable_path(spark, "stream_dedup_facts", out)
    stream = _stream_of(spark, tables_dir, "trend_facts", FACT_SCHEMA)
    return stream_facts.stream_dedup_facts(spark, stream, f"{path}/result", f"{path}/checkpoint")


def stream_keyword_month_totals(spark, tables_dir, out=None):
    """Stream the fact table and keep keyword-month totals current."""

    path = resumable_path(spark, "stream_keyword_month_totals", out)
    stream = _stream_of(spark, tables_dir, "trend_facts", FACT_SCHEMA)
    return stream_facts.stream_keyword_month_totals(spark, stream, f"{path}/result", f"{path}/checkpoint")


def stream_melt_responses(spark, tables_dir, out=None):
    """Stream service answers and append their long rows."""

    path = resumable_path(spark, "stream_melt_responses", out)
    answers = _stream_of(spark, tables_dir, "fetch_responses", RESPONSE_SCHEMA)
    return stream_series.stream_melt_responses(
        spark, requests(spark, tables_dir), answers, f"{path}/result", f"{path}/checkpoint"
    )


def stream_load_incremental(spark, tables_dir, start=LOAD_START, end=LOAD_END, out=None):
    """Stream collected points and append rows for keys not yet stored."""

    path = resumable_path(spark, "stream_load_incremental", out)
    obs = _stream_of(spark, tables_dir, "observations", OBSERVATION_SCHEMA)
    cells = catalog_ops.unpivot_catalog(catalog(spark, tables_dir))
    return stream_series.stream_load_incremental(
        spark, cells, facts(spark, tables_dir), obs, start, end, f"{path}/result", f"{path}/checkpoint"
    )
