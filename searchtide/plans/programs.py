"""Multi-report programs as batch jobs: load, then write their reports.

Each program writes its table version and reports under one output folder
and reads the loaded table back from its committed files before reporting,
so the reports never recompute the load. Programs with several reports sum
the table by month once and derive every report from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.operators.aggregate import monthly_facts
from searchtide.operators.dedup import first_rows_by_year
from searchtide.operators.ranking import ranked, total_order
from searchtide.plans import loads, reports
from searchtide.sources.facts import write_table_version
from searchtide.sources.reports import write_report, write_report_by_category, write_rows
from searchtide.schema import LEGACY_COLUMNS
from searchtide.session import materialize


def _quarantine(rejected: DataFrame, path: str) -> None:
    write_rows(rejected, f"{path}/quarantine")


def refresh_and_report(spark: SparkSession, catalog: DataFrame, observations: DataFrame, existing: DataFrame,
                       start, end, year, path: str) -> DataFrame:
    """The menu program in one batch.

    Loads the range incrementally into a new table version, then writes the
    top-ten report, the monthly matrix (one output per category), the chart
    data of ``year`` and the year before, and the two-year comparison.
    Returns (report, row_count) for every report written.
    """
    table, rejected = loads.load_incremental(catalog, observations, existing, start, end, keep=first_rows_by_year)
    _quarantine(rejected, path)
    facts = materialize(monthly_facts(write_table_version(table, f"{path}/trend_facts")), "monthly_facts")
    written = {
        "top_ten": write_report(reports.top_keywords_with_peak(facts, year, 10), f"{path}/top_ten", order=["stt"]),
        "monthly_matrix": write_report_by_category(reports.monthly_matrix(facts, year), f"{path}/monthly_matrix"),
        "chart_year": write_report(reports.top_chart_data(facts, year, 5), f"{path}/chart_year", order=["stt"]),
        "chart_prior_year": write_report(
            reports.top_chart_data(facts, int(year) - 1, 5), f"{path}/chart_prior_year", order=["stt"]
        ),
        "compare_years": write_report(
            reports.compare_years(facts, year, int(year) - 1, 5), f"{path}/compare_years", order=["stt"]
        ),
    }
    counts = None
    for name, df in written.items():
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def stage2_reload_and_rank(catalog: DataFrame, observations: DataFrame, start, end, path: str, n: int = 10) -> DataFrame:
    """Reload one range into an empty table, then rank (keyword, category) pairs."""
    rows, rejected = loads.load_full(catalog, observations, start, end)
    _quarantine(rejected, path)
    facts = write_table_version(rows, f"{path}/trend_facts")
    return write_report(reports.top_keyword_categories(facts, n), f"{path}/top_keyword_categories", order=["stt"])


def stage3_reload_and_reports(catalog: DataFrame, observations: DataFrame, start, end, year, path: str,
                              n: int = 5, pad: int = 200) -> DataFrame:
    """Reload a two-year range, write the monthly matrix, return both years' chart data."""
    rows, rejected = loads.load_full(catalog, observations, start, end)
    _quarantine(rejected, path)
    facts = materialize(monthly_facts(write_table_version(rows, f"{path}/trend_facts")), "monthly_facts")
    write_report_by_category(reports.monthly_matrix(facts, year), f"{path}/monthly_matrix")
    charts = [
        reports.top_chart_data(facts, y, n, pad).select(F.lit(int(y)).alias("year"), "*")
        for y in (int(year), int(year) - 1)
    ]
    return write_report(charts[0].unionByName(charts[1]), f"{path}/chart_data", order=["year", "stt"])


def tied_peak_reports(facts: DataFrame, year, path: str, n: int = 5) -> DataFrame:
    """The later stage-three program: mean matrix of a year, and both years'
    top-n with every tied peak month (stt restarting per year)."""
    facts = materialize(monthly_facts(facts), "monthly_facts")
    write_rows(reports.monthly_mean_matrix(facts, year), f"{path}/monthly_mean_matrix")
    parts = [
        reports.top_keywords_all_peaks(facts, y, n).select(F.lit(int(y)).alias("year"), "*")
        for y in (int(year), int(year) - 1)
    ]
    return write_report(parts[0].unionByName(parts[1]), f"{path}/top_all_peaks", order=["year", "stt"])


def legacy_refresh_top_ten(catalog: DataFrame, observations: DataFrame, legacy: DataFrame, start, end,
                           path: str, n: int = 10) -> DataFrame:
    """The older program: append positive values to the legacy table, then
    rank all of its keywords, old and new, by total over all dates."""
    new = loads.load_positive(catalog, observations, legacy, start, end)
    table = write_table_version(legacy.select(*LEGACY_COLUMNS).unionByName(new), f"{path}/legacy_facts", LEGACY_COLUMNS)
    cleaned = loads.clean_legacy_keywords(table)
    totals = cleaned.groupBy("keyword").agg(F.sum(F.col("value").cast("bigint")).alias("total"))
    return write_report(ranked(totals, n, total_order("total", "keyword"), ["keyword", "total"]), f"{path}/top_ten", order=["stt"])


# SQL stating each result (DuckDB, tables registered under their names) ----------------


def _over(report_sql: str, table_sql: str, name: str = "trend_facts") -> str:
    """A report's SQL evaluated over another table's SQL instead of ``name``."""
    return report_sql.replace(f"FROM {name}", f"FROM ({table_sql})")


def _stage2_sql() -> str:
    from searchtide.plans.loads import LOAD_FULL_SQL

    return _over(reports.TOP_KEYWORD_CATEGORIES_SQL, LOAD_FULL_SQL)


def _stage3_sql() -> str:
    from searchtide.plans.loads import _new_rows_sql

    loaded = _new_rows_sql("2019-01-01", "2020-12-31", "0")
    y2020 = _over(reports.TOP_CHART_DATA_SQL, loaded)
    y2019 = _prior_year(y2020)
    return f"SELECT 2020 AS year, * FROM ({y2020}) UNION ALL SELECT 2019 AS year, * FROM ({y2019})"


def _tied_sql() -> str:
    top5 = reports.TOP_KEYWORDS_ALL_PEAKS_SQL.replace("LIMIT 10", "LIMIT 5")
    y2019 = _prior_year(top5)
    return f"SELECT 2020 AS year, * FROM ({top5}) UNION ALL SELECT 2019 AS year, * FROM ({y2019})"


def _legacy_top_sql() -> str:
    from searchtide.plans.loads import LOAD_POSITIVE_SQL, _clean_legacy_sql

    table = f"SELECT id, date, keyword, value, trend_type FROM legacy_facts UNION ALL {LOAD_POSITIVE_SQL}"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, keyword) AS INT) AS stt, keyword, total FROM (
  SELECT {_clean_legacy_sql('keyword')} AS keyword, CAST(SUM(value) AS BIGINT) AS total FROM ({table}) GROUP BY 1)
ORDER BY total DESC NULLS LAST, keyword LIMIT 10
"""


def _prior_year(sql: str) -> str:
    """The same report SQL one year earlier (2020 -> 2019)."""
    return sql.replace("2020-01-01", "2019-01-01").replace("2021-01-01", "2020-01-01")


def _refresh_sql() -> str:
    from searchtide.plans.loads import LOAD_INCREMENTAL_SQL

    parts = {
        "top_ten": reports.TOP_KEYWORDS_WITH_PEAK_SQL,
        "monthly_matrix": reports.MONTHLY_MATRIX_SQL,
        "chart_year": reports.TOP_CHART_DATA_SQL,
        "chart_prior_year": _prior_year(reports.TOP_CHART_DATA_SQL),
        "compare_years": reports.COMPARE_YEARS_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({_over(sql, LOAD_INCREMENTAL_SQL)})"
        for name, sql in parts.items()
    )


STAGE2_RELOAD_AND_RANK_SQL = _stage2_sql()
STAGE3_RELOAD_AND_REPORTS_SQL = _stage3_sql()
TIED_PEAK_REPORTS_SQL = _tied_sql()
LEGACY_REFRESH_TOP_TEN_SQL = _legacy_top_sql()
REFRESH_AND_REPORT_SQL = _refresh_sql()
