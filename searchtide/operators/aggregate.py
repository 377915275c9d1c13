"""Filters and aggregates over fact rows.

Every aggregate is a hash aggregate with a partial (map-side) phase, so a
hot keyword is combined inside each task before the shuffle and never lands
whole in one task. Sums of ``value`` are BIGINT; a group whose values are
all null sums to null.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import month_label, month_start, year_range

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def slice_trends(df: DataFrame, year=None, month=None, keyword=None, category=None) -> DataFrame:
    """Rows meeting every given filter; no filter returns every row.

    The year becomes a date range so that it reaches the Parquet scan; a
    null date never meets a year or month filter.
    """
    if year is not None:
        df = in_year(df, year)
    cond = F.lit(True)
    if month is not None:
        cond = cond & (F.month("date") == F.lit(int(month)))
    if keyword is not None:
        cond = cond & (F.col("keyword") == F.lit(keyword))
    if category is not None:
        cond = cond & (F.col("trend_type") == F.lit(category))
    return df if (month, keyword, category) == (None,) * 3 else df.filter(cond)


def in_year(df: DataFrame, year) -> DataFrame:
    """Rows dated in calendar ``year``.

    The date range reaches the scan as pushed filters (row-group pruning);
    when the table carries the ``year`` partition column of tables written
    by this library, the equality on it prunes whole directories too.
    """
    cond = year_range("date", year)
    if "year" in df.columns:
        cond = cond & (F.col("year") == F.lit(int(year)))
    return df.filter(cond)


def in_years(df: DataFrame, years) -> DataFrame:
    """Rows dated in any of the calendar ``years``, filtered as by in_year."""
    cond = reduce(or_, (year_range("date", y) for y in years))
    if "year" in df.columns:
        cond = cond & F.col("year").isin([int(y) for y in years])
    return df.filter(cond)


def monthly_facts(df: DataFrame) -> DataFrame:
    """The facts summed per category, keyword and month, as a fact table.

    ``date`` is the month's first day (null stays null) and ``value`` the sum,
    so every report that sums by month or year gives the same result on this
    much smaller table. Programs that write several reports scan the facts
    once for it.
    """
    return df.groupBy("keyword", month_start("date").alias("date"), "trend_type").agg(
        F.sum(F.col("value").cast("bigint")).alias("value")
    )


def _sum_value():
    return F.sum(F.col("value").cast("bigint")).alias("total")


def keyword_totals(df: DataFrame, year=None) -> DataFrame:
    """Total interest per keyword across categories: all time, or one year."""
    src = df if year is None else in_year(df, year)
    return src.groupBy("keyword").agg(_sum_value())


def keyword_category_totals(df: DataFrame) -> DataFrame:
    """Total per (keyword, trend_type) over all dates; null trend_type is a group."""
    return df.groupBy("keyword", "trend_type").agg(_sum_value())


def keyword_month_totals(df: DataFrame, year=None) -> DataFrame:
    """Total per keyword and calendar month (first day of month), across categories."""
    src = df.filter(F.col("date").isNotNull()) if year is None else in_year(df, year)
    return src.groupBy("keyword", month_start("date").alias("month")).agg(_sum_value())


def keyword_year_totals(df: DataFrame) -> DataFrame:
    """Total per keyword and calendar year, every year at once; null dates left out."""
    return (
        df.filter(F.col("date").isNotNull())
        .groupBy("keyword", F.year("date").alias("year"))
        .agg(_sum_value())
    )


def category_month_totals(df: DataFrame, year) -> DataFrame:
    """Total per (trend_type, keyword, month) of one year; month as 'MM/yyyy'."""
    return (
        in_year(df, year)
        .groupBy("trend_type", "keyword", month_label(month_start("date")).alias("monthly"))
        .agg(_sum_value())
    )


def keyword_peak_total(df: DataFrame, year) -> DataFrame:
    """Each keyword's largest monthly total within a year."""
    return (
        keyword_month_totals(df, year)
        .groupBy("keyword")
        .agg(F.max("total").alias("peak_total"))
    )


def distinct_categories(df: DataFrame) -> DataFrame:
    """The non-null categories present at any date."""
    return df.select("trend_type").where(F.col("trend_type").isNotNull()).distinct()


def category_keywords(df: DataFrame) -> DataFrame:
    """Each non-null category's keywords, at any date."""
    return (
        df.select("trend_type", "keyword")
        .where(F.col("trend_type").isNotNull())
        .distinct()
    )


def _month_pivot(src: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot to twelve fixed month columns of sums, 0 where a month has none.

    The month values are given explicitly, so the pivot needs no extra job
    to discover them and the schema is the same for every year.
    """
    wide = (
        src.withColumn("_m", F.month("date"))
        .groupBy(*keys)
        .pivot("_m", list(range(1, 13)))
        .agg(F.sum(F.col("value").cast("bigint")))
    )
    return wide.select(
        *keys,
        *[F.coalesce(F.col(str(m)), F.lit(0).cast("bigint")).alias(MONTH_COLUMNS[m - 1]) for m in range(1, 13)],
    )


def pivot_month_means(category_months: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Keyword by month label of the mean of per-category monthly sums.

    Cells without any category total stay null. ``months`` fixes the output
    columns (labels such as '03/2020'); without it they are discovered.
    """
    grouped = category_months.groupBy("keyword")
    pivoted = grouped.pivot("monthly", months) if months is not None else grouped.pivot("monthly")
    return pivoted.agg(F.avg("total"))


def year_month_labels(year) -> list[str]:
    """The twelve 'MM/yyyy' labels of a year, in calendar order."""
    return [f"{m:02d}/{int(year):04d}" for m in range(1, 13)]


def attach_category_totals(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Give every (trend_type, keyword) member its keyword's totals.

    The lookup is by keyword alone, so a keyword listed under several
    categories gets the same figures under each. Members without totals
    keep nulls for the caller to fill.
    """
    return members.join(totals, "keyword", "left")


# SQL stating each result (DuckDB, tables registered under their names) ----------------

READ_TREND_FACTS_SQL = "SELECT id, keyword, date, value, trend_type FROM trend_facts"

SLICE_TRENDS_SQL = READ_TREND_FACTS_SQL

KEYWORD_TOTALS_SQL = "SELECT keyword, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts GROUP BY keyword"

KEYWORD_CATEGORY_TOTALS_SQL = (
    "SELECT keyword, trend_type, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts GROUP BY keyword, trend_type"
)

KEYWORD_MONTH_TOTALS_SQL = """
SELECT keyword, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(value) AS BIGINT) AS total
FROM trend_facts WHERE date IS NOT NULL GROUP BY 1, 2
"""

KEYWORD_YEAR_TOTALS_SQL = """
SELECT keyword, CAST(year(date) AS INT) AS year, CAST(SUM(value) AS BIGINT) AS total
FROM trend_facts WHERE date IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_MONTH_TOTALS_SQL = """
SELECT trend_type, keyword, strftime(date, '%m/%Y') AS monthly, CAST(SUM(value) AS BIGINT) AS total
FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY 1, 2, 3
"""

KEYWORD_PEAK_TOTAL_SQL = """
SELECT keyword, MAX(total) AS peak_total FROM (
  SELECT keyword, date_trunc('month', date) AS month, CAST(SUM(value) AS BIGINT) AS total
  FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY 1, 2)
GROUP BY keyword
"""

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT trend_type FROM trend_facts WHERE trend_type IS NOT NULL"

CATEGORY_KEYWORDS_SQL = "SELECT DISTINCT trend_type, keyword FROM trend_facts WHERE trend_type IS NOT NULL"
