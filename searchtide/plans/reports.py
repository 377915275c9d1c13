"""Reports over the fact table: rankings, peak months, matrices, comparisons.

Each report derives everything from one pass over the facts: the facts are
reduced to keyword-month totals (a map-side combined aggregate, at most
keywords x months rows), and rankings, year totals and peak months all come
from that small table. The ranking is limited before anything is joined to
it, and the at-most-n-row ranking is the broadcast side of every join.

The ``*_SQL`` constants state each report's result in DuckDB SQL over the
tables registered under their names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.dates import month_label
from searchtide.operators.aggregate import (
    MONTH_COLUMNS,
    attach_category_totals,
    _month_pivot,
    category_keywords,
    category_month_totals,
    in_year,
    in_years,
    keyword_category_totals,
    keyword_month_totals,
    keyword_totals,
    keyword_year_totals,
    pivot_month_means,
    year_month_labels,
)
from searchtide.operators.ids import number_within
from searchtide.operators.ranking import (
    attach_peak_month,
    largest_month,
    number_peak_rows,
    peak_month,
    peak_months_with_ties,
    ranked,
    top_k_per_group,
    total_order,
    zip_rankings,
)


def top_keywords(df: DataFrame, n: int = 10) -> DataFrame:
    """All-time ranking of keywords by summed interest: stt, keyword, total."""
    return ranked(keyword_totals(df), n, total_order("total", "keyword"), ["keyword", "total"])


TOP_KEYWORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, keyword) AS INT) AS stt, keyword, total
FROM (SELECT keyword, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts GROUP BY keyword)
ORDER BY total DESC NULLS LAST, keyword LIMIT 10
"""


def top_keyword_categories(df: DataFrame, n: int = 10) -> DataFrame:
    """All-time ranking of (keyword, trend_type) pairs: stt, keyword, trend_type, total."""
    return ranked(
        keyword_category_totals(df),
        n,
        total_order("total", "keyword", "trend_type"),
        ["keyword", "trend_type", "total"],
    )


TOP_KEYWORD_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, keyword, trend_type NULLS LAST) AS INT) AS stt,
       keyword, trend_type, total
FROM (SELECT keyword, trend_type, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts GROUP BY keyword, trend_type)
ORDER BY total DESC NULLS LAST, keyword, trend_type NULLS LAST LIMIT 10
"""


def top_keywords_with_peak(df: DataFrame, year, n: int = 10, peak_scope: str = "all") -> DataFrame:
    """A year's most searched keywords, with totals and the month each peaked.

    ``peak_scope`` "all" finds the peak over every year, "year" within
    ``year`` only. Output: stt, keyword, total, peak_month ('MM/yyyy').
    """
    if peak_scope not in ("all", "year"):
        raise ValueError("peak_scope must be 'all' or 'year'")
    # The ranking reads only the year: the date range reaches the scan as a
    # pushed filter and prunes year partitions.
    top = ranked(keyword_totals(df, year), n, total_order("total", "keyword"), ["keyword", "total"])
    # Peaks are computed for the n ranked keywords only: the broadcast semi
    # join filters the scan before the keyword-month aggregate.
    src = df if peak_scope == "all" else in_year(df, year)
    ranked_rows = src.join(F.broadcast(top.select("keyword")), "keyword", "left_semi")
    peaks = peak_month(keyword_month_totals(ranked_rows))
    return attach_peak_month(top, peaks).select("stt", "keyword", "total", "peak_month")


TOP_KEYWORDS_WITH_PEAK_SQL = """
WITH yt AS (
  SELECT keyword, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts
  WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY keyword),
top AS (
  SELECT keyword, total, row_number() OVER (ORDER BY total DESC NULLS LAST, keyword) AS stt FROM yt),
km AS (
  SELECT keyword, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(value) AS BIGINT) AS total
  FROM trend_facts WHERE date IS NOT NULL GROUP BY 1, 2),
pk AS (
  SELECT keyword, month, row_number() OVER (PARTITION BY keyword ORDER BY total DESC NULLS LAST, month) AS rn FROM km)
SELECT CAST(t.stt AS INT) AS stt, t.keyword, t.total, strftime(p.month, '%m/%Y') AS peak_month
FROM top t JOIN pk p ON p.keyword = t.keyword AND p.rn = 1
WHERE t.stt <= 10
"""


def monthly_matrix(df: DataFrame, year) -> DataFrame:
    """Each category's keywords by month of one year.

    Members are every (trend_type, keyword) at any date; cells are the
    keyword's sums over all categories, so a shared keyword shows the same
    figures under each of its categories. Months without rows are 0.
    Output: trend_type, stt, keyword, m01..m12.
    """
    members = number_within(category_keywords(df), ["trend_type"], ["keyword"], "stt")
    cells = _month_pivot(in_year(df, year), ["keyword"])
    zero = F.lit(0).cast("bigint")
    return attach_category_totals(members, cells).select(
        "trend_type",
        F.col("stt").cast("int").alias("stt"),
        "keyword",
        *[F.coalesce(F.col(m), zero).alias(m) for m in MONTH_COLUMNS],
    )


def _month_cells_sql(src: str, keys: str) -> str:
    cells = ", ".join(
        f"CAST(COALESCE(SUM(value) FILTER (WHERE month(date) = {m}), 0) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
    )
    return f"SELECT {keys}, {cells} FROM {src} GROUP BY {keys}"


MONTHLY_MATRIX_SQL = f"""
WITH members AS (SELECT DISTINCT trend_type, keyword FROM trend_facts WHERE trend_type IS NOT NULL),
cells AS ({_month_cells_sql("(SELECT * FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01')", "keyword")})
SELECT m.trend_type, CAST(row_number() OVER (PARTITION BY m.trend_type ORDER BY m.keyword) AS INT) AS stt, m.keyword,
  {", ".join(f"COALESCE(c.m{m:02d}, 0) AS m{m:02d}" for m in range(1, 13))}
FROM members m LEFT JOIN cells c ON c.keyword = m.keyword
"""


def category_month_matrix(df: DataFrame, year) -> DataFrame:
    """Per category, keywords by m01..m12 with that category's own sums."""
    src = in_year(df, year).filter(F.col("trend_type").isNotNull())
    return _month_pivot(src, ["trend_type", "keyword"])


CATEGORY_MONTH_MATRIX_SQL = _month_cells_sql(
    "(SELECT * FROM trend_facts WHERE trend_type IS NOT NULL AND date >= DATE '2020-01-01' AND date < DATE '2021-01-01')",
    "trend_type, keyword",
)


def pivot_month_sums(df: DataFrame, year) -> DataFrame:
    """Keyword by m01..m12 sums of one year across categories, 0 where none."""
    return _month_pivot(in_year(df, year), ["keyword"])


PIVOT_MONTH_SUMS_SQL = _month_cells_sql(
    "(SELECT * FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01')", "keyword"
)


def top_chart_data(df: DataFrame, year, n: int = 5, pad: int = 200) -> DataFrame:
    """Data behind the top-n charts: stt, keyword, total, y_min, y_max.

    The axis bounds are the smallest and largest listed totals, padded by
    ``pad`` and not clamped at zero; a window over the n ranked rows.
    """
    top = ranked(keyword_totals(df, year), n, total_order("total", "keyword"), ["keyword", "total"])
    w = Window.partitionBy(F.lit(1))
    return top.select(
        "stt",
        "keyword",
        "total",
        (F.min("total").over(w) - F.lit(pad)).cast("bigint").alias("y_min"),
        (F.max("total").over(w) + F.lit(pad)).cast("bigint").alias("y_max"),
    )


TOP_CHART_DATA_SQL = """
WITH t AS (
  SELECT keyword, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts
  WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY keyword
  ORDER BY total DESC NULLS LAST, keyword LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, keyword) AS INT) AS stt, keyword, total,
       CAST(MIN(total) OVER () - 200 AS BIGINT) AS y_min, CAST(MAX(total) OVER () + 200 AS BIGINT) AS y_max
FROM t
"""


def compare_years(df: DataFrame, year_a, year_b, n: int = 5) -> DataFrame:
    """Two years' top-n side by side by rank, peaks within each year.

    One pass over both years gives each keyword's total and peak month per
    year; the years' rankings are then paired by position, and the shorter
    side is padded with nulls.
    """
    months = keyword_month_totals(in_years(df, (year_a, year_b)))
    years = months.groupBy("keyword", F.year("month").alias("year")).agg(
        F.sum("total").alias("total"), largest_month().alias("_best")
    )
    years = years.select("year", "keyword", "total", month_label("_best.month").alias("peak_month"))
    top = top_k_per_group(years, n, ["year"], total_order("total", "keyword"))
    return zip_rankings(top, "year", (int(year_a), int(year_b))).select(
        F.col("stt").cast("int").alias("stt"),
        "keyword_a", "total_a", "peak_month_a", "keyword_b", "total_b", "peak_month_b",
    )


def _ranking_with_peak_sql(year: int, n: int, suffix: str) -> str:
    lo, hi = f"DATE '{year}-01-01'", f"DATE '{year + 1}-01-01'"
    return f"""
  SELECT t.stt, t.keyword AS keyword_{suffix}, t.total AS total_{suffix},
         strftime(p.month, '%m/%Y') AS peak_month_{suffix}
  FROM (SELECT keyword, total, row_number() OVER (ORDER BY total DESC NULLS LAST, keyword) AS stt
        FROM (SELECT keyword, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts
              WHERE date >= {lo} AND date < {hi} GROUP BY keyword)) t
  JOIN (SELECT keyword, month, row_number() OVER (PARTITION BY keyword ORDER BY total DESC NULLS LAST, month) AS rn
        FROM (SELECT keyword, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(value) AS BIGINT) AS total
              FROM trend_facts WHERE date >= {lo} AND date < {hi} GROUP BY 1, 2)) p
    ON p.keyword = t.keyword AND p.rn = 1
  WHERE t.stt <= {n}"""


COMPARE_YEARS_SQL = f"""
WITH a AS ({_ranking_with_peak_sql(2020, 5, "a")}),
b AS ({_ranking_with_peak_sql(2019, 5, "b")})
SELECT CAST(COALESCE(a.stt, b.stt) AS INT) AS stt, keyword_a, total_a, peak_month_a, keyword_b, total_b, peak_month_b
FROM a FULL OUTER JOIN b ON a.stt = b.stt
"""


def top_keywords_all_peaks(df: DataFrame, year, n: int = 10) -> DataFrame:
    """A year's top-n keywords with every month tied for their peak.

    One row per keyword and peak month, so there can be more than n rows;
    stt numbers them by total descending, keyword, month.
    Output: stt, keyword, total, peak_month, peak_total.
    """
    km = keyword_month_totals(df, year)
    top = top_k_ranking(km, n)
    ties = peak_months_with_ties(km.join(F.broadcast(top.select("keyword")), "keyword", "left_semi"))
    joined = ties.join(F.broadcast(top), "keyword")
    return number_peak_rows(joined).select(
        F.col("stt").cast("int").alias("stt"), "keyword", "total", "peak_month", "peak_total"
    )


def top_k_ranking(km: DataFrame, n: int) -> DataFrame:
    """The n keywords with the largest summed month totals, unnumbered."""
    totals = km.groupBy("keyword").agg(F.sum("total").alias("total"))
    return totals.orderBy(*total_order("total", "keyword")).limit(int(n))


TOP_KEYWORDS_ALL_PEAKS_SQL = """
WITH km AS (
  SELECT keyword, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(value) AS BIGINT) AS total
  FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY 1, 2),
top AS (
  SELECT keyword, CAST(SUM(total) AS BIGINT) AS total FROM km GROUP BY keyword
  ORDER BY total DESC NULLS LAST, keyword LIMIT 10),
ties AS (
  SELECT keyword, month, total AS peak_total FROM (
    SELECT keyword, month, total, MAX(total) OVER (PARTITION BY keyword) AS mx FROM km) WHERE total = mx)
SELECT CAST(row_number() OVER (ORDER BY t.total DESC NULLS LAST, t.keyword, s.month) AS INT) AS stt,
       t.keyword, t.total, strftime(s.month, '%m/%Y') AS peak_month, s.peak_total
FROM top t JOIN ties s ON s.keyword = t.keyword
"""


def top_keywords_each_year(df: DataFrame, n: int = 10) -> DataFrame:
    """Every year's own top-n keywords in one run: year, stt, keyword, total."""
    ranks = top_k_per_group(keyword_year_totals(df), n, ["year"], total_order("total", "keyword"))
    return ranks.select(
        F.col("year").cast("int").alias("year"), F.col("stt").cast("int").alias("stt"), "keyword", "total"
    )


TOP_KEYWORDS_EACH_YEAR_SQL = """
SELECT CAST(year AS INT) AS year, CAST(stt AS INT) AS stt, keyword, total FROM (
  SELECT year, keyword, total,
         row_number() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST, keyword) AS stt
  FROM (SELECT year(date) AS year, keyword, CAST(SUM(value) AS BIGINT) AS total
        FROM trend_facts WHERE date IS NOT NULL GROUP BY 1, 2))
WHERE stt <= 10
"""


def top_keywords_per_category(df: DataFrame, year, n: int = 10) -> DataFrame:
    """Each category's top-n keywords of a year, counting its own rows only."""
    totals = (
        in_year(df, year).filter(F.col("trend_type").isNotNull())
        .groupBy("trend_type", "keyword")
        .agg(F.sum(F.col("value").cast("bigint")).alias("total"))
    )
    ranks = top_k_per_group(totals, n, ["trend_type"], total_order("total", "keyword"))
    return ranks.select("trend_type", F.col("stt").cast("int").alias("stt"), "keyword", "total")


TOP_KEYWORDS_PER_CATEGORY_SQL = """
SELECT trend_type, CAST(stt AS INT) AS stt, keyword, total FROM (
  SELECT trend_type, keyword, total,
         row_number() OVER (PARTITION BY trend_type ORDER BY total DESC NULLS LAST, keyword) AS stt
  FROM (SELECT trend_type, keyword, CAST(SUM(value) AS BIGINT) AS total FROM trend_facts
        WHERE trend_type IS NOT NULL AND date >= DATE '2020-01-01' AND date < DATE '2021-01-01'
        GROUP BY 1, 2))
WHERE stt <= 10
"""


def peak_month_all_keywords(df: DataFrame, year=None) -> DataFrame:
    """One peak month for every keyword: keyword, peak_month, month_total."""
    return peak_month(keyword_month_totals(df, year)).select("keyword", "peak_month", "month_total")


PEAK_MONTH_ALL_KEYWORDS_SQL = """
SELECT keyword, strftime(month, '%m/%Y') AS peak_month, total AS month_total FROM (
  SELECT keyword, month, total,
         row_number() OVER (PARTITION BY keyword ORDER BY total DESC NULLS LAST, month) AS rn
  FROM (SELECT keyword, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(value) AS BIGINT) AS total
        FROM trend_facts WHERE date IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""


def peak_months_tied(df: DataFrame, year) -> DataFrame:
    """Every month of ``year`` in which a keyword reached its largest monthly total."""
    return peak_months_with_ties(keyword_month_totals(df, year)).select("keyword", "peak_month", "peak_total")


PEAK_MONTHS_WITH_TIES_SQL = """
SELECT keyword, strftime(month, '%m/%Y') AS peak_month, total AS peak_total FROM (
  SELECT keyword, month, total, MAX(total) OVER (PARTITION BY keyword) AS mx
  FROM (SELECT keyword, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(value) AS BIGINT) AS total
        FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY 1, 2))
WHERE total = mx
"""


def monthly_mean_matrix(df: DataFrame, year) -> DataFrame:
    """Keyword by the twelve 'MM/yyyy' months of a year: the mean over
    categories of each category's monthly sum; null where no category has rows.
    """
    labels = year_month_labels(year)
    wide = pivot_month_means(category_month_totals(df, year), labels)
    return wide.select("keyword", *[F.col(f"`{m}`").cast("double").alias(m) for m in labels])


MONTHLY_MEAN_MATRIX_SQL = "SELECT keyword, " + ", ".join(
    f"CAST(AVG(total) FILTER (WHERE monthly = '{m:02d}/2020') AS DOUBLE) AS \"{m:02d}/2020\"" for m in range(1, 13)
) + """
FROM (SELECT trend_type, keyword, strftime(date, '%m/%Y') AS monthly, CAST(SUM(value) AS BIGINT) AS total
      FROM trend_facts WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01' GROUP BY 1, 2, 3)
GROUP BY keyword
"""


def keyword_growth(df: DataFrame) -> DataFrame:
    """Year-over-year change of each keyword's total.

    One row per keyword and year with dated rows: total, the total of the
    previous calendar year (null when that year has no rows for the
    keyword), and change = total - prior_total. The prior year comes from
    joining the keyword-year totals (a few rows per keyword) to themselves
    shifted by one year.
    """
    years = keyword_year_totals(df)
    prior = years.select("keyword", (F.col("year") + 1).alias("year"), F.col("total").alias("prior_total"))
    joined = years.join(prior, ["keyword", "year"], "left")
    return joined.select(
        "keyword",
        F.col("year").cast("int").alias("year"),
        "total",
        "prior_total",
        (F.col("total") - F.col("prior_total")).alias("change"),
    )


KEYWORD_GROWTH_SQL = """
WITH y AS (SELECT keyword, CAST(year(date) AS INT) AS year, CAST(SUM(value) AS BIGINT) AS total
           FROM trend_facts WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT a.keyword, a.year, a.total, b.total AS prior_total, a.total - b.total AS change
FROM y a LEFT JOIN y b ON b.keyword = a.keyword AND b.year = a.year - 1
"""
