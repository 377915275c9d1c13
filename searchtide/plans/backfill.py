"""Finding the series a fact table still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import _as_date
from searchtide.functions.text import category_name
from searchtide.operators.series import keyword_fits


def plan_backfill(cells: DataFrame, facts: DataFrame, start, end) -> DataFrame:
    """The months that catalog keywords lack, as requests still to be sent.

    The window runs from the month of ``start`` to the month of ``end``. A
    month counts as present with any fact row of that keyword and category,
    whatever its value. Adjacent missing months form one request. The facts are
    reduced to one set of months per keyword and category before the join.
    Output: trend_type, category_no, keyword, start_date, end_date.
    """
    first, last = _as_date(start).replace(day=1), _as_date(end)
    origin, months = first.year * 12 + first.month, (last.year - first.year) * 12 + last.month - first.month + 1
    within = (F.col("date") >= F.lit(first)) & (F.col("date") <= F.last_day(F.lit(last)))
    present = (
        facts.where(within)
        .groupBy("keyword", F.col("trend_type").alias("_stored"))
        .agg(F.collect_set(F.year("date") * 12 + F.month("date") - origin).alias("_present"))
    )
    wanted = cells.where(keyword_fits()).select("trend_type", "category_no", "keyword", category_name("trend_type").alias("_stored")).distinct()
    every = F.sequence(F.lit(0), F.lit(months - 1))
    missing = wanted.join(present, ["keyword", "_stored"], "left").withColumn(
        "_missing", F.when(F.col("_present").isNull(), every).otherwise(F.array_except(every, "_present"))
    )
    lacks = lambda month: F.array_contains("_missing", month)
    stretches = missing.withColumns(
        {"_from": F.filter("_missing", lambda m: ~lacks(m - 1)), "_to": F.filter("_missing", lambda m: ~lacks(m + 1))}
    ).withColumn("_stretch", F.explode(F.arrays_zip("_from", "_to")))
    return stretches.select(
        "trend_type",
        "category_no",
        "keyword",
        F.add_months(F.lit(first), F.col("_stretch._from")).alias("start_date"),
        F.last_day(F.add_months(F.lit(first), F.col("_stretch._to"))).alias("end_date"),
    )


def _plan_backfill_sql() -> str:
    from searchtide.operators.catalog import CATALOG_CELLS_SQL

    return f"""
WITH months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2019-01-01', DATE '2020-12-01', INTERVAL 1 MONTH) g(m)),
wanted AS (SELECT DISTINCT trend_type, category_no, keyword FROM ({CATALOG_CELLS_SQL}) WHERE length(keyword) <= 255),
present AS (SELECT DISTINCT keyword, trend_type, CAST(date_trunc('month', date) AS DATE) AS month FROM trend_facts),
missing AS (
  SELECT w.*, m.month, datediff('month', DATE '2019-01-01', m.month)
         - row_number() OVER (PARTITION BY category_no, keyword ORDER BY m.month) AS island
  FROM wanted w CROSS JOIN months m
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.keyword = w.keyword AND p.month = m.month
                    AND p.trend_type = replace(w.trend_type, '/', '_')))
SELECT trend_type, category_no, keyword, MIN(month) AS start_date, last_day(MAX(month)) AS end_date
FROM missing GROUP BY trend_type, category_no, keyword, island
"""


PLAN_BACKFILL_SQL = _plan_backfill_sql()
