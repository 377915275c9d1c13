"""Duplicate handling for fact rows and archived observations.

"Keep the first" is an aggregate, not a window: per key, the lowest id and
the values at that id (``min_by``) describe the kept row. The aggregate
needs no sort and never compares values, so the oldest row wins
even when a newer one differs. Rows are dealt out by keyword and year before
they are aggregated: tables are mostly stored series by series, and the rows
of a series that travel together compress to a fraction. Rows with a null key part never compare
equal and are all kept, as a self-join on equality would keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.text import keyword_form
from searchtide.session import dealt_by

FACT_KEY = ["keyword", "date", "trend_type"]
OBSERVATION_KEY = ["keyword", "ts", "geo", "cat", "gprop"]


def _has_null(keys: list[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _year(key: list[str]):
    """Year of the key's date or time; null when it has none."""
    day = next((c for c in key if c in ("date", "ts")), None)
    return F.year(day) if day else F.lit(None).cast("int")


def _by_series(df: DataFrame, key: list[str], *parts: str) -> DataFrame:
    """Rows dealt out by ``parts`` and the key without its date."""
    return dealt_by(df, *(c for c in key if c not in ("date", "ts")), *parts)


def dedup_keep_first(df: DataFrame, key: list[str] = FACT_KEY, order: str = "id") -> DataFrame:
    """Keep the lowest-``order`` row per non-null key; keep every null-key row.

    One aggregate does both: rows are grouped by the key plus a surrogate
    that is the year for complete keys and the row's own ``order`` value when
    a key part is null, so such rows form groups of one. ``min(order)`` and
    ``min_by(column, order)`` have fixed-width buffers for numeric columns,
    so Spark runs this as a hash aggregate (no sort),
    and ``min_by`` carries a null value of the kept row.
    """
    cols = df.columns
    rest = [c for c in cols if c not in key and c != order]
    part = F.when(_has_null(key), F.col(order)).otherwise(_year(key).cast("long"))
    first = _by_series(df.withColumn("_part", part), key, "_part").groupBy(*key, "_part").agg(
        F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in rest]
    )
    return first.select(*cols)


def first_rows_by_year(df: DataFrame) -> DataFrame:
    """The fact rows that ``dedup_keep_first`` keeps, with their ``year``, to be stored by year.

    Every task sorts its rows by year and key, and the first of each key stay.
    That is the order in which a table partitioned by year is written, so the
    rows need no second shuffle or sort, and no table of keys is held in memory.
    """
    alone = F.when(_has_null(FACT_KEY), F.col("id"))
    dealt = _by_series(df.withColumn("year", F.year("date")).withColumn("_alone", alone), FACT_KEY, "year", "_alone")
    same = Window.partitionBy("year", *FACT_KEY, "_alone").orderBy("id")
    return dealt.withColumn("_nth", F.row_number().over(same)).where("_nth = 1").select(*df.columns, "year")


def _repeat_profile(df: DataFrame, key: list[str], **more) -> DataFrame:
    """Rows and distinct non-null values of repeated keys, and the aggregates ``more``.

    Every task sorts its rows by key and value and counts along them; the last
    row of a key has its totals. No table of keys is held in memory.
    """
    same = Window.partitionBy("year", *key).orderBy("value")
    so_far = same.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        "rows": F.row_number().over(same).cast("bigint"),
        # A null value has a rank too.
        "distinct_values": (F.dense_rank().over(same) - F.max(F.col("value").isNull().cast("int")).over(so_far)).cast("bigint"),
        "_goes_on": F.lead(F.lit(True), 1, False).over(same),
        **{name: total.over(so_far) for name, total in more.items()},
    }
    counted = _by_series(df.withColumn("year", _year(key)), key, "year").select(*key, *(c.alias(name) for name, c in totals.items()))
    return counted.where("rows > 1 and not _goes_on").drop("_goes_on")


def duplicate_key_report(df: DataFrame) -> DataFrame:
    """Per repeated non-null (keyword, date, trend_type): rows, distinct values,
    the kept row's id and value, and the last id."""
    return _repeat_profile(
        df.filter(~_has_null(FACT_KEY)), FACT_KEY, first_id=F.min("id"), first_value=F.min_by("value", "id"), last_id=F.max("id")
    )


def observation_conflicts(obs: DataFrame) -> DataFrame:
    """Points the archive holds more than once, with their value spread."""
    return _repeat_profile(obs, OBSERVATION_KEY, min_value=F.min("value"), max_value=F.max("value"))


def keyword_variants(df: DataFrame) -> DataFrame:
    """Keywords stored under several spellings differing only in case, outer
    blanks or Unicode form.

    Rows are counted per exact keyword first (map-side), so the form is
    computed once per distinct keyword, never per row.
    """
    per_keyword = df.groupBy("keyword").agg(F.count(F.lit(1)).alias("_n"))
    formed = per_keyword.withColumn("form", keyword_form("keyword"))
    return (
        formed.groupBy("form")
        .agg(
            F.array_sort(F.collect_set("keyword")).alias("variants"),
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("_spellings"),
        )
        .filter(F.col("_spellings") >= 2)
        .select("form", "variants", "rows")
    )


def replaced_spellings(df: DataFrame) -> DataFrame:
    """(keyword, kept): spellings that give way to the first stored one of their form."""
    first = df.groupBy("keyword").agg(F.min("id").alias("_id")).withColumn("_form", keyword_form("keyword"))
    kept = first.groupBy("_form").agg(F.min_by("keyword", "_id").alias("kept"))
    return first.join(kept, "_form").where("keyword != kept").select("keyword", "kept")


def unify_spellings(df: DataFrame, replaced: DataFrame, keep=dedup_keep_first) -> DataFrame:
    """Fact rows under one spelling per form, then without later duplicates (through ``keep``)."""
    renamed = df.join(replaced, "keyword", "left").withColumn("keyword", F.coalesce("kept", "keyword"))
    return keep(renamed.select(*df.columns))


def keep_positive(df: DataFrame) -> DataFrame:
    """Rows with a value above 0 and a keyword other than the exact text NaN."""
    return df.filter((F.col("value") > 0) & (F.col("keyword") != F.lit("NaN")))


# SQL stating each result (DuckDB, tables registered under their names) ----------------

DEDUP_KEEP_FIRST_SQL = """
SELECT t.id, t.keyword, t.date, t.value, t.trend_type FROM trend_facts t
WHERE NOT EXISTS (
  SELECT 1 FROM trend_facts u
  WHERE u.keyword = t.keyword AND u.date = t.date AND u.trend_type = t.trend_type AND u.id < t.id)
"""

KEEP_POSITIVE_SQL = "SELECT id, keyword, date, value, trend_type FROM trend_facts WHERE value > 0 AND keyword <> 'NaN'"

DUPLICATE_KEY_REPORT_SQL = """
WITH g AS (
  SELECT keyword, date, trend_type, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT(DISTINCT value) AS BIGINT) AS distinct_values, MIN(id) AS first_id, MAX(id) AS last_id
  FROM trend_facts
  WHERE keyword IS NOT NULL AND date IS NOT NULL AND trend_type IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(*) > 1)
SELECT g.keyword, g.date, g.trend_type, g.rows, g.distinct_values, g.first_id, t.value AS first_value, g.last_id
FROM g JOIN trend_facts t ON t.id = g.first_id
"""

OBSERVATION_CONFLICTS_SQL = """
SELECT keyword, ts, geo, cat, gprop, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT value) AS BIGINT) AS distinct_values, MIN(value) AS min_value, MAX(value) AS max_value
FROM observations GROUP BY 1, 2, 3, 4, 5 HAVING COUNT(*) > 1
"""

KEYWORD_VARIANTS_SQL = """
SELECT form, list_sort(list(keyword)) AS variants, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT keyword, lower(trim(nfc_normalize(keyword))) AS form, COUNT(*) AS n FROM trend_facts GROUP BY keyword)
GROUP BY form HAVING COUNT(*) >= 2
"""

UNIFY_SPELLINGS_SQL = """
WITH k AS (SELECT keyword, lower(trim(nfc_normalize(keyword))) AS form, MIN(id) AS id FROM trend_facts GROUP BY keyword),
u AS (SELECT t.id, m.kept AS keyword, t.date, t.value, t.trend_type FROM trend_facts t
      JOIN (SELECT keyword, first_value(keyword) OVER (PARTITION BY form ORDER BY id) AS kept FROM k) m ON m.keyword = t.keyword)
SELECT id, keyword, date, value, trend_type FROM u
QUALIFY date IS NULL OR trend_type IS NULL OR row_number() OVER (PARTITION BY keyword, date, trend_type ORDER BY id) = 1
"""
