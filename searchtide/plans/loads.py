"""Loading series into fact tables.

A load joins the catalog cells to the
archived points of a date range, numbers the new rows in arrival order
(category column, catalog row, date) with ordered_ids, and either replaces
the table, appends to it, or merges with it keeping the first stored row
of every (keyword, date, trend_type).

Keywords the fact table cannot hold (over 255 characters) are returned as a
separate quarantine DataFrame with the reason, so a caller can store them
next to the load instead of losing them or failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import observation_date
from searchtide.functions.text import category_name, clean_legacy_keyword
from searchtide.operators.catalog import complete_catalog_rows, unpivot_catalog
from searchtide.operators.dedup import dedup_keep_first
from searchtide.operators.ids import max_id, ordered_ids
from searchtide.operators.series import (
    conform_candidates,
    melt_answers,
    series_points,
    split_by_keyword_fit,
)
from searchtide.schema import FACT_COLUMNS, LEGACY_COLUMNS
from searchtide.session import materialize

# Request ids per ordering bucket when numbering rows loaded from answers.
REQUEST_BUCKET = 4096
# Catalog rows per ordering bucket when numbering loaded series.
ROW_BLOCK = 256
# Legacy ids per ordering bucket when renumbering migrated rows.
LEGACY_BUCKET = 1 << 16


def catalog_rows(cells: DataFrame, observations: DataFrame, start, end, positive: bool = False) -> DataFrame:
    """One row per catalog cell and archived point of the range.

    Spark broadcasts the cells when they are small in bytes; otherwise
    adaptive execution splits a very frequent keyword's points over several
    tasks. A keyword in two cells yields its points twice.
    """
    pts = series_points(observations, start, end, positive=positive)
    cell_cols = cells.select("category_no", "row_no", "trend_type", "keyword")
    return pts.join(cell_cols, "keyword")


def number_rows(rows: DataFrame, base: int) -> DataFrame:
    """Ids base+1.. in order category column, catalog row, date.

    Offsets are summed over blocks of catalog rows and numbering runs per row
    and month, so neither a large category nor a keyword holding a large
    share of all points is numbered by one task.
    """
    bucketed = rows.withColumn("_month", F.trunc(observation_date("ts"), "month")).withColumn(
        "_block", F.floor(F.col("row_no") / ROW_BLOCK)
    )
    return ordered_ids(
        bucketed, base, outer=["category_no", "_block"], inner=["row_no", "_month"], within=["ts"]
    ).drop("_month", "_block")


def _fact_rows(numbered: DataFrame, sanitize: bool) -> DataFrame:
    return numbered.select(
        "id",
        "keyword",
        observation_date("ts").alias("date"),
        F.col("value").cast("int").alias("value"),
        (category_name("trend_type") if sanitize else F.col("trend_type")).alias("trend_type"),
    )


def load_rows(cells: DataFrame, observations: DataFrame, start, end, base: int = 0,
              sanitize: bool = True, positive: bool = False) -> tuple[DataFrame, DataFrame]:
    """New fact rows of a range, numbered from ``base`` + 1, and rejected cells.

    Cells whose keyword the fact table cannot hold are rejected before
    numbering, so the ids of the stored rows stay consecutive.
    """
    fit, rejected = split_by_keyword_fit(cells)
    # Numbering reads the rows three times (group counts, totals, rows); a
    # staging table in the shared folder computes them once and cuts the
    # lineage back to the archive scan.
    rows = materialize(catalog_rows(fit, observations, start, end, positive=positive), "catalog_rows")
    return _fact_rows(number_rows(rows, base), sanitize), rejected


def load_full(catalog: DataFrame, observations: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """Every catalog keyword's series of a range as a new table, ids from 1.

    Zeros and rows repeated through repeated cells stay; nothing is
    deduplicated. Returns (rows, rejected cells).
    """
    return load_rows(unpivot_catalog(catalog), observations, start, end, base=0)


def append_new_keys(new: DataFrame, existing: DataFrame, start, end) -> DataFrame:
    """New rows whose (keyword, date, trend_type) the table does not hold.

    For a table that is already free of duplicates, existing plus these rows
    equals deduplicating the union: the new rows all date from [start, end],
    so only that slice of the table is read, and the stored files are left
    untouched. New ids are above all stored ones, so a stored row wins its key;
    new rows repeating a key among themselves keep their lowest id.
    """
    from searchtide.functions.dates import _as_date

    stored = existing.filter(
        (F.col("date") >= F.lit(_as_date(start))) & (F.col("date") <= F.lit(_as_date(end)))
    )
    both = stored.select(*FACT_COLUMNS, F.lit(False).alias("_new")).unionByName(new.select(*FACT_COLUMNS, F.lit(True).alias("_new")))
    return dedup_keep_first(both).where("_new").drop("_new")


def load_incremental(catalog: DataFrame, observations: DataFrame, existing: DataFrame, start, end,
                     assume_clean: bool = False, keep=dedup_keep_first) -> tuple[DataFrame, DataFrame]:
    """Append a range of catalog series to the table, keeping the first row per key.

    New ids run from the largest existing id + 1, so stored rows always win
    and a rerun of the same range adds nothing. Returns (table, rejected).
    With ``assume_clean`` the stored table is trusted to hold no duplicate
    key, and only the range slice of it is read (see append_new_keys);
    otherwise the whole union is deduplicated through ``keep``, which also
    repairs a table left with duplicates by an interrupted load.
    """
    base = max_id(existing)
    new, rejected = load_rows(unpivot_catalog(catalog), observations, start, end, base=base)
    if assume_clean:
        return existing.select(*FACT_COLUMNS).unionByName(append_new_keys(new, existing, start, end)), rejected
    return keep(existing.select(*FACT_COLUMNS).unionByName(new)), rejected


def load_positive(catalog: DataFrame, observations: DataFrame, legacy: DataFrame, start, end) -> DataFrame:
    """The older loader: rows to append to the legacy table.

    Catalog rows with any blank category are dropped before unpivoting; only
    values above 0 are kept; cells reading 'NaN' give nothing; the category
    header is kept with its '/'. Ids follow the largest legacy id. Nothing is
    deduplicated. Columns: id, date, keyword, value, trend_type.
    """
    cells = unpivot_catalog(complete_catalog_rows(catalog)).filter(F.col("keyword") != F.lit("NaN"))
    rows = materialize(catalog_rows(cells, observations, start, end, positive=True), "catalog_rows")
    numbered = number_rows(rows, max_id(legacy))
    return _fact_rows(numbered, sanitize=False).select(*LEGACY_COLUMNS)


def clean_legacy_keywords(legacy: DataFrame) -> DataFrame:
    """Legacy rows with plain keywords and unpadded categories ('/' kept)."""
    return legacy.select(
        "id",
        "date",
        clean_legacy_keyword("keyword").alias("keyword"),
        "value",
        F.rtrim("trend_type").alias("trend_type"),
    )


def migrate_legacy_facts(legacy: DataFrame, facts: DataFrame, keep=dedup_keep_first) -> DataFrame:
    """Merge the legacy table into the fact table with its conventions.

    Legacy rows are cleaned, their categories sanitised, and renumbered after
    the largest fact id in legacy-id order; the union is then reduced to the
    first row per key (through ``keep``), so existing rows win over migrated ones.
    """
    cleaned = clean_legacy_keywords(legacy).select(
        F.col("id").alias("_legacy_id"),
        "keyword",
        "date",
        "value",
        category_name("trend_type").alias("trend_type"),
    ).withColumn("_b", F.floor(F.col("_legacy_id") / LEGACY_BUCKET))
    renumbered = ordered_ids(cleaned, max_id(facts), outer=["_b"], inner=[], within=["_legacy_id"])
    return keep(facts.select(*FACT_COLUMNS).unionByName(renumbered.select(*FACT_COLUMNS)))


def conform_answers(requests: DataFrame, responses: DataFrame, sanitize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Fact candidates from logged answers, and the rejected candidates.

    Both come from one staged table, so the answers are melted once.
    """
    return conform_candidates(materialize(melt_answers(requests, responses), "answers"), sanitize=sanitize)


def load_from_responses(requests: DataFrame, responses: DataFrame, existing: DataFrame,
                        keep=dedup_keep_first) -> tuple[DataFrame, DataFrame]:
    """Load logged answers into the fact table, first stored row winning.

    New ids follow the largest existing id in order request_id, position,
    date, so stored rows win, then earlier requests; ``keep`` removes the others.
    Returns (table, rejected).
    """
    accepted, rejected = conform_answers(requests, responses, sanitize=True)
    bucketed = accepted.withColumn("_rb", F.floor(F.col("request_id") / REQUEST_BUCKET))
    numbered = ordered_ids(bucketed, max_id(existing), outer=["_rb"], inner=["request_id", "position"], within=["date"])
    new = numbered.select(*FACT_COLUMNS)
    return keep(existing.select(*FACT_COLUMNS).unionByName(new)), rejected


# SQL stating each result (DuckDB, tables registered under their names) ----------------


def _points_sql(start: str, end: str, positive: bool = False) -> str:
    cond = " AND value > 0" if positive else ""
    return (
        "SELECT keyword, ts, MAX(value) AS value FROM observations "
        f"WHERE geo = 'VN' AND cat = 0 AND gprop = '' AND CAST(ts AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'{cond} "
        "GROUP BY keyword, ts HAVING MAX(value) IS NOT NULL"
    )


def _new_rows_sql(start: str, end: str, base: str, cells: str | None = None) -> str:
    from searchtide.operators.catalog import CATALOG_CELLS_SQL

    return f"""
SELECT CAST({base} + row_number() OVER (ORDER BY c.category_no, c.row_no, p.ts) AS BIGINT) AS id,
       c.keyword, CAST(p.ts AS DATE) AS date, CAST(p.value AS INT) AS value,
       replace(c.trend_type, '/', '_') AS trend_type
FROM ({cells or CATALOG_CELLS_SQL}) c JOIN ({_points_sql(start, end)}) p ON p.keyword = c.keyword
WHERE length(c.keyword) <= 255"""


def _first_rows_sql(src: str) -> str:
    return f"""
WITH u AS ({src})
SELECT t.id, t.keyword, t.date, t.value, t.trend_type FROM u t
WHERE NOT EXISTS (SELECT 1 FROM u s WHERE s.keyword = t.keyword AND s.date = t.date
                  AND s.trend_type = t.trend_type AND s.id < t.id)"""


LOAD_FULL_SQL = _new_rows_sql("2020-01-01", "2020-12-31", "0")

LOAD_INCREMENTAL_SQL = _first_rows_sql(
    "SELECT id, keyword, date, value, trend_type FROM trend_facts UNION ALL "
    + _new_rows_sql("2020-01-01", "2020-12-31", "(SELECT COALESCE(MAX(id), 0) FROM trend_facts)")
)



def _accumulated_sql(*ranges: tuple[str, str]) -> str:
    steps = ["t0 AS (SELECT id, keyword, date, value, trend_type FROM trend_facts WHERE false)"]
    for i, (start, end) in enumerate(ranges):
        new = _new_rows_sql(start, end, f"(SELECT COALESCE(MAX(id), 0) FROM t{i})")
        steps.append(f"t{i + 1} AS MATERIALIZED ({_first_rows_sql(f'SELECT * FROM t{i} UNION ALL {new}')})")
    return f"WITH {', '.join(steps)} SELECT * FROM t{len(ranges)}"


ACCUMULATE_LOADS_SQL = _accumulated_sql(("2019-01-01", "2019-12-31"), ("2020-01-01", "2020-12-31"), ("2020-07-01", "2021-06-30"))

STORED_CELLS_SQL = """
SELECT trend_type, dense_rank() OVER (ORDER BY trend_type) AS category_no,
       row_number() OVER (PARTITION BY trend_type ORDER BY keyword) AS row_no, keyword
FROM (SELECT DISTINCT trend_type, keyword FROM trend_facts WHERE trend_type IS NOT NULL AND keyword IS NOT NULL)
"""

REFRESH_STORED_KEYWORDS_SQL = f"""
SELECT * FROM ({_first_rows_sql(
    "SELECT id, keyword, date, value, trend_type FROM trend_facts UNION ALL "
    + _new_rows_sql("2021-01-01", "2021-12-31", "(SELECT COALESCE(MAX(id), 0) FROM trend_facts)", STORED_CELLS_SQL)
)}) WHERE id > (SELECT COALESCE(MAX(id), 0) FROM trend_facts)"""


def _legacy_cells_sql() -> str:
    from searchtide.operators.catalog import CATALOG_CELLS_SQL, COMPLETE_CATALOG_ROWS_SQL

    return CATALOG_CELLS_SQL.replace("UNPIVOT keyword_catalog", f"UNPIVOT ({COMPLETE_CATALOG_ROWS_SQL})")


LOAD_POSITIVE_SQL = f"""
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM legacy_facts)
            + row_number() OVER (ORDER BY c.category_no, c.row_no, p.ts) AS BIGINT) AS id,
       CAST(p.ts AS DATE) AS date, c.keyword, CAST(p.value AS INT) AS value, c.trend_type
FROM ({_legacy_cells_sql()}) c JOIN ({_points_sql("2020-01-01", "2020-12-31", positive=True)}) p ON p.keyword = c.keyword
WHERE c.keyword <> 'NaN'
"""


def _clean_legacy_sql(col: str) -> str:
    t = f"rtrim({col})"
    return (
        f"CASE WHEN length({t}) >= 4 AND ((starts_with({t}, '[''') AND ends_with({t}, ''']')) "
        f"OR (starts_with({t}, '[\"') AND ends_with({t}, '\"]'))) "
        f"THEN substr({t}, 3, length({t}) - 4) ELSE {t} END"
    )


CLEAN_LEGACY_KEYWORDS_SQL = (
    f"SELECT id, date, {_clean_legacy_sql('keyword')} AS keyword, value, rtrim(trend_type) AS trend_type "
    "FROM legacy_facts"
)

MIGRATE_LEGACY_FACTS_SQL = _first_rows_sql(
    "SELECT id, keyword, date, value, trend_type FROM trend_facts UNION ALL "
    "SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM trend_facts) + row_number() OVER (ORDER BY id) AS BIGINT) AS id, "
    f"keyword, date, value, replace(trend_type, '/', '_') AS trend_type FROM ({CLEAN_LEGACY_KEYWORDS_SQL})"
)

LOAD_FROM_RESPONSES_SQL = _first_rows_sql(
    "SELECT id, keyword, date, value, trend_type FROM trend_facts UNION ALL "
    "SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM trend_facts) "
    "+ row_number() OVER (ORDER BY request_id, position, date) AS BIGINT) AS id, "
    "keyword, date, value, trend_type FROM (CONFORMED)"
)


def _load_from_responses_sql() -> str:
    from searchtide.operators.series import CONFORM_TRENDS_SQL

    return LOAD_FROM_RESPONSES_SQL.replace("CONFORMED", CONFORM_TRENDS_SQL)


LOAD_FROM_RESPONSES_SQL = _load_from_responses_sql()

COMPACT_TREND_FACTS_SQL = _first_rows_sql("SELECT id, keyword, date, value, trend_type FROM trend_facts")
