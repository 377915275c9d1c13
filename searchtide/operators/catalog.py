"""Reshaping the wide keyword catalog.

The catalog is small next to the series (one row per sheet row, one column
per category), but every operator here is still a DataFrame operation: the
unpivot is a projection, batching is a window per category column and a
group of at most ``batch_size`` cells.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.operators.ids import number_within, ordered_ids
from searchtide.schema import DEFAULT_CAT, DEFAULT_GEO, DEFAULT_GPROP
from searchtide.sources.catalog import category_columns


def unpivot_catalog(wide: DataFrame) -> DataFrame:
    """One row per non-null cell: trend_type, category_no, row_no, keyword.

    Only nulls are dropped, per column; empty or blank strings and 'NaN'
    stay, and a keyword in several cells gives a row for each.
    """
    cats = category_columns(wide)
    stacked = wide.select(
        "row_no",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(header).alias("trend_type"),
                        F.lit(pos).cast("int").alias("category_no"),
                        F.col(name).cast("string").alias("keyword"),
                    )
                    for name, header, pos in cats
                ]
            ).cast("array<struct<trend_type: string, category_no: int, keyword: string>>")
        ).alias("c"),
    )
    return stacked.select(
        "c.trend_type", "c.category_no", F.col("row_no").cast("bigint").alias("row_no"), "c.keyword"
    ).filter(F.col("keyword").isNotNull())


def complete_catalog_rows(wide: DataFrame) -> DataFrame:
    """Catalog rows with a value in every category column (blank counts)."""
    return wide.dropna(how="any", subset=[name for name, _, _ in category_columns(wide)])


def keyword_sheet(facts: DataFrame) -> DataFrame:
    """A wide keyword sheet of all that a fact table holds.

    One column per non-null category in code-point order, under it the
    category's distinct keywords in code-point order; shorter columns end in
    nulls. Row 0 holds the headers as text: category names may be empty or
    differ only in case, which column names cannot. Columns: row_no, c1, c2, ...
    The driver holds the list of categories, as wide as the sheet itself.
    """
    members = facts.select("trend_type", "keyword").where("trend_type is not null and keyword is not null").distinct()
    members = number_within(members, ["trend_type"], ["keyword"], "row_no")
    headers = [r["trend_type"] for r in members.select("trend_type").distinct().orderBy("trend_type").collect()]
    columns = [f"c{i}" for i in range(1, len(headers) + 1)]
    spark = facts.sparkSession
    top = spark.createDataFrame([(0, *headers)], ", ".join(["row_no long", *(f"{c} string" for c in columns)]))
    if not headers:
        return top
    names = spark.createDataFrame(list(zip(headers, columns)), "trend_type string, _column string")
    rows = members.join(names, "trend_type")
    return top.unionByName(rows.groupBy("row_no").pivot("_column", columns).agg(F.max("keyword")))


def plan_requests(
    cells: DataFrame,
    start,
    end,
    batch_size: int = 1,
    geo: str = DEFAULT_GEO,
    cat: int = DEFAULT_CAT,
    gprop: str = DEFAULT_GPROP,
) -> DataFrame:
    """Cut each category's cells, in row order, into requests of ``batch_size``.

    ``cells`` is the output of unpivot_catalog. The last batch of a category
    may be shorter; a category with k cells gives ceil(k / batch_size) rows.
    """
    # Numbers run over blocks of rows, so that one category takes many tasks.
    blocks = cells.withColumn("_block", F.floor(F.col("row_no") / 256))
    numbered = ordered_ids(blocks, 0, outer=["category_no", "_block"], inner=[], within=["row_no"], name="_n")
    first = numbered.groupBy("category_no").agg(F.min("_n").alias("_first"))
    numbered = numbered.join(first, "category_no").withColumn(
        "batch_no", (F.floor((F.col("_n") - F.col("_first")) / int(batch_size)) + 1).cast("int")
    )
    grouped = numbered.groupBy("trend_type", "category_no", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("row_no", "keyword"))).alias("_cells")
    )
    return grouped.select(
        "trend_type",
        "category_no",
        "batch_no",
        F.transform("_cells", lambda c: c["keyword"]).alias("keywords"),
        F.lit(_to_date(start)).alias("start_date"),
        F.lit(_to_date(end)).alias("end_date"),
        F.lit(geo).alias("geo"),
        F.lit(int(cat)).cast("int").alias("cat"),
        F.lit(gprop).alias("gprop"),
    )


def _to_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def shared_keywords(cells: DataFrame) -> DataFrame:
    """Keywords listed under at least two category columns.

    categories: the headers, each once, in column order; cells: every
    non-null cell holding the keyword, repeats within a column included.
    """
    grouped = cells.groupBy("keyword").agg(
        F.array_sort(F.collect_set(F.struct("category_no", "trend_type"))).alias("_cats"),
        F.count(F.lit(1)).alias("cells"),
    )
    return grouped.filter(F.size("_cats") >= 2).select(
        "keyword",
        F.transform("_cats", lambda c: c["trend_type"]).alias("categories"),
        F.col("cells").cast("bigint").alias("cells"),
    )


def catalog_coverage(cells: DataFrame, observations: DataFrame, start, end,
                     geo: str = DEFAULT_GEO, cat: int = DEFAULT_CAT, gprop: str = DEFAULT_GPROP) -> DataFrame:
    """Per catalog cell, the number of archived points for it in a range.

    Points are counted per exact keyword first (map-side combined), then
    joined to the cells, so a hot keyword never gathers in one task.
    """
    from searchtide.operators.series import archive_slice

    counts = (
        archive_slice(observations, start, end, geo, cat, gprop)
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("points"))
    )
    return cells.join(counts, "keyword", "left").select(
        "trend_type",
        "category_no",
        "row_no",
        "keyword",
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
    )


# SQL stating each result (DuckDB, tables registered under their names) ----------------


def _catalog_cells_sql() -> str:
    from searchtide.schema import CATEGORY_HEADERS

    cols = ", ".join(name for name, _ in CATEGORY_HEADERS)
    heads = ", ".join(f"('{name}', '{header}', {pos})" for pos, (name, header) in enumerate(CATEGORY_HEADERS, 1))
    return (
        "SELECT h.trend_type, CAST(h.category_no AS INT) AS category_no, c.row_no, c.keyword "
        f"FROM (UNPIVOT keyword_catalog ON {cols} INTO NAME col VALUE keyword) c "
        f"JOIN (VALUES {heads}) h(col, trend_type, category_no) ON c.col = h.col"
    )


CATALOG_CELLS_SQL = _catalog_cells_sql()

UNPIVOT_CATALOG_SQL = CATALOG_CELLS_SQL

READ_CATALOG_SQL = "SELECT * FROM keyword_catalog"


def _complete_rows_sql() -> str:
    from searchtide.schema import CATEGORY_HEADERS

    return "SELECT * FROM keyword_catalog WHERE " + " AND ".join(f"{n} IS NOT NULL" for n, _ in CATEGORY_HEADERS)


COMPLETE_CATALOG_ROWS_SQL = _complete_rows_sql()

PLAN_REQUESTS_SQL = f"""
WITH cells AS ({CATALOG_CELLS_SQL}),
n AS (SELECT *, CAST((row_number() OVER (PARTITION BY category_no ORDER BY row_no) - 1) // 5 + 1 AS INT) AS batch_no
      FROM cells)
SELECT trend_type, category_no, batch_no, list(keyword ORDER BY row_no) AS keywords,
       DATE '2020-01-01' AS start_date, DATE '2020-12-31' AS end_date, 'VN' AS geo, CAST(0 AS INT) AS cat, '' AS gprop
FROM n GROUP BY 1, 2, 3
"""

SHARED_KEYWORDS_SQL = f"""
WITH cells AS ({CATALOG_CELLS_SQL}),
per AS (SELECT keyword, category_no, trend_type, COUNT(*) AS n FROM cells GROUP BY 1, 2, 3)
SELECT keyword, list(trend_type ORDER BY category_no) AS categories, CAST(SUM(n) AS BIGINT) AS cells
FROM per GROUP BY keyword HAVING COUNT(*) >= 2
"""

CATALOG_COVERAGE_SQL = f"""
WITH cells AS ({CATALOG_CELLS_SQL}),
pts AS (SELECT keyword, COUNT(*) AS points FROM observations
        WHERE geo = 'VN' AND cat = 0 AND gprop = ''
          AND CAST(ts AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' GROUP BY keyword)
SELECT c.trend_type, c.category_no, c.row_no, c.keyword, CAST(COALESCE(p.points, 0) AS BIGINT) AS points
FROM cells c LEFT JOIN pts p ON p.keyword = c.keyword
"""
