"""The wide keyword catalog: one text column per category.

The reader declares an all-text schema, so bare numbers such as ``2020``
and the text ``NaN`` stay strings, and ties every column to its category
header through field metadata. Downstream operators read the header and the
column position from that metadata instead of from column names, which
cannot hold '/' or accents reliably.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.schema import CATEGORY_HEADERS, HEADER_KEY, POSITION_KEY


def read_catalog(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    headers=CATEGORY_HEADERS,
) -> DataFrame:
    """Read the wide catalog with each header as a category, every cell as text.

    ``headers`` lists (stored column, category header) pairs in sheet order;
    with None every column but ``row_no`` is a category of its own name.
    Columns are found by name; a CSV sheet may name them by category header.
    Parquet catalogs carry ``row_no``; a CSV sheet gets ``row_no`` numbered
    in file order (a single sheet file is read as one split for that).
    """
    if fmt == "parquet":
        wide = spark.read.parquet(path)
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "UTF-8").csv(path)
        # A sheet is small; one split keeps file order for the row numbers.
        wide = raw.coalesce(1).withColumn("row_no", F.monotonically_increasing_id() + F.lit(1))
    else:
        raise ValueError(f"unsupported catalog format {fmt!r}")
    if headers is None:
        headers = [(c, c) for c in wide.columns if c != "row_no"]
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    found = [quoted(name if name in wide.columns else header).alias(name) for name, header in headers]
    return tie_headers(wide.select("row_no", *found), headers)


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Store a keyword sheet whose row 0 holds the category headers.

    Parquet keeps every text as it is; a CSV file would mix up nulls and empty
    texts and change some line breaks.
    """
    sheet.write.parquet(path)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet of ``write_sheet`` as a catalog, every header a category."""
    wide = spark.read.parquet(path)
    names = [c for c in wide.columns if c != "row_no"]
    top = wide.where("row_no = 0").first()
    return tie_headers(wide.where("row_no > 0"), [(name, top[name]) for name in names])


def tie_headers(wide: DataFrame, headers=CATEGORY_HEADERS) -> DataFrame:
    """Attach each category column's header and position as field metadata."""
    cols = [F.col("row_no").cast("bigint").alias("row_no")]
    for pos, (name, header) in enumerate(headers, start=1):
        cols.append(
            F.col("`" + name.replace("`", "``") + "`")
            .cast("string")
            .alias(name, metadata={HEADER_KEY: header, POSITION_KEY: pos})
        )
    return wide.select(*cols)


def category_columns(wide: DataFrame) -> list[tuple[str, str, int]]:
    """(column, header, position) of every category column of a catalog.

    Columns without header metadata stand for a category of their own name,
    numbered by their place among the category columns.
    """
    out = []
    pos = 0
    for field in wide.schema.fields:
        if field.name == "row_no":
            continue
        pos += 1
        meta = field.metadata or {}
        out.append((field.name, meta.get(HEADER_KEY, field.name), int(meta.get(POSITION_KEY, pos))))
    return out
