"""Wide tables of a category's batched series (the stage-one export).

A sheet has a row per date and a column per keyword, in catalog order. A
category with more keywords than a sheet has columns goes on in further
sheets, so its size is not bound by one task or one table's width. Stored
columns are named by place; a table beside the sheets says which keyword each
one holds, and ``open_sheet`` puts the keywords back as headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.operators.catalog import _to_date
from searchtide.operators.ids import number_within
from searchtide.operators.series import category_series, request_positions
from searchtide.session import dealt_by
from searchtide.sources.reports import write_rows

SHEET_COLUMNS = 200


def sheet_columns(requests: DataFrame, start, end, width: int = SHEET_COLUMNS) -> DataFrame:
    """Where each requested keyword stands: trend_type, category_no, keyword, sheet, place.

    Sheets and places count from 1, in catalog order. A keyword requested
    several times in a category stands where it came first.
    """
    sent = requests.filter((F.col("start_date") == F.lit(_to_date(start))) & (F.col("end_date") == F.lit(_to_date(end))))
    first = (
        request_positions(sent)
        .join(sent.select("request_id", "batch_no"), "request_id")
        .groupBy("trend_type", "category_no", "keyword")
        .agg((F.min(F.col("batch_no").cast("long") * 1000 + F.col("position"))).alias("at"))
    )
    names = ["trend_type", "category_no", "keyword"]
    numbered = number_within(first, names[:2], ["at", "keyword"], "number", keep=names)
    at = F.col("number") - 1
    return numbered.select(*names, (F.floor(at / width) + 1).cast("int").alias("sheet"), (at % width + 1).cast("int").alias("place"))


def write_category_sheets(requests: DataFrame, responses: DataFrame, start, end, path: str, width: int = SHEET_COLUMNS) -> DataFrame:
    """Write all sheets to ``path``/sheets; return ``sheet_columns``, kept in ``path``/columns.

    A sheet has a row for each date on which one of its keywords has a value.
    """
    columns = write_rows(sheet_columns(requests, start, end, width), f"{path}/columns")
    # Dealt out, as adaptive execution goes by bytes and would give one task very many of these small rows.
    place = ["trend_type", "category_no", "keyword"]
    values = dealt_by(category_series(requests, responses, start, end), *place).join(columns, place)
    cells = F.map_from_entries(F.collect_list(F.struct("place", "value")))  # at most a sheet's width
    rows = values.where("value is not null").groupBy("category_no", "sheet", "date").agg(cells.alias("cells"))
    wide = rows.select("category_no", "sheet", "date", *(F.try_element_at("cells", F.lit(i)).alias(str(i)) for i in range(1, width + 1)))
    wide.hint("rebalance", "category_no", "sheet").write.partitionBy("category_no", "sheet").parquet(f"{path}/sheets")
    return columns


def open_sheet(spark: SparkSession, path: str, category_no: int, sheet: int = 1) -> DataFrame:
    """One written sheet: date, then a column per keyword, headed ``<place> <keyword>``.

    The place keeps headers apart that differ only in case.
    """
    here = (F.col("category_no") == category_no) & (F.col("sheet") == sheet)
    columns = spark.read.parquet(f"{path}/columns").where(here).orderBy("place").collect()  # at most a sheet's width
    named = [F.col(f"`{c.place}`").alias(f"{c.place:03d} {c.keyword}") for c in columns]
    return spark.read.parquet(f"{path}/sheets").where(here).select("date", *named)
