"""Fact tables in a relational database, through the caller's JDBC settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.schema import FACT_COLUMNS, MAX_KEYWORD_LENGTH

# Column types used when the writer creates the table.
FACT_COLUMN_TYPES = (
    f"id BIGINT, keyword VARCHAR({MAX_KEYWORD_LENGTH}), date DATE, "
    f"value INTEGER, trend_type VARCHAR({MAX_KEYWORD_LENGTH})"
)


def read_trends_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read the fact table from a database, split into ``partitions`` id ranges.

    With ``partitions``, the id bounds are fetched first (one aggregate query
    that the database answers from its key index) and the read is split into
    that many range scans; rows outside the bounds still land in the first
    or last split, so the row set never depends on the split.
    """
    props = dict(properties or {})
    if not partitions or partitions <= 1:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds",
            properties=props,
        ).first()
        lo, hi = bounds[0], bounds[1]  # databases differ in the case of names
        if lo is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(
                url,
                table,
                column="id",
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=int(partitions),
                properties=props,
            )
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        F.col(lower["id"]).cast("bigint").alias("id"),
        F.col(lower["keyword"]).cast("string").alias("keyword"),
        F.col(lower["date"]).cast("date").alias("date"),
        F.col(lower["value"]).cast("int").alias("value"),
        F.col(lower["trend_type"]).cast("string").alias("trend_type"),
    )


def with_required_columns(df: DataFrame) -> DataFrame:
    """Fact rows whose id and keyword are declared as never null.

    A table created from them refuses nulls too; a null here raises an error.
    """
    def required(name: str, never) -> Column:
        missing = F.raise_error(F.lit(f"{name} is null"))
        return F.coalesce(F.when(F.col(name).isNull(), missing).otherwise(F.col(name)), F.lit(never)).alias(name)

    return df.select(required("id", 0), required("keyword", ""), *(c for c in FACT_COLUMNS if c not in ("id", "keyword")))


def write_trends_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    batchsize: int = 10_000,
) -> None:
    """Write fact rows to a database table, appending or replacing.

    The table is created with the fact column types when absent, and then
    refuses null ids and keywords; rows are
    sent in batches of ``batchsize`` from every partition in parallel.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    props.setdefault("createTableColumnTypes", FACT_COLUMN_TYPES)
    with_required_columns(df).select(*FACT_COLUMNS).write.jdbc(url, table, mode=mode, properties=props)
