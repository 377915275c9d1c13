"""Report sinks: one table per report, or one output per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _csv_writer(writer):
    # Keywords keep their outer blanks; Spark's CSV writer trims them by default.
    return (
        writer.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
    )


def _csv_reader(spark):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
    )


def write_report(df: DataFrame, path: str, fmt: str = "parquet", order=None) -> DataFrame:
    """Write one short report table as a single file and read it back.

    ``order`` (column names) sorts the rows in the file, so a ranking reads
    in rank order; CSV output carries a header row.
    """
    spark = df.sparkSession
    single = df.coalesce(1)
    if order:
        # One partition: a local sort, with no range-partitioning job.
        single = single.sortWithinPartitions(*order)
    writer = single.write.mode("overwrite")
    if fmt == "csv":
        _csv_writer(writer).csv(path)
        return _csv_reader(spark).schema(df.schema).csv(path)
    if fmt != "parquet":
        raise ValueError(f"unsupported report format {fmt!r}")
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_report_by_category(
    df: DataFrame, path: str, fmt: str = "parquet", by: str = "trend_type"
) -> DataFrame:
    """Write one output per category (a folder per ``by`` value); read it back.

    Every category is a partition directory of one dataset, so any number
    of categories is a single write. Non-ASCII names become escaped directory
    names. The folder's name is a copy: the rows keep ``by`` as a column of
    their own, so empty and null categories read back as they were.
    """
    spark = df.sparkSession
    folder = f"{by}_folder"
    copied = df.withColumn(folder, F.col(by)).hint("rebalance", folder)
    writer = copied.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(folder)
    if fmt == "csv":
        _csv_writer(writer).csv(path)
        back = _csv_reader(spark).schema(df.schema).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
        back = spark.read.schema(df.schema).parquet(path)
    else:
        raise ValueError(f"unsupported report format {fmt!r}")
    return back.select(*df.columns)


def write_rows(df: DataFrame, path: str) -> DataFrame:
    """Write a row-level output (appended rows, quarantined rows) and read it back.

    Unlike write_report it keeps the parallelism of ``df``: the rebalance
    hint only evens out file sizes, it never funnels the rows into one task.
    """
    df.hint("rebalance").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
