"""Streaming maintenance of the fact table: dedup and monthly totals.

Rows may arrive in any order, late back-fills included; no watermark is
used, because a late row must still count. The first row of a key is the
first among the first rows of all batches, so dedup needs no state. Monthly
totals hold one entry per keyword and month, which the RocksDB state store
provider keeps on disk for large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchtide.functions.dates import month_start
from searchtide.operators.dedup import FACT_KEY, _has_null, dedup_keep_first
from searchtide.schema import FACT_COLUMNS, FACT_SCHEMA
from searchtide.streaming.common import batch_folder_writer, emitted_rows, latest_per_key, run_available, snapshot

MONTH_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("keyword", T.StringType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("total", T.LongType(), True),
    ]
)


def start_dedup(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the queries that keep ``out`` equal to dedup_keep_first of the stream.

    Every batch is stored with the first row of each (keyword, date,
    trend_type) it holds, and readers take the first of these: a row that
    arrives after a higher-id row of its key replaces it. Rows with a null key
    part are never compared and go straight to an append-only file sink.
    """
    trigger = trigger or {"availableNow": True}
    store = batch_folder_writer(f"{out}/keyed")
    q1 = (
        stream.filter(~_has_null(FACT_KEY))
        .select(*FACT_COLUMNS)
        .writeStream.option("checkpointLocation", f"{checkpoint}/keyed")
        .foreachBatch(lambda batch, batch_id: store(dedup_keep_first(batch), batch_id))
        .trigger(**trigger)
        .start()
    )
    q2 = (
        stream.filter(_has_null(FACT_KEY))
        .select(*FACT_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/null_keys")
        .trigger(**trigger)
        .start(f"{out}/null_keys")
    )
    return [q1, q2]


def first_per_key(spark: SparkSession, path: str, schema: T.StructType, key: list[str], upto_batch: int | None = None) -> DataFrame:
    """The lowest-id row of every key across batch folders."""
    return dedup_keep_first(emitted_rows(spark, path, schema, upto_batch).select(*schema.fieldNames()), key)


def dedup_result(spark: SparkSession, out: str) -> DataFrame:
    """The current deduplicated table maintained under ``out``."""
    keyed = first_per_key(spark, f"{out}/keyed", FACT_SCHEMA, FACT_KEY)
    nulls = spark.read.schema(FACT_SCHEMA).parquet(f"{out}/null_keys")
    return keyed.select(*FACT_COLUMNS).unionByName(nulls.select(*FACT_COLUMNS))


def snapshot_dedup(spark: SparkSession, out: str) -> int | None:
    """Fold the emitted batches of the dedup output into a snapshot."""
    return snapshot(spark, f"{out}/keyed", FACT_SCHEMA, FACT_KEY, first_per_key)


def stream_dedup_facts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process everything available, then return the deduplicated table."""
    for q in start_dedup(stream, out, checkpoint):
        run_available(q)
    return dedup_result(spark, out)


def start_month_totals(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the query keeping running totals per keyword and month under ``out``."""
    trigger = trigger or {"availableNow": True}
    totals = (
        stream.filter(F.col("date").isNotNull())
        .groupBy("keyword", month_start("date").alias("month"))
        .agg(F.sum(F.col("value").cast("bigint")).alias("total"))
    )
    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(out))
        .trigger(**trigger)
        .start()
    )


def month_totals_result(spark: SparkSession, out: str) -> DataFrame:
    """The current keyword-month totals maintained under ``out``."""
    return latest_per_key(spark, out, MONTH_TOTALS_SCHEMA, ["keyword", "month"])


def snapshot_month_totals(spark: SparkSession, out: str) -> int | None:
    """Fold the emitted batches of the month totals into a snapshot."""
    return snapshot(spark, out, MONTH_TOTALS_SCHEMA, ["keyword", "month"])


def stream_keyword_month_totals(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process everything available, then return the running totals."""
    run_available(start_month_totals(stream, out, checkpoint))
    return month_totals_result(spark, out)
