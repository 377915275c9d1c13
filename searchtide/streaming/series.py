"""Streaming melt of service answers and streaming incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchtide.functions.dates import _as_date, observation_date, ts_in_range
from searchtide.functions.text import category_name
from searchtide.operators.dedup import FACT_KEY
from searchtide.operators.ids import max_id, ordered_ids
from searchtide.schema import (
    DEFAULT_CAT,
    DEFAULT_GEO,
    DEFAULT_GPROP,
    FACT_COLUMNS,
    FACT_SCHEMA,
    MAX_KEYWORD_LENGTH,
)
from searchtide.streaming.common import BATCH_COL, run_available

MELT_COLUMNS = ["request_id", "position", "keyword", "ts", "value"]


def melt_stream(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Melt a stream of answers against the (static) request log.

    Copies of an answer row (equal request_id and ts) are dropped with
    streaming deduplication; Spark picks each batch's join to the request log.
    """
    unique = answers.select("request_id", "ts", "points").dropDuplicates(["request_id", "ts"])
    reqs = requests.select("request_id", "keywords")
    joined = unique.join(reqs, "request_id")
    exploded = joined.select("request_id", "keywords", "ts", F.posexplode("points").alias("_pos", "value"))
    return exploded.filter(F.col("value").isNotNull() & (F.col("_pos") < F.size("keywords"))).select(
        "request_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.get(F.col("keywords"), F.col("_pos")).alias("keyword"),
        "ts",
        "value",
    )


def stream_melt_responses(spark: SparkSession, requests: DataFrame, answers: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> DataFrame:
    """Append melted answers to ``out`` through the exactly-once file sink."""
    q = (
        melt_stream(requests, answers)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(out)
    )
    run_available(q)
    schema = T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("keyword", T.StringType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("value", T.IntegerType()),
        ]
    )
    return spark.read.schema(schema).parquet(out).select(*MELT_COLUMNS)


LEDGER_SCHEMA = T.StructType(
    [T.StructField("first_id", T.LongType()), T.StructField("rows", T.LongType()), T.StructField(BATCH_COL, T.LongType())]
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _ledger_base(spark: SparkSession, ledger: str, batch_id: int, floor: int) -> int:
    """Largest id handed out by batches before ``batch_id`` (``floor`` if none)."""
    if not _path_exists(spark, ledger):
        return floor
    led = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).filter(F.col(BATCH_COL) < batch_id)
    top = led.agg(F.max(F.col("first_id") + F.col("rows") - 1).alias("m")).first()["m"]
    return max(int(top), floor) if top is not None else floor


def append_writer(spark: SparkSession, out: str, floor: int):
    """foreachBatch function giving each batch's rows ids after every earlier id.

    Ids of batch b start after the last id of batches before b, as recorded
    in a small ledger; a replayed batch finds the same ledger entries and
    writes the same ids into the same folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        base = _ledger_base(spark, f"{out}/ledger", batch_id, floor)
        rows = batch.withColumn("_range", F.substring("keyword", 1, 3)).checkpoint()
        n = rows.count()
        numbered = ordered_ids(rows, base, outer=["trend_type", "_range"], inner=["keyword"], within=["date"])
        numbered.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{out}/appended/{BATCH_COL}={batch_id}")
        spark.createDataFrame([(base + 1, n)], "first_id long, rows long").write.mode("overwrite").parquet(
            f"{out}/ledger/{BATCH_COL}={batch_id}"
        )

    return write


def stream_load_incremental(spark: SparkSession, cells: DataFrame, existing: DataFrame, observations: DataFrame,
                            start, end, out: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Append newly collected points of catalog keywords, never a second row
    for a stored key.

    Points of the range are matched to the catalog cells, keys
    already stored are removed with a stream-static anti join against the
    range slice of the table, and streaming deduplication admits each new
    key once. Returns the appended rows.
    """
    floor = max_id(existing)
    pts = observations.filter(
        (F.col("geo") == F.lit(DEFAULT_GEO))
        & (F.col("cat") == F.lit(DEFAULT_CAT))
        & (F.col("gprop") == F.lit(DEFAULT_GPROP))
        & ts_in_range("ts", start, end)
        & F.col("value").isNotNull()
    )
    cand = pts.join(cells.select("keyword", "trend_type").filter(
        F.col("keyword").isNotNull() & (F.length("keyword") <= MAX_KEYWORD_LENGTH)), "keyword").select(
        "keyword",
        observation_date("ts").alias("date"),
        F.col("value").cast("int").alias("value"),
        category_name("trend_type").alias("trend_type"),
    )
    stored = existing.filter(
        (F.col("date") >= F.lit(_as_date(start))) & (F.col("date") <= F.lit(_as_date(end)))
    ).select(*FACT_KEY)
    fresh = cand.join(stored, FACT_KEY, "left_anti").dropDuplicates(FACT_KEY)
    q = (
        fresh.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_writer(spark, out, floor))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    run_available(q)
    return spark.read.schema(FACT_SCHEMA).parquet(f"{out}/appended").select(*FACT_COLUMNS)
