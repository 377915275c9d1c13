"""Stream sources and batch-folder sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so the file source can stream it.

    The file source lists a folder or a glob; a bare file path is refused.
    """
    return path[:-1] + "[" + path[-1] + "]"


def batch_folder_writer(path: str):
    """foreachBatch function writing each micro-batch to ``path/batch=<id>``.

    A replayed batch overwrites its own folder, so the sink is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def _snapshot_root(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the newest snapshot of ``path``, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshot_root(path))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def emitted_rows(spark: SparkSession, path: str, schema: StructType, upto_batch: int | None = None) -> DataFrame:
    """Rows of all batch folders with their batch id.

    When snapshots exist, the newest one stands for every batch up to its id
    and only the later batch folders are read (pruned on the batch column).
    With ``upto_batch`` only batches up to that id count.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), True)])
    emitted = spark.read.schema(full).parquet(path)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snap = spark.read.schema(schema).parquet(f"{_snapshot_root(path)}/upto={upto}")
        emitted = emitted.filter(F.col(BATCH_COL) > upto).unionByName(snap.withColumn(BATCH_COL, F.lit(upto).cast("long")))
    if upto_batch is not None:
        emitted = emitted.filter(F.col(BATCH_COL) <= upto_batch)
    return emitted


def latest_per_key(
    spark: SparkSession, path: str, schema: StructType, key: list[str], upto_batch: int | None = None
) -> DataFrame:
    """The newest emitted row of every key across batch folders.

    Update-mode aggregates emit a key again whenever its value changes, so
    the row from the highest batch id is the current one.
    """
    emitted = emitted_rows(spark, path, schema, upto_batch)
    rest = [c for c in schema.fieldNames() if c not in key]
    # A batch emits a key once, so its latest values all come from one row;
    # plain columns keep this a hash aggregate.
    best = emitted.groupBy(*key).agg(*[F.max_by(c, BATCH_COL).alias(c) for c in rest])
    return best.select(*schema.fieldNames())


def snapshot(spark: SparkSession, path: str, schema: StructType, key: list[str], current=latest_per_key) -> int | None:
    """Write the current rows of ``path`` as a snapshot covering its last batch.

    Run it between micro-batches or after a run; later reads then combine
    this snapshot with newer batch folders only. ``current`` finds the current
    rows. Returns the covered batch id.
    """
    batches = spark.read.schema(StructType([StructField(BATCH_COL, LongType(), True)])).parquet(path)
    top = batches.agg(F.max(BATCH_COL).alias("m")).first()["m"]
    if top is None or top == _latest_snapshot(spark, path):
        return top
    # Only batches up to ``top`` are folded in; newer ones stay for readers.
    rows = current(spark, path, schema, key, upto_batch=int(top))
    rows.write.mode("overwrite").parquet(f"{_snapshot_root(path)}/upto={int(top)}")
    return int(top)


def run_available(query) -> None:
    """Wait for an availableNow query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
