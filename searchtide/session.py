"""Session settings the library reads, and where jobs put their outputs.

Jobs write reports and new table versions under the shared folder the
cluster names in ``spark.checkpoint.dir``; they never fall back to a
machine-local folder, so outputs survive the loss of any executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ValueError when the session names none: callers then pass an
    explicit output location instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass an explicit output location"
        )
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str, out: str | None = None) -> str:
    """A fresh location for one run of job ``name``.

    Every run gets its own folder, so a job never overwrites a path that it
    or another run is reading, and a rerun after a failure starts clean.
    """
    base = out.rstrip("/") if out else f"{shared_dir(spark)}/searchtide/{name}"
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/{stamp}-{uuid.uuid4().hex[:10]}"


def resumable_path(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Where a streaming job keeps its result and progress.

    A job called again with the same ``out`` goes on where it stopped; without
    one every call starts afresh.
    """
    return out.rstrip("/") if out else new_output_path(spark, name)


def latest_output(spark: SparkSession, out: str, table: str) -> str | None:
    """The newest complete ``table`` that runs with this ``out`` have written."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/*/{table}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((str(f.getPath().getParent()) for f in found or []), default=None)


# Settings for large fact tables. Adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions;
# the broadcast threshold stays at Spark's default because broadcasts in
# this library are left to Spark, which goes by bytes. Streaming state
# (one entry per fact key) lives in RocksDB on local disk instead of the
# JVM heap; set it before a streaming query first starts, as a checkpoint
# keeps the provider it was created with.
SCALE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_settings(spark: SparkSession) -> None:
    """Set the runtime SQL options the library is designed around."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)


_staged: ContextVar[list | None] = ContextVar("staged", default=None)


def clears_staging(job):
    """Remove the tables that ``job`` staged when it ends.

    For jobs whose result reads the outputs they wrote, not a staged table.
    """

    @wraps(job)
    def run(spark, *args, **kwargs):
        made = []
        outer = _staged.set(made)
        try:
            return job(spark, *args, **kwargs)
        finally:
            _staged.reset(outer)
            for path in made:
                folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return run


def dealt_by(df, *columns):
    """Rows equal in ``columns`` in one task, over as many tasks as shuffles have.

    Aggregates by these and further columns then need no second shuffle. The
    number of tasks is given, so adaptive execution does not merge them into
    few large ones, whose hash tables would take much memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def materialize(df, name: str):
    """Write ``df`` once to a staging table in the shared folder; read it back.

    Used where a plan reads the same intermediate result several times: the
    result is computed once, stored as Parquet (columnar, compressed), and
    the lineage back to the sources is cut, so a lost executor re-reads
    committed files instead of recomputing the sources.
    """
    spark = df.sparkSession
    path = new_output_path(spark, f"staging/{name}")
    made = _staged.get()
    if made is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
