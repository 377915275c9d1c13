"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*cols: Column | str, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) drawn from the values of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` distinct keys of each label, as (key, label).

    Every label keeps the same share of all its keys, so the sample does not
    depend on the order or partitioning of the rows. Rows with a null key or
    label are left out; a key with several labels counts once, with the
    smallest. Only one count per label reaches the driver.
    """
    known = (
        rows.select(F.col(key).alias("key"), F.col(label).alias("label"))
        .where("key is not null and label is not null")
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    counts = known.groupBy("label").count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("label") == F.lit(row["label"]), F.lit(min(1.0, per_label / row["count"]))).otherwise(share)
    return known.where(uniform("key", seed=7) < share)


def labelled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Texts of the sampled documents as (key, label, text), one row per key.

    The sample's size is bounded by its parameters, so it is broadcast and the
    documents are filtered where they are read. The result is checkpointed:
    models read it more than once.
    """
    return (
        documents.select(F.col("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sample), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
        .checkpoint()
    )
