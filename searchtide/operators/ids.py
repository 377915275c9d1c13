"""Consecutive ids in a stated order, without a global sort of the rows.

Ids must follow arrival order (for example category column, catalog row,
date), but a single global ``row_number`` would pull every row into one
task. Instead rows are counted per group, the counts (a table the size of
the group list) get running offsets, and each row adds its number within
its group. Groups are two-level: a few ``outer`` groups get offsets from a
window over the outer totals, and ``inner`` groups get offsets from a window
partitioned by the outer group; only the rows of one inner group are ever
sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtide.session import dealt_by


def ordered_ids(
    df: DataFrame,
    base: int,
    outer: list[str],
    inner: list[str],
    within: list[str],
    name: str = "id",
) -> DataFrame:
    """Add ``name`` = base + 1, 2, ... in the order outer, inner, within.

    The order must be total on the rows for the ids to be deterministic.
    """
    keys = outer + inner
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*outer).agg(F.sum("_n").alias("_outer_n"))
    before = Window.orderBy(*outer).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_outer_off", F.coalesce(F.sum("_outer_n").over(before), F.lit(0)))
    if inner:
        inner_before = Window.partitionBy(*outer).orderBy(*inner).rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_inner_off", F.coalesce(F.sum("_n").over(inner_before), F.lit(0)))
    else:
        counts = counts.withColumn("_inner_off", F.lit(0).cast("bigint"))
    offsets = counts.join(totals.select(*outer, "_outer_off"), outer).select(
        *keys, (F.col("_outer_off") + F.col("_inner_off")).alias("_off")
    )
    w = Window.partitionBy(*keys).orderBy(*within)
    # The offsets come out of a shuffle, so adaptive execution knows their
    # real size when it plans this join and broadcasts them when they are
    # small; counting them first would compute the whole input twice.
    # The rows are dealt out beforehand: series compress so well that adaptive
    # execution, which goes by bytes, would have very many sorted by one task.
    numbered = dealt_by(df, *keys).withColumn("_idx", F.row_number().over(w)).join(offsets, keys)
    out = numbered.withColumn(name, (F.lit(int(base)) + F.col("_off") + F.col("_idx")).cast("bigint"))
    return out.drop("_off", "_idx")


def number_within(df: DataFrame, by: list[str], order: list[str], name: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by``, in the order of ``order``, nulls first.

    The rows are sorted once into ranges, so a group of any size is numbered
    by many tasks; a task then only needs to know how many rows of its groups
    stand in earlier ranges. Equal rows get different numbers, in any order.
    ``keep`` names the columns to go on with (all unless given); others only
    take part in the sort. The sorted rows are checkpointed, as their ranges
    must stay as they are.
    """
    keys = [*by, *order]
    placed = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(*(keep or df.columns), F.monotonically_increasing_id().alias("_at"))
        .withColumn("_range", F.shiftright("_at", 33))
        .checkpoint()
    )
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_range", *by)
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(F.col("_range").alias("_r"), *(F.col(c).alias(f"_by_{c}") for c in by), "_start")
    )
    same = [F.col("_range") == F.col("_r"), *(F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by)]
    numbered = placed.join(starts, same).withColumn(name, F.col("_at") - F.col("_start") + 1)
    return numbered.select(*(keep or df.columns), name)


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest id of a table, 0 when it is empty (one aggregate, one value)."""
    value = df.agg(F.max(col).alias("m")).first()["m"]
    return int(value) if value is not None else 0
