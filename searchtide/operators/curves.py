"""Monthly interest curves: forecasts from them, and keywords with alike ones."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.session import materialize

TABLES = 16  # independent hash tables; more find more of the alike pairs
PART_ROWS = 1000  # curves compared with each other at once
ROUNDING = 1e-6  # more than stored shapes, in single precision, can err in a likeness


def monthly_curves(points: DataFrame, first_year: int, years: int) -> DataFrame:
    """(keyword, curve): the mean value of every month, null where it has no point."""
    month = ((F.year("ts") - first_year) * 12 + F.month("ts") - 1).alias("month")
    means = points.groupBy("keyword", month).agg(F.avg("value").alias("mean")).where(F.col("month").between(0, 12 * years - 1))
    by_month = means.groupBy("keyword").agg(F.map_from_entries(F.collect_list(F.struct("month", "mean"))).alias("means"))
    curve = F.transform(F.sequence(F.lit(0), F.lit(12 * years - 1)), lambda m: F.try_element_at("means", m))
    return by_month.select("keyword", curve.alias("curve"))


def median_of(*values: Column) -> Column:
    """The median of those values that are not null."""
    known = F.array_sort(F.array_compact(F.array(*values)))
    at = lambda i: F.get(known, F.floor(i).cast("int"))
    return (at((F.size(known) - 1) / 2) + at(F.size(known) / 2)) / 2


def forecast_interest(points: DataFrame, year: int) -> DataFrame:
    """Expected interest in every month of ``year``: keyword, month, expected.

    Needs a point in each month of the year before; other keywords have no
    rows. A month's forecast is the median of its values in the last three
    years, the latest counted twice, and the keyword's usual level. So one odd
    year changes little, while a keyword that changed for good soon follows.
    Points outside those three years are not used.
    """
    curves = monthly_curves(points, year - 3, 3).where(~F.exists(F.slice("curve", 25, 12), F.isnull))
    past = lambda m: [F.get("curve", m + 12 * y) for y in range(3)]
    months = F.sequence(F.lit(0), F.lit(11))
    usual = F.transform(months, lambda m: median_of(*past(m)))
    level = F.aggregate(usual, F.lit(0.0), lambda total, value: total + value) / 12
    expected = F.transform(months, lambda m: median_of(*past(m), past(m)[2], F.col("level")))
    return curves.withColumn("level", level).select("keyword", F.posexplode(expected).alias("at", "expected")).select(
        "keyword", F.make_date(F.lit(year), F.col("at") + 1, F.lit(1)).alias("month"), "expected"
    )


@lru_cache(maxsize=2)
def directions(length: int) -> np.ndarray:
    """Two sets of random directions for each hash table."""
    return np.random.default_rng(7).normal(size=(TABLES, 2, length, length))


def hash_curves(curves: DataFrame) -> DataFrame:
    """(keyword, shape, buckets): the curve at unit length, and its bucket in each table.

    A bucket is named by the direction nearest to the curve in both sets, so
    two curves share it the likelier the more they are alike.
    """

    def run(batches):
        for batch in batches:
            values = np.array(batch.column(1).to_pylist(), float).reshape(batch.num_rows, -1)
            if not len(values):
                continue
            shapes = values - values.mean(axis=1, keepdims=True)
            shapes /= np.linalg.norm(shapes, axis=1, keepdims=True)
            buckets = np.zeros((len(shapes), TABLES), int)
            for table, pair in enumerate(directions(shapes.shape[1])):
                for side in pair:
                    along = shapes @ side
                    nearest = np.abs(along).argmax(axis=1)
                    positive = along[np.arange(len(along)), nearest] > 0
                    buckets[:, table] = buckets[:, table] * 2 * len(side) + 2 * nearest + positive
            packed = [shape.tobytes() for shape in shapes.astype("<f4")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), pa.array(buckets.tolist(), pa.list_(pa.int32()))], ["keyword", "shape", "buckets"]
            )

    return curves.select("keyword", "curve").mapInArrow(run, "keyword string, shape binary, buckets array<int>")


def alike_in_buckets(hashed: DataFrame, n: int, least: float) -> DataFrame:
    """Each keyword's ``n`` most alike ones of every bucket: keyword, related, likeness.

    A bucket of many curves is dealt into parts, and every two parts meet in a
    task of their own, so no task holds more than two parts.
    """
    placed = hashed.select("keyword", "shape", F.posexplode("buckets").alias("table", "bucket"))
    parts = F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")
    shared = placed.groupBy("table", "bucket").count().where("count > 1").select("table", "bucket", parts)
    part = F.pmod(F.xxhash64("keyword"), "parts").cast("int")
    dealt = placed.join(shared, ["table", "bucket"]).withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    met = dealt.select("table", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "keyword", "shape")

    def compare(group: pa.Table) -> pa.Table:
        keywords = group.column("keyword").combine_chunks()
        shapes = np.frombuffer(b"".join(group.column("shape").to_pylist()), "<f4").reshape(len(keywords), -1).astype(float)
        likeness = shapes @ shapes.T
        np.fill_diagonal(likeness, -1)
        best = np.argpartition(-likeness, min(n, len(keywords)) - 1, axis=1)[:, :n]
        found = np.take_along_axis(likeness, best, axis=1)
        row, column = np.nonzero(found >= least + ROUNDING)
        values = np.minimum(found[row, column], 1.0)
        return pa.table({"keyword": keywords.take(pa.array(row)), "related": keywords.take(pa.array(best[row, column])), "likeness": values})

    return met.groupBy("table", "bucket", "low", "high").applyInArrow(compare, "keyword string, related string, likeness double")


def related_keywords(points: DataFrame, first_year: int, years: int, n: int = 5, least: float = 0.9) -> DataFrame:
    """The ``n`` keywords whose monthly curves are most like each keyword's.

    Returns keyword, related, likeness (Pearson correlation, ``least`` or
    more). Keywords that lack a month or never change have no rows. About one
    pair in a hundred is missed, mostly among those near ``least``.

    Of keywords with equal curves only n + 1 are searched for; all others are
    related to the first n of those.
    """
    curves = monthly_curves(points, first_year, years).where(~F.exists("curve", F.isnull)).where(F.array_max("curve") > F.array_min("curve"))
    curves = materialize(curves, "keyword_curves")
    order = Window.partitionBy("curve").orderBy("keyword")
    first = curves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n + 1)
    hashed = materialize(hash_curves(first), "keyword_shapes")
    place = Window.partitionBy("keyword").orderBy(F.desc("likeness"), "related")
    searched = (
        alike_in_buckets(hashed, n, least)
        .repartition("keyword")
        .groupBy("keyword", "related")
        .agg(F.max("likeness").alias("likeness"))
        .withColumn("place", F.row_number().over(place))
        .where(F.col("place") <= n)
        .drop("place")
    )
    full = first.groupBy("curve").agg(F.sort_array(F.collect_list("keyword")).alias("equal")).where(F.size("equal") > n)
    others = curves.join(full, "curve").where(~F.array_contains("equal", F.col("keyword")))
    return searched.union(others.select("keyword", F.explode(F.slice("equal", 1, n)), F.lit(1.0)))
