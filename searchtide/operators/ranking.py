"""Top-k, ordinals and peak months.

Top-k is ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a merge of at most k rows per partition (TakeOrderedAndProject),
never as a full sort. Row numbers are attached only after the limit, so the
one global window in a ranking sees k rows. Peak months are aggregates over
keyword-month totals, which are tiny next to the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.dates import month_label


def total_order(total: str = "total", *keys: str) -> list[Column]:
    """Total descending with nulls last, then the keys in code-point order."""
    return [F.col(total).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def add_ordinal(df: DataFrame, order: list[Column], by: list[str] | None = None, name: str = "stt") -> DataFrame:
    """1-based row number overall, or restarting within each ``by`` group.

    Without ``by`` this is a single-partition window: use it after a limit.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(totals: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The ``n`` first rows of ``totals`` in ``order``; ties at the cut are not kept."""
    return totals.orderBy(*order).limit(int(n))


def ranked(totals: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """Top ``n`` rows numbered from 1 as ``stt``, columns in the given order."""
    top = add_ordinal(top_k(totals, n, order), order)
    return top.select(F.col("stt").cast("int").alias("stt"), *columns)


def top_k_per_group(totals: DataFrame, n: int, by: list[str], order: list[Column]) -> DataFrame:
    """Top ``n`` rows of each group with ``stt`` restarting at 1.

    ``row_number() <= n`` over a partitioned window lets Spark insert a
    group limit before the shuffle (InferWindowGroupLimit).
    """
    return add_ordinal(totals, order, by=by).filter(F.col("stt") <= int(n))


def largest_month() -> Column:
    """Aggregate: the month with the largest total, and that total.

    A max over struct(total, -day number of the month) picks the largest
    total (null totals rank lowest) and, among equal totals, the earliest
    month.
    """
    return F.max(F.struct(F.col("total"), (-F.unix_date("month")).alias("neg_day"), F.col("month")))


def peak_month(month_totals: DataFrame) -> DataFrame:
    """One peak month per keyword: largest total, earliest month on ties."""
    best = month_totals.groupBy("keyword").agg(largest_month().alias("best"))
    return best.select(
        "keyword",
        F.col("best.month").alias("month"),
        month_label("best.month").alias("peak_month"),
        F.col("best.total").alias("month_total"),
    )


def peak_months_with_ties(month_totals: DataFrame) -> DataFrame:
    """Every month whose total equals the keyword's largest monthly total.

    A keyword whose monthly totals are all null gives no row.
    """
    w = Window.partitionBy("keyword")
    return (
        month_totals.withColumn("_peak", F.max("total").over(w))
        .filter(F.col("total") == F.col("_peak"))
        .select("keyword", "month", month_label("month").alias("peak_month"), F.col("total").alias("peak_total"))
    )


def attach_peak_month(top: DataFrame, peaks: DataFrame) -> DataFrame:
    """Join a ranking of at most n rows to per-keyword peak months.

    The ranking is the broadcast side (its size is bounded by n) of an inner
    join, which keeps every ranked keyword when the peaks are computed from
    the same dated rows as the ranking, as every ranked keyword then has a
    month with rows.
    """
    return peaks.join(F.broadcast(top), "keyword")


def number_peak_rows(joined: DataFrame) -> DataFrame:
    """Number ranking rows joined to their tied peak months.

    Ordered by total descending, keyword, month, so a keyword with tied
    months takes several consecutive numbers. A global window: use it on a
    limited ranking only.
    """
    order = [F.col("total").desc_nulls_last(), F.col("keyword").asc(), F.col("month").asc()]
    return add_ordinal(joined, order)


def zip_rankings(ranks: DataFrame, by: str, values: tuple, suffixes=("_a", "_b")) -> DataFrame:
    """Pair the rankings of two ``by`` values by position (``stt``), not by keyword.

    The longer ranking keeps all its rows; the shorter side's columns are
    null there. Both come from one table, so it is computed once.
    """
    columns = [c for c in ranks.columns if c not in ("stt", by)]
    return ranks.groupBy("stt").agg(
        *[F.max(F.when(F.col(by) == v, F.col(c))).alias(c + s) for v, s in zip(values, suffixes) for c in columns]
    )


def sort_report(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Multi-key sort with mixed directions."""
    return df.orderBy(*keys)
