"""Top keywords of tables with too many keywords to total each of them.

Keywords hash into a fixed number of buckets, and only the buckets are
totalled over all rows. Interest is never negative, so a bucket's sum is an
upper bound for each of its keywords. The keywords of the largest buckets give
a total that n keywords reach; only buckets that reach it too can hold a top
keyword, and only their keywords are totalled. No keyword is missed and the
totals are exact, while memory and shuffle follow the number of buckets and of
keywords that come close, not of all keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.operators.ranking import ranked, top_k, total_order


def approx_top_keywords(df: DataFrame, n: int = 10, buckets: int = 1 << 18) -> DataFrame:
    """stt, keyword, total for the n keywords with the largest summed interest."""
    rows = df.select(
        "keyword", F.col("value").cast("bigint").alias("value"), F.pmod(F.xxhash64("keyword"), F.lit(buckets)).alias("bucket")
    )
    bounds = rows.groupBy("bucket").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("bound")).checkpoint()
    order = total_order("total", "keyword")

    def totals(chosen: DataFrame) -> DataFrame:
        # At most ``buckets`` numbers are broadcast, whatever the table holds.
        found = rows.join(F.broadcast(chosen.select("bucket")), "bucket", "left_semi")
        return found.groupBy("keyword").agg(F.sum("value").alias("total"))

    first = top_k(totals(top_k(bounds, n, [F.desc("bound")])), n, order)
    reached, count = first.agg(F.min(F.coalesce("total", F.lit(0))), F.count(F.lit(1))).first()
    least = reached if count == n else 0
    return ranked(totals(bounds.where(F.col("bound") >= least)), n, order, ["keyword", "total"])
