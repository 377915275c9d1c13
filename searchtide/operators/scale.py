"""One scale for keywords whose values come from different requests.

Values of one request are relative to its largest. Requests that share a
keyword can be compared through it, so every keyword gets a level and every
request a factor that fit all answers best: the squares of
ln(sum) - ln(level) - ln(factor) are least.

That is a network of differences. A node is removed by linking its neighbours
directly, as springs in series would; its own value follows from theirs at the
end. Only nodes with up to three neighbours go, so the network never gains
links while it is solved. Many go at once, as long as no two are neighbours,
and a network of n nodes takes about log(n) rounds. What is left is closely
knit, and conjugate gradients settle it, with its nodes dealt over all tasks;
no group is ever held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.operators.network import settle
from searchtide.session import materialize

LARGEST_LEVEL = 100.0
# Removing a node of n neighbours adds up to n * (n - 1) / 2 links for n.
MOST_NEIGHBOURS = 3


def merged(links: DataFrame) -> DataFrame:
    """Links between the same two nodes become one, weighted by both."""
    weight = F.sum("weight")
    return links.groupBy("node", "other").agg(weight.alias("weight"), (F.sum(F.col("weight") * F.col("gap")) / weight).alias("gap"))


def least_connected(links: DataFrame) -> DataFrame:
    """Nodes of few neighbours, fewer than any neighbour has; ties by a hash."""
    rank = F.struct("degree", F.xxhash64("node").alias("tie"), F.col("node").alias("name")).alias("rank")
    few = links.groupBy("node").agg(F.count(F.lit(1)).alias("degree")).where(F.col("degree") <= MOST_NEIGHBOURS).select("node", rank)
    near = links.join(few.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("rank").alias("lowest"))
    return few.join(near, "node", "left").where("lowest is null or rank < lowest").select("node")


def without(links: DataFrame, gone: DataFrame) -> DataFrame:
    """``links`` without the nodes whose links are ``gone``, their neighbours linked instead.

    Links stand there from both ends: value of node less value of other is
    gap. No two of the nodes may be neighbours.
    """
    nodes = gone.select("node").distinct()
    total = gone.groupBy("node").agg(F.sum("weight").alias("total"))
    far = gone.select("node", F.col("other").alias("far"), F.col("weight").alias("far_weight"), F.col("gap").alias("far_gap"))
    bridges = gone.join(far, "node").where("other != far").join(total, "node").select(
        F.col("other").alias("node"),
        F.col("far").alias("other"),
        (F.col("weight") * F.col("far_weight") / F.col("total")).alias("weight"),
        (F.col("far_gap") - F.col("gap")).alias("gap"),
    )
    rest = links.join(nodes, "node", "left_anti").join(nodes.withColumnRenamed("node", "other"), "other", "left_anti")
    return merged(rest.select(*bridges.columns).union(bridges))


def solve_differences(links: DataFrame) -> DataFrame:
    """(node, value, root) that fit all links best; root names the connected group.

    Every round is staged as a table, so that a lost executor costs one round
    and plans stay short.
    """
    removed = []
    links = materialize(merged(links), "scale_links")
    while not (gone := materialize(links.join(least_connected(links), "node", "left_semi"), "scale_gone")).isEmpty():
        links = materialize(without(links, gone), "scale_links")
        removed.append(gone)
    # Nodes that lost all their neighbours are the last of their group.
    inner, ends = links.select("node"), links.select("node")
    for gone in removed:
        inner, ends = inner.union(gone.select("node")), ends.union(gone.select("other"))
    roots = ends.distinct().join(inner, "node", "left_anti")
    values = roots.select("node", F.lit(0.0).alias("value"), F.col("node").alias("root"))
    if not links.isEmpty():
        values = values.union(settle(links))
    fitted = F.sum(F.col("weight") * (F.col("value") + F.col("gap"))) / F.sum("weight")
    for gone in reversed(removed):
        known = values.withColumnRenamed("node", "other")
        found = gone.join(known, "other").groupBy("node").agg(fitted.alias("value"), F.min("root").alias("root"))
        values = materialize(values.union(found), "scale_values")
    return values


def fit_scale(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Levels and factors of ``places`` (request_id, keyword, total above 0).

    Returns (keyword, group_id, level) and (request_id, group_id, factor).
    group_id is the lowest request_id of all requests connected by keywords;
    the largest level of each group is 100. A keyword may stand several times
    in a request. No places give no rows.
    """
    request = F.concat(F.lit("r"), F.col("request_id").cast("string"))
    keyword = F.concat(F.lit("k"), F.col("keyword"))
    gap = F.log("total")
    ends = F.array(
        F.struct(keyword.alias("node"), request.alias("other"), gap.alias("gap")),
        F.struct(request.alias("node"), keyword.alias("other"), (-gap).alias("gap")),
    )
    values = solve_differences(places.select(F.inline(ends)).withColumn("weight", F.lit(1.0)))
    requests = values.where(F.col("node").startswith("r")).select(F.substring("node", 2, 20).cast("long").alias("request_id"), "value", "root")
    keywords = values.where(F.col("node").startswith("k")).select(F.expr("substring(node, 2)").alias("keyword"), "value", "root")
    groups = requests.groupBy("root").agg(F.min("request_id").alias("group_id")).join(
        keywords.groupBy("root").agg((F.log(F.lit(LARGEST_LEVEL)) - F.max("value")).alias("shift")), "root"
    )
    levels = keywords.join(groups, "root").select("keyword", "group_id", F.exp(F.col("value") + F.col("shift")).alias("level"))
    factors = requests.join(groups, "root").select("request_id", "group_id", F.exp(-F.col("value") - F.col("shift")).alias("factor"))
    return levels, factors
