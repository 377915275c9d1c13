"""The trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share a path. Turns they share
are processed once when prefixes are reused, so the trie tells how much each
prefix saves.

Subtree totals are rolled up in bands of ``BAND`` depths. A node adds its
values to its ancestors within the band only. The totals of the bands' top
nodes are completed among themselves, doubling the reach with every round, and
then added to the ancestors in the band above. A node is thus copied at most
``BAND`` times and a trie of depth d takes about log2(d / BAND) rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.operators.ids import number_within

BAND = 8
BLOCK = 128 * BAND  # successive turns of one conversation that a task handles together


@dataclass
class PrefixTrie:
    """``nodes`` has one row per distinct prefix, ``ends`` one per conversation.

    nodes: node (its key), conv_id (smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens. ends: conv_id and the node
    that holds the whole conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def node_key(depth: Column | str, a: Column | str, b: Column | str) -> Column:
    columns = [F.col(c) if isinstance(c, str) else c for c in (depth, a, b)]
    return F.struct(*(c.alias(name) for c, name in zip(columns, ("depth", "a", "b"))))


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix: its key, last turn's size, ancestors.

    A prefix is named by its length and two 64-bit sums over hashes of its
    turns and their places. Sums can be taken in parts, so a conversation of
    any length is split into blocks, each starting from the sum before it.
    """
    texts = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    hashed = texts.select(
        "*",
        F.xxhash64("role", "text").alias("x"),
        F.xxhash64("text", F.lit(1), "role").alias("y"),
        F.octet_length("text").cast("long").alias("size"),
    )
    placed = number_within(hashed, ["conv_id"], ["turn", "role", "text"], "depth", keep=["conv_id", "x", "y", "size"])
    placed = placed.select(
        "conv_id",
        F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
        "depth",
        F.xxhash64("depth", "x", "y").alias("a"),
        F.xxhash64("y", "x", "depth").alias("b"),
        "size",
    )
    zero = F.lit(0).cast("long")
    empty = conversations.select("conv_id", *(zero.alias(c) for c in ("block", "a", "b", "n")))
    sums = (
        placed.select("conv_id", "block", "a", "b", F.lit(1).cast("long").alias("n"))
        .unionByName(empty)
        .groupBy("conv_id", "block")
        .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n"))
    )
    blocks = Window.partitionBy("conv_id").orderBy("block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "conv_id",
        "block",
        (F.col("block") * BLOCK).alias("depth"),
        *(F.coalesce(F.bit_xor(c).over(before), zero).alias(c) for c in ("a", "b")),
        zero.alias("size"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("length"),
    )
    steps = Window.partitionBy("conv_id", "block").orderBy("depth")
    so_far = steps.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumn("length", F.lit(None).cast("long")).unionByName(starts).select(
        "conv_id", "block", "depth", "size",
        *(F.bit_xor(c).over(so_far).alias(c) for c in ("a", "b")),
        F.first("length").over(so_far).alias("length"),
    )
    above = [F.lag(c, k).over(steps).alias(f"{c}{k}") for k in range(1, BAND + 1) for c in ("a", "b")]
    return summed.select("*", *above).where(f"block = 0 or depth > block * {BLOCK}")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sums of saved, leaves and children over all nodes' subtrees, by node.

    ``nodes`` has node, above (keys of up to ``BAND`` nodes, nearest first),
    saved and leaves. Children only count for the nearest node above.
    """
    values = ("saved", "leaves", "children")
    top = F.col("node.depth") % BAND == 0

    def spread(rows: DataFrame, targets: Column) -> DataFrame:
        child = F.when(F.col("place") == F.col("parent_place"), 1).otherwise(0).cast("long").alias("children")
        return rows.select(F.posexplode(targets).alias("place", "node"), "saved", "leaves", "parent_place").select("node", "saved", "leaves", child)

    # Within a band: to the node itself and, unless it is a top, to those above it.
    own = F.array("node")
    inner = spread(nodes.withColumn("parent_place", F.lit(1)), F.when(top, own).otherwise(F.concat(own, "above")))
    within = inner.groupBy("node").agg(*(F.sum(c).alias(c) for c in values)).checkpoint()

    tops = nodes.where(top & (F.col("node.depth") > 0)).select("node", "above")
    upper = F.when(F.col("node.depth") > BAND, F.element_at("above", BAND)).alias("upper")
    now = within.join(tops.select("node", upper), "node").select("node", "upper", "saved", "leaves").checkpoint()
    while not now.where("upper is not null").isEmpty():
        reached = now.where("upper is not null").groupBy("upper").agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        further = now.select(F.col("node").alias("upper"), F.col("upper").alias("next"))
        now = (
            now.join(reached.withColumnRenamed("upper", "node"), "node", "left")
            .join(further, "upper", "left")
            .select(
                "node",
                F.col("next").alias("upper"),
                *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("saved", "leaves")),
            )
            .checkpoint()
        )
    across = spread(now.drop("upper").join(tops, "node").withColumn("parent_place", F.lit(0)), F.col("above"))
    return within.unionByName(across).groupBy("node").agg(*(F.sum(c).alias(c) for c in values))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all prefixes of ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by turn, nulls first, then by role and
    text; repeated rows are turns of their own. Null roles and texts are
    empty. ``conversations`` (conv_id) adds conversations without turns, which
    only belong to the root. Rows without a conv_id are left out. Tables
    without rows give no nodes; other columns are ignored.
    """
    turns = turns.where("conv_id is not null")
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select("conv_id").where("conv_id is not null"))
    rows = prefixes(turns, known.distinct()).checkpoint()

    ended = F.col("depth") == F.col("length")
    above = [f"{c}{k}" for k in range(1, BAND + 1) for c in ("a", "b")]
    depths = F.when(F.col("depth") == 0, 0).otherwise(F.pmod(F.col("depth") - 1, F.lit(BAND)) + 1)
    keys = F.array(*(node_key(F.col("depth") - k, f"a{k}", f"b{k}") for k in range(1, BAND + 1)))
    nodes = (
        rows.groupBy("depth", "a", "b")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.sum(ended.cast("long")).alias("n_ends"),
            F.max("size").alias("size"),
            *(F.first(c).alias(c) for c in above),
        )
        .select(
            node_key("depth", "a", "b").alias("node"),
            "conv_id",
            "n_convs",
            F.slice(keys, F.lit(1), depths.cast("int")).alias("above"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
            (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
        )
        .checkpoint()
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.select("node", "conv_id", "n_convs", F.get("above", F.lit(0)).alias("parent"))
        .join(subtree_totals(nodes), "node")
        .join(parents, "parent", "left")
        .select(
            "node",
            "conv_id",
            F.col("node.depth").alias("depth"),
            "parent_conv_id",
            "n_convs",
            F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
        )
    )
    return PrefixTrie(found, rows.where(ended).select("conv_id", node_key("depth", "a", "b").alias("node")))
