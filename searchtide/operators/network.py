"""Values of nodes that fit the differences along their links best.

The nodes are dealt into blocks, whose links and values are arrays. In every
step the blocks send each other the values of linked nodes; a Spark shuffle
brings them there. Conjugate gradients need sums over all nodes after each
step. To save most of these small jobs, ``STEPS`` steps of spreading values run
in one, and its columns (Chebyshev polynomials, which stay well apart) hold all
that as many steps of conjugate gradients need.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.session import materialize

# Part of the first squared error at which a network is settled.
SETTLED = 1e-18
# Squared error for each unit of weight that is mere rounding.
ROUNDING = 1e-24
STEPS = 12
COLUMNS = 2 * STEPS + 1  # those of the direction, then those of the error
LINKS_OF_A_BLOCK = 200_000


def block_of_links(number: int, links) -> dict:
    """The nodes of block ``number``, their links and what other blocks need of them.

    A node's root is the lowest number of a node known to be connected to it.
    """
    node, other, home, weight, gap = (np.array(column) for column in zip(*links))
    names, at = np.unique(node, return_inverse=True)
    total = np.bincount(at, weight)
    # Links stand there from both ends, so both blocks know the order of the values sent.
    sent, ends, known = {}, np.empty(len(node), np.int64), 0
    for block in np.unique(home):
        here = np.flatnonzero(home == block)
        sent[int(block)] = np.unique(at[here])
        far, place = np.unique(other[here], return_inverse=True)
        ends[here] = known + place
        known += len(far)
    error = np.bincount(at, weight * gap) / total
    return {
        "names": names, "total": total, "at": at, "share": weight / total[at], "ends": ends, "sent": sent,
        "value": np.zeros(len(names)), "steps": [error], "errors": [error],
        "root": (number << 40) + np.arange(len(names)), "spreading": True,
    }


def messages(item):
    """A block for itself, and its nodes' newest values for the blocks they have links to."""
    number, block = item
    yield number, (-1, block)
    for to, nodes in block["sent"].items():
        yield to, (number, (block["steps"][-1][nodes], block["errors"][-1][nodes], block["root"][nodes]))


def spread(received):
    """The block of a task with one more column each, from the means of the neighbours' values."""
    parts = sorted(received, key=lambda part: part[1][0])
    if not parts:
        return
    number, (_, block) = parts[0]
    steps, errors, roots = (np.concatenate(values)[block["ends"]] for values in zip(*(sent for _, (_, sent) in parts[1:])))
    columns = {}
    for name, values in (("steps", steps), ("errors", errors)):
        mean, before = np.bincount(block["at"], block["share"] * values), block[name]
        columns[name] = [*before, 2 * mean - before[-2] if len(before) > 1 else mean]
    root = block["root"].copy()
    np.minimum.at(root, block["at"], roots)
    yield number, block | columns | {"root": root, "spreading": bool((root < block["root"]).any())}


def columns_of(block: dict) -> np.ndarray:
    return np.array(block["steps"] + block["errors"][:-1])


def products(block: dict) -> tuple[np.ndarray, float, bool]:
    """Products of all columns and weights, summed over the block's nodes, and whether roots still spread."""
    columns = columns_of(block)
    return (columns * block["total"]) @ columns.T, block["total"].sum(), block["spreading"]


def moved(block: dict, value: np.ndarray, step: np.ndarray, error: np.ndarray) -> dict:
    """The block after ``STEPS`` steps, which are given as shares of its columns."""
    columns = columns_of(block)
    return block | {"value": block["value"] + value @ columns, "steps": [step @ columns], "errors": [error @ columns]}


def conjugate_steps(sums: np.ndarray, goal: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``STEPS`` steps of conjugate gradients: change of value, next direction and error, as shares of the columns."""
    # A node less the mean of its neighbours, for every column but the last of both kinds.
    pull = np.eye(COLUMNS)
    for start, end in ((0, STEPS), (STEPS + 1, COLUMNS - 1)):
        pull[start + 1, start] = -1
        for i in range(start + 1, end):
            pull[i - 1, i] = pull[i + 1, i] = -0.5
    value, step, error = np.zeros(COLUMNS), np.eye(COLUMNS)[0], np.eye(COLUMNS)[STEPS + 1]
    size = error @ sums @ error
    for _ in range(STEPS):
        bend = step @ sums @ pull @ step
        if size <= goal or bend <= 0:
            break
        length = size / bend
        value = value + length * step
        error = error - length * (pull @ step)
        last, size = size, max(error @ sums @ error, 0.0)
        step = error + size / last * step
    return value, step, error


def settle(links: DataFrame) -> DataFrame:
    """(node, value, root) that fit all ``links`` (node, other, weight, gap) best.

    Links stand there from both ends, one between the same two nodes: value of
    node less value of other is gap. Connected nodes share a root. All links of
    a node are in one block.
    """
    spark = links.sparkSession
    count = max(spark.sparkContext.defaultParallelism, links.count() // LINKS_OF_A_BLOCK)
    block_of = lambda node: F.pmod(F.xxhash64(node), F.lit(count))
    dealt = links.select(block_of("node"), F.struct("node", "other", block_of("other"), "weight", "gap")).rdd.map(tuple)
    blocks = dealt.groupByKey(count, int).map(lambda item: (item[0], block_of_links(*item)), preservesPartitioning=True)
    goal = kept = None
    while True:
        for _ in range(STEPS):
            blocks = blocks.flatMap(messages).partitionBy(count, int).mapPartitions(spread, preservesPartitioning=True)
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        sums, weights, spreading = zip(*blocks.values().map(products).collect())
        if kept:
            kept.unpersist()
        kept, sums = blocks, sum(sums)
        size = sums[STEPS + 1, STEPS + 1]
        goal = max(SETTLED * size, ROUNDING * sum(weights)) if goal is None else goal
        if size <= goal and not any(spreading):
            break
        by = conjugate_steps(sums, goal)
        blocks = blocks.mapValues(lambda block, by=by: moved(block, *by))
    rows = blocks.values().flatMap(lambda block: zip(block["names"].tolist(), block["value"].tolist(), map(str, block["root"].tolist())))
    settled = materialize(spark.createDataFrame(rows, "node string, value double, root string"), "settled")
    kept.unpersist()
    return settled
