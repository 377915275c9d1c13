"""Mix document sources to target weights, in words.

The words of each source are packed into fixed-length blocks, shorter ones for
small sources, so that every target can be met closely. Output shards
draw how many blocks they take from each source; each draw's slot then maps
through the source's pseudorandom permutation of block numbers. A source that
needs more than it has runs through further permutations of all its blocks, so
no block is taken twice before every other one was taken.

The draws are multinomial, conditioned on their sums: over all shards each
source gets exactly its quota of blocks. A group of shards knows its part of
every quota from arithmetic alone, so all groups are drawn in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.llm.sampling import uniform

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARD_BLOCKS = 1024
GROUP_SHARDS = 64
LEAST_BLOCKS = 64  # a source's target has so many blocks, if it has as many words
STRETCHES = 1024  # parts of a source whose word counts are summed side by side


def targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Words to take per source: shares by weight, at most ``most`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    total, full = float(sum(sizes)), [False] * len(sizes)
    while True:
        left = total - sum(most * s for s, f in zip(sizes, full) if f)
        weight = sum(w for w, f in zip(weights, full) if not f)
        share = [most * s if f else left * w / weight for s, w, f in zip(sizes, weights, full)]
        over = [not f and t > most * s for s, t, f in zip(sizes, share, full)]
        if not any(over):
            return share
        full = [f or o for f, o in zip(full, over)]


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1, one number at a time.

    A four-round Feistel network permutes the next power of four; numbers that
    fall outside ``size`` go through it again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            h = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(40)) & mask
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= size
    return out.astype(np.int64)


def source_plan(sized: DataFrame, weights: tuple[float, ...], most: int, block_words: int) -> pd.DataFrame:
    """One row per source, by code point with null last; held by the caller."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], most) if any(sizes) else [0.0] * len(rows)
    words = [int(min(block_words, max(1, t // LEAST_BLOCKS))) for t in goal]
    plan = pd.DataFrame({"source": [r["source"] for r in rows], "source_size": sizes, "target": goal, "block_words": words})
    plan["blocks"] = -(-plan["source_size"] // plan["block_words"])
    quotas = []
    for size, target, blocks, length in zip(sizes, goal, plan["blocks"], words):
        rounds = min(int(target // size), most) if size else 0
        quotas.append(rounds * blocks + min(blocks, round((target - rounds * size) / length)))
    plan["quota"] = quotas
    return plan


def drawn_blocks(spark, plan: pd.DataFrame, seed: int) -> DataFrame:
    """(source_no, block, round, shard) of every slot of the output shards.

    Spark takes this table for as small as the range of groups it comes from,
    so joins to it must ask for a merge join, or it would be broadcast.
    """
    quota, blocks = plan["quota"].to_numpy(np.int64), plan["blocks"].to_numpy(np.int64)
    groups = -(-int(quota.sum()) // (SHARD_BLOCKS * GROUP_SHARDS))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group in frame["id"].tolist():
                bounds = [[int(q) * g // groups for q in quota] for g in (group, group + 1)]
                at, left = np.array(bounds[0]), np.array(bounds[1]) - np.array(bounds[0])
                random = np.random.default_rng([seed, group])
                shard = group * (GROUP_SHARDS + 1)
                while left.sum():
                    count = random.multivariate_hypergeometric(left, min(SHARD_BLOCKS, int(left.sum())))
                    source = np.repeat(np.arange(len(count)), count)
                    slot = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + at[source]
                    turn = slot // blocks[source]
                    block = np.zeros(len(slot), np.int64)
                    for s, t in {*zip(source.tolist(), turn.tolist())}:
                        own = (source == s) & (turn == t)
                        block[own] = permuted(slot[own] % blocks[s], int(blocks[s]), seed + 31 * s + t)
                    yield pd.DataFrame({"source_no": source, "block": block, "round": turn, "shard": shard})
                    at, left, shard = at + count, left - count, shard + 1

    return spark.range(0, groups, 1, max(1, min(groups, 10000))).mapInPandas(draw, "source_no long, block long, round long, shard long")


def row_name(columns: list[str]) -> Column:
    """128 bits that stand for all values of a row."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def packed(documents: DataFrame, weights: tuple[float, ...], most: int, block_words: int) -> tuple[DataFrame, pd.DataFrame]:
    """Documents with their word positions in their source, and the source plan.

    row_key stands for all values of a row; rows that share it are equal.
    """
    spark = documents.sparkSession
    sized = documents.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        row_name(documents.columns).alias("row_key"),
    ).withColumn("stretch", F.floor(uniform("row_key", seed=2) * STRETCHES)).checkpoint()
    plan = source_plan(sized, weights, most, block_words)
    numbered = plan.assign(source_no=range(len(plan)))
    rows = [(r.source, int(r.source_no), int(r.source_size), float(r.target), int(r.block_words)) for r in numbered.itertuples()]
    sources = spark.createDataFrame(rows, "name string, source_no long, source_size long, target double, block_words long")
    sized = sized.join(F.broadcast(sources), sized["source"].cast("string").eqNullSafe(sources["name"])).drop("name")
    sums = sized.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "stretch").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return sized.join(offsets, ["source_no", "stretch"]).withColumn("start", start).drop("offset", "stretch"), plan


def pieces(positions: DataFrame) -> DataFrame:
    """Each document's part of every block it lies in: words [low, high)."""
    n, end = F.col("block_words"), F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / n), F.floor((end - 1) / n)
    return positions.where("size > 0").withColumn("block", F.explode(F.sequence(first, last))).withColumns(
        {"low": F.greatest(F.col("block") * n, "start") - F.col("start"), "high": F.least((F.col("block") + 1) * n, end) - F.col("start")}
    )


def mix_counts(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3, block_words: int = 64, seed: int = 17) -> DataFrame:
    """Per document how many of its words the mix takes, repeats counted.

    Returns doc_id, size, source_size, target (both of its source) and taken,
    one row per input row. ``weights`` repeat over the sources by code point;
    null is a source of its own, the last. Null and blank texts have size 0.
    Runs on the same rows agree. An empty table gives no rows.
    """
    positions, plan = packed(documents, weights, most, block_words)
    times = drawn_blocks(documents.sparkSession, plan, seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = pieces(positions).join(times.hint("merge"), ["source_no", "block"], "left")
    words = F.sum((F.col("high") - F.col("low")) * F.coalesce("times", F.lit(0)))
    columns = ["doc_id", "size", "source_size", "target"]
    counted = taken.groupBy(*columns, "source_no", "start").agg(words.alias("taken")).select(*columns, "taken")
    return counted.union(positions.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3, block_words: int = 512, seed: int = 17) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``.

    Each row is a run of adjacent blocks taken from one document in one round:
    a document whose blocks were all taken twice comes twice, whole. n_chars,
    where present, is the new length. Texts without words are never taken.
    """
    positions, plan = packed(documents, weights, most, block_words)
    slots = drawn_blocks(documents.sparkSession, plan, seed)
    taken = pieces(positions).join(slots.hint("merge"), ["source_no", "block"])
    runs = taken.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("round", "start", "low", "high"))).alias("runs"))
    columns = documents.columns
    keyed = documents.withColumn("row_key", row_name(columns)).where(F.col("text").rlike(WORD))
    chosen = keyed.join(runs.hint("merge"), "row_key").dropDuplicates(["row_key"])
    schema = documents.schema
    word = re.compile(WORD)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, texts = [], []
            for i, (text, runs) in enumerate(zip(frame["text"], frame["runs"])):
                spans = [m.span() for m in word.finditer(text)]
                merged = []
                for r in runs:
                    if merged and merged[-1][:2] == [r["round"], r["start"]] and merged[-1][3] == r["low"]:
                        merged[-1][3] = r["high"]
                    else:
                        merged.append([r["round"], r["start"], r["low"], r["high"]])
                for _, _, low, high in merged:
                    whole = low == 0 and high == len(spans)
                    rows.append(i)
                    texts.append(text if whole else text[spans[low][0] : spans[high - 1][1]])
            out = frame.iloc[rows][columns].reset_index(drop=True)
            out["text"] = texts
            if "n_chars" in columns:
                out["n_chars"] = [len(t) for t in texts]
            yield out

    return chosen.select(*columns, "runs").mapInPandas(cut, schema)
