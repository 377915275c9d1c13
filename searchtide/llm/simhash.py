"""Near-duplicate documents by the Hamming distance of their SimHash.

Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits are
linked; groups are the connected components of these links. Links are exact:
no candidate is capped, sampled or missed.

The search runs over distinct fingerprints. A vantage-point tree alone cannot
prune here: random fingerprints lie 32 +- 4 bits from any vantage point, so a
radius of 4 reaches both sides of two splits in three. Its top level therefore
also splits by fingerprint segments: of ``max_bits + 2`` segments any two
linked fingerprints share at least two. Within such a cell, shells of distance
to a vantage point form the shards; a fingerprint near a shell's border is in
both shells. Each shard picks a vantage point of its own, and triangle bounds
limit which fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alternating bits: the vantage point of the first split.
FIRST_VANTAGE = 0x5555555555555555
COMPARED_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash over hashes of word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, 42)], np.uint64)
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
        stops = (ends[shingle_words - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) per document, the fingerprint as a signed long."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def shard_keys(fingerprint: Column, max_bits: int) -> Column:
    """Every shard a fingerprint belongs to, as an array of longs."""
    parts = max_bits + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    segment = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    distance = F.bit_count(fingerprint.bitwiseXOR(F.lit(FIRST_VANTAGE)))
    width = 2 * max_bits
    shell = F.floor(distance / F.lit(width))
    near_border = (distance % F.lit(width) < max_bits) & (shell > 0)
    shells = F.when(near_border, F.array(shell, shell - 1)).otherwise(F.array(shell))
    cells = F.array(*(F.xxhash64(F.lit(i), segment[a], segment[b]) for i, (a, b) in enumerate(combinations(range(parts), 2))))
    return F.flatten(F.transform(shells, lambda s: F.transform(cells, lambda c: F.xxhash64(c, s))))


def links_within(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every group of ``points`` within ``max_bits``.

    Groups grow from a seed: found points leave the search, so a dense group
    costs one comparison per point and gives one link per point, not all
    pairs. Points are ordered by distance to a vantage point; the triangle
    inequality bounds the stretch that can hold a match.
    """
    distance = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(distance, kind="stable")
    points, distance = points[order], distance[order]
    left, right = [], []
    todo = np.ones(len(points), bool)
    for seed in range(len(points)):
        if not todo[seed]:
            continue
        todo[seed] = False
        frontier = np.array([seed])
        while len(frontier):
            part, frontier = frontier[:256], frontier[256:]
            reach = distance[part]
            low = np.searchsorted(distance, reach.min() - max_bits)
            high = np.searchsorted(distance, reach.max() + max_bits, "right")
            near = low + np.flatnonzero(todo[low:high])
            for at in range(0, len(near), COMPARED_AT_ONCE // 256):
                some = near[at : at + COMPARED_AT_ONCE // 256]
                match = np.bitwise_count(points[part][:, None] ^ points[some][None, :]) <= max_bits
                hit = match.any(axis=0)
                found = some[hit]
                left.append(points[part[match.argmax(axis=0)[hit]]])
                right.append(points[found])
                todo[found] = False
                frontier = np.concatenate((frontier, found))
    if not left:
        return points[:0], points[:0]
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (left, right) connecting all distinct fingerprints within reach."""
    small = 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rest = None, []

        def finished(keys: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
            # Small shards are compared all at once, neighbour by neighbour.
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(starts, len(keys)))
            large = np.repeat(sizes > small, sizes)
            left, right = [points[:0]], [points[:0]]
            for lag in range(1, min(small, int(sizes.max()))):
                hit = (keys[lag:] == keys[:-lag]) & ~large[lag:] & (np.bitwise_count(points[lag:] ^ points[:-lag]) <= max_bits)
                left.append(points[:-lag][hit])
                right.append(points[lag:][hit])
            for start, size in zip(starts[sizes > small], sizes[sizes > small]):
                a, b = links_within(points[start : start + size], max_bits)
                left.append(a)
                right.append(b)
            pair = [np.concatenate(x).view(np.int64) for x in (left, right)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in pair], ["left", "right"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, points = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cut = int(np.searchsorted(keys, keys[-1]))  # the last shard may go on in the next batch
            if cut or shard not in (None, keys[-1]):
                head = [*rest, (keys[:cut], points[:cut])]
                yield finished(*(np.concatenate(x) for x in zip(*head)))
                rest = []
            shard = keys[-1]
            rest.append((keys[cut:], points[cut:]))
        if rest:
            yield finished(*(np.concatenate(x) for x in zip(*rest)))

    return (
        prints.select(F.explode(shard_keys(F.col("fingerprint"), max_bits)).alias("shard"), "fingerprint")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(run, "left long, right long")
        .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
        .distinct()
    )


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) of every linked node; label is its group's smallest node.

    Labels spread along links and then jump to the label's own label, which
    halves long chains. Every round is checkpointed, so a lost executor costs
    one round at most. Ends when no label changes.
    """
    both = links.select(F.explode(F.array(F.struct(F.col("left").alias("node"), F.col("right").alias("other")), F.struct(F.col("right").alias("node"), F.col("left").alias("other")))).alias("x")).select("x.*").checkpoint()
    labels = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")).checkpoint()
    while True:
        spread = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        moved = labels.join(spread, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = moved.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = moved.join(jump, "label").select("node", "old", F.col("further").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex), component_id.

    component_id is the smallest doc_id of all documents reachable over links,
    the document itself included. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Repeated rows stay repeated; a null
    doc_id keeps its row and never becomes a component_id unless its whole
    group has none. Other columns are ignored; an empty table gives no rows.
    """
    prints = with_fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(near_links(distinct, max_bits))
    groups = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = groups.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: each group's smallest doc_id stays.

    A doc_id may stand for several texts, so a group names its document by id
    and text; null ids come last. Rows that repeat both count once.
    """
    text_key = F.xxhash64("text")
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), text_key.alias("text_key"))
    found = near_duplicates(documents.select(named.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = found.where("doc_id = component_id").select("doc_id.id", F.col("doc_id.text_key").alias("kept_key")).distinct()
    same = documents["doc_id"].eqNullSafe(kept["id"]) & (F.xxhash64(documents["text"]) == kept["kept_key"])
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
