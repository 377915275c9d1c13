"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from fast similarity sketches: in every round each shingle is
thrown into one bin of the sketch and the smallest value stays; later rounds
only fill bins that are still empty, and the last rounds take one bin each, so
every bin fills. Documents that agree on all bins of a band are candidates.
With 32 bands of 5 bins, two documents of similarity 0.8 share no band in three
of a million cases.

Candidates are then compared on their full shingle sets. All bands whose first
document is the same form one cell. Most cells are small and are compared at
once. Large cells are dealt into parts; what then stays outside a cell's main
group is compared with the other parts too. Tasks return one link per document
found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from searchtide.llm.simhash import component_labels
from searchtide.llm.text_arrays import BLOCK_BYTES, LOWER, WHITESPACE, TextBlock, mix, text_blocks

BANDS, BAND_BINS = 32, 5
BLOCK = 256  # documents compared with each other at once
COLUMNS_TOGETHER = 1 << 13

MULTIPLIER = 0xD6E8FEB86659FD93
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def times(k: int) -> np.uint64:
    return np.uint64(k * MULTIPLIER % (1 << 64))


def words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words in text order, and their rows.

    A text longer than a block is read in parts that end at white space.
    """
    if block.rows > 1 or len(block.data) <= BLOCK_BYTES:
        starts, ends = block.spans(~WHITESPACE[block.data])
        return block.hashes(starts, ends, LOWER[block.data]), block.row_of(starts)
    found, start = [], 0
    while start < len(block.data):
        stop = start + BLOCK_BYTES
        while stop < len(block.data) and not (gap := WHITESPACE[block.data[stop : stop + BLOCK_BYTES]]).any():
            stop += BLOCK_BYTES
        stop = stop + int(gap.argmax()) if stop < len(block.data) else len(block.data)
        part = block.data[start:stop]
        found.append(words_of(part))
        start = stop
    hashes = np.concatenate(found)
    return hashes, np.zeros(len(hashes), np.int64)


def words_of(data: np.ndarray) -> np.ndarray:
    block = TextBlock(data, np.array([0, len(data)]))
    return block.hashes(*block.spans(~WHITESPACE[data]), LOWER[data])


def shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their rows.

    A row with fewer words has one shingle, its whole sequence.
    """
    word, row = words(block)
    count = np.bincount(row, minlength=block.rows)
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    length = np.minimum(count, size)[row]
    first = np.flatnonzero(place + length <= count[row])
    total = length[first].astype(np.uint64)
    for k in range(size):
        inside = length[first] > k
        total[inside] = total[inside] * np.uint64(MULTIPLIER) + word[first[inside] + k]
    return mix(total), row[first]


def shingle_sets(block: TextBlock, size: int) -> list[np.ndarray]:
    """The distinct shingles of every row, ascending."""
    shingle, row = shingles(block, size)
    return [np.unique(x) for x in np.split(shingle, np.searchsorted(row, np.arange(1, block.rows)))]


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values per set; equal bins are as likely as the sets are alike."""
    value, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.full(len(sets) * bins, EMPTY)
    for turn in range(2 * bins):
        if not len(value):
            break
        drawn = mix(value + times(turn + 1))
        place = (drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.full(len(drawn), turn - bins, np.uint64)
        np.minimum.at(out, row * bins + place.astype(np.int64), np.uint64(turn << 32) | drawn & np.uint64(0xFFFFFFFF))
        unfilled = (out.reshape(-1, bins) == EMPTY).any(axis=1)[row]
        value, row = value[unfilled], row[unfilled]
    return out.reshape(-1, bins)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash per row and band of ``BAND_BINS`` bins."""
    bands = sketch.reshape(len(sketch), -1, BAND_BINS)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_BINS):
        key = mix(key * np.uint64(MULTIPLIER) + bands[:, :, k])
    return key


def with_bands(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles, a 128-bit name of its set, bands."""
    names = ["doc_id", "text_key", "n_shingles", "a", "b", "bands"]
    types = [to_arrow_type(documents.schema["doc_id"].dataType), *[pa.int64()] * 4, pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(2)):
                sets = shingle_sets(block, shingle_words)
                keys = band_keys(sketches(sets, BANDS * BAND_BINS)).view(np.int64)
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (lambda s: s, lambda s: mix(s + times(1)))]
                part = batch.slice(row, block.rows)
                columns = [part.column(0), part.column(1), [len(s) for s in sets], *sums, [k if len(s) else [] for k, s in zip(keys, sets)]]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names)
                row += block.rows

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id {id_type}, text_key long, n_shingles long, a long, b long, bands array<long>"
    )


def links_between(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its group; sets within ``percent`` are linked.

    Only shingles found in several sets can be shared, so only they are counted.
    """
    value, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(value, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = (np.cumsum(count > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_TOGETHER):
        low, high = np.searchsorted(column, (start, start + COLUMNS_TOGETHER))
        holds = np.zeros((len(sets), COLUMNS_TOGETHER), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds @ holds.T
    size = np.array([len(s) for s in sets])
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    group, todo = np.full(len(sets), -1), np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not todo[first]:
            continue
        reached = np.zeros(len(sets), bool)
        reached[first] = True
        while (more := linked[reached & todo].any(axis=0) & ~reached).any():
            todo[reached] = False
            reached |= more
        todo[reached] = False
        group[reached] = first
    return group


def links_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """(left, right) links that connect all similar members of each block.

    ``members`` has block, node and shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, sets = None, [], []

        def finished() -> pa.RecordBatch:
            group, node = links_between(sets, percent), np.array(nodes)
            other = group != np.arange(len(group))
            return pa.RecordBatch.from_arrays([pa.array(node[group[other]]), pa.array(node[other])], ["left", "right"])

        for batch in batches:
            for key, node, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != block and nodes:
                    yield finished()
                    nodes, sets = [], []
                block = key
                nodes.append(node)
                sets.append(np.frombuffer(data, np.uint64))
        if nodes:
            yield finished()

    return members.repartition("block").sortWithinPartitions("block").select("block", "node", "shingles").mapInArrow(run, "left long, right long")


def without_inner_cells(members: DataFrame) -> DataFrame:
    """Drop cells whose members all meet in one other cell anyway."""
    lowest = members.groupBy("node").agg(F.min("cell").alias("lowest"))
    ends = members.join(lowest, "node").groupBy("cell").agg(F.min("lowest").alias("low"), F.max("lowest").alias("high"))
    return members.join(ends.where("low = high and low != cell"), "cell", "left_anti").checkpoint()


def group_cells(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) of all members that are linked within a cell.

    ``members`` has cell and node, ``sets`` has node and shingles.
    """
    sizes = members.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    placed = members.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).checkpoint()
    blocks = placed.select(F.struct("cell", "part", F.lit(0).cast("long").alias("outer")).alias("block"), "node")
    found = links_in_blocks(blocks.join(sets, "node"), percent).distinct().checkpoint()
    large = placed.where("parts > 1")
    labels = component_labels(found)
    if large.isEmpty():
        return labels

    # Members outside the largest group of a large cell meet every part of it.
    labelled = large.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("cell", "label").count()
    main = groups.groupBy("cell").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    outside = labelled.join(main, "cell").where("label != main").select("cell", "node", "parts", F.col("part").alias("outer")).checkpoint()
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    meeting = (
        large.select("cell", "part", "node").join(outside.select("cell", "outer").distinct(), "cell")
        .unionByName(outside.select("cell", "outer", "node", every))
        .where("part != outer")
        .select(F.struct("cell", "part", "outer").alias("block"), "node")
    )
    label_of = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
    more = (
        links_in_blocks(meeting.join(sets, "node"), percent)
        .join(label_of("left"), "left", "left")
        .join(label_of("right"), "right", "left")
        .select(F.coalesce("left_label", "left").alias("left"), F.coalesce("right_label", "right").alias("right"))
        .where("left != right")
        .distinct()
        .checkpoint()
    )
    if more.isEmpty():
        return labels
    further = component_labels(more).select(F.col("node").alias("label"), F.col("label").alias("further"))
    new = more.select(F.explode(F.array("left", "right")).alias("node")).select("node", F.col("node").alias("label"))
    return labels.union(new).distinct().join(further, "label", "left").select("node", F.coalesce("further", "label").alias("label"))


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if the shared shingles are at least ``percent`` of all
    that either has; component_id is the smallest doc_id reachable over links.
    Exact copies are compared once. Texts without words are null, empty or
    blank and stay alone. Repeated rows stay repeated; a null doc_id is only a
    component_id where its whole group has none. Other columns are ignored; an
    empty table gives no rows.
    """
    prints = with_bands(documents, shingle_words).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    name = ["a", "b", "n_shingles"]
    nodes = prints.where("n_shingles > 0").groupBy(*name).agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")).checkpoint()

    listed = prints.join(nodes.select(F.col("node").alias("row")), "row").select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    tops = listed.groupBy("band").agg(F.min("node").alias("cell"), F.max("node").alias("last")).where("cell != last")
    members = without_inner_cells(listed.join(tops, "band").select("cell", "node").distinct().checkpoint())

    # One text for every set in a cell; repeated rows are merged before the shuffle.
    wanted = members.select(F.col("node").alias("row")).distinct().join(prints.select("row", F.struct("doc_id", "text_key").alias("key")), "row")
    texts = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"), "text").dropDuplicates(["key"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1)):
                found = pa.array([s.tobytes() for s in shingle_sets(block, shingle_words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, block.rows), found], ["node", "shingles"])
                row += block.rows

    sets = texts.join(wanted, "key").select("row", "text").mapInArrow(full_sets, "node long, shingles binary").checkpoint()
    labels = group_cells(members, sets, percent)

    groups = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = groups.join(smallest, "label").select(*name, "component_id")
    return prints.join(found, name, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("component_id").eqNullSafe(F.col("doc_id"))).otherwise(F.lit(True)).alias("kept"),
    )
