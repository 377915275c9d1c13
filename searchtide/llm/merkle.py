"""Document fingerprints as Merkle trees.

A text is a tree of sections, paragraphs (lines) and sentences. Every node's
hash covers its children, so equal roots mean equal texts and differing
branches lead to the edits. Sections end at blank lines or where a paragraph's
own hash says so; an insertion therefore changes one section, not all later
ones.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences, or 200 characters where a line has no end of sentence.
SENTENCE = re.compile(r"[^.!?]{1,200}[.!?]*|[.!?]+")
SECTION_PARAGRAPHS = 8  # paragraphs per section, on average


def digest(data: bytes, size: int) -> str:
    return blake2b(data, digest_size=size).hexdigest()


def fingerprint(text: str) -> str:
    """``root/section/section...``; sections are paragraphs joined by commas.

    A paragraph is the 8-digit hashes of its sentences. Only the root needs to
    be strong; it covers the text's exact sections.
    """
    sections, paragraphs = [], []
    for line in text.split("\n"):
        leaves = "".join([digest(s.encode("utf-8", "surrogatepass"), 4) for s in SENTENCE.findall(line)])
        paragraphs.append(leaves)
        if not leaves or int(digest(leaves.encode(), 2), 16) % SECTION_PARAGRAPHS == 0:
            sections.append(",".join(paragraphs))
            paragraphs = []
    if paragraphs:
        sections.append(",".join(paragraphs))
    branches = "".join(digest(s.encode(), 16) for s in sections)
    return "/".join([digest((branches + digest(text.encode("utf-8", "surrogatepass"), 16)).encode(), 16), *sections])


def sentences(print_: str) -> list[str]:
    leaves = print_.partition("/")[2].replace("/", "").replace(",", "")
    return [leaves[i : i + 8] for i in range(0, len(leaves), 8)]


def likeness(a: str, b: str) -> float:
    """Share of sentences two fingerprints have in common, 1 for equal roots."""
    if a.partition("/")[0] == b.partition("/")[0]:
        return 1.0
    left, right = sentences(a), sentences(b)
    if not left or not right:
        return 0.0
    return 2 * sum((Counter(left) & Counter(right)).values()) / (len(left) + len(right))


def changed_sections(a: str, b: str) -> tuple[list[int], list[int]]:
    """Numbers of the sections of ``a`` and of ``b`` that the other lacks."""
    left, right = (x.split("/")[1:] for x in (a, b))
    if a == b:
        return [], []
    return [i for i, s in enumerate(left) if s not in set(right)], [i for i, s in enumerate(right) if s not in set(left)]


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of the next."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, its edited text, and compare with the next one.

    The next document is the one with the next smaller doc_id; the last is
    followed by the first. Documents are dealt into ranges of ids (as many as
    the session has shuffle partitions) and each range's first document is also
    sent to the range before it, so texts are shuffled once and every range is
    read as a stream. Null texts are empty. Null ids come last; equal ids are
    ordered by their text's hash. Only doc_id and text are used.
    """
    spark = documents.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("key"))
    cuts = keyed.select(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series([len(cuts) - bisect_left(cuts, k) for k in key])

    first = keyed.groupBy(range_of("key").alias("range")).agg(F.max("key").alias("key")).orderBy("range").collect()
    before = {r["key"]: first[i - 1]["range"] for i, r in enumerate(first)}

    @F.pandas_udf("array<struct<range: long, extra: int>>")
    def places(key: pd.Series) -> pd.Series:
        return pd.Series([[(len(cuts) - bisect_left(cuts, k), 0)] + ([(before[k], 1)] if k in before else []) for k in key])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document that waits for its next one: range, id, text, fingerprint
        for batch in batches:
            rows = []
            for place, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("place", "doc_id", "text"))):
                if held is None and place["extra"]:
                    continue
                own = fingerprint(text)
                if held is not None:
                    new = edited(held[2], text)
                    changed = fingerprint(new)
                    rows.append((held[1], len(held[2]), new, held[3], changed, likeness(held[3], changed), likeness(held[3], own)))
                held = None if place["extra"] else (place["range"], doc_id, text, own)
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return (
        keyed.withColumn("place", F.explode(places("key")))
        .repartition(ranges, "place.range")
        .sortWithinPartitions("place.range", "place.extra", F.desc("key"), F.xxhash64("text"))
        .select("place", "doc_id", "text")
        .mapInArrow(run, f"doc_id {id_type}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )
