"""Toxic passages: maximum-scoring segments over token log-odds.

Every word gets the log-odds of occurring in toxic rather than clean labelled
texts. Dirichlet priors smooth the counts: a word's prior is its stem's rate,
the stem's prior the rate over all words, so unseen inflections of a toxic
stem score like their stem. A linear scan then finds every maximal segment of
a text whose summed log-odds stand out. Segment scores in random text follow
an extreme-value law; passages beyond it are summed and calibrated on labelled
texts that took no part in the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from searchtide.llm.sampling import labelled_texts, sample_per_label, uniform
from searchtide.llm.text_arrays import BLOCK_BYTES, IDEOGRAPHIC, LOWER, SPACED, UNSPACED, TextBlock, letter_kinds, text_blocks, text_parts

STEM_CHARS = 4
GRAM_CHARS = {IDEOGRAPHIC: 2, UNSPACED: 4}  # where no spaces part words, all runs of so many characters count as words
BUCKETS = 1 << 18  # per level; stems and words hash into tables of this size
PRIOR_WORDS = 1.0  # weight of the prior rate, in words
DRIFT = 2.0  # taken off every word, so that ordinary text sums below zero


@dataclass
class ToxicityModel:
    """Log-odds per hashed stem and word, and the calibration of passages.

    The arrays are fixed in size, whatever the corpus.
    """

    word_odds: np.ndarray
    scale: float  # the extreme-value law's decay per unit of segment score
    slope: float = 1.5
    offset: float = -3.0
    chance: float = 1.0  # expected random passages per text at which one counts


def grams(block: TextBlock, mask: np.ndarray, chars: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all overlapping ``size`` characters in runs of ``mask``.

    ``chars`` are the bytes at which characters start. A shorter run is whole.
    """
    first, last = (np.searchsorted(chars, x) for x in block.spans(mask))
    count = np.maximum(last - first - size + 1, 1)
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return chars[at], np.append(chars, len(block.data))[np.minimum(at + size, np.repeat(last, count))]


def word_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of letters), stem and word buckets."""
    kinds = letter_kinds(block.data)
    starts, ends = block.spans(kinds == SPACED)
    chars = np.flatnonzero(block.char_starts())
    if (kinds > SPACED).any():
        parts = [(starts, ends), *(grams(block, kinds == kind, chars, size) for kind, size in GRAM_CHARS.items())]
        starts, ends = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    stem_ends = np.append(chars, len(block.data))[np.minimum(np.searchsorted(chars, starts) + STEM_CHARS, len(chars))]
    lower = LOWER[block.data]
    hashed = block.hashes(np.concatenate((starts, starts)), np.concatenate((np.minimum(stem_ends, ends), ends)), lower)
    stems, words = np.split((hashed % np.uint64(BUCKETS)).astype(np.int64), 2)
    return starts, ends, stems, words + BUCKETS


def word_counts(texts: DataFrame) -> DataFrame:
    """(bucket, stem, toxic, clean) counts over all words of labelled texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            pairs, row = [], 0
            for block in text_blocks(batch.column(1)):
                starts, _, stems, words = word_buckets(block)
                toxic = labels[row : row + block.rows][block.row_of(starts)] == 1
                pairs.append(np.stack((words, stems, toxic)))
                row += block.rows
            if pairs:
                (words, stems, toxic), count = np.unique(np.concatenate(pairs, axis=1), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (words, stems, count * toxic, count * (1 - toxic))], ["bucket", "stem", "toxic", "clean"]
                )

    counts = texts.select("label", "text").mapInArrow(run, "bucket long, stem long, toxic long, clean long")
    return counts.groupBy("bucket").agg(F.min("stem").alias("stem"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def log_odds(counts: np.ndarray, prior: float = PRIOR_WORDS, drift: float = DRIFT) -> tuple[np.ndarray, float]:
    """Word scores and the extreme-value scale from (bucket, stem, toxic, clean)."""
    bucket, stem, toxic, clean = counts
    total = max(toxic.sum() + clean.sum(), 1)
    base = min(max(toxic.sum() / total, 1e-6), 1 - 1e-6)
    hits = np.bincount(stem, toxic, BUCKETS)
    seen = hits + np.bincount(stem, clean, BUCKETS)
    stem_rate = (hits + prior * base) / (seen + prior)
    word_rate = (toxic + prior * stem_rate[stem]) / (toxic + clean + prior)
    odds = np.full(2 * BUCKETS, np.nan, np.float32)
    odds[:BUCKETS] = np.log(stem_rate / (1 - stem_rate)) - np.log(base / (1 - base)) - drift
    odds[bucket] = np.log(word_rate / (1 - word_rate)) - np.log(base / (1 - base)) - drift
    # The scale solves sum(p * exp(scale * score)) = 1 over words of clean texts.
    score, share = odds[bucket].astype(float), clean / max(clean.sum(), 1)
    low, high = 1e-3, 5.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * score)).sum() < 1 else (low, middle)
    return odds, low


def maximal_segments(before: np.ndarray, after: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of one text, as (first, last, score).

    Takes the cumulative score before and after each positive item, in order.
    Each item is pushed and popped once; ``lower`` skips to the nearest earlier
    candidate that starts at a smaller sum.
    """
    first, last, low, high, lower = [], [], [], [], []
    for i, (a, b) in enumerate(zip(before.tolist(), after.tolist())):
        start = i
        while True:
            j = len(low) - 1
            while j >= 0 and low[j] >= a:
                j = lower[j]
            if j < 0 or high[j] >= b:
                break
            start, a = first[j], low[j]
            for x in (first, last, low, high, lower):
                del x[j:]
        for x, value in zip((first, last, low, high, lower), (start, i, a, b, j)):
            x.append(value)
    return [(f, e, h - l) for f, e, l, h in zip(first, last, low, high)]


def passages(block: TextBlock, model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Evidence of every row, and its significant passages (character offsets)."""
    starts, ends, stems, words = word_buckets(block)
    odds = model.word_odds[words]
    odds = np.where(np.isnan(odds), model.word_odds[stems], odds)
    total = np.concatenate(([0.0], np.cumsum(odds, dtype=np.float64)))
    edges = np.searchsorted(starts, block.offsets)
    positive = np.flatnonzero(odds > 0)
    cuts = np.searchsorted(positive, edges)
    chars = None
    evidence, found = np.zeros(block.rows), [[] for _ in range(block.rows)]
    for row in np.flatnonzero(np.diff(cuts)):
        at = positive[cuts[row] : cuts[row + 1]]
        least = np.log((edges[row + 1] - edges[row]) / model.chance) / model.scale
        if odds[at].sum() < least:  # no segment can exceed the sum of all positive words
            continue
        for first, last, score in maximal_segments(total[at], total[at + 1]):
            if score >= least:
                if chars is None:
                    chars = np.concatenate(([0], np.cumsum(block.char_starts())))
                beyond = float(model.scale * (score - least))
                evidence[row] += beyond
                origin = chars[block.offsets[row]]
                found[row].append({"start": int(chars[starts[at[first]]] - origin), "end": int(chars[ends[at[last]]] - origin), "evidence": beyond})
    return evidence, found


def long_passages(block: TextBlock, model: ToxicityModel, max_bytes: int = BLOCK_BYTES) -> tuple[np.ndarray, list[list[dict]]]:
    """What ``passages`` gives for one long text, read in parts.

    Only the words that speak for toxicity are kept from part to part.
    """
    total, words, chars, kept = 0.0, 0, 0, []
    for part in text_parts(block, max_bytes):
        starts, ends, stems, buckets = word_buckets(part)
        odds = model.word_odds[buckets]
        odds = np.where(np.isnan(odds), model.word_odds[stems], odds)
        sums = np.cumsum(np.concatenate(([total], odds)), dtype=np.float64)
        at = np.flatnonzero(odds > 0)
        places = chars + np.concatenate(([0], np.cumsum(part.char_starts())))
        kept.append((sums[at], sums[at + 1], places[starts[at]], places[ends[at]]))
        total, words, chars = sums[-1], words + len(odds), places[-1]
    before, after, first_char, end_char = (np.concatenate(x) for x in zip(*kept))
    if not len(before):
        return np.zeros(1), [[]]
    least = np.log(words / model.chance) / model.scale
    found = [
        {"start": int(first_char[first]), "end": int(end_char[last]), "evidence": float(model.scale * (score - least))}
        for first, last, score in maximal_segments(before, after)
        if score >= least
    ]
    return np.array([sum(p["evidence"] for p in found)], float), [found]


def score_texts(rows: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """``keep`` columns with score (0 to 1), evidence and toxic passages."""
    schema = rows.select(*keep).schema.add("score", "double").add("evidence", "double")
    schema = schema.add("passages", ArrayType(StructType().add("start", "long").add("end", "long").add("evidence", "double")))
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = text_blocks(batch.column(len(keep)))
            done = [(passages if len(b.data) <= BLOCK_BYTES else long_passages)(b, model) for b in blocks]
            evidence = np.concatenate([e for e, _ in done]) if done else np.zeros(0)
            score = 1 / (1 + np.exp(-np.clip(model.slope * np.log1p(evidence) + model.offset, -50, 50)))
            found = pa.array([p for _, rows in done for p in rows], passage)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(score), pa.array(evidence), found], [*keep, "score", "evidence", "passages"])

    return rows.select(*keep, "text").mapInArrow(run, schema)


def fit_logistic(x: np.ndarray, y: np.ndarray, start: tuple[float, float], penalty: float = 0.5) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), by Newton steps.

    Few rows leave the curve near ``start``.
    """
    rows = np.stack((x, np.ones_like(x)))
    w = np.array(start)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ rows, -30, 30)))
        gradient = rows @ (p - y) + penalty * (w - start)
        hessian = (rows * (p * (1 - p))) @ rows.T + penalty * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return max(float(w[0]), 1e-3), float(w[1])


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 8000) -> ToxicityModel:
    """Learn from at most about ``per_label`` labelled documents of each label.

    Three quarters of them give the word counts, the rest the calibration.
    Without labelled documents every text scores the same low value.
    """
    texts = labelled_texts(documents, sample_per_label(labels, "doc_id", label, per_label))
    counted = uniform("key", seed=3) < 0.75
    counts = word_counts(texts.where(counted)).toPandas().to_numpy(np.int64).T  # at most BUCKETS rows
    if not counts.size:
        return ToxicityModel(np.full(2 * BUCKETS, -DRIFT, np.float32), 1.0)
    model = ToxicityModel(*log_odds(counts))
    tried = score_texts(texts.where(~counted), model, ["label"]).select("label", "evidence").toPandas()
    if tried["label"].nunique() == 2:
        model.slope, model.offset = fit_logistic(np.log1p(tried["evidence"].to_numpy()), tried["label"].to_numpy(float), (model.slope, model.offset))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score, evidence and the toxic passages found.

    One row per input row, repeated rows included. Null and empty texts have
    no passages and get the lowest score; long texts are read in parts, to the
    same result. Only doc_id and text are read.
    """
    return score_texts(documents, model, ["doc_id"])


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Rows of ``documents`` whose text scores below ``threshold``."""
    others = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"))
    scored = score_texts(documents.select(others.alias("others"), "text"), model, ["others", "text"])
    return scored.where(F.col("score") < threshold).select("others.*", "text").select(*(f"`{c}`" for c in documents.columns))
