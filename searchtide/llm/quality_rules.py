"""Quality rules: countable faults of a text, and a trained n-gram verdict.

The counts (words, symbols, repeated lines and word windows) reject texts by
fixed limits. The rest is judged by logistic regression over hashed word and
character n-grams, calibrated to probabilities and held against a fixed
threshold. Texts are scored in Arrow batches without making word objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searchtide.llm.sampling import labelled_texts, sample_per_label
from searchtide.llm.text_arrays import WHITESPACE, TextBlock, mix, text_blocks

BUCKETS = 1 << 15  # per kind of n-gram: words, word pairs, four bytes
KINDS = 3
FEATURE_SCALE = 20.0
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur earlier in their row, and which occur twice or more."""
    keys = mix(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)))
    _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), bool)
    earlier[first] = False
    return earlier, count[group] > 1


def rule_counts(block: TextBlock, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The columns of COUNTS for every row of a block."""
    row = block.row_of(starts)
    blank = WHITESPACE[block.data]
    total = np.concatenate(([0], np.cumsum(~blank)))
    line_starts, line_ends = block.spans(block.data != 10)
    used = total[line_ends] > total[line_starts]
    line_starts, line_ends = line_starts[used], line_ends[used]
    line_row = block.row_of(line_starts)
    again, _ = repeated(line_row, block.hashes(line_starts, line_ends))
    cover = np.zeros(len(words) + 1, np.int64)
    if len(words) > 2:
        inside = np.flatnonzero(row[:-2] == row[2:])
        three = mix(mix(words[inside]) + words[inside + 1]) * np.uint64(3) + words[inside + 2]
        _, twice = repeated(row[inside], three)
        cover[inside[twice]] += 1
        cover[inside[twice] + 3] -= 1
    covered = np.cumsum(cover[:-1]) > 0
    count = lambda rows: np.bincount(rows, minlength=block.rows)
    return np.stack([count(row), block.row_sums(block.char_starts() & ~blank), block.row_sums(SYMBOLS[block.data]), count(line_row[again]), count(row[covered])])


def ngrams(block: TextBlock, starts: np.ndarray, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind: hashed n-grams in text order, and each row's first and end."""
    edges = np.searchsorted(starts, block.offsets)
    low, high = edges[:-1], edges[1:]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    data = block.data.astype(np.uint32)
    four = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    four = (four * np.uint32(2654435761)) >> np.uint32(17)
    begin, end = block.offsets[:-1], block.offsets[1:]
    return [
        ((words % np.uint64(BUCKETS)).astype(np.int64), low, high),
        ((pairs % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS, low, np.maximum(high - 1, low)),
        (four.astype(np.int64) + 2 * BUCKETS, begin, np.maximum(end - 3, begin)),
    ]


@dataclass
class QualityModel:
    """A weight per hashed n-gram; slope and offset turn margins into odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, grams: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        out = 0.0
        for hashed, low, high in grams:
            total = np.concatenate(([0.0], np.cumsum(self.weights[hashed], dtype=np.float64)))
            ends = np.minimum(high, len(hashed))
            out = out + FEATURE_SCALE * (total[ends] - total[np.minimum(low, ends)]) / np.maximum(high - low, 1)
        return out

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -50, 50)))


def block_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = block.spans(~WHITESPACE[block.data])
    return starts, ends, block.hashes(starts, ends)


def sparse_features(texts: DataFrame) -> DataFrame:
    """(key, label, buckets, shares): every text's n-gram shares; at most
    KINDS * BUCKETS numbers per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for block in text_blocks(batch.column(2)):
                starts, _, words = block_words(block)
                grams = ngrams(block, starts, words)
                for row in range(block.rows):
                    parts = [(h[low[row] : high[row]], max(high[row] - low[row], 1)) for h, low, high in grams]
                    found = [np.unique(h, return_counts=True) for h, _ in parts]
                    buckets.append(np.concatenate([f[0] for f in found]).astype(np.int32))
                    shares.append(np.concatenate([f[1] / n for f, (_, n) in zip(found, parts)]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b.tobytes() for b in buckets], pa.binary()), pa.array([s.tobytes() for s in shares], pa.binary())],
                ["key", "label", "buckets", "shares"],
            )

    key = texts.schema["key"].dataType.simpleString()
    return texts.select("key", texts["label"].cast("long").alias("label"), "text").mapInArrow(run, f"key {key}, label long, buckets binary, shares binary")


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels."""
    x, w = np.stack((margins, np.ones_like(margins))), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), x @ (p - labels) + 0.1 * (w - [1.0, 0.0]))
        w = w - np.clip(step, -1, 1)
    return max(float(w[0]), 1e-3), float(w[1])


def train(documents: DataFrame, labels: DataFrame, per_label: int = 1500, steps: int = 120, penalty: float = 1e-4) -> QualityModel:
    """Fit on at most about ``per_label`` documents of each label (1 is good).

    A quarter of them is left out of the fit and calibrates the probabilities.
    Without both labels every text counts as good.
    """
    texts = labelled_texts(documents, sample_per_label(labels, "doc_id", "quality", per_label))
    rows = sparse_features(texts).orderBy("key").toPandas()
    label = rows["label"].to_numpy(float)
    if len(set(label)) < 2:
        return QualityModel(np.zeros(KINDS * BUCKETS, np.float32), offset=4.0)
    column = [np.frombuffer(b, np.int32) for b in rows["buckets"]]
    row = np.repeat(np.arange(len(rows)), [len(c) for c in column])
    column, value = np.concatenate(column), np.concatenate([np.frombuffer(s, np.float32) for s in rows["shares"]]) * FEATURE_SCALE
    fit = np.random.default_rng(1).random(len(rows)) < 0.75
    balance = np.where(label == 1, 0.5 / max(label[fit].mean(), 1e-3), 0.5 / max(1 - label[fit].mean(), 1e-3)) * fit / fit.sum()
    weights, slow, fast = np.zeros(KINDS * BUCKETS), 0.0, 0.0
    margin = lambda w: np.bincount(row, value * w[column], len(rows))
    for step in range(1, steps + 1):  # Adam on the whole sample
        error = (1 / (1 + np.exp(-np.clip(margin(weights), -30, 30))) - label) * balance
        gradient = np.bincount(column, value * error[row], len(weights)) + penalty * weights
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient**2
        weights -= 0.1 * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-6)
    return QualityModel(weights.astype(np.float32), *calibrate(margin(weights)[~fit], label[~fit]))


def check_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, the counts, base_failed, probability and kept.

    Null texts have no words and fail like every text under 50 words. One row
    per input row; only doc_id and text are read.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *COUNTS, "base_failed", "probability", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, good = [np.zeros((len(COUNTS), 0), np.int64)], [np.zeros(0)]
            for block in text_blocks(batch.column(1)):
                starts, ends, words = block_words(block)
                counts.append(rule_counts(block, starts, ends, words))
                good.append(model.probability(model.margins(ngrams(block, starts, words))))
            counts, good = np.concatenate(counts, axis=1), np.concatenate(good)
            failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in (*counts, failed, good, ~failed & (good >= threshold)))], names)

    counted = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {counted}, base_failed boolean, probability double, kept boolean")
