"""Text quality from random-indexing word vectors and a small network.

Every token has a sparse random index vector. A token's word vector is the sum
of the index vectors of its neighbours over the whole corpus, so tokens used
alike get alike vectors. A text is the mean of its tokens' vectors; a two-layer
network turns it into a probability, with its temperature set on held-out
texts. Tokens are runs of letters, of digits or of other signs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.llm.sampling import labelled_texts, sample_per_label
from searchtide.llm.text_arrays import LETTER, WHITESPACE, TextBlock, mix, text_blocks

TOKENS = 1 << 18  # tokens hash into so many word vectors
WIDTH = 48
HIDDEN = 32
BLOCK_CELLS = (1 << 12) * WIDTH  # numbers sent on together


def token_class() -> np.ndarray:
    kind = np.full(256, 3, np.uint8)
    kind[48:58] = 2
    kind[LETTER] = 1
    kind[WHITESPACE] = 0
    return kind


KIND = token_class()


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens in text order, and the rows they stand in."""
    kind = KIND[block.data]
    spans = [block.spans(kind == k) for k in (1, 2, 3)]
    starts, ends = (np.concatenate(x) for x in zip(*spans))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return block.hashes(starts, ends), block.row_of(starts)


def vector_numbers(token: np.ndarray) -> np.ndarray:
    return (token % np.uint64(TOKENS)).astype(np.int64)


def index_vectors(token: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Two places with a sign each for every token: its random index vector.

    They come from the whole hash, so no two tokens share one by design.
    """
    hashes = (mix(token + np.uint64(k)) for k in (1, 2))
    return [((h % np.uint64(WIDTH)).astype(np.int64), np.where(h >> np.uint64(63), 1, -1).astype(np.int32)) for h in hashes]


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit word vectors from the neighbours of all tokens of all documents.

    Each task sums its own texts first and sends its table on in packed blocks
    of tokens; blocks are then added up by many tasks. The table that reaches
    the driver has TOKENS * WIDTH numbers, whatever the corpus.
    """
    cells = TOKENS * WIDTH

    def packed(block: int, sums: np.ndarray) -> pa.RecordBatch:
        data = pa.compress(sums.tobytes(), "zstd", asbytes=True)
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data], pa.binary())], ["block", "sums"])

    def unpacked(data: bytes, kind: type) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, BLOCK_CELLS * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int32)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                token, row = tokens(block)
                beside, first_cell = row[1:] == row[:-1], vector_numbers(token) * WIDTH
                for place, sign in index_vectors(token):
                    np.add.at(total, (first_cell[:-1] + place[1:])[beside], sign[1:][beside])
                    np.add.at(total, (first_cell[1:] + place[:-1])[beside], sign[:-1][beside])
        for block, sums in enumerate(total.reshape(-1, BLOCK_CELLS)):
            if sums.any():
                yield packed(block, sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != block:
                    if block is not None:
                        yield packed(block, total)
                    block, total = number, np.zeros(BLOCK_CELLS, np.int64)
                total += unpacked(data.as_py(), np.int32)
        if block is not None:
            yield packed(block, total)

    form = "block int, sums binary"
    parts = documents.select("text").mapInArrow(run, form)
    sums = parts.repartition("block").sortWithinPartitions("block").mapInArrow(add, form).toArrow()
    vectors = np.zeros((cells // BLOCK_CELLS, BLOCK_CELLS), np.float32)
    for block, data in zip(sums["block"].to_pylist(), sums["sums"]):
        vectors[block] = unpacked(data.as_py(), np.int64)
    vectors = vectors.reshape(TOKENS, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Per row the mean word vector, and its length (high if tokens repeat)."""
    token, row = tokens(block)
    total = np.zeros((block.rows, WIDTH))
    rows, first = np.unique(row, return_index=True)
    if len(rows):
        total[rows] = np.add.reduceat(vectors[vector_numbers(token)], first, axis=0, dtype=np.float64)
    mean = total / np.maximum(np.bincount(row, minlength=block.rows), 1)[:, None]
    return np.concatenate((mean, np.linalg.norm(mean, axis=1, keepdims=True)), axis=1)


@dataclass
class QualityNetwork:
    """Word vectors, input scaling, two layers and a temperature."""

    vectors: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return forward(self.layers, (x - self.center) / self.spread)[1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def with_ones(x: np.ndarray) -> np.ndarray:
    return np.concatenate((x, np.ones((len(x), 1))), axis=1)


def forward(layers: tuple[np.ndarray, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(with_ones(x) @ layers[0])
    return hidden, with_ones(hidden) @ layers[1]


def fit_layers(x: np.ndarray, y: np.ndarray, steps: int, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Adam on the whole sample, from a fixed start."""
    random = np.random.default_rng(3)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, HIDDEN)), random.normal(0, 0.1, HIDDEN + 1)]
    slow, fast = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        hidden, out = forward(layers, x)
        error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y) / len(y)
        back = np.outer(error, layers[1][:-1]) * (1 - hidden**2)
        for i, gradient in enumerate((with_ones(x).T @ back, with_ones(hidden).T @ error)):
            gradient = gradient + penalty * layers[i] / HIDDEN
            slow[i], fast[i] = 0.9 * slow[i] + 0.1 * gradient, 0.99 * fast[i] + 0.01 * gradient**2
            layers[i] = layers[i] - 0.02 * (slow[i] / (1 - 0.9**step)) / (np.sqrt(fast[i] / (1 - 0.99**step)) + 1e-8)
    return layers[0], layers[1]


def pooled_rows(texts: DataFrame, vectors: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [pooled(block, vectors) for block in text_blocks(batch.column(2))]
            rows = pa.array([r for part in x for r in part.tolist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows], ["key", "label", "x"])

    key = texts.schema["key"].dataType.simpleString()
    return texts.select("key", texts["label"].cast("long").alias("label"), "text").mapInArrow(run, f"key {key}, label long, x array<double>")


def train(documents: DataFrame, labels: DataFrame, per_label: int = 4000, steps: int = 400) -> QualityNetwork:
    """Word vectors from all documents, the network from a bounded sample.

    At most about ``per_label`` documents of each label take part; a quarter of
    them sets the temperature. Without both labels every text scores the same.
    """
    vectors = word_vectors(documents)
    texts = labelled_texts(documents, sample_per_label(labels, "doc_id", "quality", per_label))
    rows = pooled_rows(texts, vectors).orderBy("key").toPandas()
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return QualityNetwork(vectors, np.zeros(WIDTH + 1), np.ones(WIDTH + 1), (np.zeros((WIDTH + 2, HIDDEN)), np.zeros(HIDDEN + 1)))
    x = np.array(rows["x"].tolist())
    fit = np.random.default_rng(2).random(len(x)) < 0.75
    center, spread = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6
    network = QualityNetwork(vectors, center, spread, fit_layers((x[fit] - center) / spread, y[fit], steps))
    logits, held = network.logits(x[~fit]), y[~fit]
    loss = lambda t: np.logaddexp(0, np.where(held == 1, -logits, logits) / t).sum()
    network.temperature = float(min(np.geomspace(0.5, 8, 40), key=loss)) if held.size else 1.0
    return network


def score_quality(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """(doc_id, score) per document: the probability of good quality.

    One row per input row. Null and empty texts pool to a zero vector and are
    scored like it. Only doc_id and text are read.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.probability(pooled(block, network.vectors)) for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
