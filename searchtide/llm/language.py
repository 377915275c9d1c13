"""Language of a text by cross-parsing against labelled samples.

Each language has a suffix automaton of sample text. A text is cut into the
longest phrases that occur in a sample; the language whose sample needs the
fewest phrases per character wins (cross-parsing entropy). A longer sample
gives longer phrases, so counts are corrected for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtide.llm.sampling import labelled_texts, sample_per_label
from searchtide.llm.text_arrays import LETTER, LOWER, TextBlock, text_blocks

PIECE = 256  # bytes parsed side by side; a phrase ends with its piece
UNKNOWN = "und"


def symbols(data: np.ndarray) -> np.ndarray:
    """Lower-case letters as they are, every other character as a space."""
    return np.where(LETTER[data], LOWER[data], 32).astype(np.uint8)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton of all substrings of ``text``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 != length[q]:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return step


@lru_cache(maxsize=2)
def parser(samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One table for all languages: next state per (state, symbol), 0 for none.

    Also each language's first state, and the symbol number of every byte;
    bytes in no sample share one number, which leads nowhere.
    """
    alphabet = sorted(set(b"".join(samples)))
    number = np.full(256, len(alphabet), np.int32)
    number[alphabet] = np.arange(len(alphabet))
    width, tables, roots, base = len(alphabet) + 1, [np.zeros((1, len(alphabet) + 1), np.int32)], [], 1
    for sample in samples:
        steps = suffix_automaton(sample)
        table = np.zeros((len(steps), width), np.int32)
        for state, step in enumerate(steps):
            if step:
                table[state, number[list(step)]] = np.fromiter(step.values(), np.int32) + base
        tables.append(table)
        roots.append(base)
        base += len(steps)
    return np.concatenate(tables), np.array(roots, np.int32), number


def phrases(block: TextBlock, samples: tuple[bytes, ...]) -> np.ndarray:
    """Longest-match phrases per row and language."""
    table, roots, number = parser(samples)
    flat, width = table.ravel(), table.shape[1]
    data = np.append(number[symbols(block.data)], number[32])
    lengths = np.diff(block.offsets)
    count = -(-lengths // PIECE)
    row = np.repeat(np.arange(block.rows), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start, end = block.offsets[row] + nth * PIECE, block.offsets[row + 1]
    where = start + np.arange(PIECE)[:, None]
    letters = data[np.where(where < end, where, len(block.data))]
    state = np.repeat(roots[:, None], len(row), axis=1)
    first = roots[:, None] * width
    found = np.ones(state.shape, np.int32)
    for symbol, inside in zip(letters, where < end):  # what fills up a piece is no phrase
        after = flat[state * width + symbol]
        stuck = after == 0
        found += stuck & inside
        again = flat[first + symbol]
        state = np.where(stuck, np.where(again == 0, roots[:, None], again), after)
    return np.stack([np.bincount(row, f, block.rows) for f in found], axis=1)


def length_weights(samples: tuple[bytes, ...]) -> np.ndarray:
    """What a phrase counts in each sample: less where a short one cuts phrases short.

    Measured on the two longest samples: each, cut to every sample's length,
    parses text of its own language and of the other that it does not hold.
    """
    if len(samples) < 2:
        return np.ones(len(samples))
    longest = sorted(samples, key=len)[-2:]
    tails = [s[len(s) * 3 // 4 :] for s in longest]
    block = TextBlock(np.frombuffer(b"".join(tails), np.uint8), np.cumsum([0, *map(len, tails)]))
    heads = [s[: len(s) * 3 // 4] for s in longest]
    counts = [phrases(block, (*(head[: len(s)] for s in samples), head)) for head in heads]
    growth = np.log(np.maximum(np.concatenate(counts), 1)).mean(axis=0)
    return np.exp(growth[-1] - growth[:-1])


def sample_text(documents: DataFrame, texts_per_language: int = 150, bytes_per_text: int = 160) -> dict[str, bytes]:
    """Sample text of every language in ``lang``.

    Takes a stretch from the middle of about ``texts_per_language`` documents
    each, and longer stretches where a language has fewer documents. A sample
    has at most ``texts_per_language * bytes_per_text`` bytes.
    """
    rows = documents.where("text is not null")
    texts = labelled_texts(rows, sample_per_label(rows, "doc_id", "lang", texts_per_language))
    size = texts_per_language * bytes_per_text
    texts = texts.withColumn("take", F.greatest(F.lit(bytes_per_text), F.ceil(size / F.count("*").over(Window.partitionBy("label")))).cast("int"))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - F.col("take")) / 2)).cast("int")
    parts: dict[str, list[bytes]] = {}
    for row in texts.select("label", F.substring("text", middle, F.col("take")).alias("text")).orderBy("label", "key").collect():
        parts.setdefault(row["label"], []).append(symbols(np.frombuffer(row["text"].encode(), np.uint8)).tobytes())
    joined = {lang: b" ".join(p)[:size] for lang, p in parts.items()}
    return {lang: text for lang, text in joined.items() if text.strip()}


def identify(documents: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1).

    Texts that are null or have no letter, and all texts when there are no
    samples, are ``und`` with score 0. Ties go to the first language by name.
    """
    names, texts = sorted(samples), tuple(samples[n] for n in sorted(samples))
    weights = length_weights(texts)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for block in text_blocks(batch.column(1)):
                ascii_letter = LETTER[block.data] & (block.data < 128)
                known = block.row_sums(ascii_letter) > 0
                for r in np.flatnonzero(~known):  # only rare texts without a-z need Unicode's letters
                    known[r] = any(c.isalpha() for c in block.data[block.offsets[r] : block.offsets[r + 1]].tobytes().decode("utf-8", "replace"))
                if not names:
                    known[:] = False
                    count = np.ones((block.rows, 1))
                else:
                    count = phrases(block, texts) * weights
                likely = np.exp(-np.minimum(count - count.min(axis=1, keepdims=True), 50.0))
                best = count.argmin(axis=1)
                languages += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, 1 / likely.sum(axis=1), 0.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")
