"""Groups of similar documents against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from searchtide.llm import minhash
from searchtide.llm.text_arrays import TextBlock


def word_shingles(text: str | None, size: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(rows: list[tuple], size: int = 4) -> list[tuple]:
    sets = [word_shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), smallest[g], r[0] == smallest[g]) for r, s, g in zip(rows, sets, group)), key=str)


def found(spark, rows, **extra):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, cell string")
    return sorted(map(tuple, minhash.similar_documents(docs, shingle_words=4).collect()), key=str)


def near_copies(count: int, changes: int, seed: int) -> list[str]:
    """Made-up texts that each differ from one text in a few words."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(900)}" for _ in range(120)]
    texts = []
    for _ in range(count):
        words = list(base)
        for _ in range(draw.randrange(changes)):
            words[draw.randrange(120)] = f"new{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [7, 256])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = near_copies(60, 9, 1) + near_copies(20, 3, 2) + near_copies(5, 20, 3)
    odd = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "É é", "é é", texts[0], texts[0].upper(), "a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i"]
    rows = [*enumerate(texts + odd), (5, texts[5]), (5, texts[70]), (None, texts[70]), (None, "only without an id")]
    assert found(spark, rows) == expected(rows)


def test_stored_documents_match_all_pairs(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_similar_sets_agree_on_as_many_bins():
    draw = np.random.default_rng(4)
    for size in (1, 3, 40, 3000):
        both = draw.integers(0, 2**63, 2 * size, dtype=np.uint64)
        a, b = minhash.sketches([both[: size + size // 2], both[size // 2 :]], 4000)
        alike = len(set(both[size // 2 : size + size // 2].tolist())) / len(both)
        assert abs((a == b).mean() - alike) < 0.05 and (a != minhash.EMPTY).all()


def test_long_texts_are_read_in_parts(monkeypatch):
    text = ("Some words  and " + "x" * 50 + " é\n") * 40
    data = np.frombuffer(text.encode(), np.uint8)
    block = TextBlock(data, np.array([0, len(data)]))
    whole = minhash.shingle_sets(block, 4)[0]
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 16)
    assert minhash.shingle_sets(block, 4)[0].tolist() == whole.tolist() and len(whole) == len(word_shingles(text, 4))
