"""Long texts are scored in parts, with the result of the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from searchtide.llm.text_arrays import text_blocks, text_parts
from searchtide.llm.toxicity import BUCKETS, ToxicityModel, long_passages, passages

WORDS = ["calm", "river", "Stra\u00dfe", "\u201cquoted\u201d", "\u4f60\u597d\u4e16\u754c\u3002", "\u0e2a\u0e27\u0e31\u0e2a\u0e14\u0e35", "12,5", "\U0001f600", "caf\u00e9\n", "x" * 90]


@pytest.mark.parametrize("max_bytes", [16, 100, 1000])
def test_parts_give_the_passages_of_the_whole_text(max_bytes):
    rng = np.random.default_rng(max_bytes)
    model = ToxicityModel(rng.normal(-0.5, 2, 2 * BUCKETS).astype(np.float32), 2.0)
    model.word_odds[BUCKETS + rng.integers(0, BUCKETS, BUCKETS // 2)] = np.nan
    some = 0
    for n in (1, 5, 300, 2000):
        text = " ".join(w + str(rng.integers(9)) * int(rng.integers(2)) for w in rng.choice(WORDS, n))
        (block,) = text_blocks(pa.array([text]))
        assert b"".join(p.data.tobytes() for p in text_parts(block, max_bytes)) == text.encode()
        (evidence,), (found,) = passages(block, model)
        (got_evidence,), (got,) = long_passages(block, model, max_bytes)
        assert got_evidence == pytest.approx(evidence)
        assert [(p["start"], p["end"]) for p in got] == [(p["start"], p["end"]) for p in found]
        some += len(found)
    assert some
