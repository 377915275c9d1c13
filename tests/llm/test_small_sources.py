"""Source mixes of many small sources."""

from __future__ import annotations

import pytest

from searchtide.llm import mixing


@pytest.mark.parametrize("words", [40, 7])
def test_every_small_source_meets_its_target(spark, words):
    rows = [(i, " ".join(["word"] * words), f"site{i:03d}") for i in range(300)] + [(300, "word " * 5000, "large")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_counts(documents).collect()
    assert len(found) == 301
    for row in found:
        assert abs(row["taken"] - row["target"]) <= max(2, 0.02 * row["target"]) and row["taken"] <= 3 * row["size"]
    assert sum(r["taken"] for r in found) == pytest.approx(300 * words + 5000, rel=0.02)
