"""Prefix tries of made-up conversations against plain Python."""

from __future__ import annotations

import random

import pytest

from searchtide.llm import prefix_trie as trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = lambda path: [p for p in members if p[: len(path)] == path]
    inner = {p[:-1] for p in members if p}
    return {
        (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(p[:-1] == path for p in members if p),
            sum(p not in inner for p in below(path)),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below(path) if p),
        )
        for path, convs in members.items()
    }


@pytest.mark.parametrize("band, block", [(2, 4), (3, 6), (8, 1024)])
def test_long_conversations_across_bands_and_blocks(spark, monkeypatch, band, block):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "BLOCK", block)
    draw = random.Random(band)
    stem = [("user", f"é{draw.randrange(3)}") for _ in range(26)]
    made = {c: stem[: draw.randrange(26)] + [("bot", str(draw.randrange(2))) for _ in range(draw.randrange(4))] for c in range(40)}
    made[40], made[41] = stem, stem
    rows = [(c, i, role, text, "other") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    found = trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert {tuple(r)[1:] for r in found.nodes.collect()} == expected(made)
    ends = found.ends.join(found.nodes.select("node", "depth"), "node").collect()
    assert {(r["conv_id"], r["depth"]) for r in ends} == {(c, len(t)) for c, t in made.items()}


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "x"), (None, 0, "user", "x")]
    found = {tuple(r)[1:] for r in trie.prefix_trie(spark.createDataFrame(rows, schema)).nodes.collect()}
    assert found == expected({1: [("", "x"), ("user", ""), ("user", "")], 2: [("", "x")]})
    assert trie.prefix_trie(spark.createDataFrame([], schema)).nodes.isEmpty()
