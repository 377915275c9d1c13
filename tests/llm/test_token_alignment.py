"""Token groups and links against plain Python and the tokenizers' own libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchtide.llm import token_alignment as alignment
from searchtide.llm.token_alignment import align_tokens, byte_signs, common_ends

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PATHS = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"

# Made up for the test.
TEXTS = [
    None, "", " ", "Hello, world! Hello, world!", "<|endoftext|> <s> </s>", "naïve café ▁ marks", "ünï\tcödé\r\n\n  double  spaces ",
    "天地玄黄 🙂🙂 ‍\x00", "1234567 + 89 = ?", "a" * 300, "Hello, world! Hello, world!", "The quick brown fox, the quick brown dog. " * 60,
]


def expected(rows: list[tuple]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    signs, groups = byte_signs(), []
    piece = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    for _, text in rows:
        a = a_model.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(signs[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [piece(b_model.id_to_piece(i)) for i in b]
        found = []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            ends = lambda parts: np.cumsum([len(p) for p in parts]).tolist()
            common = set(ends(a_bytes)) & set(ends(b_bytes))
            lists = []
            for ids, places in ((a, ends(a_bytes)), (b, ends(b_bytes))):
                lists.append([[]])
                for i, end in zip(ids, places):
                    lists[-1][-1].append(i)
                    if end in common:
                        lists[-1].append([])
            found = list(zip(lists[0][:-1], lists[1][:-1]))
        groups.append(found)
    links = [[(x, y) for a, b in found for x in a for y in b] for found in groups]
    count, top = Counter(p for found in links for p in set(found)), defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    join = lambda ids: ",".join(map(str, ids))
    return [
        (
            doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found), sum(count[p] == top[p[0]] for p in found),
            sum(count[p] for p in found), sha256(";".join(f"{join(a)}|{join(b)}" for a, b in g).encode()).hexdigest() if g else "",
        )
        for (doc_id, _), g, found in zip(rows, groups, links)
    ]


def order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("chunk_bytes", [50, 1 << 23])
def test_documents_match_plain_python(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, chunk int")
    assert order(map(tuple, align_tokens(docs, *PATHS).collect())) == order(expected(rows))
    assert align_tokens(docs.limit(0), *PATHS).isEmpty()


def test_stored_documents_match_plain_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert order(map(tuple, align_tokens(docs, *PATHS).collect())) == order(expected(rows))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_pieces_of_a_merge_find_all_common_ends(a, b, piece):
    left, right = (np.array(sorted(x), np.int64) for x in (a, b))
    in_a, in_b = common_ends(left, right, piece)
    assert left[in_a].tolist() == right[in_b].tolist() == sorted(a & b)
