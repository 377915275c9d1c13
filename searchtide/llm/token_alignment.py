"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text end at ascending byte offsets. Where both have
an end, the text is cut into groups; all tokens of one group are linked. Link
counts over the corpus tell which tokens of one vocabulary stand for which of
the other.

Common ends are found by merging both lists of ends. Binary searches along the
merge's diagonals divide it into pieces of equal work, which are searched
independently; an end whose two halves fall into neighbouring pieces is
stitched together. Counts are exchanged per chunk of texts: every chunk lists
each of its token pairs once, however many texts hold it, so a pair found in
every text makes no hot key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import sentencepiece_model_pb2 as model_format

PIECE = 1 << 14  # ends per piece of a merge
CHUNK_BYTES = 8 << 20  # text per chunk
LINKS_TOGETHER = 1 << 20

# How byte-level vocabularies cut texts into words before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """A byte-level vocabulary (A) and a SentencePiece model (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as f:
            described = json.load(f)
        signs, special = byte_signs(), {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        with open(piece_path, "rb") as f:
            pieces = model_format.ModelProto.FromString(f.read()).pieces
        byte_kind = model_format.ModelProto.SentencePiece.BYTE
        self.b_bytes = [bytes([int(p.piece[3:-1], 16)]) if p.type == byte_kind else p.piece.replace("▁", " ").encode() for p in pieces]
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(x) for x in ranks]
        # Decimal ids with each separator that can follow them.
        sizes = (len(self.a_size), len(self.a_size), len(self.b_size), len(self.b_size))
        self.signs = [f"{i}{sign}" for n, sign in zip(sizes, ",|,;") for i in range(n)]
        self.first_sign = np.cumsum((0, *sizes))[:4]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of A for a space and the text, and of B for the text.

        Both are empty where the tokens' bytes do not give back that text.
        """
        none = np.zeros(0, np.int64)
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            source = b" " + text.encode()
            if not text or b"".join(map(self.b_bytes.__getitem__, b)) != source:
                yield none, none
                continue
            a = np.asarray(self.a.encode_ordinary(f" {text}"), np.int64)
            yield (a, np.asarray(b, np.int64)) if self.a_size[a].sum() == len(source) else (none, none)

    def groups_text(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of every group, in order."""
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[cut_a], last_b[cut_b] = True, True
        parts = np.zeros(len(a) + len(b), np.int64)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        before = np.concatenate(([0], cut_b + 1))
        parts[np.arange(len(a)) + before[group_a]] = a + self.first_sign[np.where(last_a, 1, 0)]
        parts[np.arange(len(b)) + (cut_a + 1)[group_b]] = b + self.first_sign[np.where(last_b, 3, 2)]
        return "".join(map(self.signs.__getitem__, parts.tolist()))[:-1]


@lru_cache(maxsize=1)
def token_pair(byte_path: str, piece_path: str) -> TokenPair:
    """One pair of tokenizers per Python worker."""
    return TokenPair(byte_path, piece_path)


def diagonal_splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` merged values come from ``a``.

    Equal values are merged with that of ``a`` first.
    """
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        from_a = a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonals - middle - 1, 0)]
        low, high = np.where(open_ & from_a, middle + 1, low), np.where(open_ & ~from_a, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values both hold; both ascend."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    in_a = diagonal_splits(a, b, diagonals)
    in_b = diagonals - in_a
    found = []
    for i, j, i_end, j_end in zip(in_a, in_b, in_a[1:], in_b[1:]):
        if 0 < i and j < len(b) and a[i - 1] == b[j]:
            i -= 1  # its other half ended the piece before
        own_a, own_b = a[i:i_end], b[j:j_end]
        at = np.searchsorted(own_a, own_b)
        hit = np.flatnonzero(own_a[np.minimum(at, len(own_a) - 1)] == own_b) if len(own_a) else at[:0]
        found.append((i + at[hit], j + hit))
    places = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2
    return places[0], places[1]


def linked_pairs(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (A id, B id) pairs as one number each, and their links."""
    group = np.searchsorted(cut_a, np.arange(len(a)))
    first, size = np.concatenate(([0], cut_b[:-1] + 1))[group], np.diff(cut_b, prepend=-1)[group]
    so_far = np.cumsum(size)
    parts, start = [], 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(so_far, so_far[start] + LINKS_TOGETHER)))
        n = size[start:stop]
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        parts.append(np.unique(np.repeat(a[start:stop], n) << 32 | b[np.repeat(first[start:stop], n) + offset], return_counts=True))
        start = stop
    if len(parts) == 1:
        return parts[0]
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<u4").tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * count, "zstd", asbytes=True), "<u4").astype(np.int64)


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Token groups of every document and how usual its links are.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of tokens in
    one group), n_best (links whose pair is the most widespread of its A id,
    ties included), count_sum (over links, the documents that hold the pair)
    and groups_sha256. Texts that are null, empty or not given back by either
    tokenizer have no tokens: zeros and an empty digest. Repeated rows each
    count as a document. Other columns are ignored; an empty table gives no
    rows. Both files are sent to the executors.
    """
    context = documents.sparkSession.sparkContext
    names = []
    for path in (byte_path, piece_path):
        context.addFile(path)
        names.append(path.rsplit("/", 1)[-1])
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
    chunk_type = f"chunk long, docs array<struct<doc_id: {id_type}, {counted}, n_pairs: long>>, pair_places binary, links binary, pairs array<long>, holders array<long>"

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = token_pair(*(SparkFiles.get(n) for n in names))
        task, number = TaskContext.get().partitionId(), 0
        docs, pairs, links, size = [], [], [], 0

        def finished() -> pa.RecordBatch:
            codes, places, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            columns = [[task << 32 | number], [docs], [packed(places)], [packed(np.concatenate(links))], [codes], [holders]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, chunk_schema)], chunk_schema.names)

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, text, (a, b) in zip(part.column(0).to_pylist(), texts, tokenizers.encode(texts)):
                    cut_a, cut_b = common_ends(np.cumsum(tokenizers.a_size[a]), np.cumsum(tokenizers.b_size[b]))
                    codes, times = linked_pairs(a, b, cut_a, cut_b) if len(a) else (a, a)
                    digest = sha256(tokenizers.groups_text(a, b, cut_a, cut_b).encode()).hexdigest() if len(a) else ""
                    docs.append((doc_id, len(a), len(b), len(cut_a), int(times.sum()), digest, len(codes)))
                    pairs.append(codes)
                    links.append(times)
                    size += len(text)
                    if size >= CHUNK_BYTES:
                        yield finished()
                        docs, pairs, links, size, number = [], [], [], 0, number + 1
        if docs:
            yield finished()

    id_arrow = to_arrow_type(documents.schema["doc_id"].dataType)
    doc_arrow = pa.struct([("doc_id", id_arrow), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("n_pairs", pa.int64())])
    chunk_schema = pa.schema([("chunk", pa.int64()), ("docs", pa.list_(doc_arrow)), ("pair_places", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))])

    staged = documents.select("doc_id", "text").mapInArrow(chunks, chunk_type).checkpoint()
    listed = staged.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "x")).select("chunk", "place", F.col("x.pairs").alias("pair"), F.col("x.holders").alias("holders"))
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count"))
    best = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("count") == best)
    answers = listed.join(counts, "pair").groupBy("chunk").agg(F.collect_list(F.struct("place", "count", "best")).alias("answers"))

    result_names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, answer = (batch.column(c)[row].values for c in ("docs", "answers"))
                doc = dict(zip(docs.type.names, docs.flatten())) if docs is not None else {}
                n_pairs = doc["n_pairs"].to_numpy()
                total, place = int(n_pairs.sum()), np.repeat(np.arange(len(n_pairs)), n_pairs)
                count, is_best = np.zeros((2, 0 if answer is None else len(answer)), np.int64)
                if answer is not None:
                    at, found, top = answer.flatten()
                    count[at.to_numpy()], is_best[at.to_numpy()] = found.to_numpy(), top.to_numpy(zero_copy_only=False)
                pair, links = (unpacked(batch.column(c)[row].as_py(), total) for c in ("pair_places", "links"))
                added = [np.zeros(len(n_pairs), np.int64) for _ in range(2)]
                for out, weight in zip(added, (is_best, count)):
                    np.add.at(out, place, links * weight[pair])
                columns = [*(doc[n] for n in result_names[:5]), *map(pa.array, added), doc["groups_sha256"]]
                yield pa.RecordBatch.from_arrays(columns, result_names)

    return (
        staged.select("chunk", "docs", "pair_places", "links")
        .join(answers, "chunk", "left")
        .mapInArrow(sums, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    )
