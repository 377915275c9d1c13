"""SentencePiece encoding that keeps the place of every piece in the text.

The library's ids are reproduced exactly. In addition the text's normalisation
is replayed: the longest prefix found in the model's compiled character map is
replaced, and each normalised byte remembers the source byte it came from. So
every piece can be projected to a span of the original UTF-8 bytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"


class CharacterMap:
    """Longest-prefix replacements from a model's compiled character map.

    The map is a double-array trie of 32-bit units, then the replacements as
    zero-terminated strings; a leaf holds its replacement's position.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest mapped prefix at ``at`` and its replacement."""
        found = (0, b"")
        if not self.units:
            return found
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = step(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found


class Encoder:
    """A model, its normalisation and the byte length of its pieces."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        with open(path, "rb") as f:
            model = model_format.ModelProto.FromString(f.read())
        self.rules = model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = model_format.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.CONTROL else len(p.piece.encode()) for p in model.pieces])
        self.unknown = self.processor.unk_id()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids with begin and end marks."""
        return self.processor.encode(texts, add_bos=True, add_eos=True, num_threads=1)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each (and the end) its source byte."""
        raw = text.encode()
        space = SPACE.encode() if self.rules.escape_whitespaces else b" "
        if not self.map.units and not self.rules.remove_extra_whitespaces:
            data = np.frombuffer(raw, np.uint8)
            width = np.where(data == 32, len(space), 1)
            source = np.append(np.repeat(np.arange(len(raw)), width), len(raw))
            out = raw.replace(b" ", space)
        else:
            parts, places, at = [], [], 0
            while at < len(raw):
                size, new = self.map.longest(raw, at)
                if not size:
                    size = 1
                    while at + size < len(raw) and raw[at + size] & 0xC0 == 0x80:
                        size += 1
                    new = raw[at : at + size]
                for byte in (new[i : i + 1] for i in range(len(new))):
                    if byte == b" " and self.rules.remove_extra_whitespaces and (not parts or parts[-1] == space):
                        continue
                    parts.append(space if byte == b" " else byte)
                    places.extend([at] * len(parts[-1]))
                at += size
            if self.rules.remove_extra_whitespaces and parts and parts[-1] == space:
                del places[-len(parts.pop()) :]
            out, source = b"".join(parts), np.array([*places, len(raw)])
        if self.rules.add_dummy_prefix and out:
            out, source = space + out, np.concatenate((np.zeros(len(space), int), source))
        return out, source

    def piece_ends(self, text: str, ids: list[int]) -> np.ndarray:
        """Where each piece ends in the text's UTF-8 bytes.

        A piece begins where the one before it ends. Begin and end marks are
        empty; a piece of spaces added by the model is empty too.
        """
        out, source = self.normalise(text)
        numbers = np.frombuffer(array("i", ids), np.int32)
        if (numbers == self.unknown).any():  # unknown text has no fixed length: take it from the library
            pieces = self.processor.encode(text, return_type="proto").pieces
            return np.array([0, *(p.end for p in pieces), len(text.encode())], "<u4")
        ends = np.minimum(np.cumsum(self.lengths[numbers]), len(out))
        return source[ends].astype("<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per model and Python worker."""
    return Encoder(path)


def encode_texts(documents: DataFrame, model_path: str, spans: bool = True) -> DataFrame:
    """Per document: doc_id, ids, piece_ends and the decoded text.

    ids and piece_ends are little-endian unsigned 32-bit numbers, one per
    piece, begin and end marks included. Null and empty texts give the two
    marks. Repeated rows stay repeated. The model's file is sent to executors.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "ids", "piece_ends", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(SparkFiles.get(name))
        for batch in batches:
            step = 256  # rows sent on at once: ids take more room than their text
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = model.encode(texts)
                ends = [model.piece_ends(t, i).tobytes() for t, i in zip(texts, ids)] if spans else [None] * len(ids)
                decoded = model.processor.decode(ids)
                packed = [np.frombuffer(array("i", i), np.int32).astype("<u4").tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary()), pa.array(ends, pa.binary()), pa.array(decoded, pa.string())], names)

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids binary, piece_ends binary, decoded string")
