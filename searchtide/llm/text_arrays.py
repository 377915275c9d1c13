"""Array views of Arrow text columns, for scoring many documents per numpy call.

An Arrow string column is one buffer of UTF-8 bytes plus row offsets. The
helpers here find words, lines and n-grams with array operations over that
buffer, so no Python object is made per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# ASCII letters and every byte of a multi-byte character.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True

# Scripts that put no spaces between words, by the size of a typical word:
# Chinese and Japanese characters, and Thai, Lao, Burmese and Khmer letters.
SPACED, IDEOGRAPHIC, UNSPACED = 1, 2, 3
UNSPACED_RANGES = {
    IDEOGRAPHIC: ((0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)),
    UNSPACED: ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF)),
}
JOINERS = (0x00AD, 0x200C, 0x200D)  # invisible signs inside words


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point: 0 for no letter, else how its script is written."""
    table = np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)], np.uint8)
    table[list(JOINERS)] = SPACED
    for kind, ranges in UNSPACED_RANGES.items():
        for first, last in ranges:
            table[first : last + 1] *= kind
    return table


def letter_kinds(data: np.ndarray) -> np.ndarray:
    """``letter_table`` of the character that each byte of UTF-8 belongs to."""
    kinds = (LETTER[data] & (data < 128)).astype(np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return kinds
    first = data[lead].astype(np.int64)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    places = [np.minimum(lead + k, len(data) - 1) for k in range(4)]
    for k in (1, 2, 3):
        code = np.where(size > k, code << 6 | (data[places[k]] & 0x3F), code)
    found = letter_table()[np.minimum(code, 0x10FFFF)]
    for k in range(4):
        kinds[places[k][size > k]] = found[size > k]
    return kinds


# An odd number has an inverse modulo 2**64, so a span's hash can be moved to
# position zero wherever the span stands.
_BASE = 0x9E3779B97F4A7C15
_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 at least, modulo 2**64."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _tables[base] = np.multiply.accumulate(steps)
    return _tables[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class TextBlock:
    """Whole texts of consecutive rows: bytes and the offset of each row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.rows = len(offsets) - 1

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of set bytes; runs end with their row."""
        edge = np.zeros(len(mask) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], mask))
        after = np.concatenate((mask, [False]))
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends

    def row_counts(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions lie in each row."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.row_counts(positions))

    def row_sums(self, flags: np.ndarray) -> np.ndarray:
        """Per row, the sum of one number per byte."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.offsets])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes have equal hashes."""
        data = self.data if data is None else data
        n = len(data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n)[:n], out=total[1:])
        back = powers(pow(_BASE, -1, 1 << 64), n + 1)
        return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def char_starts(self) -> np.ndarray:
        """1 where a character begins, 0 at UTF-8 continuation bytes."""
        return (self.data & 0xC0) != 0x80


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Consecutive rows of a string column in blocks of about ``max_bytes``.

    Rows are never cut: a longer text is a block of its own. Null is empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield TextBlock(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def text_parts(block: TextBlock, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """One long text in consecutive parts of about ``max_bytes``.

    A part ends before a character that is no letter, so no word is cut; it is
    longer only where letters go on without end.
    """
    at, size = 0, max_bytes
    while at < len(block.data):
        window = block.data[at : at + size]
        end = len(window)
        if at + end < len(block.data):
            whole = window[:-4]  # the last character may be cut
            breaks = np.flatnonzero((letter_kinds(window)[: len(whole)] == 0) & ((whole & 0xC0) != 0x80))
            end = int(breaks[-1]) if len(breaks) else 0
        if end:
            yield TextBlock(window[:end], np.array([0, end]))
            at, size = at + end, max_bytes
        else:
            size = 2 * size + 8
