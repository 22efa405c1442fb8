"""Vectorised word work on Arrow string columns.

Texts are read as the UTF-8 bytes that Arrow already holds, so one numpy pass
finds and hashes the words of thousands of documents. Every separator is an
ASCII byte and every other byte belongs to a word, which makes byte classes and
code-point classes the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Text bytes that are worked on at once; the arrays for them take about fifty times as much.
SEGMENT_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_bytes(separators) -> np.ndarray:
    """A 256-entry mask of the bytes that belong to words."""
    mask = np.ones(256, dtype=bool)
    mask[list(separators)] = False
    return mask


NOT_SPACE = word_bytes(SPACE_BYTES)
#: After lower-casing: digits, a-z and every byte of a character beyond ASCII.
ALPHANUMERIC = word_bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = np.full(size, _BASE), np.full(size, _UNBASE)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def segments(texts: pa.Array, limit: int = SEGMENT_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` text bytes; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one entry more)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`slice_hashes` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _POWERS.upto(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _POWERS.upto(len(sums))[1][start])


class Words:
    """The words of some texts: byte ranges, hashes and the text each belongs to.

    ``start`` and ``end`` are byte positions in ``data``, ``first[i]`` is the index of
    text ``i``'s first word (one entry more than there are texts), and ``count`` the
    number of its words.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = NOT_SPACE, fold: bool = True) -> None:
        data, self.offsets = as_bytes(texts)
        self.data = lower(data) if fold else data
        member = inside[self.data]
        before = np.empty_like(member)
        before[:1] = False
        before[1:] = member[:-1]
        cuts = self.offsets[:-1]
        cuts = cuts[cuts < len(member)]
        before[cuts] = False
        self.start = np.flatnonzero(member & ~before)
        after = np.empty_like(member)
        after[-1:] = False
        after[:-1] = member[1:]
        after[cuts[cuts > 0] - 1] = False
        self.end = np.flatnonzero(member & ~after) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return slice_hashes(byte_sums(self.data), self.start, self.end)

    def text(self, i: int, j: int) -> bytes:
        """Words ``i`` to ``j - 1``, joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i:j], self.end[i:j]))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive entries; entry i starts at position i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _BASE
        out += hashes[k:k + n]
    return mix(out)
