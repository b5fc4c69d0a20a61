"""Words and word windows of whole Arrow text columns, as numpy arrays.

A word is a maximal run of bytes other than space and the ASCII controls
tab to carriage return; A-Z count as a-z unless ``fold`` is off.  All texts of a batch are cut and
hashed together, a few megabytes at a time, so memory stays bounded however
long the texts are and no Python loop runs per word.

Hashes have 64 bits: equal words have equal hashes, and two different words
collide with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that all bits depend on all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[SPACE] = 0
_FOLDED = _BYTE[LOWER]
_BASE = 0x9FB21C651E98DF25
_LOW, _HIGH = _powers(_BASE, 1 << 16), _powers(pow(_BASE, 1 << 16, 1 << 64), 1 << 16)


@dataclass
class Words:
    """The words of ``rows`` texts, in order; ``start`` and ``end`` are byte positions in ``data``."""

    first: int              # index in the column of the first text
    rows: int
    data: np.ndarray        # the texts' bytes, one after the other
    offsets: np.ndarray     # rows + 1 positions of the texts in data
    row: np.ndarray         # text of each word, from 0
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def per_row(self, weights: np.ndarray | None = None, row: np.ndarray | None = None) -> np.ndarray:
        """Count (or sum ``weights``) of words by text."""
        return np.bincount(self.row if row is None else row, weights, self.rows)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one text."""
        m = len(self.hash) - n + 1
        if m <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = np.zeros(m, np.uint64)
        for k in range(n):
            h *= np.uint64(0xD6E8FEB86659FD93)
            h += self.hash[k:k + m]
        at = np.flatnonzero(self.row[:m] == self.row[n - 1:])
        return at, mix(h[at])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions and bytes of a string column; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text stands alone."""
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        yield a, b
        a = b


def split_words(data: np.ndarray, offsets: np.ndarray, first: int = 0, fold: bool = True) -> Words:
    """Cut the texts at ``offsets`` of ``data`` into words."""
    rows = len(offsets) - 1
    full = offsets[1:] > offsets[:-1]
    inside = ~SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][full]
    opens[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = offsets[1:][full] - 1
    closes[tails] = inside[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(first, rows, data, offsets, none, none, none, np.zeros(0, np.uint64))
    lead = int(start[0])
    place = np.arange(lead, len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    value = (_FOLDED if fold else _BYTE)[data[lead:]] * _LOW[place & 0xFFFF]
    if int((end - start).max()) > 1 << 16:
        value *= _HIGH[(place >> 16) & 0xFFFF]
    hashed = np.add.reduceat(value, start - lead) + (end - start).astype(np.uint64)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(first, rows, data, offsets, row, start, end, mix(hashed))


def words_of(column: pa.Array, fold: bool = True, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a text column, some texts at a time."""
    offsets, data = text_buffers(column)
    for a, b in chunks(offsets, size):
        lo, hi = int(offsets[a]), int(offsets[b])
        yield split_words(data[lo:hi], offsets[a:b + 1] - lo, a, fold)
