"""Vectorised work on text inside Python workers.

Texts arrive as Arrow columns and are handled as one array of UTF-8 bytes with
the offsets of the documents in it, a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
"""Bytes of text worked on at once; one longer document makes a slice of its own."""

SPACES = " \t\n\x0b\x0c\r"
"""The white space that separates words: the blank and U+0009 to U+000D."""


def space_table() -> np.ndarray:
    """For each byte value, whether it is white space."""
    table = np.zeros(256, bool)
    table[np.frombuffer(SPACES.encode(), np.uint8)] = True
    return table


def letter_break_table() -> np.ndarray:
    """For each byte value, whether it ends a word made of letters and digits only."""
    kept = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    table = np.arange(256) < 128
    table[np.frombuffer(kept, np.uint8)] = False
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole documents by the slice: first row, end row, their bytes and offsets from 0."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        at = offsets[first : end + 1]
        yield first, end, data[at[0] : at[-1]], at - at[0]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


class WindowHasher:
    """64-bit hashes of any windows of a byte array, from one pass over it.

    ``fold_case`` makes A-Z hash as a-z.  Equal windows have equal hashes
    wherever they start.
    """

    BASE = 0x5851F42D4C957F2D

    def __init__(self, fold_case: bool = False):
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.power = self.inverse = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Running sums that ``windows`` needs; one more than there are bytes."""
        n = len(data) + 1
        if n > len(self.power):
            grown = np.full(max(n, SLICE_BYTES), self.BASE, np.uint64)
            grown[0] = 1
            self.power = np.cumprod(grown, dtype=np.uint64)
            grown[1:] = pow(self.BASE, -1, 1 << 64)
            self.inverse = np.cumprod(grown, dtype=np.uint64)
        sums = np.zeros(n, np.uint64)
        np.cumsum(self.values[data] * self.power[: n - 1], out=sums[1:])
        return sums

    def windows(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the bytes from each start up to its end."""
        length = (end - start).astype(np.uint64)
        return mix((sums[end] - sums[start]) * self.inverse[start] + length)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each document the index of its first word.

    Words are runs of bytes that ``breaks`` doesn't mark; none crosses from one
    document into the next.
    """
    inside = ~breaks[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | fresh[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)
