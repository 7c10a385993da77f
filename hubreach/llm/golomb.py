"""Golomb-Rice coding of sorted fingerprints, vectorised.

The gaps between sorted values are split at a power of two near their mean: the
high part is written in unary, the low part in a fixed number of bits.
"""

from __future__ import annotations

import numpy as np


def encode_sorted(values: np.ndarray) -> bytes:
    """The code of ascending distinct unsigned 64-bit values."""
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    low = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1)
    high = (gaps >> np.uint64(low)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + n, np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    bits = (gaps[:, None] >> np.arange(low, dtype=np.uint64)).astype(np.uint8) & 1
    head = np.array([n, low, len(unary)], np.int64)
    return head.tobytes() + np.packbits(unary).tobytes() + np.packbits(bits).tobytes()


def decode_sorted(code: bytes) -> np.ndarray:
    """The values that ``encode_sorted`` coded."""
    if not code:
        return np.zeros(0, np.uint64)
    n, low, size = np.frombuffer(code, np.int64, 3)
    body = np.frombuffer(code, np.uint8, offset=24)
    split = (size + 7) // 8
    ones = np.flatnonzero(np.unpackbits(body[:split], count=size))
    gaps = np.diff(ones, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(low)
    bits = np.unpackbits(body[split:], count=n * low).reshape(n, low)
    for k in range(low):
        gaps |= bits[:, k].astype(np.uint64) << np.uint64(k)
    return np.cumsum(gaps, dtype=np.uint64)
