"""Finding repeated fingerprints by an exchange of compressed blocks.

A sender splits its sorted fingerprints by range and sends each range,
Golomb-coded, to the task that owns it.  The owner answers with bitmaps that mark
the values which occur more than once.  So whole fingerprints are never shuffled
row by row, and a value that one sender holds many times travels once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hubreach.llm.golomb import decode_sorted, encode_sorted


class Fingerprints:
    """A sender's fingerprints below ``2 ** bits``, with repeats, split among ``owners``."""

    def __init__(self, values: np.ndarray, bits: int, owners: int):
        self.marks, self.place, self.times = np.unique(values, return_inverse=True, return_counts=True)
        self.firsts = np.arange(owners, dtype=np.uint64) * np.uint64((1 << bits) // owners + 1)
        self.cuts = [*np.searchsorted(self.marks, self.firsts), len(self.marks)]

    def messages(self) -> Iterable[tuple[int, bytes, bytes]]:
        """(owner, code, bits): the bits mark values that this sender already holds more than once."""
        for owner, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            if b > a:
                yield owner, encode_sorted(self.marks[a:b] - self.firsts[owner]), np.packbits(self.times[a:b] > 1).tobytes()

    def repeated(self, answers: Iterable[tuple[int, bytes]]) -> np.ndarray:
        """For each value given, in its order, whether it occurs more than once anywhere."""
        found = np.zeros(len(self.marks), bool)
        for owner, bits in answers:
            a, b = self.cuts[owner], self.cuts[owner + 1]
            found[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        return found[self.place]


def answer_messages(sent: DataFrame) -> DataFrame:
    """Answers (sender, owner, bits) to messages (sender, owner, code, bits)."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        marks = [decode_sorted(code) for code in rows["code"]]
        values = np.sort(np.concatenate(marks))
        repeated = np.unique(values[1:][values[1:] == values[:-1]])
        bits = []
        for mine, known in zip(marks, rows["bits"]):
            found = np.unpackbits(np.frombuffer(known, np.uint8), count=len(mine)).astype(bool)
            if len(repeated):
                found |= repeated[np.minimum(np.searchsorted(repeated, mine), len(repeated) - 1)] == mine
            bits.append(np.packbits(found).tobytes())
        return pd.DataFrame({"sender": rows["sender"], "owner": rows["owner"], "bits": bits})

    return sent.groupBy("owner").applyInPandas(answer, "sender long, owner int, bits binary")
