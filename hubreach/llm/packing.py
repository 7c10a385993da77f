"""Packing documents into training sequences of a fixed window.

A document's tokens are cut at whole windows; what is left over is packed by
length.  Few lengths are possible, so the plan is made on their histogram:
short combinations of lengths that fill a window are enumerated, non-negative
least squares finds how often to repeat each, the counts are rounded down and
the residual is packed greedily.  Lengths that leave too much padding are cut
into powers of two, which fill windows without a gap.  Documents then find their
place from their rank among those of equal length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hubreach.llm.ranking import row_ranks
from hubreach.plans.workspace import store_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level vocabularies of this kind split a text before merging."""

SLACK = 16
"""Tokens of padding that a packed window may keep before its lengths are cut instead."""


class ByteTokenizer:
    """Token ids of a byte-level BPE file in the tokenizers format.

    The same merges run in the faster of two libraries; a text that it refuses, or
    that quotes a reserved string, goes through the other one, which gives such a
    string its own id.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        vocabulary = json.loads(definition)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.reserved = special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if any(string in text for string in self.reserved):
            return self.whole.encode(text, add_special_tokens=False).ids
        try:
            return self.fast.encode_ordinary(text)
        except BaseException as refused:  # its panics are not Exceptions
            if isinstance(refused, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
        return self.whole.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Per piece: doc_id, start, length, doc_tokens and ids_crc32 of the piece as a whole.

    ``parts`` holds, for a piece shorter than the window, the check sums of its
    cuts into falling powers of two.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[key].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "parts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ByteTokenizer(shared.value)
        for batch in batches:
            row, pieces = [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.array([*made.ids(value.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    parts, at = [], 0
                    while len(piece) < window and at < len(piece):
                        size = 1 << (len(piece) - at).bit_length() - 1
                        parts.append(zlib.crc32(piece[at : at + size].tobytes()))
                        at += size
                    row.append(i)
                    pieces.append((start, len(piece), len(ids), zlib.crc32(piece.tobytes()), parts))
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), types)] if pieces else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *columns], names)

    fields = "start long, length long, doc_tokens long, ids_crc32 long, parts array<long>"
    return docs.select(key, text).mapInArrow(cut, f"doc_id {kind}, {fields}")


def repeat_counts(combinations: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """How often to use each combination: least squares without negative counts.

    Minimises the squared difference between the lengths used and the histogram,
    one count after the other, over all of them again and again.
    """
    left, counts = histogram.astype(float).tolist(), [0.0] * len(combinations)
    squares = [sum(c.count(n) ** 2 for n in set(c)) for c in combinations]
    for _ in range(sweeps):
        moved = 0.0
        for j, lengths in enumerate(combinations):
            new = max(0.0, counts[j] + sum(left[n] for n in lengths) / squares[j])
            if step := new - counts[j]:
                counts[j] = new
                moved = max(moved, abs(step))
                for n in lengths:
                    left[n] -= step
        if moved < 0.25:
            break
    return np.array(counts)


def plan_windows(histogram: np.ndarray, window: int) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Combinations of lengths with their repeats, and the count of each length that is to be cut.

    ``histogram`` has the number of pieces by length, up to ``window``.
    """
    left = histogram.astype(np.int64).copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    there = np.flatnonzero(left)
    combinations = [(int(a), int(window - a)) for a in there if 2 * a >= window and left[window - a]]
    common = sorted(there, key=lambda n: (-left[n], n))[:64]
    for a in map(int, there):
        combinations += [(a, int(b), int(window - a - b)) for b in common if a >= b >= window - a - b > 0 and left[window - a - b]]
    for lengths, times in zip(combinations, repeat_counts(combinations, left) if combinations else ()):
        times = min(int(times), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times > 0:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times
    cut = np.zeros_like(left)
    for longest in range(window - 1, 0, -1):
        while left[longest]:
            lengths, room, free = [longest], window - longest, left.copy()
            free[longest] -= 1
            while room and len(fits := np.flatnonzero(free[1 : room + 1])):
                lengths.append(int(fits[-1]) + 1)
                free[lengths[-1]] -= 1
                room -= lengths[-1]
            if room > SLACK:
                cut[longest] += left[longest]
                left[longest] = 0
                break
            times = min(int(left[n]) // lengths.count(n) for n in lengths)
            plan.append((tuple(lengths), times))
            for n in lengths:
                left[n] -= times
    return plan, cut


def plan_slots(plan: list[tuple[tuple[int, ...], int]], cut: np.ndarray, window: int) -> list[tuple[int, int, bool, int, int, int, int, int]]:
    """Where the pieces of each length go, by their rank.

    Rows of (length, part, whole, low, high, sequence, each, offset): ranks from
    low to high go to sequences from ``sequence`` on, ``each`` to a sequence, from
    ``offset`` on.  Rows with ``whole`` false are for pieces that are cut; part is
    the place of the cut, and the ranks still count pieces of that length.
    """
    slots, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for lengths, times in plan:
        offset = 0
        for n in dict.fromkeys(lengths):
            each = lengths.count(n)
            slots.append((int(n), 0, True, int(used[n]), int(used[n]) + times * each, sequence, each, offset))
            used[n] += times * each
            offset += n * each
        sequence += times
    for bit in range(window.bit_length() - 2, -1, -1):
        size = 1 << bit
        owners = [(int(n), int(n >> bit + 1).bit_count()) for n in np.flatnonzero(cut) if n >> bit & 1]
        total = sum(int(cut[n]) for n, _ in owners)
        runs, at = [], 0
        # Whole windows first; the rest, by its binary digits, fills sequences of a power of two.
        for each in (window // size >> k for k in range((window // size).bit_length())):
            times = (total - at) // each
            if times:
                runs.append((at, at + times * each, sequence, each))
                at, sequence = at + times * each, sequence + times
        first = 0
        for n, part in owners:
            end = first + int(cut[n])
            for low, high, start, each in runs:
                a, b = max(low, first), min(high, end)
                while a < b:
                    # A run that starts inside a sequence first fills that one up.
                    inside = (a - low) % each
                    stop = min(b, a + each - inside) if inside else b
                    slots.append((n, part, False, int(used[n]) + a - first, int(used[n]) + stop - first, start + (a - low) // each, each, inside * size))
                    a = stop
            first = end
    return slots


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1) -> DataFrame:
    """Per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE file; ``end_id`` follows each
    document.  Every token lies in exactly one piece, and the pieces of a sequence
    follow each other without a gap.  Sequences are filled to ``window`` (a power
    of two), to a smaller power of two, or to at most 16 tokens less than the window.
    Null counts as an empty text, which still has its end token; rows that repeat
    an id are packed one by one; an empty table gives no pieces.
    """
    if window < 2 or window & window - 1:
        raise ValueError("window must be a power of two")
    pieces = token_pieces(docs, key, text, tokenizer, window, end_id)
    ranked = row_ranks(store_table(pieces, "pieces"), ["length"], [F.col("doc_id"), F.col("start")])
    histogram = np.zeros(window + 1, np.int64)
    for length, count in ranked.groupBy("length").count().collect():
        histogram[length] = count
    slots = plan_slots(*plan_windows(histogram, window), window)
    fields = "length long, part int, whole boolean, low long, high long, sequence long, each long, at long"
    slots = F.broadcast(docs.sparkSession.createDataFrame(slots, fields)).alias("slots")
    met = (F.col("ranked.length") == F.col("slots.length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.alias("ranked").join(slots, met)
    # The part-th highest binary digit of the length: the digits above it are the tokens before.
    digits = F.expr(f"filter(transform(sequence({window.bit_length() - 2}, 0), b -> shiftleft(1L, b)), x -> (ranked.length & x) > 0)")
    size = F.when(F.col("whole"), F.col("ranked.length")).otherwise(F.get(digits, F.col("part")))
    before = F.when(F.col("whole"), F.lit(0)).otherwise(F.aggregate(F.slice(digits, 1, F.col("part")), F.lit(0).cast("long"), lambda s, x: s + x))
    inside = F.col("rank") - F.col("low")
    return placed.select(
        "doc_id",
        (F.col("start") + before).alias("start"),
        size.alias("length"),
        F.when(F.col("whole"), F.col("ids_crc32")).otherwise(F.get("parts", F.col("part"))).alias("ids_crc32"),
        "doc_tokens",
        (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
        (F.col("at") + F.pmod(inside, "each") * size).alias("offset"),
    )
