"""Removing passages that occur more than once in a corpus, by a difference cover.

Two equal passages may start anywhere, but a difference cover is a small set of
residues in which some position at the same distance into both passages is always
sampled.  So the corpus is searched as a suffix array is built from a sample:

1. the windows at sampled positions are sorted and named, and names that occur
   once are dropped, for no repeated passage holds them;
2. the remaining suffixes, which start up to a period before a repeated name, are
   merged in: the full passages that start there are sorted in turn;
3. equal neighbours in that order are repeated passages.

Both sorts are exchanges of compressed fingerprints between blocks of the corpus
and the tasks that own a range of values, so a passage that a third of all
documents share costs no task more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubreach.llm.exchange import Fingerprints, answer_messages
from hubreach.llm.text import WindowHasher, text_slices
from hubreach.plans.workspace import store_table

# Perfect difference sets: every difference modulo the period occurs.
COVERS = {
    7: (1, 2, 4),
    31: (1, 5, 11, 24, 25, 27),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}

NAME_BITS, PASSAGE_BITS = 44, 62
"""Bits of a fingerprint.  A chance match of names costs only a later look; passages
get as many bits as the exchange can carry."""


def text_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Whole documents laid end to end in compressed blocks of a few megabytes.

    Columns block, ids, sizes (packed byte lengths) and data.
    """
    kind = docs.schema[key].dataType.simpleString()

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, packer = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(1)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids = pa.array([batch.column(0).slice(first, end - first)], pa.list_(batch.schema.field(0).type))
                row = [pa.array([made], pa.int64()), ids, pa.array([np.diff(offsets).tobytes()]), pa.array([packer.compress(data.tobytes())])]
                yield pa.RecordBatch.from_arrays(row, ["block", "ids", "sizes", "data"])
                made += 1

    return docs.select(key, text).mapInArrow(lay, f"block long, ids array<{kind}>, sizes binary, data binary")


class BlockSearch:
    """The fingerprints of one block, recomputed alike in every pass."""

    def __init__(self, sizes: bytes, data: bytes, length: int, owners: int, hasher: WindowHasher):
        self.length, self.owners, self.hasher = length, owners, hasher
        self.offsets = np.concatenate(([0], np.cumsum(np.frombuffer(sizes, np.int64))))
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
        self.sums = hasher.prefixes(self.data)
        self.period = max((p for p in COVERS if 3 * p <= 2 * length), default=1)
        self.ends = np.repeat(self.offsets[1:], np.diff(self.offsets))

    def marks(self, start: np.ndarray, size: int, bits: int) -> Fingerprints:
        return Fingerprints(self.hasher.windows(self.sums, start, start + size) >> np.uint64(64 - bits), bits, self.owners)

    def names(self) -> tuple[np.ndarray, Fingerprints]:
        """Sampled positions and their names, windows that every passage around them holds."""
        size = self.length - self.period + 1
        sampled = np.zeros(self.period, bool)
        sampled[list(COVERS.get(self.period, (0,)))] = True
        at = np.flatnonzero(np.resize(sampled, len(self.data)))
        at = at[at + size <= self.ends[at]]
        return at, self.marks(at, size, NAME_BITS)

    def passages(self, answers) -> tuple[np.ndarray, Fingerprints]:
        """Positions up to a period before a repeated name, and the passages that start there."""
        at, names = self.names()
        at = at[names.repeated(answers)]
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, np.maximum(at - self.period + 1, 0), 1)
        np.add.at(change, at + 1, -1)
        start = np.flatnonzero(np.cumsum(change[:-1]))
        start = start[start + self.length <= self.ends[start]]
        return start, self.marks(start, self.length, PASSAGE_BITS)

    def covered(self, answers, more_answers) -> np.ndarray:
        """For each byte, whether a repeated passage covers it."""
        start, passages = self.passages(answers)
        start = start[passages.repeated(more_answers)]
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, start, 1)
        np.add.at(change, start + self.length, -1)
        return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept, what is left of the text in UTF-8.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere, in the same document or another one; overlapping strings count, and
    none crosses from one document into the next.  n_spans counts the runs removed.
    Null counts as empty.  Rows that repeat an id are documents of their own, so
    their texts repeat each other.  An empty table gives an empty result; other
    columns are ignored.  ``kept`` is binary, as a cut may part a character's bytes.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    blocks = store_table(text_blocks(docs, key, text), "text-blocks")

    def sender(find):
        """A pass over the blocks that sends the fingerprints ``find`` gives."""

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WindowHasher()
            for batch in batches:
                for row in range(batch.num_rows):
                    block, sizes, data, *answers = (c[row].as_py() for c in batch.columns)
                    sent = list(find(BlockSearch(sizes, data, length, owners, hasher), *map(answer_pairs, answers)).messages())
                    columns = zip(*((block, *m) for m in sent)) if sent else ([], [], [], [])
                    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["sender", "owner", "code", "bits"])

        return send

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher()
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, data, first, second = (batch.column(i)[row].as_py() for i in (1, 2, 3, 4))
                found = BlockSearch(sizes, data, length, owners, hasher)
                gone = found.covered(answer_pairs(first), answer_pairs(second))
                removed, spans, kept = [], [], []
                for a, b in zip(found.offsets, found.offsets[1:]):
                    part = gone[a:b]
                    removed.append(int(part.sum()))
                    spans.append(int(np.count_nonzero(part[1:] & ~part[:-1]) + (b > a and part[0])))
                    kept.append(found.data[a:b][~part].tobytes())
                numbers = [pa.array(x, pa.int64()) for x in (np.diff(found.offsets), removed, spans)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row].values, *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    message = "sender long, owner int, code binary, bits binary"
    names = answer_messages(blocks.select("block", "sizes", "data").mapInArrow(sender(lambda b: b.names()[1]), message))
    blocks = with_answers(blocks, store_table(names, "repeated-names"), "names")
    passages = blocks.select("block", "sizes", "data", "names").mapInArrow(sender(lambda b, names: b.passages(names)[1]), message)
    blocks = with_answers(blocks, store_table(answer_messages(passages), "repeated-passages"), "passages")
    fields = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return blocks.select("ids", "sizes", "data", "names", "passages").mapInArrow(finish, fields)


def with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``blocks`` with the answers of all owners, at most one from each, in one array."""
    answers = answers.groupBy(F.col("sender").alias("block")).agg(F.collect_list(F.struct("owner", "bits")).alias(name))
    return blocks.join(answers.hint("merge"), "block", "left")


def answer_pairs(answers: list[dict] | None) -> list[tuple[int, bytes]]:
    return [(a["owner"], a["bits"]) for a in answers or ()]


def passage_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``remove_repeated_passages`` with the SHA-256 of what is left instead of the bytes."""
    found = remove_repeated_passages(docs, key, text, length)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
