"""Repeated passages against a count of all substrings."""

import hashlib
import random
from collections import Counter

import pytest

from corpus_rows import DOCS, odd_corpus, prose
from hubreach.llm.repeated_passages import passage_digests


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(hash(t[k : k + length]) for _, t in texts for k in range(len(t) - length + 1))
    found = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[hash(t[k : k + length])] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(1 for k in range(len(t)) if gone[k] and not (k and gone[k - 1]))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        found.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize("length", [200, 50, 12, 1])
def test_removed_bytes_equal_all_substrings(spark, length):
    rng = random.Random(length)
    rows = [r for r in odd_corpus(length) if len(r[1] or "") < 20_000][: 60 if length == 1 else None]
    shared = [prose(rng, 60) for _ in range(5)]
    for i in range(150):
        passage = rng.choice(shared)
        a = rng.randrange(len(passage) // 2)
        passage = passage[a : a + length - 2 + rng.randrange(5)]
        rows.append((10_000 + i, prose(rng, rng.randrange(20)) + passage + prose(rng, rng.randrange(20)), "en", "a", 0))
    rows += [(20_000, "ab" * 500, "en", "a", 0), (20_001, "é" * 150, "en", "a", 0)]
    found = passage_digests(spark.createDataFrame(rows, DOCS).repartition(3), length=length).collect()
    assert sorted(map(tuple, found)) == expected(rows, length)


def test_empty_table(spark):
    assert passage_digests(spark.createDataFrame([], DOCS)).collect() == []
