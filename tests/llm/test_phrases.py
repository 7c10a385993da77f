"""Phrases against counts of every phrase kept in dictionaries."""

import random
import re
from collections import Counter

import pytest

from corpus_rows import DOCS, odd_corpus
from hubreach.llm import phrases
from hubreach.llm.phrases import collocations


def by_dictionaries(rows, max_words, least, covered, top):
    counts = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, max_words + 1):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        frequent = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        scored = []
        for p, a in frequent.items():
            if any(100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize("covered,top,long_stripe", [(100, 2000, 1 << 20), (70, 15, 8)])
def test_equals_counts_in_dictionaries(spark, monkeypatch, covered, top, long_stripe):
    """Sentences over few words, made up for the test, so that phrases repeat and overlap."""
    monkeypatch.setattr(phrases, "LONG_STRIPE", long_stripe)
    monkeypatch.setattr(phrases, "HELD", 500)
    rng = random.Random(7)
    vocabulary = ["a", "A", "ba", "Éa", "éa", "c-d", "文", "x1", "(q)"]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, [9, 3, 5, 2, 2, 3, 2, 1, 1], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ?"]) for w in words)
        rows.append((i, text, rng.choice(["en", "fr", None, "und"]), "a", 0))
    rows += [*odd_corpus(), (1000, "a a a a a a " * 500, "en", None, 0), (1001, "to be or not. " * 9, "", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(map(tuple, collocations(docs, 5, 8, covered, top).collect()))
    assert got == by_dictionaries(rows, 5, 8, covered, top) and len(got) > 40


def test_rare_words_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "a", 3), (2, None, None, None, None)], DOCS)
    assert collocations(docs).collect() == collocations(docs.limit(0)).collect() == []
