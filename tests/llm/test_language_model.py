"""Perplexities against a model kept in dictionaries, and junk told from prose."""

import math
import random
from collections import Counter, defaultdict

import pytest

from corpus_rows import DOCS, WORD, odd_corpus
from hubreach.llm import language_model
from hubreach.llm.language_model import score_quality


def words_of(text):
    return ["<s>", *WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))]


def less(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.95 * k) if n[k - 1] else 0.5 * k for k in (1, 2, 3)]


def dictionary_perplexities(trusted, texts):
    pairs = Counter(p for t in trusted for p in zip(words_of(t), words_of(t)[1:]))
    places = Counter(w for _, w in pairs)
    d, e = less(pairs.values()), less(places.values())
    total, rest = Counter(), defaultdict(float)
    for (a, _), c in pairs.items():
        total[a] += c
        rest[a] += d[min(c, 3) - 1]
    free = sum(e[min(c, 3) - 1] for c in places.values()) / len(pairs) / (len(places) + 1)

    def p(a, w):
        alone = (places[w] - e[min(places[w], 3) - 1]) / len(pairs) + free if places[w] else free
        if not total[a]:
            return alone
        seen = pairs[a, w]
        return (max(seen - d[min(seen, 3) - 1], 0) if seen else 0) / total[a] + rest[a] / total[a] * alone

    # All words together, the never seen ones as one, share a probability of 1.
    assert abs(sum(p("<s>", w) for w in [*places, "never seen"]) - 1) < 1e-9
    found = []
    for t in texts:
        w = words_of(t)
        found.append(math.exp(-sum(math.log(p(a, b)) for a, b in zip(w, w[1:])) / (len(w) - 1)) if len(w) > 1 else None)
    return found


@pytest.mark.parametrize("held", [0, 300, 1 << 18])
def test_perplexity_equals_the_dictionary_model(spark, monkeypatch, held):
    """Whether tasks hold none, some or all of the model's entries."""
    monkeypatch.setattr(language_model, "HELD_ENTRIES", held)
    rows = odd_corpus()
    trusted = [r for r in rows if r[0] % 2]
    docs = spark.createDataFrame(rows, DOCS)
    ids = spark.createDataFrame([(r[0],) for r in trusted], "doc_id long")
    found = {r.doc_id: r.perplexity for r in score_quality(docs, ids, held_out=0).collect()}
    for row, want in zip(rows, dictionary_perplexities([r[1] for r in trusted], [r[1] for r in rows])):
        assert found[row[0]] == (want and pytest.approx(want, rel=1e-9))


def test_word_salad_goes_and_prose_stays(spark):
    """The sentences and the salad are made up for the test."""
    rng = random.Random(2)
    follow = {f"w{i}": [f"w{rng.randrange(200)}" for _ in range(4)] for i in range(200)}

    def sentence(n):
        found = ["w0"]
        while len(found) < n:
            found.append(rng.choice(follow[found[-1]]))
        return " ".join(found)

    rows = [(i, sentence(80), "en", "a", 0) for i in range(400)]
    rows += [(1000 + i, " ".join(f"w{rng.randrange(200)}" for _ in range(80)), "en", "a", 0) for i in range(50)]
    rows += [(2000, None, None, None, None), (2001, "", "fr", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id: r.kept for r in score_quality(docs, spark.range(200).toDF("doc_id")).collect()}
    # The limit is a quantile of unseen good texts, so a few good ones lie above it.
    assert sum(kept[i] for i in range(400)) >= 0.98 * 400 and kept[2000] and kept[2001]
    assert not any(kept[1000 + i] for i in range(50))


def test_without_trusted_texts_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert [r.kept for r in score_quality(spark.createDataFrame([(1, "a b", "en", "a", 3)], DOCS), none).collect()] == [True]
    assert score_quality(spark.createDataFrame([], DOCS), none).collect() == []
