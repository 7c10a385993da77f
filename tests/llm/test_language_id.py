"""Code lengths against context trees kept in dictionaries, and languages told of unseen texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from corpus_rows import DOCS
from hubreach.llm.language_id import count_contexts, tell_languages


def folded(text):
    data = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in text.encode())
    return re.sub(rb"  +", b" ", data).lstrip(b" ")


def dictionary_bits(texts, order):
    """The function that gives a text's code length under the texts' trees."""
    seen = defaultdict(Counter)
    for text in texts:
        data = b" " * order + folded(text)
        for i in range(order, len(data)):
            for length in range(order + 1):
                seen[data[i - length : i]][data[i]] += 1

    def chance(context, symbol, length):
        if length < 0:
            return 1 / 256
        shorter = chance(context[1:], symbol, length - 1)
        here = seen.get(context)
        if not here:
            return shorter
        total = sum(here.values()) + len(here)
        if symbol in here:
            return here[symbol] / total
        return len(here) / total * shorter / (1 - sum(chance(context[1:], s, length - 1) for s in here))

    for context in [b" " * order, *list(seen)[:20]]:
        assert sum(chance(context[len(context) - order :] if order else b"", s, min(order, len(context))) for s in range(256)) == pytest.approx(1)

    def bits(text):
        data = b" " * order + folded(text)
        return -sum(math.log2(chance(data[i - order : i], data[i], order)) for i in range(order, len(data)))

    return bits


def test_scores_equal_trees_in_dictionaries(spark):
    """Sentences of two made-up languages, with junk among them."""
    rng = random.Random(4)
    sounds = {"aa": ["ka", "lo", "mi", "é"], "bb": ["ka", "str", "lo", "ß"]}
    rows = [(f"{rng.choice('.,#7 ')}".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(9)), lang) for lang in sounds for _ in range(12)]
    counts = count_contexts(spark.createDataFrame(rows, "text string, lang string"), order=2)
    texts = [" Kalo  milo", "str", "42, ka", "éß 7", "x", "KA" * 40]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    models = {lang: dictionary_bits([t for t, own in rows if own == lang], 2) for lang in sounds}
    for row in tell_languages(docs, counts, order=2).collect():
        bits = {lang: model(texts[row.doc_id]) for lang, model in models.items()}
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.score == pytest.approx(1 / sum(2 ** (min(bits.values()) - b) for b in bits.values()), rel=1e-6)


def test_unseen_texts_and_odd_rows(spark):
    """Words of three made-up languages; the texts to tell are not among those learned."""
    rng = random.Random(5)
    sounds = {"x": "ba be bi bo".split(), "y": "bas ten bi ru".split(), "z": "ñu 文 bo te".split()}

    def text(lang, words):
        return " ".join("".join(rng.choices(sounds[lang], k=2)) for _ in range(words))

    known = spark.createDataFrame([(text(lang, 60), lang) for lang in sounds for _ in range(30)], "text string, lang string")
    rows = [(i, text("xyz"[i % 3], 12), None, "a", 0) for i in range(90)]
    odd = [(100, None, "x", None, 0), (101, "", "x", "a", 0), (102, "12 %&", "x", "a", 0), (None, "ba " * 300_000, None, "a", 0), rows[0]]
    docs = spark.createDataFrame([*rows, *odd], DOCS)
    told = tell_languages(docs, count_contexts(known)).collect()
    right = [r.lang_pred == "xyz"[r.doc_id % 3] for r in told if r.doc_id is not None and r.doc_id < 90]
    assert len(told) == 95 and sum(right) >= 0.98 * len(right)
    others = {r.doc_id: (r.lang_pred, r.score) for r in told}
    assert others[100] == others[101] == others[102] == ("und", 0.0) and others[None][0] == "x"


def test_nothing_learned_or_nothing_to_tell(spark):
    none = spark.createDataFrame([], "text string, lang string")
    docs = spark.createDataFrame([(1, "ba", "x", "a", 2)], DOCS)
    assert [(r.lang_pred, r.score) for r in tell_languages(docs, count_contexts(none)).collect()] == [("und", 0.0)]
    assert tell_languages(docs.limit(0), count_contexts(none)).collect() == []
