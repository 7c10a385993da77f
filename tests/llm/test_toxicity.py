"""The classifier chain on held-out documents.  The insults are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from corpus_rows import DOCS, prose
from hubreach.llm.toxicity import fit_chain, score_toxicity

INSULTS = ["numpty", "dolt", "oaf", "twerp"]


def labelled_rows(count):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(count):
        words, toxic = prose(rng, 60).split(), i % 6 == 0
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(60), rng.choice(INSULTS) + rng.choice(["", ",", "!"]))
        rows.append((i, " ".join(words), "en", "a", 0))
        labels.append((i, int(i % 2 == 0), int(toxic)))
    return rows, labels


def test_held_out_documents_are_told_apart(spark):
    rows, labels = labelled_rows(900)
    odd = [(5000, None, None, None, None), (5001, "", "", "", 0), (5002, "x" * 300_000, "en", "a", 0), (5003, "You NUMPTY, dolt, you oaf of a twerp", "en", "a", 0)]
    docs = spark.createDataFrame([*rows, *odd, *rows[:2]], DOCS).withColumn("rejected", F.lit("a clashing name"))
    seen = spark.createDataFrame([*labels[:500], (9999, None, None)], "doc_id long, quality int, toxic int")
    scored = score_toxicity(docs, seen, {"poor": 1 - F.col("quality"), "toxic": F.col("toxic")}, "toxic")
    found = {r.doc_id: r.rejected for r in scored.collect()}
    right = [found[i] == bool(toxic) for i, _, toxic in labels[500:]]
    assert np.mean(right) > 0.99 and scored.count() == len(rows) + 6
    assert [found[i] for i in (5000, 5001, 5002, 5003)] == [False, False, False, True]


def test_later_models_use_earlier_categories():
    """The second category is the first one's opposite, and only the first has a word for it."""
    row = np.repeat(np.arange(400), 1)
    first = row % 2
    chain = fit_chain(row, first, np.column_stack((first, 1 - first)).astype(float))
    assert len(chain) == 2 and chain[1].earlier.shape == (1,)


def test_no_labels_reject_nothing(spark):
    docs = spark.createDataFrame([(1, "text", "en", "a", 4)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score_toxicity(docs, labels, {"toxic": F.col("toxic")}, "toxic").first().rejected is False
