"""The audit against filters applied one document at a time."""

from collections import Counter
from itertools import permutations

from corpus_rows import DOCS, WORD, odd_corpus
from pyspark.sql import functions as F

from hubreach.llm.filter_audit import audit_filters, failure_cells, text_failures


def failed(row, rows):
    text = row[1] or ""
    words = WORD.findall(text)
    capitals = sum("A" <= c <= "Z" for c in text)
    smaller = any((o[1] or "") == text and o[0] is not None and (row[0] is None or o[0] < row[0]) for o in rows)
    tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), any(c in "#$%&*|" for c in text), smaller]
    return {letter for letter, bad in zip("ABCDE", tests) if bad}


def audit_by_hand(rows, good, toxic):
    fails = [(r[2] or "", r[0], failed(r, rows)) for r in rows]
    found, shapley = {}, Counter()
    for part in {p for p, _, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in fails if p == part]
            everything = list(left)
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(letter in f for _, f in everything) - len(gone),
                    sum(f == {letter} for _, f in everything), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_equals_filters_applied_by_hand(spark):
    """Shouting, symbols and repetition are made up for the test."""
    rows = odd_corpus()
    rows += [(9000, "A B c " * 100, "fr", "a", 0), (9001, "a$ " * 250, "fr", None, 0), (9002, "A B c " * 100, None, "a", 0)]
    rows += [(None, "A B c " * 100, "fr", "a", 0), (None, "only here", "", "a", 0), (None, "only here", "", "a", 0)]
    rows += [(9003, rows[0][1], "de", "a", 0), (-5, rows[3][1] + " ", "de", "a", 0)]
    labels = [(i * 3, i % 2, int(i % 5 == 0)) for i in range(80)] + [(0, 1, None), (None, 1, 1), (9001, None, 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("cell", F.lit(7)).withColumn("digest", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(failure_cells(docs, marks, text_failures(F.col("text")))).collect()
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    want = audit_by_hand(rows, good, toxic)
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in got} == want
    assert len(got) == len(want) == 600 * 4


def test_no_documents_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(failure_cells(none, marks, text_failures(F.col("text")))).collect() == []
