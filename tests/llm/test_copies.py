"""Exact and near copies against comparisons of all pairs."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from corpus_rows import DOCS, WORD, odd_corpus, prose
from hubreach.llm import near_copies as near_copies_module
from hubreach.llm.components import connected_components
from hubreach.llm.exact_copies import drop_exact_copies, exact_copies
from hubreach.llm.golomb import decode_sorted, encode_sorted
from hubreach.llm.near_copies import BLOCK_SHINGLES, MINIMA, drop_near_copies, links_between_roots, near_copies


@given(st.sets(st.integers(0, 2**63)))
@settings(max_examples=60, deadline=None)
def test_golomb_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    assert (decode_sorted(encode_sorted(values)) == values).all()


def test_exact_copies_equal_a_dictionary_of_texts(spark):
    rows = odd_corpus()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i))
    want = []
    for plain, members in groups.items():
        digest = hashlib.sha256(plain.encode()).hexdigest()
        want += [(i, min(members)[1], len(members), i == min(members)[1], digest) for _, i in members]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(map(tuple, exact_copies(docs).collect())) == sorted(want)
    assert sorted(r.doc_id for r in drop_exact_copies(docs).collect()) == sorted({w[0] for w in want if w[3]})


def linked_components(rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return sets, {i: top(i) for i in ids}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_copies_equal_all_pairs(spark, words, percent):
    rows = odd_corpus()
    sets, root = linked_components(rows, words, percent)
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(map(tuple, near_copies(docs, words=words, percent=percent).collect()))
    assert found == sorted((i, len(sets[i]), root[i], root[i] == i) for i, *_ in rows)
    if percent == 80:
        assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == sorted({i for i, *_ in rows if root[i] == i})


def test_a_chain_of_near_copies_is_one_group(spark):
    """Neighbours share enough words, the ends don't; no leader sees them all."""
    words = [f"w{i}" for i in range(700)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 100]), "en", "a", 0) for i in range(150)]
    found = near_copies(spark.createDataFrame(rows, DOCS), words=3, percent=85).collect()
    assert {r.component_id for r in found} == {0}


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    """No call gets all documents of a group in which few are similar enough to link."""
    monkeypatch.setattr(near_copies_module, "BLOCK", 16)
    # Made-up minima: every tenth document has a copy, the others have nothing in common.
    minima = [np.random.default_rng(i).integers(0, 2**32, MINIMA, np.uint32).tobytes() for i in range(300)]
    nodes = [(1, i, i, 96, minima[i], None, BLOCK_SHINGLES // 16) for i in range(300)]
    nodes += [(1, 1000 + i, 1000 + i, 96, minima[i], None, BLOCK_SHINGLES // 16) for i in range(0, 300, 10)]
    rows = spark.createDataFrame(nodes, "bucket long, node long, root long, size long, minima binary, shingles binary, load long")
    found = links_between_roots(rows, 80, len(nodes))
    assert {tuple(sorted(r)) for r in found.collect()} == {(i, 1000 + i) for i in range(0, 300, 10)}
    monkeypatch.setattr(GroupedData, "applyInPandas", lambda groups, *_: groups.count())
    assert max(r["count"] for r in links_between_roots(rows, 80, len(nodes)).collect()) < 100


def test_near_copies_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_copies_module, "BLOCK", 16)
    rng = random.Random(5)
    frame = " ".join(f"frame{i}" for i in range(60))
    texts = [f"{frame} {prose(rng, 40)}" for _ in range(200)]
    rows = [(i, t, "en", "a", 0) for i, t in enumerate([*texts, *(f"{t} more" for t in texts[::10])])]
    _, root = linked_components(rows, 5, 80)
    assert {r.doc_id: r.component_id for r in near_copies(spark.createDataFrame(rows, DOCS)).collect()} == root


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies])
def test_one_row_stays_where_rows_share_an_id(spark, drop):
    """Made-up rows: one loaded twice, and an id with two texts of which one is another document's."""
    one, two, three = (prose(random.Random(i), 50) for i in range(3))
    texts = [(1, one), (1, one), (2, two), (5, two), (5, three), (None, one), (None, one + " ")]
    rows = [(i, t, "en", "a", 0) for i, t in texts[:5]]
    assert sorted((r.doc_id, r.text) for r in drop(spark.createDataFrame(rows, DOCS)).collect()) == [(1, one), (2, two), (5, three)]
    rows = [(i, t, "en", "a", 0) for i, t in texts[5:]]
    assert [r.text for r in drop(spark.createDataFrame(rows, DOCS)).collect()] in ([one], [one + " "])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_copies(docs).collect() == []
    assert near_copies(docs).collect() == []


def test_components_of_a_path_a_hub_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}, 7: 7, 3: 3}
