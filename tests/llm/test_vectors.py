"""Near vectors against the full matrix of cosines."""

import numpy as np

from hubreach.llm.components import spanning_roots
from hubreach.llm.near_vectors import near_vectors

FIELDS = "vec_id long, embedding array<float>, label int"


def expected(rows, cosine=0.95):
    usable = {}
    for k, (i, v, _) in enumerate(rows):
        if v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, np.float32).astype(float)
            usable[k] = x / np.linalg.norm(x)
    keys, x = list(usable), np.array(list(usable.values()))
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    root = spanning_roots(*np.nonzero(near), len(keys))
    links = dict(zip(keys, near.sum(1)))
    least = {}
    for k, r in zip(keys, root):
        least[r] = min(least.get(r, rows[k][0]), rows[k][0])
    component = {k: least[r] for k, r in zip(keys, root)}
    return sorted((i, int(links.get(k, 0)), component.get(k, i), component.get(k, i) == i) for k, (i, *_) in enumerate(rows))


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(700, 16))
    near = [base[i] + rng.normal(size=16) * s for i in range(60) for s in (0.05, 0.2, 0.3)]
    crowd = [base[3] + rng.normal(size=16) * 0.15 for _ in range(1500)]
    vectors = [list(map(float, v)) for v in (*base, *near, *crowd, *[base[5]] * 40)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1e30] * 16]
    rows = [(i, v, None) for i, v in enumerate([*odd, *vectors])]
    rows += rows[20:25]
    found = near_vectors(spark.createDataFrame(rows, FIELDS)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_tables_without_usable_vectors(spark):
    assert near_vectors(spark.createDataFrame([], FIELDS)).collect() == []
    assert tuple(near_vectors(spark.createDataFrame([(4, None, 1)], FIELDS)).first()) == (4, 0, 4, True)


def test_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0, 0.0], 0), (3, [2.0, 4.0], 0), (4, [1.0, 2.1, 0.0], 0), (5, [9.0], 0), (6, [1.0, 2.01], 0)]
    found = near_vectors(spark.createDataFrame(rows, FIELDS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 2, 1), (2, 1, 2), (3, 2, 1), (4, 1, 2), (5, 0, 5), (6, 2, 1)]
