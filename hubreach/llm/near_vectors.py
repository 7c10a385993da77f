"""Near-duplicate embeddings by product quantisation.

Vectors fall into coarse inverted lists; the rest after subtracting a list's
centre is coded subspace by subspace.  Each vector searches the lists whose border
it lies near: table lookups give approximate distances to the coded members, and
what may be close enough is ranked again by its exact cosine.

The lookups leave out no neighbour, as each member's coding error is known.  The
lists are enough for neighbours in any but a few directions: a step of the largest
distance in a random direction crosses a border that is further away than
``SPREADS`` standard deviations once in 700 times, and most steps are shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubreach.llm.components import connected_components, spanning_roots
from hubreach.llm.text import mix
from hubreach.plans.workspace import store_table

SAMPLE = 20_000
"""Vectors that the index is fitted on; every vector is indexed."""
LIST_SIZE, MOST_LISTS = 200, 1024
CODES = 64
SPREADS = 3.0
"""Standard deviations, across a border between lists, of the largest distance searched."""
BLOCK = 1024
"""Members and searching vectors of a list that meet in one task at a time."""


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``x`` to each centre."""
    return np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0)


def cluster(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centres by Lloyd's method, from fixed starting rows."""
    centres = x[np.random.default_rng(1).permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        at = nearest(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, x)
        size = np.bincount(at, minlength=len(centres))
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


@dataclass
class ProductIndex:
    """Centres of the inverted lists and a codebook for each subspace of the residuals."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> ProductIndex:
        centres = cluster(x, lists)
        rest = x - centres[nearest(x, centres).argmin(1)]
        parts = np.array_split(np.arange(x.shape[1]), max(1, x.shape[1] // 8))
        return cls(centres, [cluster(rest[:, p], min(CODES, len(x))) for p in parts])

    def parts(self) -> list[slice]:
        ends = np.cumsum([0, *(b.shape[1] for b in self.books)])
        return [slice(a, b) for a, b in zip(ends, ends[1:])]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each residual lies from what its code stands for."""
        codes = np.column_stack([nearest(rest[:, p], b).argmin(1) for p, b in zip(self.parts(), self.books)]).astype(np.uint8)
        shown = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], axis=1)
        return codes, np.sqrt(((rest - shown) ** 2).sum(1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Approximate distances from each residual to each coded member, by table lookup."""
        total = np.zeros((len(rest), len(codes)))
        for i, (p, book) in enumerate(zip(self.parts(), self.books)):
            total += nearest(rest[:, p], book)[:, codes[:, i]]
        return np.sqrt(total)

    def lists_to_search(self, x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own list, and the (row, list) pairs that can hold a neighbour within ``radius``."""
        squared = nearest(x, self.centres)
        home = squared.argmin(1)
        apart = np.sqrt(nearest(self.centres, self.centres))[home]
        border = (squared - squared[np.arange(len(x)), home][:, None]) / (2 * np.maximum(apart, 1e-12))
        row, at = np.nonzero((border <= radius + 1e-9) | (np.arange(len(self.centres)) == home[:, None]))
        return home, row, at


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Per row: vec_id, node (a hash of the direction's values) and the vector scaled to length 1.

    Both are null for vectors that are null, zero or hold null or non-finite values.
    """
    kind = vectors.schema[key].dataType.simpleString()

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, units = [], []
            for values in batch.column(1):
                x = values.values.to_numpy(zero_copy_only=False).astype(float) if values.is_valid else np.zeros(0)
                largest = np.abs(x).max() if len(x) else 0.0
                if not np.isfinite(largest) or not largest:
                    nodes.append(None)
                    units.append(None)
                    continue
                x = x / largest
                x = x / np.sqrt((x**2).sum()) + 0.0
                nodes.append(int(np.bitwise_xor.reduce(mix(x.view(np.uint64) + mix(np.arange(len(x), dtype=np.uint64)))).astype(np.int64)))
                units.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "node", "unit"])

    return vectors.select(key, vector).mapInArrow(scale, f"vec_id {kind}, node long, unit binary")


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links, component_id, kept.

    Rows are linked when the cosine of their vectors is at least ``cosine``.
    n_links counts the other rows linked directly, component_id is the smallest id
    reachable over links, and the row with that id is kept.  Vectors that are null,
    zero or hold null or non-finite values link with nothing; others link with
    vectors of their own length, and each length has its own index.  Equal vectors are linked, repeated rows count one by
    one, and an empty table gives an empty result.  Other columns are ignored.
    """
    rows = store_table(usable_vectors(vectors, key, vector), "unit-vectors")
    usable = rows.filter("node is not null")
    sizes = [r["size"] for r in usable.select(F.length("unit").alias("size")).distinct().collect()]
    if not sizes:
        alone = F.col("vec_id").alias("component_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    nodes = usable.groupBy("node").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("times"))
    distinct = store_table(nodes.join(usable.dropDuplicates(["node"]).select("node", "unit"), "node"), "distinct-vectors")
    found = [search_lists(distinct.filter(F.length("unit") == size), size // 8, cosine) for size in sizes]
    found = store_table(reduce(DataFrame.unionAll, found), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = distinct.select("node", "least_id", "times").join(links, "node", "left").join(roots, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    least = nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    nodes = nodes.join(least, "root").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(nodes, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def search_lists(distinct: DataFrame, width: int, cosine: float) -> DataFrame:
    """Rows (node, links, root) over all lists and blocks.

    ``links`` adds up to the number of rows linked with a node's vector, copies of
    its own aside; the (node, root) pairs connect what is linked.
    """
    count = distinct.count()
    sample = distinct.select("unit").orderBy("node").limit(SAMPLE).toLocalIterator()  # ordered by a hash
    sample = np.frombuffer(b"".join(bytes(r.unit) for r in sample)).reshape(-1, width)
    index = ProductIndex.fit(sample, max(1, min(MOST_LISTS, count // LIST_SIZE, len(sample) // 10)))
    # Plain arrays, as executors need no installed copy of the class to read them.
    shared = distinct.sparkSession.sparkContext.broadcast((index.centres, index.books))
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    reach = radius * min(1.0, SPREADS / width**0.5)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ProductIndex(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                x = np.frombuffer(b"".join(part.column(2).to_pylist())).reshape(-1, width)
                home, row, where = index.lists_to_search(x, reach)
                row = np.concatenate((np.arange(len(x)), row))
                where = np.concatenate((home, where))
                member = np.arange(len(row)) < len(x)
                rows = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(where.astype(np.int32)), pa.array(member), *rows.columns], ["list", "member", "node", "times", "unit"])

    placed = distinct.select("node", "times", "unit").mapInArrow(assign, "list int, member boolean, node long, times long, unit binary")
    placed = store_table(placed, "inverted-lists")
    # Large lists are dealt into blocks; each block of members meets each block of searchers.
    sizes = placed.groupBy("list").agg(
        F.ceil(F.count_if("member") / BLOCK).alias("members"), F.ceil(F.count_if(~F.col("member")) / BLOCK).alias("searchers")
    )
    own = F.pmod(F.xxhash64("node"), F.when(F.col("member"), F.col("members")).otherwise(F.col("searchers")))
    other = F.when(F.col("member"), F.col("searchers")).otherwise(F.col("members"))
    dealt = placed.join(F.broadcast(sizes), "list").select("list", "member", "node", "times", "unit", own.alias("own"), F.explode(F.sequence(F.lit(0), other - 1)).alias("other"))
    a, b = F.when(F.col("member"), F.col("own")).otherwise(F.col("other")), F.when(F.col("member"), F.col("other")).otherwise(F.col("own"))
    dealt = dealt.select("list", a.alias("a"), b.alias("b"), "member", "node", "times", "unit")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        index = ProductIndex(*shared.value)
        centre = index.centres[group["list"].iloc[0]]
        member = group["member"].to_numpy()
        x = np.frombuffer(b"".join(group["unit"])).reshape(-1, width)
        node, times = group["node"].to_numpy(), group["times"].to_numpy()
        members, searchers = np.flatnonzero(member), np.flatnonzero(~member)
        if not len(members) or not len(searchers):
            return pd.DataFrame({"node": node[:0], "links": times[:0], "root": node[:0]})
        codes, error = index.encode(x[members] - centre)
        ones, others = [], []
        for at in range(0, len(searchers), 256):
            some = searchers[at : at + 256]
            row, column = np.nonzero(index.distances(x[some] - centre, codes) <= radius + error + 1e-9)
            for cut in range(0, len(row), 1 << 16):
                i, j = some[row[cut : cut + (1 << 16)]], members[column[cut : cut + (1 << 16)]]
                linked = (np.einsum("ij,ij->i", x[i], x[j]) >= cosine) & (node[i] != node[j])
                ones.append(i[linked])
                others.append(j[linked])
        one, two = (np.concatenate(p) if p else np.zeros(0, int) for p in (ones, others))
        links = np.bincount(one, times[two], len(x)).astype(np.int64)
        root = spanning_roots(one, two, len(x))
        told = np.flatnonzero((links > 0) | (root != np.arange(len(x))))
        return pd.DataFrame({"node": node[told], "links": links[told], "root": node[root[told]]})

    return dealt.groupBy("list", "a", "b").applyInPandas(search, "node long, links long, root long")
