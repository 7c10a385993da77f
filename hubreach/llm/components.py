"""Connected components of link tables by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubreach.plans.workspace import store_table

TASK_LINKS = 1 << 16
"""Links that one task contracts together."""


def _toward_smallest(links: DataFrame, small: bool) -> DataFrame:
    """One star step over links (a, b) with a > b.

    The large star ties a node's larger neighbours, the small star its smaller
    ones and itself, to the smallest node in reach.  The smallest neighbour comes
    from an aggregate and a join, so a hub's neighbours never meet in one task.
    """
    both = links if small else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = both.join(least, "a")
    if small:
        met = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    else:
        met = met.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return met.filter("a > b").distinct()


def _contracted(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b that connect the same nodes, the components among each task's ``TASK_LINKS`` as stars.

    A long chain whose links lie together takes one step here instead of many star steps.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.zeros(0, np.int64)
        for batch in batches:
            a, b = np.concatenate((a, batch.column(0))), np.concatenate((b, batch.column(1)))
            if len(a) > TASK_LINKS:
                yield stars(a, b)
                a = b = a[:0]
        yield stars(a, b)

    def stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        ids, place = np.unique(np.concatenate((a, b)), return_inverse=True)
        root = spanning_roots(place[: len(a)], place[len(a) :], len(ids))
        tied = root != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])

    return links.mapInArrow(contract, "a long, b long")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or tied to one centre only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("tied")).union(links.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.count("*").alias("ends")).filter("tied > 0 and ends > 1").isEmpty()


def component_stars(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` but the smallest of each component, its root.

    ``links`` has columns a and b of type long.  Links may repeat, point either way or
    join a node to itself; links with a null end are ignored.
    """
    links, turn = store_table(_contracted(links.select("a", "b").filter("a <> b")), "stars"), 0
    while not _all_stars(links):
        # Contraction needs no shuffle, and few links are left to few tasks, so that they meet there;
        # the star steps join what lies too far apart for it.
        turn += 1
        links = links.coalesce(links.count() // TASK_LINKS + 1)
        links = _contracted(links) if turn % 3 else _toward_smallest(_toward_smallest(links, small=False), small=True)
        links = store_table(links, "stars")
    return links.withColumnsRenamed({"a": "node", "b": "root"})


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links``: node, root, the smallest node it reaches; see ``component_stars``."""
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).filter("node is not null").distinct()
    return nodes.join(component_stars(links), "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def spanning_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to count - 1 with links (a, b): the smallest node that each one reaches."""
    root = np.arange(count)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root
