"""What a chain of document filters removes, for every order of applying them.

Each document fails some of the filters, so all documents of a part fall into at
most 2^n cells, one for each combination of failed filters.  A walk over all sets
of active filters in Gray-code order switches one filter at a time and updates,
for each cell, how many active filters it fails; the documents of the cells at
zero survive.  The survivors of the 2^n sets are stored, and each step of each
order is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "ABCDE"
"""Too short, repetitive, shouting, symbols, copy; see ``text_failures`` and ``failure_cells``."""

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(
    text: Column, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3, symbols: str = "#$%&*|"
) -> list[Column]:
    """The conditions that a text alone decides; null counts as an empty text.

    Fewer than ``min_words`` words; less than ``min_distinct`` percent of them distinct;
    more than ``max_capitals`` percent of the characters in A-Z; any of ``symbols``.
    An empty text fails the first only.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    marked = F.lit(False)
    for symbol in symbols:
        marked |= F.contains(text, F.lit(symbol))
    return [
        F.size(words) < min_words,
        100 * F.size(F.array_distinct(words)) < min_distinct * F.size(words),
        100 * capitals > max_capitals * F.length(text),
        marked,
    ]


def failure_cells(docs: DataFrame, labels: DataFrame, failures: Sequence[Column]) -> DataFrame:
    """Documents counted by part and combination of failed filters.

    ``failures`` are conditions on the columns of ``docs`` that equal texts share;
    one more filter, the last, fails every document whose text a document with a
    smaller ``doc_id`` has as well, in any part.  A null ``doc_id`` comes after all
    others, and rows that share the smallest one all pass.  Returns ``part`` (``lang``,
    null as empty text), ``cell`` (bit i is set if filter i fails), ``docs``, ``good``
    and ``toxic``: the documents with a label ``quality`` or ``toxic`` of 1.

    Copies are counted by text, part and labels before they meet, so a text that
    many documents share reaches its task as a few rows.
    """
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)]
    copied = 1 << len(bits)
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    rows = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        sum(bits[1:], bits[0]).alias("cell"),
    ).join(marks, "doc_id", "left")
    alike = ["digest", "part", "cell", "good", "toxic"]
    owner = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = rows.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    groups = groups.groupBy(*alike).agg(F.min(F.struct(owner.alias("owner"), "n")).alias("first"), F.sum("n").alias("n"))
    firsts = groups.groupBy("digest").agg(F.min("first.owner").alias("owner"))
    groups = groups.join(firsts, "digest")
    originals = F.when(F.col("first.owner") == F.col("owner"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("cell").alias("cell"), originals.alias("docs")),
        F.struct((F.col("cell") + copied).alias("cell"), (F.col("n") - originals).alias("docs")),
    )
    counted = groups.select("part", "good", "toxic", F.inline(split))
    return counted.groupBy("part", "cell").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.col("docs") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("docs") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )


def surviving(cells: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For each set of active filters (a bit mask), the summed ``counts`` of the cells that fail none."""
    failing = np.zeros(len(cells), int)
    running = counts.sum(axis=0)
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = running
    active = 0
    for turn in range(1, 1 << filters):
        switched = turn & -turn
        active ^= switched
        hit = (cells & switched) > 0
        if active & switched:
            running = running - counts[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + counts[hit & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def audit_filters(cells: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Every step of every order of the filters, for each part of ``cells``.

    ``letters`` names the filters in the order of their bits.  Per part, order and
    step: documents ``kept`` after it and ``removed`` by it; ``redundant``, which fail its
    filter but went earlier; ``unique_fails``, which fail no other filter; removed
    documents labelled good and toxic; and ``shapley``, what the filter removes
    summed over all orders.  A part without documents has no rows; no cells, no rows.
    """

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        cell, counts = part["cell"].to_numpy(), part[["docs", "good", "toxic"]].to_numpy(np.int64)
        states = surviving(cell, counts, len(letters))
        found = []
        for order in permutations(range(len(letters))):
            active = 0
            for step, i in enumerate(order, 1):
                bit = 1 << i
                docs, good, toxic = states[active] - states[active | bit]
                active |= bit
                failing = counts[(cell & bit) > 0, 0].sum()
                alone = counts[cell == bit, 0].sum()
                name = "".join(letters[k] for k in order)
                found.append((name, step, i, states[active][0], docs, failing - docs, alone, good, toxic))
        names = ["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
        table = pd.DataFrame(found, columns=names)
        table["shapley"] = table.groupby("filter")["removed"].transform("sum")
        table.insert(0, "part", part["part"].iloc[0])
        return table.drop(columns="filter")

    return cells.groupBy("part").applyInPandas(steps, AUDIT)
