"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubreach.llm.ranking import row_ranks
from hubreach.plans.workspace import cut_lineage


def word_count(text: str) -> Column:
    """Number of runs of characters other than the blank and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a column weight: the given weights, repeating, by code point, null last."""
    ranked = row_ranks(sources, [], [F.col(source).asc_nulls_last()], "_place")
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return ranked.withColumn("weight", F.get(listed, (F.col("_place") % len(weights)).cast("int"))).drop("_place")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (with source_size and weight) plus the size each is to have in the mix.

    The mix has ``share`` times the size of all sources together, dealt out by
    weight.  No source gets more than ``most`` times its size; what is over goes
    to the others by weight until none is above.  A source without size gets 0.
    """
    sources = cut_lineage(sources)
    limit = F.col("source_size") * F.lit(float(most))
    whole = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total, level = float(whole[0] or 0) * share, 0.0
    if whole[1]:
        raised = total / whole[1]
        while raised > level:
            level = raised
            full = limit <= F.col("weight") * level
            at_limit, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
            raised = (total - (at_limit or 0.0)) / open_weight if open_weight else level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    size: str = "size",
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes each document.

    Each document of a source is expected target / source_size times.  The
    expected numbers are summed up through the source, from its smallest
    document to its largest, one random offset is added, and a document is taken
    once for every whole number that its part of the sum crosses.  So a source
    misses its target by about one document, and none is taken more than
    ``most`` times, rounded up.  Runs with one seed agree.

    Null is a source of its own; repeated rows count one by one; an empty table
    gives an empty mix.  Columns of the names that this function adds are replaced.
    """
    docs = docs.drop("source_size", "target", "copies", "_rank", "weight")
    ranked = row_ranks(docs, [source], [F.col(size), F.col(key)], "_rank")
    sizes = ranked.groupBy(source).agg(F.sum(size).alias("source_size"))
    targets = source_targets(cycled_weights(sizes, source, weights), share, most).alias("targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = random.Random(seed).random()
    crossed = F.floor(rate * (F.col("_rank") + 1) + offset) - F.floor(rate * F.col("_rank") + offset)
    mixed = ranked.alias("docs").join(targets, F.col(f"docs.{source}").eqNullSafe(F.col(f"targets.{source}")))
    return mixed.select(*(F.col(f"docs.{c}") for c in docs.columns), "source_size", "target", crossed.alias("copies"))
