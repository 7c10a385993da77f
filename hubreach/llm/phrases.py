"""Phrases that occur together more often than their parts suggest.

Each frequent phrase, from single words up, is a prefix with a stripe: a counter of
the words that follow it.  Tasks count stripes over their texts, equal stripes are
added element by element, and the counters that reach the minimum are the frequent
phrases one word longer.  From these stripes come the count of every part of a
phrase and the highest count of any longer phrase around it.

A phrase can only be frequent if its parts are.  So each pass over the texts extends
only phrases whose two parts of one word less are marked in a bit array of fixed
size.  A full array marks too much, which costs work but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hubreach.llm.text import WindowHasher, mix, text_bytes, text_slices, word_spans
from hubreach.plans.workspace import store_table

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
"""Characters that no phrase crosses; blanks and tabs separate words."""

MARK_BITS = 26
"""The array of frequent phrases has 2 ** MARK_BITS bits (8 MB)."""

HELD = 1 << 21
"""Counters that a task holds before it passes them on, and about as many that are added up at once."""

LONG_STRIPE = 1 << 20
"""A prefix this frequent may have a stripe too long for one task, so its stripe is cut by
next word.  There is at most one such prefix for each LONG_STRIPE words of text."""


def follow(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of the phrase that a prefix and its next word make."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + word)


def marked(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids >> np.uint64(64 - MARK_BITS)
    return (marks[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def mark_frequent(found: DataFrame) -> np.ndarray:
    """The bit array of the phrases in ``found``, as 64-bit words."""
    slot = F.shiftrightunsigned("id", 64 - MARK_BITS)
    bits = found.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(shiftrightunsigned(id, %d) & 63 as int))" % (64 - MARK_BITS)).alias("bit"))
    rows = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(1 << MARK_BITS - 6, np.int64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return marks.view(np.uint64)


def frequent_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Count ``a`` of each frequent ``phrase`` of one word and its ``id``; the rare words of a language share a null phrase."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate("text", upper + "\t" + PIECE_ENDS, lower + " " * (1 + len(PIECE_ENDS)))
    words = texts.select("lang", F.explode(F.split(plain, " ")).alias("word")).filter("word != ''")
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("a"))
    counts = counts.groupBy("lang", F.when(F.col("a") >= min_count, F.col("word")).alias("phrase")).agg(F.sum("a").alias("a"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher()
        for batch in batches:
            data, offsets = text_bytes(batch.column("phrase"))
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            ids = mix(hasher.windows(hasher.prefixes(data), offsets[:-1], offsets[1:]) ^ seeds)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids.view(np.int64))], ["lang", "phrase", "a", "id"])

    return counts.withColumn("seed", F.xxhash64("lang")).mapInArrow(numbered, "lang string, phrase string, a long, id long")


class PhraseReader:
    """Finds the phrases of one length that may be frequent; ``marks`` holds an array for each shorter length."""

    def __init__(self, marks: list[np.ndarray]):
        self.marks = marks
        self.hasher = WindowHasher(fold_case=True)
        self.ends = np.zeros(256, bool)
        self.ends[np.frombuffer(PIECE_ENDS.encode(), np.uint8)] = True
        self.breaks = self.ends.copy()
        self.breaks[[9, 32]] = True

    def phrases(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, prefix and next word of every occurrence."""
        starts, stops, firsts = word_spans(data, offsets, self.breaks)
        words = self.hasher.windows(self.hasher.prefixes(data), starts, stops)
        words = mix(words ^ np.repeat(seeds, np.diff(firsts)))
        ended = np.concatenate([[0], np.cumsum(self.ends[data])])
        joined = np.zeros(len(words), bool)
        joined[:-1] = ended[stops[:-1]] == ended[starts[1:]]
        joined[firsts[1:][firsts[1:] > 0] - 1] = False
        at, ids = np.arange(len(words)), words
        prefix = following = ids[:0]
        for length, marks in enumerate(self.marks, 1):
            likely = marked(marks, ids)
            at, ids = at[likely], ids[likely]
            both = np.flatnonzero((at[1:] == at[:-1] + 1) & joined[at[:-1] + length - 1])
            at, prefix = at[both], ids[both]
            following = words[at + length]
            ids = follow(prefix, following)
        return ids, prefix, following


def add_stripes(ids: np.ndarray, prefix: np.ndarray, following: np.ndarray, times: np.ndarray) -> list[np.ndarray]:
    """Equal counters once, with their times summed."""
    ids, first, place = np.unique(ids, return_index=True, return_inverse=True)
    return [ids, prefix[first], following[first], np.bincount(place, times, len(ids)).astype(np.int64)]


def longer_phrases(texts: DataFrame, marks: list[np.ndarray], long_prefixes: np.ndarray, owners: int, min_count: int) -> DataFrame:
    """Frequent phrases one word longer than the last of ``marks``: ``id``, ``prefix``, ``next`` and count ``a``."""
    known = texts.sparkSession.sparkContext.broadcast((marks, long_prefixes))

    def messages(held: list[np.ndarray]) -> pa.RecordBatch:
        ids, prefix, following, times = held
        whole = ~np.isin(prefix, known.value[1])
        owner = np.where(whole, prefix, ids) % np.uint64(owners)
        order = np.lexsort((prefix, owner))
        owner, prefix = owner[order], prefix[order]
        fresh = np.flatnonzero(np.diff(prefix, prepend=~prefix[:1]) | np.diff(owner, prepend=~owner[:1]))
        cuts = np.searchsorted(owner, np.unique(owner))
        lists = [pa.array(v) for v in (prefix[fresh].view(np.int64), np.diff(fresh, append=len(owner)), following[order].view(np.int64), times[order])]
        stripe_cuts, word_cuts = np.append(np.searchsorted(fresh, cuts), len(fresh)), np.append(cuts, len(owner))
        columns = [pa.ListArray.from_arrays(pa.array(c, pa.int32()), v) for c, v in zip((stripe_cuts, stripe_cuts, word_cuts, word_cuts), lists)]
        return pa.RecordBatch.from_arrays([pa.array(owner[cuts].astype(np.int64)), *columns], ["owner", "prefix", "size", "next", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PhraseReader(known.value[0])
        held: list[list[np.ndarray]] = []
        for batch in batches:
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for first, end, data, offsets in text_slices(batch.column("text")):
                found = reader.phrases(data, offsets, seeds[first:end])
                held.append(add_stripes(*found, np.ones(len(found[0]), np.int64)))
                if sum(len(part[0]) for part in held) > HELD:
                    held = [add_stripes(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > HELD // 2:
                        yield messages(held.pop())
        if sum(len(part[0]) for part in held):
            yield messages(add_stripes(*map(np.concatenate, zip(*held))))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        prefix, size, following, times = (np.concatenate(rows[c].to_list()) for c in ("prefix", "size", "next", "times"))
        prefix, following = np.repeat(prefix, size).view(np.uint64), following.view(np.uint64)
        found = add_stripes(follow(prefix, following), prefix, following, times)
        kept = found[3] >= min_count
        return pd.DataFrame({c: v[kept].view(np.int64) for c, v in zip(("id", "prefix", "next", "a"), found)})

    sent = texts.select(F.xxhash64("lang").alias("seed"), "text").mapInArrow(
        count, "owner long, prefix array<long>, size array<long>, next array<long>, times array<long>"
    )
    return sent.groupBy("owner").applyInPandas(merge, "id long, prefix long, next long, a long")


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language, and its word count.

    Returns ``lang``, ``phrase``, ``words`` and ``a``, and ``lang`` and ``n``.  Texts are read whole,
    A-Z as a-z; overlapping occurrences all count.  A null text is empty, a null language ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = store_table(frequent_words(texts, min_count), "words")
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    owners = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // HELD
    words = counted.dropna(subset="phrase")
    levels, marks = [words], []
    for _ in range(1, max_words):
        marks.append(mark_frequent(levels[-1]))
        if not marks[-1].any():
            break
        long_prefixes = levels[-1].filter(F.col("a") >= LONG_STRIPE).select("id").toPandas()["id"].to_numpy(np.int64)
        found = longer_phrases(texts, marks, long_prefixes.view(np.uint64), owners, min_count)
        head = levels[-1].select("lang", F.col("phrase").alias("head"), F.col("id").alias("prefix"))
        tail = words.select(F.col("phrase").alias("tail"), F.col("id").alias("next"))
        named = found.join(head, "prefix").join(tail, "next")
        levels.append(store_table(named.select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a", "id"), "phrases"))
    sized = [level.select("lang", "phrase", F.lit(i).alias("words"), "a") for i, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionAll, sized), totals


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than their parts suggest.

    A phrase that occurs ``a`` times is cut after each of its words into parts that occur
    ``l`` and ``r`` times; the cut with the smallest ``1000 * a * n / (l * r)``, rounded down,
    gives its score, the earliest of equal ones.  Phrases inside a longer frequent phrase with
    at least ``covered`` percent of their count are left out.  Equal scores go by count,
    then phrase.  Documents without text, and empty tables, add nothing.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count)
    parts = F.split("phrase", " ")
    cuts = phrases.filter("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*",
        F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"),
    )
    counts = phrases.select("lang", "phrase", "a")
    scored = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({wide('1000 * a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Every phrase between a short one and a longer one around it occurs at least as often as the longer one.
    around = cuts.filter("k = words - 1").select("lang", F.col("left").alias("phrase"), "a")
    around = around.unionAll(cuts.filter("k = 1").select("lang", F.col("right").alias("phrase"), "a"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = best.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = free.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
