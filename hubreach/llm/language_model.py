"""Text quality by an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the one before.  The logarithm of a text's
probability is a sum over its words, each of which adds

* a constant, what a word that never occurs would get,
* the entry of the word, if it is known,
* the entry of the word before, the weight that it leaves to unseen pairs, if known,
* the entry of the pair, if it was seen in training.

So the model is one table of numbered entries.  Every task holds the most frequent
ones, which cover most of any text and would be hot keys of a join.  The others stay
sharded by their number, and only the numbers that may be among them are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubreach.llm.phrases import mark_frequent, marked
from hubreach.llm.text import WindowHasher, space_table, text_slices, word_spans
from hubreach.plans.workspace import store_table

START = 1
"""Stands for the beginning of a text."""

HELD_ENTRIES = 1 << 18
"""Most entries of the model that every task holds (4 MB)."""


class PairReader:
    """Finds the words of texts, each with the one before; A-Z count as a-z."""

    def __init__(self):
        self.hasher, self.breaks = WindowHasher(fold_case=True), space_table()

    def pairs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word before and the word, as hashes, and each document's number of words."""
        starts, ends, index = word_spans(data, offsets, self.breaks)
        word, sizes = self.hasher.windows(self.hasher.prefixes(data), starts, ends), np.diff(index)
        before = np.roll(word, 1)
        before[index[:-1][sizes > 0]] = START
        return before, word, sizes


def pair_number(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before ^ (word << np.uint64(1) | word >> np.uint64(63))


def word_pairs(texts: DataFrame) -> DataFrame:
    """Partial counts (before, word, number, times) of the word pairs of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PairReader()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                before, word, _ = reader.pairs(data, offsets)
                number, first, times = np.unique(pair_number(before, word), return_index=True, return_counts=True)
                columns = [pa.array(x.view(np.int64)) for x in (before[first], word[first], number, times)]
                yield pa.RecordBatch.from_arrays(columns, ["before", "word", "number", "times"])

    return texts.select("text").mapInArrow(count, "before long, word long, number long, times long")


def discounts(pairs: DataFrame, times: str) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and 3 or more."""
    n = pairs.agg(*(F.coalesce(F.count_if(F.col(times) == k), F.lit(0)) for k in (1, 2, 3, 4))).first()
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.95 * k) if n[k - 1] else 0.5 * k for k in (1, 2, 3)]


def fit_model(trusted: DataFrame) -> tuple[DataFrame, float]:
    """The model of the trusted texts: its entries (number, value, times), and what any word adds."""
    pairs = word_pairs(trusted).groupBy("before", "word", "number").agg(F.sum("times").alias("times"))
    pairs = store_table(pairs, "trained-pairs")
    taken = discounts(pairs, "times")

    def off(column: str, amounts: list[float]):
        return F.when(F.col(column) == 1, amounts[0]).when(F.col(column) == 2, amounts[1]).otherwise(amounts[2])

    # How many distinct words come before a word says more of it than how often it occurs.
    words = store_table(pairs.groupBy("word").agg(F.count("*").alias("places"), F.sum("times").alias("uses")), "trained-words")
    less = discounts(words, "places")
    count, places, free = words.agg(F.count("*"), F.sum("places"), F.sum(off("places", less))).first()
    places = places or 1
    unseen = (free or 1.0) / places / (count + 1)
    words = words.select("word", "uses", ((F.col("places") - off("places", less)) / places + unseen).alias("alone"))
    contexts = pairs.groupBy("before").agg(F.sum("times").alias("total"), (F.sum(off("times", taken)) / F.sum("times")).alias("rest"))
    contexts = store_table(contexts, "trained-contexts")
    likely = (F.col("times") - off("times", taken)) / F.col("total") + F.col("rest") * F.col("alone")
    gains = pairs.join(contexts, "before").join(words, "word").select("number", F.log(likely / F.col("alone") / F.col("rest")), "times")
    entries = words.select("word", F.log(F.col("alone") / unseen), "uses")
    entries = entries.union(contexts.select(F.bitwise_not("before"), F.log("rest"), "total")).union(gains)
    return store_table(entries.toDF("number", "value", "times"), "language-model"), float(np.log(unseen))


def text_chances(texts: DataFrame, model: DataFrame, unseen: float) -> DataFrame:
    """``texts`` with n_words and log_chance, the logarithm of its probability, instead of ``text``, its last column."""
    level = F.floor(4 * F.log2("times"))
    held, least = 0, 0
    for row in model.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # a few hundred at most
        held += row["count"]
        if held > HELD_ENTRIES:
            least = row["level"] + 1
            break
    frequent = model.filter(level >= least).select("number", "value").toArrow().sort_by("number")
    others = model.filter(level < least).select("number", "value")
    marks = mark_frequent(others.withColumnRenamed("number", "id"))
    numbers, values = (column.to_numpy() for column in frequent.columns)
    shared = texts.sparkSession.sparkContext.broadcast((numbers, values, marks))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, (numbers, values, marks) = PairReader(), shared.value
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                before, word, sizes = reader.pairs(data, offsets)
                row, chance, open_rows, open_numbers = np.repeat(np.arange(end - first), sizes), sizes * unseen, [], []
                for wanted in (word, ~before, pair_number(before, word)):
                    number = wanted.view(np.int64)
                    at = np.minimum(np.searchsorted(numbers, number), len(numbers) - 1)
                    found = numbers[at] == number if len(numbers) else np.zeros(len(number), bool)
                    chance += np.bincount(row[found], values[at[found]], end - first)
                    missed = np.flatnonzero(~found)
                    missed = missed[marked(marks, wanted[missed])]
                    open_rows.append(row[missed])
                    open_numbers.append(number[missed])
                rows, wanted = np.concatenate(open_rows), np.concatenate(open_numbers)
                order = np.argsort(rows, kind="stable")
                cuts = np.searchsorted(rows[order], np.arange(end - first + 1))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(wanted[order]))
                columns = [*batch.slice(first, end - first).columns[:-1], pa.array(sizes.astype(np.int64)), pa.array(chance), lists]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_words", "log_chance", "open"])

    fields = [*texts.schema.fields[:-1], *StructType.fromDDL("n_words long, log_chance double, open array<long>")]
    scored = texts.mapInArrow(score, StructType(fields)).withColumn("row", F.monotonically_increasing_id())
    scored = store_table(scored, "text-chances")
    added = scored.select("row", F.explode("open").alias("number")).join(others, "number").groupBy("row").agg(F.sum("value").alias("added"))
    chance = F.col("log_chance") + F.coalesce("added", F.lit(0.0))
    return scored.join(added, "row", "left").withColumn("log_chance", chance).drop("row", "open", "added")


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    quantile: float = 0.99,
    slack: float = 1.0,
    held_out: int = 5,
) -> DataFrame:
    """Per row of ``docs``: doc_id, lang, n_words, perplexity, limit, kept.

    ``trusted`` holds the ids of trusted texts.  One in ``held_out`` of them sets the
    limits and the model learns from the others, as it knows its own texts too well
    (0: it learns from all).  A document is kept unless its perplexity passes its
    language's limit: ``slack`` times the ``quantile`` of the texts that set it, over
    all languages where one has none.  Texts without words have no perplexity and are
    kept; null is a language of its own; rows that repeat an id are scored one by one.
    Without trusted texts every document is kept, and an empty table gives an empty
    result.  Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(language).alias("lang"), F.col(text).alias("text"))
    trusted = trusted.select(F.col(key).alias("doc_id"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(held_out)) == 0 if held_out else F.lit(True)
    trusted = trusted.select("doc_id", aside.alias("aside")).distinct()
    learning = trusted.filter("not aside") if held_out else trusted
    scored = text_chances(texts, *fit_model(texts.join(learning, "doc_id", "left_semi")))
    perplexity = F.when(F.col("n_words") > 0, F.exp(-F.col("log_chance") / F.col("n_words")))
    rows = store_table(scored.withColumn("perplexity", perplexity).join(trusted, "doc_id", "left"), "perplexities")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * slack
    limits = rows.filter("aside").groupBy("lang").agg(limit.alias("limit")).alias("limits")
    overall = rows.filter("aside").agg(limit.alias("overall")).first()["overall"]
    limited = rows.alias("rows").join(limits, F.col("rows.lang").eqNullSafe(F.col("limits.lang")), "left")
    top = F.coalesce("limit", F.lit(overall).cast("double"))
    return limited.select(
        "doc_id",
        "rows.lang",
        "n_words",
        "perplexity",
        top.alias("limit"),
        F.coalesce(F.col("perplexity") <= top, F.lit(True)).alias("kept"),
    )
