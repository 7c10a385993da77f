"""Telling the language of a text by prediction by partial matching.

For each language, a tree of byte contexts holds how often each symbol followed
each context of up to ``order`` bytes.  A symbol that a context has seen costs its
share of the context; any other costs an escape to the next shorter context, whose
probabilities are shared out among the symbols not yet seen.  So each tree gives
every symbol a probability and all symbols together 1, and a text's code length is
exact.  The counts are frozen before scoring: no text changes them.  The language
with the shortest code wins.

Texts are folded first: A-Z to lower case, runs of other ASCII characters that are
no letters to one blank, so that numbers, markup and junk carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hubreach.llm.text import text_slices

ORDER = 3
"""Longest context, in bytes; at most 6, so that a context and its symbol fit 64 bits."""

TREE_NODES = 1 << 18
"""Longest contexts with a symbol that each language's tree keeps, the commonest first.
It bounds the model that the tasks receive; the counts behind it come from every text."""

UNDETERMINED = "und"

HELD = 1 << 22
"""Numbers that a task keeps at once for counts or code lengths."""


def fold_table() -> np.ndarray:
    """The symbol for each byte: lower-case letter, blank, or the byte itself from 128 on."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    for small in range(97, 123):
        table[[small, small - 32]] = small
    return table


FOLD = fold_table()


def context_keys(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each folded byte with the ``order`` bytes before it as one number, and the documents' offsets.

    The number's lowest byte is the symbol itself.  Every document starts after blanks.
    """
    folded = FOLD[data]
    blank = folded == 32
    kept = ~blank
    kept[1:] |= ~blank[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    kept[starts] = ~blank[starts]
    counts = np.concatenate([[0], np.cumsum(kept)])[offsets]
    at = np.arange(counts[-1]) + order * np.repeat(np.arange(1, len(offsets)), np.diff(counts))
    padded = np.full(counts[-1] + order * len(offsets), 32, np.uint8)
    padded[at] = folded[kept]
    keys = np.zeros(len(at), np.uint64)
    for back in range(order, -1, -1):
        keys = keys << np.uint64(8) | padded[at - back]
    return keys, counts


def add_up(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys once, with their times summed."""
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(times), len(found)).astype(np.int64)


def count_contexts(texts: DataFrame, order: int = ORDER, nodes: int = TREE_NODES) -> DataFrame:
    """How often each context with its symbol occurs in the texts of each ``lang``.

    Takes ``lang`` and ``text``, both filled; returns ``lang``, ``node`` and ``times``, for each
    language at most ``nodes`` rows.  Tasks add up what they read before it is shuffled.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def release(lang: str) -> pa.RecordBatch:
            keys, times = add_up(*map(list, zip(*held.pop(lang))))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(times)], ["lang", "node", "times"])

        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                mine = batch.column("text").filter(pa.compute.equal(langs.indices, code))
                for _, _, data, offsets in text_slices(mine):
                    parts = held.setdefault(lang, [])
                    parts.append(np.unique(context_keys(data, offsets, order)[0], return_counts=True))
                    if sum(len(keys) for keys, _ in parts) > HELD:
                        parts[:] = [add_up(*map(list, zip(*parts)))]
                        if len(parts[0][0]) > HELD // 2:
                            yield release(lang)
        for lang in list(held):
            yield release(lang)

    counts = texts.select("lang", "text").mapInArrow(counted, "lang string, node long, times long")
    counts = counts.groupBy("lang", "node").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "node"))
    return counts.withColumn("place", place).filter(F.col("place") <= nodes).drop("place")


class ContextTrees:
    """Code lengths in bits of symbols after their contexts, for several languages at once.

    ``levels[j]`` holds, for contexts of j bytes, the nodes seen in any language with
    their code lengths, and the contexts with the cost of an escape.
    """

    def __init__(self, levels: list[tuple[np.ndarray, ...]], languages: int):
        self.levels, self.languages = levels, languages

    @classmethod
    def from_counts(cls, langs: np.ndarray, nodes: np.ndarray, times: np.ndarray, languages: int, order: int) -> ContextTrees:
        """Trees from the counts of the longest contexts; shorter ones are sums over them."""
        trees = cls([], languages)
        for length in range(order + 1):
            short = nodes & np.uint64((1 << 8 * (length + 1)) - 1)
            found, place = np.unique(short, return_inverse=True)
            seen = np.zeros((len(found), languages))
            np.add.at(seen, (place, langs), times)
            contexts, parent = np.unique(found >> np.uint64(8), return_inverse=True)
            shorter = trees.bits(found, length - 1)
            total, kinds, known = (np.zeros((len(contexts), languages)) for _ in range(3))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            np.add.at(known, parent, np.where(seen > 0, 2.0**-shorter, 0))
            free = np.maximum(1 - known, 1e-12)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1) / free), 0)
            own = -np.log2(np.maximum(seen, 1) / np.maximum(total + kinds, 1)[parent])
            trees.levels.append((found, np.where(seen > 0, own, escape[parent] + shorter), contexts, escape))
        return trees

    def bits(self, keys: np.ndarray, length: int) -> np.ndarray:
        """For each key and language, the code length of its symbol after its last ``length`` bytes."""
        if length < 0:
            return np.full((len(keys), self.languages), 8.0)
        nodes, costs, contexts, escapes = self.levels[length]
        if not len(nodes):
            return self.bits(keys, length - 1)
        short = keys & np.uint64((1 << 8 * (length + 1)) - 1)
        at = np.minimum(np.searchsorted(nodes, short), len(nodes) - 1)
        found = costs[at]
        new = np.flatnonzero(nodes[at] != short)
        if len(new):
            context = short[new] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            escape = np.where((contexts[at] == context)[:, None], escapes[at], 0)
            found[new] = escape + self.bits(keys[new], length - 1)
        return found

    def text_bits(self, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The code length of each document in each language, a bounded number of symbols at a time."""
        sums = np.zeros((len(offsets) - 1, self.languages))
        owners = np.repeat(np.arange(len(sums)), np.diff(offsets))
        step = max(1, HELD // self.languages)
        for at in range(0, len(keys), step):
            owner = owners[at : at + step]
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            sums[owner[heads]] += np.add.reduceat(self.bits(keys[at : at + step], len(self.levels) - 1), heads)
        return sums


def tell_languages(docs: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from ``text`` and the counts of ``count_contexts`` alone.

    ``score`` is the probability of the language told, all learned ones being equally
    likely before the text is read; equal code lengths go to the first name.  A null
    text, one without any letter, and every text if nothing was learned get ``und``
    and 0.  Columns of ``docs`` named ``lang_pred`` or ``score`` are replaced.
    """
    learned = counts.toPandas()
    names, langs = np.unique(learned["lang"].to_numpy(str), return_inverse=True)
    trees = ContextTrees.from_counts(langs, learned["node"].to_numpy(np.int64).view(np.uint64), learned["times"].to_numpy(), len(names), order)
    model = docs.sparkSession.sparkContext.broadcast((names.tolist(), trees.levels))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    legible = F.col("text").rlike(r"\p{L}").alias("_legible")

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, levels = model.value
        trees = ContextTrees(levels, len(names))
        for batch in batches:
            text, legible = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            best, score = np.zeros(len(text), int), np.zeros(len(text))
            for first, end, data, offsets in text_slices(text) if names else ():
                sums = trees.text_bits(*context_keys(data, offsets, order))
                best[first:end] = sums.argmin(axis=1)
                score[first:end] = 1 / np.exp2(np.maximum(sums.min(axis=1, keepdims=True) - sums, -1000)).sum(axis=1)
            sure = legible.fill_null(False).to_numpy(zero_copy_only=False) & bool(names)
            pred = np.where(sure, np.array(names or [""], object)[best], UNDETERMINED)
            columns = [*batch.columns[:-2], pa.array(pred, pa.string()), pa.array(np.where(sure, score, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], "lang_pred", "score"])

    return docs.select(*kept, F.col("text").alias("_text"), legible).mapInArrow(told, schema)
