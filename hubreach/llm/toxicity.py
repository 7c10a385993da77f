"""Toxicity by a chain of classifiers.

One linear model per category, in order; each also sees the probabilities that
the earlier models gave.  While training, those come from models that had not
seen the document (out-of-fold predictions), so later models learn from
probabilities as unsure as the ones they will meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hubreach.llm.text import WindowHasher, letter_break_table, text_slices, word_spans

FOLDS = 5
STEMS = (4, 5, 6, 7)
"""Bytes of a word's beginning that count as a word of their own."""
LEAST_ROWS = 5
"""Positive rows that a word must show in."""
MOST_WORDS = 400
"""Words that a model may use: those that tell the category apart most clearly."""


@dataclass
class LinearModel:
    """Logistic regression over the presence of words and the log-odds of earlier categories."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, row: np.ndarray, word: np.ndarray, rows: int, earlier: np.ndarray) -> np.ndarray:
        """``word`` occurs in ``row``; a word counts once per row.  ``earlier``: log-odds by row."""
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1) if len(self.words) else word
        known = self.words[at] == word if len(self.words) else np.zeros(len(word), bool)
        both = np.unique(row[known] * np.int64(MOST_WORDS) + at[known].astype(np.int64))
        sums = np.bincount(both // MOST_WORDS, self.weights[both % MOST_WORDS], rows) if len(both) else np.zeros(rows)
        return 1 / (1 + np.exp(-np.clip(sums + earlier @ self.earlier + self.bias, -30, 30)))


def fit_linear(row: np.ndarray, word: np.ndarray, target: np.ndarray, earlier: np.ndarray, penalty: float = 1.0) -> LinearModel:
    """Fits one category.  (row, word) are distinct pairs, numbered from 0; rows up to len(target) - 1."""
    rows, positive = len(target), target > 0.5
    total = np.bincount(word)
    hit = np.bincount(word[positive[row]], minlength=len(total))
    expected = total * positive.mean()
    spread = np.sqrt(np.maximum(expected * (1 - positive.mean()), 1e-9))
    # A word must show in enough positive rows, and more often than chance gives the best of all words.
    score = np.abs(hit - expected) / spread
    score[(hit < max(LEAST_ROWS, 0.01 * positive.sum())) | (score < 6)] = 0
    chosen = np.argsort(-score, kind="stable")[:MOST_WORDS]
    chosen = np.sort(chosen[score[chosen] > 0])
    place = np.full(len(total), -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    kept = place[word] >= 0
    x = np.zeros((rows, len(chosen) + earlier.shape[1] + 1))
    x[row[kept], place[word[kept]]] = 1
    x[:, len(chosen) : -1], x[:, -1] = earlier, 1
    weights = np.zeros(x.shape[1])
    shrink = np.full(len(weights), penalty)
    shrink[-1] = 1e-6
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - positive) + shrink * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink), gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(chosen, weights[: len(chosen)], weights[len(chosen) : -1], float(weights[-1]))


def log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-4, 1 - 1e-4) / (1 - np.clip(p, 1e-4, 1 - 1e-4)))


def fit_chain(row: np.ndarray, word: np.ndarray, targets: np.ndarray) -> list[LinearModel]:
    """A model for each column of ``targets``, in order, over (row, word) pairs."""
    rows, chain, earlier = len(targets), [], np.zeros((len(targets), 0))
    fold = np.random.default_rng(11).permutation(rows) % FOLDS
    for target in targets.T:
        chain.append(fit_linear(row, word, target, earlier))
        held_out = np.zeros(rows)
        for k in range(FOLDS if rows >= FOLDS else 0):
            number = np.cumsum(fold != k) - 1
            seen = fold[row] != k
            model = fit_linear(number[row[seen]], word[seen], target[fold != k], earlier[fold != k])
            held_out[fold == k] = model.probabilities(row, word, rows, earlier)[fold == k]
        earlier = np.column_stack((earlier, log_odds(held_out)))
    return chain


def hashed_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By the slice: first row, number of rows, and for each word its row there and its hash.

    The beginnings of longer words count as words too, so a stem is known by any ending.
    """
    hasher, breaks = WindowHasher(fold_case=True), letter_break_table()
    for first, end, data, offsets in text_slices(column):
        starts, ends, index = word_spans(data, offsets, breaks)
        row, sums = np.repeat(np.arange(end - first), np.diff(index)), hasher.prefixes(data)
        rows, hashes = [row], [hasher.windows(sums, starts, ends)]
        for stem in STEMS:
            longer = np.flatnonzero(ends - starts > stem)
            rows.append(row[longer])
            hashes.append(hasher.windows(sums, starts[longer], starts[longer] + stem) ^ np.uint64(stem))
        yield first, end - first, np.concatenate(rows), np.concatenate(hashes)


def train_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], key: str, text: str, most_rows: int) -> list[LinearModel]:
    """Fits the chain on at most ``most_rows`` labelled documents, chosen by a hash of the id."""
    labels = labels.select(F.col(key).alias("_labelled"), *(c.cast("double").alias(f"_{i}") for i, c in enumerate(categories.values()))).dropna()
    labels = labels.dropDuplicates(["_labelled"]).orderBy(F.xxhash64("_labelled"), "_labelled").limit(most_rows)
    sample = docs.select(key, text).join(F.broadcast(labels), F.col(key) == F.col("_labelled"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for _, rows, row, word in hashed_words(batch.column(0)):
                order = np.argsort(row, kind="stable")
                row, word = row[order], word[order]
                cuts = np.searchsorted(row, np.arange(rows + 1))
                found += [np.unique(word[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *batch.columns[1:]], ["words", *batch.schema.names[1:]])

    names = [f"_{i}" for i in range(len(categories))]
    fields = ", ".join(["words binary", *(f"{n} double" for n in names)])

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        models = fit_sample(list(sample.itertuples(index=False, name=None)))
        parts = [(i, m.words.tobytes(), m.weights.tobytes(), m.earlier.tobytes(), m.bias) for i, m in enumerate(models)]
        return pd.DataFrame(parts, columns=["place", "words", "weights", "earlier", "bias"])

    # One task fits the models, as most_rows bounds what it gets; the driver sees only their weights.
    fitted = sample.select(text, *names).mapInArrow(words, fields).groupBy().applyInPandas(fit, "place int, words binary, weights binary, earlier binary, bias double")
    return [
        LinearModel(np.frombuffer(m.words, np.uint64), np.frombuffer(m.weights), np.frombuffer(m.earlier), m.bias)
        for m in sorted(fitted.collect(), key=lambda m: m.place)
    ]


def fit_sample(rows: list[tuple]) -> list[LinearModel]:
    """Fits the chain on rows of a document's sorted distinct word hashes, packed, and its targets."""
    # Sorted, so that the order of arrival doesn't matter.  Near copies mostly share their
    # smallest hashes: one of each label stays, else a copied text's words would count as signs.
    rows = list({(bytes(r[0][:24]), *r[1:]): r for r in sorted(rows)}.values())
    targets = np.array([r[1:] for r in rows], float)
    sizes = [len(r[0]) // 8 for r in rows]
    word = np.frombuffer(b"".join(r[0] for r in rows), np.uint64)
    del rows
    # Words in fewer rows than any model asks for go first: they are most of the memory.
    common = np.sort(word)
    common = np.unique(common[LEAST_ROWS - 1 :][common[LEAST_ROWS - 1 :] == common[: len(common) - LEAST_ROWS + 1]])
    number, kept = np.zeros(len(word), np.int32), np.zeros(len(word), bool)
    for at in range(0, len(word) if len(common) else 0, 1 << 20):
        part = slice(at, at + (1 << 20))
        number[part] = np.minimum(np.searchsorted(common, word[part]), len(common) - 1)
        kept[part] = common[number[part]] == word[part]
    del word
    chain = fit_chain(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[kept], number[kept], targets)
    for model in chain:
        model.words = common[model.words]
    return chain


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column],
    decisive: str,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.5,
    most_rows: int = 12_000,
) -> DataFrame:
    """``docs`` with a probability column for each category and ``rejected``.

    ``categories`` maps a name to its 0/1 label in ``labels`` (keyed by ``key``), in
    the order of the chain; a document is rejected when ``decisive`` reaches the
    threshold.  Whole texts are scored; null and empty texts hold no words and get
    the category's base rate.  Training takes at most ``most_rows`` labelled
    documents, and of near copies with equal labels one.  Without labelled documents every probability is 0.  Repeated rows
    get equal scores, and columns with the names of the new ones are replaced.
    """
    chain = train_chain(docs, labels, categories, key, text, most_rows)
    # Plain arrays, as executors need no installed copy of the class to read them.
    shared = docs.sparkSession.sparkContext.broadcast([(m.words, m.weights, m.earlier, m.bias) for m in chain])
    names = [f"p_{c}" for c in categories]
    docs = docs.drop(*names, "rejected")
    width, at = len(names), docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = [LinearModel(*parts) for parts in shared.value]
        for batch in batches:
            p = np.zeros((batch.num_rows, width))
            for first, rows, row, word in hashed_words(batch.column(at)):
                earlier = np.zeros((rows, 0))
                for i, model in enumerate(chain):
                    p[first : first + rows, i] = model.probabilities(row, word, rows, earlier)
                    earlier = np.column_stack((earlier, log_odds(p[first : first + rows, i])))
            columns = [*batch.columns, *(pa.array(c) for c in p.T)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    schema = StructType([*docs.schema, *(StructField(name, DoubleType()) for name in names)])
    return docs.mapInArrow(score, schema).withColumn("rejected", F.col(f"p_{decisive}") >= threshold)
