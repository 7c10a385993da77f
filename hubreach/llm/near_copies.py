"""Near duplicates by MinHash: many universal hash minima, banding, confirmation on full sets.

Documents are sets of word shingles.  Documents that agree in a whole band of
their minima are candidates.  A band's group may hold a third of a corpus, so
its pairs are never listed: rounds tie each open document to one leader of its
groups and join what the full sets confirm, as long as that settles many.  In
groups that still hold several components, the documents outside the largest one
are then compared with all others, in blocks: by their minima, which gives clusters
of possible copies, and within these by their full sets.  So no link that could join
two components is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubreach.llm.components import component_stars, connected_components
from hubreach.llm.exact_copies import one_row_each
from hubreach.llm.text import WindowHasher, mix, space_table, text_slices, word_spans
from hubreach.plans.workspace import store_table

MINIMA, BAND = 100, 5
"""Hash minima of a document, and how many of them make a band.  At a similarity
of 0.8 the 20 bands miss one pair in 2,800, at 0.85 one in 120,000."""

BLOCK, BLOCK_SHINGLES = 512, 1 << 20
"""Documents of a group that are compared with as many others in one step, and how
many shingles they may hold together."""


def document_shingles(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's index and the sorted distinct hashes of its shingles of ``words`` words.

    Words are runs without white space, with A-Z in lower case.  A text with fewer
    words is one shingle, a text without words has none.
    """
    hasher, breaks = WindowHasher(fold_case=True), space_table()
    factors = mix(np.arange(1000, 1000 + words, dtype=np.uint64)) | np.uint64(1)
    for first, _, data, offsets in text_slices(column):
        starts, ends, index = word_spans(data, offsets, breaks)
        hashes = hasher.windows(hasher.prefixes(data), starts, ends)
        sums = np.zeros(len(hashes), np.uint64)
        for k in range(min(words, len(hashes))):
            sums[: len(hashes) - k] += hashes[k:] * factors[k]
        sums = mix(sums)
        for i, (a, b) in enumerate(zip(index, index[1:])):
            if b - a >= words:
                found = np.sort(sums[a : b - words + 1])
                yield first + i, found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield first + i, mix(np.sum(hashes[a:b] * factors[: b - a], keepdims=True) + np.uint64(b - a))[: b - a]


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(np.bitwise_xor.reduce(mix(shingles * np.uint64(0x9E3779B97F4A7C15))).astype(np.int64))


def minima_of(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash over a set of shingles, as 32-bit values."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (factors * low[at : at + 2048] + shifts).min(axis=1), out=least)
    return least


def sign_documents(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row: doc_id, node (a hash of the whole shingle set), n_shingles, minima and print, a hash of the text."""
    kind = docs.schema[key].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
        factors, shifts = seeds[:MINIMA, None] | np.uint32(1), seeds[MINIMA:, None]
        for batch in batches:
            nodes, sizes, minima = [], [], []
            for _, found in document_shingles(batch.column(1), words):
                nodes.append(set_hash(found))
                sizes.append(len(found))
                minima.append(minima_of(found, factors, shifts).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(minima, pa.binary()), batch.column(2)],
                ["doc_id", "node", "n_shingles", "minima", "print"],
            )

    return docs.select(key, text, F.xxhash64(text)).mapInArrow(sign, f"doc_id {kind}, node long, n_shingles long, minima binary, print long")


def shingle_sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """Per row of ``docs``: node and its distinct shingles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            values = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(ends, values)], ["node", "shingles"])

        for batch in batches:
            nodes, sets, held = [], [], 0
            for _, found in document_shingles(batch.column(0), words):
                nodes.append(set_hash(found))
                sets.append(found)
                held += found.nbytes
                if held > 4 << 20:
                    yield packed()
                    nodes, sets, held = [], [], 0
            yield packed()

    return docs.select(text).mapInArrow(pack, "node long, shingles array<long>")


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    both = np.sort(np.concatenate((one, other)), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar by their full sets.

    ``pairs`` also has blocks, the same for all pairs of one b: so many tasks share them,
    each with a copy of b's set, as a third of all documents may have the same b.
    """
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = pairs.select("b", "blocks").distinct().join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    other = other.select("b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "other")
    dealt = pairs.withColumn("block", F.pmod(F.xxhash64("a"), "blocks")).join(one, "a")
    sizes = F.size("one"), F.size("other")
    # The intersection is only computed for sets of similar size.
    alike = F.when(100 * F.least(*sizes) >= percent * F.greatest(*sizes), F.size(F.array_intersect("one", "other")))
    return dealt.join(other, ["b", "block"]).filter(100 * alike >= percent * (sizes[0] + sizes[1] - alike)).select("a", "b")


def links_between_roots(rows: DataFrame, percent: int, most_rows: int) -> DataFrame:
    """Pairs (a, b) that connect all that is linked within each group of ``rows``.

    ``rows`` has bucket, node, root, size, minima, shingles and load, its
    share of the ``BLOCK_SHINGLES`` that fill a block.  Pairs of one root count as connected.  Where shingles are
    null, the minima alone decide, and with a margin.  Sets of very different size
    can't be similar, so a group is first split by size.  The group's largest component
    and the documents outside it are dealt into blocks of their own, and each block of
    the latter meets every block, two at a time.  What comes out is no longer than what
    went in.  ``most_rows``, a bound on the length of ``rows``, sets how many calls the
    small groups share.
    """
    share = percent / 100
    needed = int(MINIMA * share - 3.5 * (MINIMA * share * (1 - share)) ** 0.5)
    step = (F.floor(F.log(F.col("size")) / float(-np.log(share - 0.001))) if share < 1 else F.col("size")).cast("long")
    rows = rows.withColumn("step", F.explode(F.array(step, step + 1)))
    roots = rows.groupBy("bucket", "step", "root").agg(F.count("*").alias("members"), F.sum("load").alias("load"))
    groups = roots.groupBy("bucket", "step").agg(
        F.max(F.struct("members", "root", "load")).alias("largest"), F.sum("load").alias("load"), F.count("*").alias("roots")
    )
    inside = F.ceil(F.col("largest.load") / BLOCK_SHINGLES)
    groups = groups.filter("roots > 1").select(
        "bucket", "step", F.col("largest.root").alias("largest"), inside.alias("inside"),
        (inside + F.ceil((F.col("load") - F.col("largest.load")) / BLOCK_SHINGLES)).alias("blocks"),
    )
    # Blocks are numbered from the largest component's on; no two of its own meet.
    outside, mark = F.col("root") != F.col("largest"), F.xxhash64("node")
    own = F.when(outside, F.col("inside") + F.pmod(mark, F.col("blocks") - F.col("inside"))).otherwise(F.pmod(mark, "inside"))
    other = F.explode(F.sequence(F.when(outside, F.lit(0)).otherwise(F.col("inside")), F.col("blocks") - 1))
    dealt = rows.join(groups, ["bucket", "step"]).select(
        "bucket", "step", "node", "root", "minima", "shingles", "blocks", own.alias("own"), other.alias("other")
    )
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "step", "low", "high", "own"], kind="stable")
        place = rows[["bucket", "step", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        lower, node, root = (rows["own"] == rows["low"]).to_numpy(), rows["node"].to_numpy(), rows["root"].to_numpy()
        minima = np.frombuffer(b"".join(rows["minima"]), np.uint32).reshape(-1, MINIMA)
        sets = rows["shingles"].to_list()
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            home = a + int(np.count_nonzero(lower[a:b]))
            own = root[a:b].copy()
            # A block that meets itself compares each row with those before it.
            for i in range(a if place[a, 2] == place[a, 3] else home, b):
                end = min(i, home)
                alike = np.count_nonzero(minima[a:end] == minima[i], axis=1) >= needed
                for j in np.flatnonzero(alike & (own[: end - a] != own[i - a])):
                    if own[j] != own[i - a] and (sets[i] is None or similar(sets[i], sets[a + j], percent)):
                        found.append((node[i], node[a + j]))
                        own[own == own[j]] = own[i - a]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Most groups hold a few rows, so many of them share a call; two blocks of a large one have a call to themselves.
    pair, packs = F.xxhash64("bucket", "step", "low", "high"), F.lit(most_rows // 2000 + 1)
    return dealt.groupBy(F.when(F.col("blocks") > 2, pair).otherwise(F.pmod(pair, packs))).applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets share at least ``percent``
    hundredths of their union; component_id is the smallest id reachable over
    links, and the row with that id is kept.  Texts that are null or hold no word
    link with nothing and stay.  Texts with equal sets are linked, repeated rows
    share their result, and an empty table gives an empty one.  Other columns
    are ignored.
    """
    return grouped_documents(docs, key, text, words, percent).drop("root", "print")


def grouped_documents(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """The result of ``near_copies`` with each row's root, which tells its group, and print, a hash of its text."""
    signed = store_table(sign_documents(docs, key, text, words), "minima")
    some = signed.filter("n_shingles > 0")
    members = some.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    roots = near_groups(docs, some, key, text, words, percent)
    members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = members.join(least, "root").select("node", "root", "component_id")
    found = signed.select("doc_id", "n_shingles", "print", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    found = found.join(components, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "root", "print")


def near_groups(docs: DataFrame, signed: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """(node, root) for every distinct set that shares a band with another one."""
    nodes = signed.dropDuplicates(["node"])
    bands = F.expr(f"transform(sequence(0, {MINIMA // BAND - 1}), i -> xxhash64(i, substring(minima, i * {4 * BAND} + 1, {4 * BAND})))")
    placed = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    placed = store_table(placed.join(shared, "bucket"), "bands")

    # A document in many large groups is the likely origin of their copies, so it leads first.
    weight = placed.groupBy("node").agg(F.sum("members").alias("weight"))
    wanted = nodes.select("node", "doc_id").join(weight, "node", "left_semi").select("doc_id").distinct().hint("merge")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted, F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
    sets = store_table(shingle_sets(texts, "text", words).join(weight, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")

    roots = store_table(weight.select("node", "weight", F.col("node").alias("root")), "roots")
    turn, settled = 0, 1.0
    while settled > 0.02:
        rows = placed.select("bucket", "node").join(roots, "node")
        lead = F.col("weight") if turn == 0 else F.xxhash64("node", F.lit(turn))
        groups = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("node", lead).alias("leader"))
        # A leader's weight counts its followers once for each band they share.
        blocks = F.floor(F.col("weight") / (MINIMA // BAND * BLOCK)) + 1
        leaders = roots.select(F.col("node").alias("leader"), F.col("root").alias("leader_root"), lead.alias("lead"), blocks.alias("blocks"))
        groups = groups.filter("low <> high").join(leaders, "leader").select("bucket", "leader", "leader_root", "lead", "blocks")
        best = F.max_by(F.struct(F.col("leader").alias("b"), "blocks"), F.when(F.col("root") != F.col("leader_root"), F.col("lead")))
        pairs = rows.join(groups, "bucket").groupBy(F.col("node").alias("a")).agg(best.alias("best")).select("a", "best.*")
        pairs = store_table(pairs.filter("b is not null"), "pairs")
        found = store_table(confirmed(pairs, sets, percent), "links")
        tried = pairs.count()
        settled = found.count() / tried if tried else 0.0
        roots = joined_roots(roots, found) if settled else roots
        turn += 1
    rows = placed.select("bucket", "node").join(roots, "node")
    several = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    signs = nodes.select("node", F.col("n_shingles").alias("size"), "minima")
    rows = rows.join(several, "bucket", "left_semi").join(signs, "node").withColumn("shingles", F.lit(None).cast("array<long>"))
    rows = rows.withColumn("load", F.lit(BLOCK_SHINGLES // BLOCK))
    clusters = connected_components(store_table(links_between_roots(rows, percent, placed.count()), "possible-links"))
    # A component comes along whole: any of its members may have the link.
    clusters = clusters.toDF("node", "bucket").join(roots, "node").select("bucket", "root").distinct()
    clusters = connected_components(store_table(clusters.toDF("a", "b"), "clusters")).toDF("root", "bucket")
    rows = roots.join(clusters, "root").join(signs, "node").join(sets, "node")
    rows = rows.withColumn("load", F.greatest(F.lit(BLOCK_SHINGLES // BLOCK), "size"))
    found = store_table(links_between_roots(rows, percent, roots.count()), "links")
    return joined_roots(roots, found).select("node", "root")


def joined_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after the components at both ends of each link became one."""
    end = roots.select("node", "root")
    between = links.join(end.toDF("a", "root_a"), "a").join(end.toDF("b", "root_b"), "b")
    merged = component_stars(between.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    merged = merged.toDF("root", "new_root")
    roots = roots.join(merged, "root", "left").select("node", "weight", F.coalesce("new_root", "root").alias("root"))
    return store_table(roots, "roots")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of near copies, also where rows share an id; all columns stay.

    Of a group the row with the smallest id stays.  Texts that are null or hold no word are
    no copies and all stay, repeated rows become one, and an empty table stays empty.
    """
    found = grouped_documents(docs, key, text, words, percent).filter("kept")
    return one_row_each(docs, found, "root", "n_shingles", key, text)
