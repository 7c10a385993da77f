"""Source mixing and packing: exact totals, round trips and small hand-made cases."""

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_rows import DOCS, WORD, odd_corpus
from hubreach.llm.mixing import mix_sources, source_targets, word_count
from hubreach.llm.packing import pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_targets_share_the_excess_by_weight(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in source_targets(sources, 1.5, 2.0).collect()}
    # 315 words: a stops at 20; b and c share the other 295 two to one.
    assert {k: round(v * 3) for k, v in found.items()} == {"a": 60, "b": 590, "c": 295}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = odd_corpus()
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", word_count("text"))
    mixed = mix_sources(docs).collect()
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    taken, largest = defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    targets = {r.source: r.target for r in mixed}
    assert len(mixed) == len(rows) and abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * largest[source]
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs).collect()))


def check_packing(rows, pieces, window):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t, *_ in rows}
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        covered[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    times = defaultdict(int)
    for i, *_ in rows:
        times[i] += 1
    for i, spans in covered.items():
        count = np.zeros(len(ids[i]), int)
        for start, length in spans:
            count[start : start + length] += 1
        assert (count == times[i]).all()
    assert covered.keys() == ids.keys()
    padding = 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= window
        padding += window - end if end & end - 1 else 0
    return padding / sum(len(ids[i]) for i, *_ in rows)


def test_packing_covers_every_token_once(spark):
    rows = odd_corpus()
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), TOKENIZER)
    assert check_packing(rows, pieces.collect(), 2048) < 0.02
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), TOKENIZER, window=64)
    assert check_packing(rows, pieces.collect(), 64) < 0.25


def test_packing_equal_lengths_that_fill_no_window(spark):
    rows = [(i, "the " * 1400, "en", "a", 0) for i in range(37)]
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), TOKENIZER).collect()
    assert check_packing(rows, pieces, 2048) == 0


def test_reserved_strings_keep_their_id_and_empty_tables_stay_empty(spark):
    rows = [(1, "a<|endoftext|>b", "en", "a", 0)]
    assert check_packing(rows, pack_documents(spark.createDataFrame(rows, DOCS), TOKENIZER).collect(), 2048) == 0
    empty = spark.createDataFrame([], DOCS)
    assert pack_documents(empty, TOKENIZER).collect() == []
    assert mix_sources(empty.withColumn("size", F.lit(1))).collect() == []
