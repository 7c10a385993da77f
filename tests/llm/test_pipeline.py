"""The whole chain over small corpora with odd rows, stage by stage and in one run."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_rows import DOCS, WORD, odd_corpus


def store_corpus(spark, folder, rows, labels):
    """Documents with extra columns whose names operators might use themselves."""
    docs = spark.createDataFrame(rows, DOCS).withColumns({name: F.lit(7) for name in ("_id", "_at", "_size", "target", "print")})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_one_row_of_each_text(spark, scratch):
    rows = odd_corpus()
    store_corpus(spark, scratch, rows, [])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept.append(stage(spark, kept[-1], scratch))
        assert kept[-1].columns == docs.columns
    plain = lambda text: "".join(WORD.findall(text or ""))
    assert kept[1].count() == len(rows)
    distinct = [plain(r.text) for r in kept[2].collect()]
    assert sorted(distinct) == sorted({plain(r[1]) for r in rows})
    alone = [r.doc_id for r in kept[3].collect()]
    assert len(alone) == len(set(alone)) < len(distinct)
    taken = Counter(r.doc_id for r in kept[4].collect())
    assert set(taken) <= set(alone) and max(taken.values()) == 2


def test_a_run_packs_what_is_left(spark, scratch):
    """The insults are made up for the test."""
    rows = odd_corpus()
    bad = [(10_000 + i, f"{r[1]} you vile wretched fool", "en", "a", 0) for i, r in enumerate(rows[:40])]
    labels = [(r[0], 1, 0) for r in rows[:60]] + [(r[0], 0, 1) for r in bad]
    store_corpus(spark, scratch, [*rows, *bad], sorted(set(labels)))
    pieces = corpus_pipeline.run(spark, scratch).collect()
    found = {p.doc_id for p in pieces}
    assert len(found & {r[0] for r in bad}) <= 2 and len(found & {r[0] for r in rows}) > 40
    tokens = Counter()
    for p in pieces:
        tokens[p.doc_id] += p.length
    assert all(tokens[p.doc_id] % p.doc_tokens == 0 for p in pieces)


def test_an_empty_corpus(spark, scratch):
    store_corpus(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
