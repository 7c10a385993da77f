"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then all but one of each group of near
copies; the sources are mixed to their target weights and packed into sequences.
Each stage works on what the one before kept and is written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubreach.llm.exact_copies import drop_exact_copies
from hubreach.llm.jobs import corpus_table, default_tokenizer, scored_documents
from hubreach.llm.mixing import mix_sources, word_count
from hubreach.llm.near_copies import drop_near_copies
from hubreach.llm.packing import pack_documents
from hubreach.plans.workspace import store_table


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents that the toxicity chain doesn't reject."""
    scored = scored_documents(docs, corpus_table(spark, corpus_dir, "labels"))
    return scored.filter("not rejected").select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, one row for each time."""
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("document"))
    mixed = mix_sources(rows).filter("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder; returns the packed pieces."""
    docs = corpus_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, corpus_dir), name.replace(" ", "-"))
    return docs
