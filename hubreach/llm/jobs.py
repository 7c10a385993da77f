"""The operators applied to the tables of a corpus folder.

Each job takes ``(spark, corpus_dir)``, where the folder holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet, works on the whole table and
returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubreach.llm.exact_copies import exact_copies
from hubreach.llm.filter_audit import audit_filters, failure_cells, text_failures
from hubreach.llm.language_id import count_contexts, tell_languages
from hubreach.llm.language_model import score_quality
from hubreach.llm.mixing import mix_sources, word_count
from hubreach.llm.near_copies import near_copies
from hubreach.llm.near_vectors import near_vectors
from hubreach.llm.packing import pack_documents
from hubreach.llm.page_text import extract_pages
from hubreach.llm.phrases import collocations
from hubreach.llm.repeated_passages import passage_digests
from hubreach.llm.toxicity import score_toxicity
from hubreach.llm.warc import archived_pages
from hubreach.plans.workspace import store_table


def corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weight."""
    docs = corpus_table(spark, corpus_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(store_table(docs, "sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def exact_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Which documents have equal text apart from white space, and which one of them stays."""
    return exact_copies(corpus_table(spark, corpus_dir, "documents"))


def near_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_copies(corpus_table(spark, corpus_dir, "documents"), words=3, percent=85)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Probability that each document is poor or toxic, and whether it is kept."""
    scored = scored_documents(corpus_table(spark, corpus_dir, "documents"), corpus_table(spark, corpus_dir, "labels"))
    return scored.select("doc_id", "p_poor", "p_toxic", (~F.col("rejected")).alias("kept"))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` scored by the chain of the labelled categories: poor quality, then toxic."""
    return score_toxicity(docs, labels, {"poor": 1 - F.col("quality"), "toxic": F.col("toxic")}, decisive="toxic")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, corpus_dir, "documents"), default_tokenizer())


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What each document loses when passages of 200 bytes that occur more than once go."""
    return passage_digests(corpus_table(spark, corpus_dir, "documents"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts, footers and markup."""
    return extract_pages(corpus_table(spark, corpus_dir, "pages"))


def page_archives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every page written to WARC archives, repeated payloads as revisits, and read back."""
    return archived_pages(corpus_table(spark, corpus_dir, "pages"))


def near_vector_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is at least 0.95."""
    return near_vectors(corpus_table(spark, corpus_dir, "embeddings"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's perplexity under a model of the texts labelled good, and whether it is kept."""
    trusted = corpus_table(spark, corpus_dir, "labels").filter("quality = 1").select("doc_id")
    return score_quality(corpus_table(spark, corpus_dir, "documents"), trusted)


def filter_audit(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What each of five filters removes from each language, for every order of applying them."""
    docs = corpus_table(spark, corpus_dir, "documents")
    return audit_filters(failure_cells(docs, corpus_table(spark, corpus_dir, "labels"), text_failures(F.col("text"))))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = corpus_table(spark, corpus_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    counts = count_contexts(docs.filter("not held_out").dropna(subset=["text", "lang"]))
    return tell_languages(docs, counts).select("doc_id", "held_out", "lang_pred", "score")


def phrases(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(corpus_table(spark, corpus_dir, "documents"))
