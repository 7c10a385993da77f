"""Exact duplicates by an exchange of compressed fingerprints.

Each partition sends its sorted fingerprints, Golomb-coded, to the tasks that
own their ranges, and receives bitmaps of those that occur elsewhere too.  Only
the texts of these suspects are shuffled and compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubreach.llm.exchange import Fingerprints, answer_messages
from hubreach.llm.ranking import unused_name
from hubreach.llm.text import SPACES
from hubreach.plans.workspace import store_table

MARK_BITS = 48
"""Bits of a fingerprint in the exchange; a chance match only costs a comparison."""


def text_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: id, code points of the text, digest without white space, partition and fingerprint."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), SPACES, "")
    digests = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(plain, 256).alias("digest"),
        F.spark_partition_id().cast("long").alias("part"),
        F.xxhash64(text).alias("print"),
    )
    digests = store_table(digests, "text-digests")
    return digests.withColumn("mark", F.conv(F.substring("digest", 1, MARK_BITS // 4), 16, 10).cast("long"))


def repeated_digests(digests: DataFrame) -> DataFrame:
    """The digests whose fingerprints occur more than once, found by the exchange."""
    owners = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        marks = Fingerprints(rows["mark"].to_numpy().astype(np.uint64), MARK_BITS, owners)
        return pd.DataFrame([(rows["part"].iloc[0], *m) for m in marks.messages()], columns=["sender", "owner", "code", "bits"])

    def suspects(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        marks = Fingerprints(rows["mark"].to_numpy().astype(np.uint64), MARK_BITS, owners)
        return rows.loc[marks.repeated(zip(answers["owner"], answers["bits"])), ["doc_id", "digest"]]

    sent = digests.select("part", "mark").groupBy("part").applyInPandas(send, "sender long, owner int, code binary, bits binary")
    rows = digests.select("part", "mark", "doc_id", "digest").groupBy("part")
    kind = digests.schema["doc_id"].dataType.simpleString()
    return rows.cogroup(answer_messages(sent).groupBy("sender")).applyInPandas(suspects, f"doc_id {kind}, digest string")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without their white space.  Of equal
    texts the longest original stays, then the smallest id; keep_id names it.
    Null counts as an empty text, and all empty texts are equal.  Rows that
    repeat an id are separate members of their group, and all rows of the id that
    stays are kept.  An empty table gives an empty result; other columns are ignored.
    """
    return compared_texts(docs, text_digests(docs, key, text), key, text).drop("n_chars", "print")


def compared_texts(docs: DataFrame, digests: DataFrame, key: str, text: str) -> DataFrame:
    """The result of ``exact_copies`` with each row's n_chars and print, a hash of its text as it is."""
    # Merged, never broadcast: the suspects grow with the corpus.
    suspects = store_table(repeated_digests(digests), "suspects")
    plain = F.translate(F.coalesce(F.col(f"docs.{text}"), F.lit("")), SPACES, "")
    texts = docs.select(key, text).alias("docs").join(
        suspects.select("doc_id").distinct().hint("merge").alias("suspects"), F.col(f"docs.{key}").eqNullSafe(F.col("suspects.doc_id")), "left_semi"
    )
    # Grouping by the text itself is the comparison; copies meet already in each task.
    texts = texts.select(F.sha2(plain, 256).alias("digest"), plain.alias("plain")).groupBy("digest", "plain").count()
    equal = texts.groupBy("digest").agg(F.count("*").alias("texts"))
    differ = F.raise_error(F.concat(F.lit("different texts have the digest "), F.col("digest")))
    equal = equal.filter(F.when(F.col("texts") == 1, F.lit(True)).otherwise(differ.cast("boolean")))
    groups = (
        digests.groupBy("digest")
        .agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"), F.count("*").alias("size"))
        .join(equal, "digest", "left_semi")
    )
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("doc_id").eqNullSafe(F.col("best.doc_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "n_chars",
        "print",
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each text, also where rows share an id; all columns stay.

    Null and blank texts are equal, so one row of them stays; of other equal texts the longest
    original does, then the smallest id.  An empty table stays empty.
    """
    found = compared_texts(docs, text_digests(docs, key, text), key, text).filter("kept")
    return one_row_each(docs, found, "text_sha256", "n_chars", key, text)


def one_row_each(docs: DataFrame, found: DataFrame, group: str, size: str, key: str, text: str) -> DataFrame:
    """One row of ``docs`` for each ``group`` of ``found``, and all rows without a group.

    ``found`` has the doc_id and print of the rows that may stay; of several in a group
    the one of the largest ``size`` does.
    """
    best = F.min(F.struct((-F.col(size)).alias("order"), "doc_id", "print")).alias("best")
    alone = F.when(F.col(group).isNull(), F.xxhash64("doc_id", "print"))
    # Ids rarely repeat, so nearly all groups have one row here.
    kept = found.groupBy(group, alone.alias("alone")).agg(best, F.count(group).alias("rows")).select("best.doc_id", "best.print", "rows")
    kept = store_table(kept.toDF("id", "print", "rows"), "kept-rows")
    same = F.col(f"docs.{key}").eqNullSafe(F.col("kept.id")) & (F.xxhash64(f"docs.{text}") == F.col("kept.print"))
    single = docs.alias("docs").join(kept.filter("rows <= 1").alias("kept"), same, "left_semi")
    several = store_table(kept.filter("rows > 1"), "repeated-rows")
    if several.isEmpty():
        return single
    mark = unused_name(docs, "_print")
    repeated = docs.alias("docs").join(several.alias("kept"), same, "left_semi").withColumn(mark, F.xxhash64(text))
    return single.unionByName(repeated.dropDuplicates([key, mark]).drop(mark))
