"""Exact deduplication: documents with equal texts are grouped and one of each group is kept.

Texts are grouped by a 128-bit hash. Groups of several documents are then compared byte by
byte, and texts that merely share a hash are told apart. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import per_key, stored
from hydroweek.sources.tables import read_table

KEEP = {"smallest": F.min, "largest": F.max}


def exact_duplicates(docs: DataFrame, keep: str = "smallest",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Of the documents with one text, the one with the smallest (or largest) id is kept. A null
    text equals an empty one. ``group_size`` counts rows. Rows that share an id and a text are
    kept or dropped together. A null id is only kept in a group without any other.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", content.alias("content"), content_hash(content).alias("hash"))
    groups = stored(texts.groupBy("hash").agg(KEEP[keep]("doc_id").alias("keep_id"),
                                              F.count("*").alias("group_size")), "text-groups")
    # A group holds one text only if its smallest and its largest are the same bytes. Both are
    # found within each task first, so that a text with very many copies is never gathered.
    copies = texts.select("hash", "content").join(groups.filter("group_size > 1").select("hash"), "hash", "left_semi")
    mixed = stored(per_key(copies, "hash", F.min("content").alias("first"), F.max("content").alias("last"))
                   .filter("first != last").select("hash"), "mixed-groups")
    rows = texts.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    found = rows.join(groups, "hash")
    if not mixed.isEmpty():
        apart = texts.join(mixed, "hash", "left_semi")
        classes = stored(apart.groupBy("hash", "content").agg(KEEP[keep]("doc_id").alias("keep_id"),
                                                              F.count("*").alias("group_size")), "text-classes")
        found = found.join(mixed, "hash", "left_anti").unionByName(
            apart.withColumn("text_sha256", F.sha2("content", 256)).join(classes, ["hash", "content"]).drop("content"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document; the document with the largest id is kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


# Texts are compared in full here, without hashes.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
