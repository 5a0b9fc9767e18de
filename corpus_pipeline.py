"""Turns a documents table into token ids for language-model training.

``run(spark, data_dir)`` applies the STAGES in order. Each takes the session, the documents
that are left and the data folder; its result is stored and read again by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import stored
from hydroweek.llm.byte_bpe import encode_documents, read_ranks
from hydroweek.llm.decontamination import remove_benchmark
from hydroweek.llm.languages import UNKNOWN, learn_languages, predict_languages
from hydroweek.llm.secrets import scan_secrets
from hydroweek.llm.simhash import near_duplicates
from hydroweek.sources.tables import read_table


def numbered(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """The documents with all columns but ``doc_id`` and ``text`` named by number, and those names.

    So no column of the documents can clash with one that an operator adds.
    """
    names = [name if name in ("doc_id", "text") else f"column_{i}" for i, name in enumerate(docs.columns)]
    return docs.toDF(*names), [name for name in names if name != "doc_id"]


def renamed_as(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``found``, whose columns are those of ``numbered(docs)`` and more, as a table like ``docs``."""
    return found.select(numbered(docs)[0].columns).toDF(*docs.columns)


def with_sizes(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``renamed_as(docs, found)`` with the numbers of characters of changed texts."""
    return renamed_as(docs, found).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and names the language of those that have none named.

    It stays null if no document tells its language, for then there is nothing to learn from.
    """
    rows, others = numbered(docs)
    lang = rows.columns[docs.columns.index("lang")]
    found = (predict_languages(rows, learn_languages(docs), others)
             .filter((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")))
    return renamed_as(docs, found.withColumn(lang, F.coalesce(lang, F.nullif("lang_pred", F.lit(UNKNOWN)))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that share an id count as one document: they stay or go together.
    """
    rows, _ = numbered(docs)
    first = (near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("first")).distinct())
    return renamed_as(docs, rows.join(first.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("first")),
                                      "left_semi"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark and cuts its short items out of the others."""
    rows, others = numbered(docs)
    return with_sizes(docs, remove_benchmark(rows, read_table(spark, data_dir, "benchmark"), carry=others))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    rows, others = numbered(docs)
    return with_sizes(docs, scan_secrets(rows, carry=others).withColumn("text", F.col("redacted")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and their number, with the bytes that they decode to."""
    pieces = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_documents(docs, pieces, decoded=True).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
