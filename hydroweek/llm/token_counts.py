"""Token counts of documents, kept in a digest cache.

The cache is a Parquet table of (tokenizer digest, content digest, token count). A run
joins the digests of its documents to the stored counts, encodes one copy of each text
that has none, and appends the new counts. A run that stops leaves at worst counts that
the next run finds, or that are stored twice and read once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.jobs.store import path_exists
from hydroweek.llm.batches import documents_of, new_folder, per_key, text_slices
from hydroweek.sources.tables import read_table

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"
# Spaces and what follows them; a space is never merged into the piece before it.
STRETCH = re.compile(" *[^ ]+| +")
REMEMBERED = 500_000


class TokenCounter:
    """Counts the tokens of texts as SentencePiece gives them, without begin or end tokens.

    Where no piece of the vocabulary runs from another character into a space and texts
    are not rewritten before they are encoded, a text has as many tokens as its stretches
    between such places. Stretches recur, so their counts are remembered. For any other
    model whole texts are encoded.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        probe = " a  ﬁ ½\t  Å \n"
        self.by_stretch = (self.model.normalize(probe) == "▁" + probe.replace(" ", "▁")
                           and not any(re.search("[^▁]▁", piece) for piece in pieces))
        self.seen = {" ": len(self.model.encode("a ")) - len(self.model.encode("a"))}

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_stretch:
            return [len(ids) for ids in self.model.encode(texts, num_threads=1)]
        # Encoding puts a space before a text; here it is part of the first stretch.
        stretches = [STRETCH.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        if len(self.seen) > REMEMBERED:
            self.seen = {" ": self.seen[" "]}
        new = list(set().union(*stretches).difference(self.seen))
        if new:
            self.seen.update(zip(new, map(len, self.model.encode([s[1:] for s in new], num_threads=1))))
        return [sum(map(self.seen.__getitem__, found)) for found in stretches]


@lru_cache(maxsize=1)
def worker_counter(model: bytes) -> TokenCounter:
    """The counter of a Python worker, which runs many tasks one after another."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: bytes, cache_dir: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document, by way of the cache.

    A null text counts as an empty one and has no tokens. The content digest is that of
    the text as it is, for the tokenizer tells apart case, spaces and all other characters.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(model).hexdigest()
    texts = documents_of(docs).withColumn("content", F.sha2(F.col("text").cast("binary"), 256))
    keys = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))

    def stored_counts() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).filter(F.col("tokenizer") == tokenizer)
        return per_key(cache, "content", F.max("n_tokens").alias("n_tokens"))

    # One copy of each text is encoded. Copies are told apart by small keys, and only then
    # are texts moved, each by its own key, so that a text with very many copies is no burden.
    copy = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("copy")
    missing = keys.groupBy("content").agg(F.min(copy).alias("copy"))
    if path_exists(spark, cache_dir):
        missing = missing.join(stored_counts(), "content", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(model)
        for part in text_slices(batches):
            counts = counter.count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([tokenizer] * len(counts)), part.column("content"), pa.array(counts, pa.int64())],
                ["tokenizer", "content", "n_tokens"])

    (texts.select("content", copy, "text").join(missing.hint("shuffle_hash"), ["content", "copy"], "left_semi")
     .select("content", "text").mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache_dir))
    return keys.join(stored_counts(), "content", "left").select("doc_id", "n_bytes", "n_tokens")


def run_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     cache_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of ``limit`` tokens.

    Without a ``cache_dir`` the run starts with an empty cache of its own.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    counts = count_tokens(read_table(spark, data_dir, "documents"), model,
                          cache_dir or new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
