"""Token counts and byte-level BPE against the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece
import tiktoken

from hydroweek.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents, read_ranks
from hydroweek.llm.token_counts import CACHE_SCHEMA, count_tokens

TEXTS = ["The weather in Østfold wasn't mild.", "", None, "  two  spaces \n\n and a\ttab ", "aaaaaaaaaaaaaaaaa" * 40,
         "naïve 中文字 🙂🙂 １２ 123456 \x1c\x85　x", "<s> <|endoftext|> ▁▁ <0x0A>", "The weather in Østfold wasn't mild."]
# The same id twice, and a null one.
IDS = [1, 2, 3, 4, 5, 6, None, 1]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in zip(IDS, TEXTS)],
                                 "doc_id long, text string, content string, copy int")


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pieces():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def in_order(rows):
    return sorted(rows, key=repr)


def test_counts_equal_those_of_the_library(docs, model, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in zip(IDS, TEXTS)]
    got = [tuple(row) for row in count_tokens(docs, model, f"{tmp_path}/cache").collect()]
    assert in_order(got) == in_order(want)


def test_only_texts_without_a_stored_count_are_encoded(spark, docs, model, tmp_path):
    cache = f"{tmp_path}/cache"
    count_tokens(docs.limit(2), model, cache).collect()
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    assert stored.count() == 2
    # A wrong count, planted to see that it is taken from the cache.
    digest = hashlib.sha256(b"planted").hexdigest()
    spark.createDataFrame([(hashlib.sha256(model).hexdigest(), digest, 77)], CACHE_SCHEMA).write.mode("append").parquet(cache)
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(9, "planted")], "doc_id long, text string"))
    counts = {row.doc_id: row.n_tokens for row in count_tokens(more, model, cache).collect()}
    assert counts[9] == 77
    assert spark.read.parquet(cache).count() == 1 + len({t or "" for t in TEXTS})


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, docs, pieces):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={piece: i for i, piece in enumerate(pieces)})
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in zip(IDS, TEXTS)]
    apart = decode_documents(encode_documents(docs, pieces), pieces)
    at_once = encode_documents(docs, pieces, decoded=True)
    for found in (apart, at_once):
        assert in_order((r.doc_id, r.token_ids, bytes(r.decoded)) for r in found.collect()) == in_order(want)


def test_empty_table(docs, model, pieces, tmp_path):
    assert count_tokens(docs.limit(0), model, f"{tmp_path}/cache").count() == 0
    assert encode_documents(docs.limit(0), pieces, decoded=True).count() == 0
