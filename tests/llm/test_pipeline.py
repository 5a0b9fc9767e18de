"""The corpus pipeline on a small folder, with odd rows and columns named like the operators' own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hydroweek.llm.batches import stored

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "lang_pred string, first int, hits int, item_ids int, secrets int, redacted int, column_1 int")


@pytest.fixture
def folder(spark, tmp_path):
    pick = random.Random(8)
    english = "the weather of this valley was often mild and people walked there with their dogs before noon".split()
    german = "das wetter in diesem tal war oft mild und die leute gingen dort vor mittag mit ihren hunden".split()
    texts = [" ".join(pick.choices(words, k=80)) for words in (english, german) * 10]
    leaked = texts[0]
    rows = [(i, text, "de" if i % 2 else "en") for i, text in enumerate(texts)]
    # A copy, a made-up credential, texts without letters, and a row that occurs twice.
    rows += [(100, texts[3], None), (101, texts[4][::2] + " " + texts[6] + " password: hunter22x", "en"), (102, "", "en"),
             (103, None, None), (104, "12 34", "en"), rows[5]]
    path = str(tmp_path / "data")
    spark.createDataFrame([(i, t, lang, "s", len(t or ""), "x", 1, 2, 3, 4, 5, 6) for i, t, lang in rows],
                          SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("leak", leaked)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, folder), name)
        assert after.schema.names == docs.schema.names
        docs, kept[name] = after, {row.doc_id: row for row in after.collect()}
    assert set(range(20)) | {100, 101} == set(kept["language_id"])
    assert kept["language_id"][100].lang == "de"
    assert set(kept["near_duplicates"]) == set(range(20)) | {101}
    assert set(kept["decontamination"]) == set(range(1, 20)) | {101}
    redacted = kept["secrets"][101]
    assert "hunter22x" not in redacted.text and redacted.n_chars == len(redacted.text) and redacted.secrets == 4


def test_documents_without_any_language_are_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, docs, folder).collect()
    assert {(row.doc_id, row.lang) for row in kept} == {(i, None) for i in (*range(20), 100, 101)}


def test_short_benchmark_items_are_cut_out_of_documents(spark, tmp_path):
    words = [f"word{i}" for i in range(12)]
    texts = ["Oh yes, é: TRUE or  false!", "true or not", " ".join(["so", *words[:10]]), " ".join(words[:9]), "yes"]
    docs = spark.createDataFrame([(i, t, len(t), i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, hits int")
    items = [("a", "Yes."), ("b", "true or false"), ("c", " ".join(words)), ("d", None), ("e", "?")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = sorted(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect())
    want = {0: "Oh , é:    !", 1: texts[1], 3: texts[3], 4: ""}
    assert [tuple(row) for row in kept] == [(i, t, len(t), i) for i, t in want.items()]


def test_run_gives_token_ids_that_decode_to_the_kept_texts(spark, folder):
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == set(range(1, 20)) | {101}
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert bytes(found[7].decoded).decode() == texts[7] and found[7].n_tokens == len(found[7].token_ids)


def test_empty_documents(spark, folder, tmp_path):
    path = str(tmp_path / "empty")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
