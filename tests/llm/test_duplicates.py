"""Repeated passages, near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hydroweek.llm.components import component_roots
from hydroweek.llm.decontamination import benchmark_hits, words_of
from hydroweek.llm.passages import Bitmap, SuffixIndex, remove_repeats
from hydroweek.llm.simhash import close_fingerprints, fingerprint, near_duplicates


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Random texts that share passages, copies with changed words, and odd ones."""
    pick = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(300)]
    passages = [" ".join(pick.choices(words, k=30)) for _ in range(4)]
    texts = [" ".join([*pick.choices(words, k=pick.randint(0, 60)), pick.choice(passages), *pick.choices(words, k=20)])
             for _ in range(40)]
    for text in texts[:8]:
        changed = text.split()
        changed[pick.randrange(len(changed))] = "changed"
        texts += [text, " ".join(changed)]
    texts += ["", None, " \n", "a" * 400, "ab" * 200, "short"]
    ids = pick.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def brute_force_removal(rows, length):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            passage = data[i:i + length]
            if passage in seen:
                covered[i:i + length] = True
            seen.add(passage)
        kept[doc_id] = np.frombuffer(data, np.uint8)[~covered].tobytes()
    return kept


@pytest.mark.parametrize("options", [{}, {"crowd": 1, "batches": 4}, {"length": 50, "suffix": 10}])
def test_repeated_passages(spark, options):
    rows = made_up_texts(1)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, spans string")
    got = {row.doc_id: bytes(row.kept) for row in remove_repeats(docs, **options).collect()}
    assert got == brute_force_removal(rows, options.get("length", 100))


def test_bitmaps_stay_sparse_and_change_no_result(spark, monkeypatch):
    monkeypatch.setattr("hydroweek.llm.passages.BITMAP_WORDS", 4)
    hashes = np.random.default_rng(1).integers(-1 << 63, 1 << 63, 60)
    found = Bitmap.of(spark.createDataFrame([(int(h),) for h in hashes], "h long"))
    assert len(found) == 4
    assert all(np.bitwise_count(one.words).sum() < 0.15 * 64 * len(one.words) for one in found)
    assert (sum(one.holds(hashes.view(np.uint64)).astype(int) for one in found) == 1).all()
    rows = made_up_texts(7)[:30]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: bytes(row.kept) for row in remove_repeats(docs).collect()} == brute_force_removal(rows, 100)


def test_a_text_longer_than_a_piece(spark, monkeypatch):
    monkeypatch.setattr("hydroweek.llm.passages.PIECE", 300)
    rows = made_up_texts(8)[:20]
    rows.append((5000, " ".join(text or "" for _, text in rows)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: bytes(row.kept) for row in remove_repeats(docs).collect()} == brute_force_removal(rows, 100)


def test_rows_with_one_id_do_not_remove_each_other(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short"), (2, text)], "doc_id long, text string")
    kept = sorted((row.doc_id or 0, len(row.kept)) for row in remove_repeats(docs).collect())
    assert kept == [(0, 5), (1, len(text)), (1, len(text)), (2, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_equal_levels_of_the_suffix_index_are_merged(spark):
    index = SuffixIndex(spark)
    for i in range(4):
        text = " ".join(f"batch{i}word{k}" for k in range(200))
        index.add(spark.createDataFrame([(i, text.encode())], "doc_id long, text binary")).collect()
    index.merge_equal()
    assert len(index.levels) < 4


def test_removal_merges_levels_of_the_suffix_index(spark, monkeypatch):
    stored, store = [], SuffixIndex._store
    monkeypatch.setattr(SuffixIndex, "_store", lambda index, rows: stored.append(store(index, rows)) or stored[-1])
    rows = made_up_texts(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: bytes(row.kept) for row in remove_repeats(docs).collect()} == brute_force_removal(rows, 100)
    assert len(stored) > 4  # four batches and what was merged


def groups_by_brute_force(rows, shingle_words, max_bits):
    marks = {doc_id: fingerprint(text or "", shingle_words) for doc_id, text in rows}
    group = {}
    for first in sorted(marks):
        waiting = [first] if first not in group else []
        while waiting:
            one = waiting.pop()
            group[one] = first
            waiting += [other for other in marks if other not in group
                        and ((marks[one] ^ marks[other]) & (1 << 64) - 1).bit_count() <= max_bits]
    return group


def test_near_duplicates(spark):
    rows = made_up_texts(2)
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, fingerprint int")
    got = {row.doc_id: row.component_id for row in near_duplicates(docs).collect()}
    assert got == groups_by_brute_force(rows, 4, 4)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_shingles_are_hashed_as_spark_hashes_them(spark):
    text = "Some FOUR word\ttext"
    want = spark.sql("select xxhash64('some four word text')").first()[0]
    assert fingerprint(text, 4) == want
    assert fingerprint(" \n", 4) == 0


def test_dense_groups_of_fingerprints_stay_connected(spark, monkeypatch):
    monkeypatch.setattr("hydroweek.llm.simhash.MEETING", 7)
    pick = random.Random(3)
    centre = pick.getrandbits(62)
    values = sorted({centre ^ (1 << pick.randrange(20)) ^ (1 << pick.randrange(20)) for _ in range(150)})
    links = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4)
    assert len({row.root for row in component_roots(links).collect()}) == 1
    assert component_roots(links).count() == len(values) - 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301), (400, 400)], "a long, b long")
    roots = {row.node: row.root for row in component_roots(links).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {301: 300}


def test_benchmark_hits(spark, monkeypatch):
    rows = made_up_texts(4)
    items = [("long", rows[0][1]), ("part", " ".join(rows[1][1].upper().split()[3:18])), ("short", "Word1, word2!"),
             ("none", "?!"), ("null", None)]
    docs = spark.createDataFrame([*((*row, 0) for row in rows), (2000, "so word1; WORD2 it", 0)],
                                 "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {tuple(words_of(text or "")[i:i + 10]): [] for _, text in items
               for i in range(max(len(words_of(text or "")) - 10, 0) + 1)}
    windows.pop((), None)
    want = {}
    for row in docs.collect():
        words = words_of(row.text or "")
        want[row.doc_id] = {p for w in windows for i in range(len(words) - len(w) + 1)
                            if tuple(words[i:i + len(w)]) == w for p in range(i, i + len(w))}
    assert want[2000] == {1, 2}
    for sent in (64 << 20, 4000):  # all windows in one set, and in several
        monkeypatch.setattr("hydroweek.llm.decontamination.SENT_BYTES", sent)
        found = benchmark_hits(docs, benchmark).collect()
        assert {r.doc_id: {p for s in r.hits for p in range(s["first"], s["last"] + 1)} for r in found} == want
        assert {r.doc_id: r.item_ids for r in found}[2000] == ["short"]
    assert benchmark_hits(docs, benchmark.limit(0)).filter("size(hits) > 0").count() == 0
