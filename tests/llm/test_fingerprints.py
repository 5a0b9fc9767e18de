"""Fingerprints and quality ratios against plain counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import xxhash

from hydroweek.llm.quality_rules import log_ratios, measure
from hydroweek.llm.simhash import fingerprint


@pytest.mark.parametrize("text", ["One two THREE", "a b c d e f a b c d", "é x\ty\nz É z", "word " * 9, "A1 b2 c3 d4 e5 f6 g7"])
def test_fingerprint_bits_are_majorities(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text)
    words = lower.split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) & (1 << 64) - 1 == want


def test_log_ratios_compare_two_smoothed_multinomials(spark):
    buckets = 16
    target, raw = ["good words here", "good"], ["bad words there good", "", "bad bad"]

    def grams(texts):
        found = Counter()
        for text in texts:
            words = text.split()
            for gram in [*((w,) for w in words), *zip(words, words[1:])]:
                hashes = ", ".join(f"xxhash64('{w}')" for w in gram)
                key = hashes if len(gram) == 1 else f"xxhash64({hashes})"
                found[spark.sql(f"select pmod({key}, {buckets})").first()[0]] += 1
        return found

    good, all_ = grams(target), grams(raw)
    want = [math.log((good[b] + 1) / (good.total() + buckets)) - math.log((all_[b] + 1) / (all_.total() + buckets))
            for b in range(buckets)]
    tables = [spark.createDataFrame([(text,) for text in texts], "text string") for texts in (target, raw)]
    got = log_ratios(*tables, buckets)
    assert got == pytest.approx(want)
    docs = spark.createDataFrame([(1, target[0]), (2, "")], "doc_id int, text string")
    mean = sum(n * want[b] for b, n in grams(target[:1]).items()) / grams(target[:1]).total()
    assert [row.log_ratio for row in measure(docs, got).orderBy("doc_id").collect()] == pytest.approx([mean, 0.0], abs=1e-5)
