"""Collocations against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hydroweek.llm.phrases import collocations


def by_brute_force(rows, top, least):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, found in counts.items():
        usual = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        kept = []
        for p, a in usual.items():
            inside = [n for q, n in usual.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * n >= 80 * a for n in inside):
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            want.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(want)


def made_up_rows(seed):
    """Random texts in which some words follow each other often, with odd spaces and letters."""
    pick = random.Random(seed)
    words = ["the", "of", "New", "york", "CITY", "rain", "é", "Ørsted", "x\x01y", *(f"w{i}" for i in range(25))]
    fixed = ["new York city hall", "rain of the", "ørsted é w1", "the the the", "w2 w3", "a\tb  c"]
    rows = []
    for _ in range(300):
        parts = [pick.choice(fixed if pick.random() < 0.4 else words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " . "])
                 for _ in range(pick.randint(0, 40))]
        rows.append((pick.choice(["en", "en", "no", None]), "".join(parts)))
    return [*rows, *rows[:20], ("en", None), ("xx", "short"), ("en", ""), (None, " \r.. "), ("no", "w1 " * 3000)]


@pytest.mark.parametrize("top, least", [(2000, 3), (12, 3)])
def test_collocations(spark, top, least):
    rows = made_up_rows(top)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string")
    assert sorted(map(tuple, collocations(docs, top, least).collect())) == by_brute_force(rows, top, least)


def test_stems_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr("hydroweek.llm.phrases.SENT", 60)
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, 20, 5).collect())) == by_brute_force(rows, 20, 5)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
