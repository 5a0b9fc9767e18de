"""Removal of benchmark passages from training documents.

The benchmark's word windows are gathered once and sent to every task as a set of
normalised n-grams. Tasks scan all windows of their documents against it, verify each hit
word by word and report what was hit, so that the words or the documents can be removed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import documents_of, schema_of, stored, text_slices
from hydroweek.sources.tables import read_table

# Words are made of digits, letters and all characters beyond ASCII; what else ASCII has separates them.
IS_WORD = [48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)]
NORMALISED = bytes(b + 32 * (65 <= b <= 90) if word else 32 for b, word in enumerate(IS_WORD))
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW = 10
SENT_BYTES = 64 << 20

SPANS = "array<struct<first:int,last:int>>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(NORMALISED).split()


class WindowSet:
    """The distinct windows of some benchmark items, searched by the numbers of their words."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]]):
        self.windows = windows
        self.number = {word: i for i, word in enumerate(sorted({w for window in windows for w in window}), 1)}
        self.factors = np.random.default_rng(1).integers(1, 1 << 63, max(map(len, windows), default=0), np.uint64)
        by_size = defaultdict(list)
        for window in windows:
            by_size[len(window)].append([self.number[word] for word in window])
        self.sums = {size: np.unique(self.sums_of(np.array(rows, np.uint64).T))
                     for size, rows in sorted(by_size.items())}

    def sums_of(self, columns) -> np.ndarray:
        return sum(column * factor for column, factor in zip(columns, self.factors))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The places (first and last position) of all occurring windows, and their items."""
        known = np.fromiter((self.number.get(word, 0) for word in words), np.uint64, len(words))
        gaps = np.r_[0, np.cumsum(known == 0)]
        spans, items = [], set()
        for size, sums in self.sums.items():
            if len(words) < size:
                continue
            at = np.flatnonzero(gaps[size:] == gaps[:-size])
            if len(at):
                got = self.sums_of([known[at + i] for i in range(size)])
                at = at[sums[np.minimum(np.searchsorted(sums, got), len(sums) - 1)] == got]
            for start in at.tolist():
                owners = self.windows.get(tuple(words[start:start + size]))
                if owners:
                    spans.append((start, start + size - 1))
                    items.update(owners)
        return spans, items


def joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans as stretches that neither overlap nor touch."""
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(last, out[-1]["last"])
        else:
            out.append({"first": first, "last": last})
    return out


def benchmark_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """``window`` (its words) and ``item_ids`` for each distinct window of the items.

    A window has ``n`` words; an item of fewer is one window, one without words is none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            items, found = [], []
            for item, text in zip(part.column("item_id").to_pylist(), part.column("text").to_pylist()):
                words = words_of(text)
                windows = {b" ".join(words[i:i + n]) for i in range(max(len(words) - n, 0) + 1)} - {b""}
                items += [item] * len(windows)
                found += windows
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(found, pa.binary())],
                                             ["item_id", "window"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return (items.mapInArrow(cut, "item_id string, window binary")
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def _sets(windows: DataFrame) -> Iterator[WindowSet]:
    """The windows in as many sets as keep each under SENT_BYTES."""
    size = F.length("window") + F.expr("aggregate(item_ids, 0L, (total, id) -> total + octet_length(id))") + 300
    total = windows.agg(F.sum(size)).first()[0] or 0
    parts = -(-total // SENT_BYTES)
    for i in range(parts):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(parts)) == i)
        yield WindowSet({tuple(bytes(row.window).split()): row.item_ids for row in part.toLocalIterator()})


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns to ``carry``, ``n_words``, ``hits`` and ``item_ids`` of every document.

    ``hits`` are the stretches of words (positions from 0, last included) that lie in any
    occurrence of a benchmark window, ``item_ids`` the items with such windows; both are
    empty for a clean document. The windows go to all tasks only in sets of a bounded size;
    a benchmark that needs several is searched set by set.
    """
    kept = ["doc_id", *(name for name in carry if name != "text"), "text"]
    docs = documents_of(docs, carry).select("*", F.expr(f"cast(array() as {SPANS})").alias("hits"),
                                     F.expr("cast(array() as array<string>)").alias("item_ids"))
    context = docs.sparkSession.sparkContext

    def search(rows: DataFrame, windows: WindowSet) -> DataFrame:
        """Adds the hits of one set of windows to those already in ``rows``."""
        sent = context.broadcast(windows)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                counts, hits, items = [], [], []
                for row in part.select(["text", "hits", "item_ids"]).to_pylist():
                    words = words_of(row["text"])
                    spans, owners = sent.value.find(words) if words else ([], set())
                    counts.append(len(words))
                    hits.append(joined(spans + [(x["first"], x["last"]) for x in row["hits"]]))
                    items.append(sorted(owners.union(row["item_ids"])))
                span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, kept), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(span)),
                     pa.array(items, pa.list_(pa.string()))], [*kept, "n_words", "hits", "item_ids"])

        return (rows.select(*kept, "hits", "item_ids")
                .mapInArrow(scan, f"{schema_of(docs, kept)}, n_words long, hits {SPANS}, item_ids array<string>"))

    sets = _sets(stored(benchmark_windows(benchmark, n), "windows"))
    found = search(docs, next(sets, WindowSet({})))
    for windows in sets:
        found = search(stored(found, "benchmark-hits"), windows)
    return found.select("doc_id", *carry, "n_words", "hits", "item_ids")


def without_words(text: str, hits: list[dict[str, int]]) -> str:
    """The text without the words in ``hits``; what separates words stays."""
    data, parts, done = text.encode(), [], 0
    places = [word.span() for word in re.finditer(rb"[^ ]+", data.translate(NORMALISED))] if hits else []
    for hit in hits:
        for start, stop in places[hit["first"]:hit["last"] + 1]:
            parts.append(data[done:start])
            done = stop
    return b"".join([*parts, data[done:]]).decode()


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns to ``carry`` and ``text`` of the documents without ``n`` words in a row of a benchmark item.

    Items of fewer words also occur in clean documents, so just their words are cut out of the texts.
    """
    kept = ["doc_id", *(name for name in carry if name != "text"), "text"]
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    clean = benchmark_hits(docs, benchmark.filter(size >= n), n, kept[1:]).filter(F.size("hits") == 0).select(kept)
    short = benchmark.filter((size > 0) & (size < n))
    if short.isEmpty():
        return clean

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = map(without_words, part.column("text").to_pylist(), part.column("hits").to_pylist())
            yield pa.RecordBatch.from_arrays([*map(part.column, kept[:-1]), pa.array(texts, pa.string())], kept)

    return benchmark_hits(clean, short, n, kept[1:]).select(*kept, "hits").mapInArrow(cut, schema_of(clean, kept))


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of how many items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.expr("aggregate(hits, 0L, (total, hit) -> total + hit.last - hit.first + 1)")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("item_ids"), ",").cast("binary"), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))
