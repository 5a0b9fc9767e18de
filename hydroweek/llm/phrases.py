"""Collocations: phrases of two to four words whose words belong together, for each language.

A phrase is cut in two where that explains it best. Its score compares how often it occurs
with how often the two parts do. As no phrase is more frequent than its beginning, the count
of a beginning bounds the scores of all phrases that grow from it. So phrases are grown best
first: only those whose bound reaches a threshold, which falls until enough of each language's
phrases are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.llm.batches import bound_batches, stored, text_slices
from hydroweek.llm.passages import Texts
from hydroweek.sources.tables import read_table

LONGEST = 4
SCALE = 2_000_000
UNKNOWN = "und"
SENT = 4 << 20
SLICE_BYTES = 1 << 20
GRAMS = "lang string, phrase string, n long"
# Characters that end a piece of text become line feeds, tabs become spaces, A-Z become small.
CLEAN = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())
U = np.uint64


class Words:
    """The words of a slice of texts, with hashes of their phrases.

    ``reach[i]`` is the number of words from word i to the end of its piece, ``grams[k][i]`` the
    hash of the k words from i on and of their language.
    """

    def __init__(self, texts: list[str], langs: list[str]):
        # Carriage returns, which are left in no text, stand between texts.
        data = b"\r".join(text.encode().translate(CLEAN) for text in texts)
        while b"  " in data:
            data = data.replace(b"  ", b" ")
        self.data = np.frombuffer(data, np.uint8)
        self.names = sorted(set(langs))
        blank = np.r_[True, (self.data == 32) | (self.data == 10) | (self.data == 13), True]
        self.starts = np.flatnonzero(blank[:-1] & ~blank[1:])
        self.stops = np.flatnonzero(~blank[:-1] & blank[1:])
        text = np.searchsorted(np.flatnonzero(self.data == 13), self.starts)
        self.lang = np.array([self.names.index(lang) for lang in langs], np.int64)[text]
        size = len(self.starts)
        last = np.ones(size, bool)
        if size:
            last[:-1] = (self.starts[1:] != self.stops[:-1] + 1) | (self.data[self.stops[:-1]] != 32)
        ends = np.flatnonzero(last)
        self.reach = ends[np.searchsorted(ends, np.arange(size))] - np.arange(size) + 1
        self.words = Texts([data], np.zeros(1, np.int64), np.zeros(1, np.int64), 0).hashes(self.starts, self.stops)
        seeds = np.array([xxhash.xxh64_intdigest(name) for name in self.names], U)
        self.grams = [seeds[self.lang] if size else np.empty(0, U)]

    def hashes(self, number: int) -> np.ndarray:
        """Hashes of the ``number`` words from each word on; without meaning where a piece ends before."""
        while len(self.grams) <= number:
            k = len(self.grams) - 1
            later = np.r_[self.words[k:], np.zeros(min(k, len(self.words)), U)]
            mixed = (self.grams[k] ^ later) * U(0xBF58476D1CE4E5B9)
            self.grams.append(mixed ^ mixed >> U(31))
        return self.grams[number]

    def counted(self, number: int, wanted: np.ndarray) -> pa.RecordBatch:
        """The phrases of ``number`` words at the ``wanted`` places, with their counts."""
        at = np.flatnonzero(wanted & (self.reach >= number))
        _, first, counts = np.unique(self.hashes(number)[at], return_index=True, return_counts=True)
        at = at[first]
        starts, sizes = self.starts[at], self.stops[at + number - 1] - self.starts[at]
        ends = np.cumsum(np.r_[0, sizes])
        text = self.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        phrases = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])
        langs = pa.array(self.names, pa.string()).take(pa.array(self.lang[at]))
        return pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts)], ["lang", "phrase", "n"])

    def totals(self) -> pa.RecordBatch:
        """The number of words of each language, as counts of the empty phrase."""
        n = np.bincount(self.lang, minlength=len(self.names))
        return pa.RecordBatch.from_arrays([pa.array(self.names, pa.string()), pa.array([""] * len(n)), pa.array(n)],
                                          ["lang", "phrase", "n"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for part in text_slices(batches, budget=SLICE_BYTES):
        yield Words(part.column("text").to_pylist(), part.column("lang").to_pylist())


def _summed(found: DataFrame, least: int) -> DataFrame:
    return (found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("phrase") == "")))


def short_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Counts of all single words and pairs that occur ``least`` times, and of all words together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _words(batches):
            yield words.totals()
            everywhere = np.ones(len(words.starts), bool)
            for number in (1, 2):
                yield words.counted(number, everywhere)

    return _summed(texts.mapInArrow(count, GRAMS), least)


def grown_phrases(texts: DataFrame, stems: DataFrame, least: int) -> DataFrame:
    """Counts of the phrases that begin or end with a stem and have one word more.

    The hashes of up to SENT stems are sent to the tasks at once; more take several passes.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "phrase"):
            words = Words(part.column("phrase").to_pylist(), part.column("lang").to_pylist())
            first = np.flatnonzero(np.r_[True, words.reach[:-1] == 1])  # each phrase is a piece
            sizes = words.reach[first]
            found = np.choose(sizes - 1, [words.hashes(k)[first] for k in range(1, LONGEST)])
            yield pa.RecordBatch.from_arrays([pa.array(sizes.astype(np.int32)), pa.array(found.view(np.int64))],
                                             ["size", "hash"])

    marks = stored(stems.select("lang", "phrase").mapInArrow(hashed, "size int, hash long").distinct(), "stems")
    passes = -(-marks.count() // SENT)
    found = texts.sparkSession.createDataFrame([], GRAMS)
    for i in range(passes):
        block = marks.filter(F.pmod(F.xxhash64("hash"), F.lit(passes)) == i).toArrow()
        sizes, hashes = block["size"].to_numpy(), block["hash"].to_numpy().view(U)
        sent = texts.sparkSession.sparkContext.broadcast(
            {int(size): np.sort(hashes[sizes == size]) for size in np.unique(sizes)})

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for words in _words(batches):
                for size, known in sent.value.items():
                    stem = words.hashes(size)
                    grows = known[np.minimum(np.searchsorted(known, stem), len(known) - 1)] == stem
                    yield words.counted(size + 1, grows | np.r_[grows, False][1:])

        found = found.union(_summed(texts.mapInArrow(count, GRAMS), least))
    return found.distinct()


def ratio(a: Column, both: Column) -> Column:
    """``SCALE`` times a / both, rounded down, however large the product is."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), both.cast("decimal(21,0)"))


def part_of(start: Column | int, size: Column | int) -> Column:
    """``size`` words of the phrase in a row, from word ``start`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def with_size(counts: DataFrame) -> DataFrame:
    """Phrases with their number of words; the empty phrase, which stands for all words, is left out."""
    return counts.filter("phrase != ''").withColumn("size", F.size(F.split("phrase", " ")))


def best_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, and ``l``, ``r`` and ``score`` of the cut with the lowest score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts. Of equal scores the earliest cut is taken.
    """
    cuts = (phrases.filter("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", part_of(F.lit(1), F.col("k")).alias("left"),
                    part_of(F.col("k") + 1, F.col("size")).alias("right")))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = ratio(F.col("a"), F.col("l").cast("decimal(20,0)") + F.col("r"))
    return (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def score_limits(scored: DataFrame, number: int) -> DataFrame:
    """``lang`` and ``limit``: the score that ``number`` of its phrases reach, or 0 if it has fewer."""
    falling = Window.partitionBy("lang").orderBy(F.desc("score"))
    reached = scored.groupBy("lang", "score").count().withColumn("reached", F.sum("count").over(falling))
    return reached.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= number, F.col("score"))), F.lit(0))
                                       .alias("limit"))


def within_limits(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """The phrases whose bound reaches their language's limit.

    The first word is part of the first part of every cut, and the rest occurs as often as the
    phrase at least: no score exceeds a / (count of the first word + a), which falls with a.
    """
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("n_first"))
    bound = ratio(F.col("n"), F.col("n_first").cast("decimal(20,0)") + F.col("n"))
    return (with_size(counts).filter("size > 1").withColumn("first", part_of(1, 1)).join(first, ["lang", "first"])
            .join(limits, "lang").filter(bound >= F.col("limit")).select("lang", "phrase", "n", "size", "limit"))


def without_fragments(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Leaves out phrases that mostly occur within one longer phrase: in 80 % of cases or more.

    A phrase one word longer shows it, for it is as frequent as any still longer one.
    """
    longer = with_size(counts).filter("size > 2").withColumn("start", F.explode(F.array(F.lit(1), F.lit(2))))
    longest = (longer.groupBy("lang", part_of(F.col("start"), F.col("size") - 1).alias("phrase"))
               .agg(F.max("n").alias("longer")))
    share = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * 80
    return scored.join(longest, ["lang", "phrase"], "left").filter(~F.coalesce(share, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.

    Letters A-Z count as small ones. Phrases don't run across ``. , ; : ! ?`` or ends of lines,
    and occur ``least`` times. ``a`` counts the phrase, ``l`` and ``r`` its parts and ``n`` all words of
    the language. Ties go to the more frequent phrase, then to the first by its bytes. A null
    language is ``und``, a null text has no words, and repeated rows count as often as they occur.
    """
    bound_batches(docs.sparkSession)
    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counts = stored(short_phrases(texts, least), "phrases")
    settled, sought = [], 2 * top
    while True:
        limits = stored(score_limits(best_cuts(with_size(counts).filter("size = 2"), counts), sought), "limits")
        for size in range(2, LONGEST):
            stems = within_limits(counts, limits).filter(F.col("size") == size).select("lang", "phrase", "size")
            # The last words of a phrase that grows are a part of what it grows to, so they are grown, too.
            stems = stems.union(stems.filter("size > 2").select("lang", part_of(2, F.col("size")).alias("phrase"),
                                                                F.col("size") - 1))
            counts = stored(counts.union(grown_phrases(texts, stems, least)).distinct(), "phrases")
        ahead = within_limits(counts, limits)
        found = stored(without_fragments(best_cuts(ahead, counts).join(limits, "lang").filter("score >= limit"), counts),
                       "collocations")
        number = limits.join(found.groupBy("lang").count(), "lang", "left")
        rest = stored(number.filter((F.col("limit") > 0) & (F.coalesce("count", F.lit(0)) < top)).select("lang"), "open")
        total = counts.filter("phrase = ''").select("lang", F.col("n").alias("n"))
        settled.append(found.join(rest, "lang", "left_anti").join(total, "lang"))
        if rest.isEmpty():
            break
        texts, counts = (rows.join(rest, "lang", "left_semi") for rows in (texts, counts))
        sought *= 4
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
