"""Removal of passages that repeat across or within documents, byte by byte.

The corpus is indexed by suffixes. Which suffixes are taken follows from the text alone: of
all k-byte strings in a passage of the least length to remove, the one with the smallest
hash. So equal passages have equal suffixes, at equal places. An index is a family of sorted
suffix tables. A new batch of documents gets its own table, which is merge-scanned with the
existing ones for suffixes that occur more than once; tables of about equal size are merged.

Only texts around repeated suffixes can hold repeated passages. These are compared in full:
first as stretches of passages with the same suffix, and where stretches differ, passage by
passage, in groups with the same suffix. Only where very many different stretches share a
suffix are their passages dealt out one by one. What isn't the earliest occurrence is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.jobs.store import remove_own_folder
from hydroweek.llm.batches import bound_batches, new_folder, schema_of, stored, text_slices
from hydroweek.sources.tables import read_table

LENGTH = 100
SUFFIX = 32
NO_ID = -(1 << 63)
BITMAP_WORDS = 1 << 23
USUAL_WORDS = 1 << 20
BITS_EACH = 16
PIECE = 2 << 20
U = np.uint64
BASE = 0x9E3779B97F4A7C15
OF_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, U) | U(1)
CROWD = 20_000
PLACES = "number long, other long, doc_id long, start int, size int"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, U)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Texts:
    """The joined bytes of some documents, with hashes of all their stretches."""

    def __init__(self, texts: list[bytes], ids: np.ndarray, offsets: np.ndarray, length: int):
        self.ids, self.offsets = ids, offsets
        self.length, self.sizes = length, np.array([len(text) for text in texts], np.int64)
        self.data = b"".join(texts)
        data = np.frombuffer(self.data, np.uint8)
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(OF_BYTE[data] * _powers(BASE, len(data) + 1)[:-1], out=self.sums[1:])
        self.shift = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        mixed = (self.sums[last] - self.sums[first]) * self.shift[first]
        mixed ^= mixed >> U(29)
        mixed *= U(0xBF58476D1CE4E5B9)
        return mixed ^ mixed >> U(32)

    def stretches(self, suffix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffix hash, start and number of passages of each stretch of passages with one suffix."""
        n = len(self.sums) - self.length
        if n < 1:
            return np.empty(0, U), np.empty(0, np.int64), np.empty(0, np.int64)
        grams = np.arange(len(self.sums) - suffix)
        grams = self.hashes(grams, grams + suffix)
        least, width, wanted = grams, 1, self.length - suffix + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        inside = np.repeat(self.starts + self.sizes, self.sizes)[:n] - np.arange(n) >= self.length
        # A stretch ends where its suffix does, though the same bytes may follow again.
        begins = np.r_[True, (least[1:] != least[:-1]) | (grams[:n - 1] == least[:-1]) | ~inside[:-1]] | ~inside
        at = np.flatnonzero(begins)
        sizes = np.diff(np.r_[at, n])
        return least[at][inside[at]], at[inside[at]], sizes[inside[at]]

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document id and offset of positions in the joined bytes."""
        row = np.searchsorted(self.starts, at, side="right") - 1
        return self.ids[row], at - self.starts[row] + self.offsets[row]


@dataclass
class Bitmap:
    """A set of hashes that may hold too many, never too few: those of one part of all hashes."""

    words: np.ndarray
    part: int = 0
    parts: int = 1

    @classmethod
    def of(cls, hashes: DataFrame, bits_each: int = BITS_EACH) -> list[Bitmap]:
        """Bitmaps of all hashes with ``bits_each`` bits or more for each, so that few bits are set.

        Their number grows with the hashes, and no bitmap has more than BITMAP_WORDS words.
        """
        hash_ = F.col(hashes.columns[0])
        needed = max(-(-bits_each * hashes.count() // 64), min(USUAL_WORDS, BITMAP_WORDS))
        size = min(1 << (needed - 1).bit_length(), BITMAP_WORDS)
        parts = -(-needed // size)
        found = []
        for part in range(parts):
            own = hashes.filter(F.shiftrightunsigned(hash_, 40) % parts == part)
            bits = own.select(F.shiftrightunsigned(hash_, 6).bitwiseAND(size - 1).alias("word"),
                              F.expr(f"shiftleft(1L, cast(`{hashes.columns[0]}` & 63 as int))").alias("bit"))
            table = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
            words = np.zeros(size, U)
            words[table["word"].to_numpy()] = table["bits"].to_numpy().view(U)
            found.append(cls(words, part, parts))
        return found

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        set_ = self.words[hashes >> U(6) & U(len(self.words) - 1)] >> (hashes & U(63)) & U(1) == 1
        return set_ & ((hashes >> U(40)) % U(self.parts) == U(self.part))


def place_hash(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    mixed = ids.view(U) * U(BASE) + starts.astype(np.int64).view(U) * U(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> U(31)
    mixed *= U(0x94D049BB133111EB)
    return mixed ^ mixed >> U(30)


def _texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Texts]:
    """Slices of texts. Long ones are cut into pieces that share all but one byte of a passage."""
    for part in text_slices(batches):
        pieces: list[tuple[bytes, int, int]] = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            for at in range(0, len(text) - length + 1, PIECE):
                pieces.append((text[at:at + PIECE + length - 1], doc_id, at))
                if len(text) > PIECE:
                    yield _joined(pieces, length)
                    pieces = []
        if pieces:
            yield _joined(pieces, length)


def _joined(pieces: list[tuple[bytes, int, int]], length: int) -> Texts:
    texts, ids, offsets = zip(*pieces)
    return Texts(list(texts), np.array(ids, np.int64), np.array(offsets, np.int64), length)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64) if values.dtype != U else values.view(np.int64))


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    """A batch with the columns of PLACES."""
    arrays = [_signed(x) for x in columns[:3]] + [pa.array(x.astype(np.int32)) for x in columns[3:]]
    return pa.RecordBatch.from_arrays(arrays, ["number", "other", "doc_id", "start", "size"])


@dataclass
class SuffixIndex:
    """A family of sorted suffix tables, each with its number of suffixes, oldest first."""

    spark: SparkSession
    length: int = LENGTH
    suffix: int = SUFFIX
    levels: list[tuple[int, str]] = field(default_factory=list)

    def _store(self, suffixes: DataFrame) -> tuple[int, str]:
        path = new_folder(self.spark, "suffixes")
        suffixes.sortWithinPartitions("suffix").write.parquet(path)
        return self.spark.read.parquet(path).count(), path

    def merge_equal(self) -> None:
        """Merges the two newest tables while the older isn't at least twice as large."""
        while len(self.levels) > 1 and self.levels[-2][0] < 2 * self.levels[-1][0]:
            old = [self.levels.pop() for _ in range(2)]
            self.levels.append(self._store(self.spark.read.parquet(*(path for _, path in old))
                                           .groupBy("suffix").agg(F.max("repeated").alias("repeated"))))
            for _, path in old:
                remove_own_folder(self.spark, path)

    def add(self, texts: DataFrame) -> DataFrame:
        """Adds a batch of documents and returns the ``suffix`` hashes in it that occur again,
        in the batch or in an earlier one."""
        length, suffix = self.length, self.suffix

        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _texts(batches, length):
                found, counts = np.unique(part.stretches(suffix)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([_signed(found), pa.array(counts > 1)], ["suffix", "repeated"])

        self.merge_equal()
        earlier = [path for _, path in self.levels]
        found = texts.mapInArrow(index, "suffix long, repeated boolean").groupBy("suffix").agg(
            ((F.count("*") > 1) | F.max("repeated")).alias("repeated"))
        self.levels.append(self._store(found))
        new = self.spark.read.parquet(self.levels[-1][1])
        repeated = new.filter("repeated").select("suffix")
        for path in earlier:
            repeated = repeated.union(new.select("suffix").join(
                self.spark.read.parquet(path).select("suffix"), "suffix", "left_semi"))
        return repeated


def _first_of(batches: Iterator[pa.RecordBatch], compare: bool, length: int) -> Iterator[pa.RecordBatch]:
    """Tells apart first and later occurrences in rows sorted by number, other, doc_id and start.

    Later ones are given with ``number`` 0 and the bytes they cover, as are rows that came so.
    With ``compare``, first occurrences whose ``number`` also has others are given with it
    and a hash of their place. One row is remembered from batch to batch.
    """
    first = np.empty((5, 0), np.int64)
    for batch in batches:
        rows = np.array([column.to_numpy() for column in batch.columns], np.int64)
        yield _rows(*rows[:, rows[0] == 0])
        rows = np.c_[first, rows[:, rows[0] != 0]]
        if not rows.shape[1]:
            continue
        number, other, ids, starts, sizes = rows
        leads = np.r_[True, (number[1:] != number[:-1]) | (other[1:] != other[:-1])]
        lead = np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
        later = (ids != ids[lead]) | (starts != starts[lead])
        yield _rows(np.zeros(later.sum(), np.int64), number[later], ids[later], starts[later],
                    sizes[later] + length - 1)
        if compare:
            at = np.flatnonzero(leads)
            same = number[at][1:] == number[at][:-1]
            at = at[np.r_[same, False] | np.r_[False, same]]
            yield _rows(number[at], place_hash(ids[at], starts[at]), ids[at], starts[at], sizes[at])
        first = rows[:, lead[-1:]]


def _each(known: list[Bitmap], found: Callable[[Bitmap], DataFrame]) -> DataFrame:
    """What is found with each bitmap, in a pass over the texts for each."""
    return reduce(DataFrame.union, map(found, known))


def _occurrences(texts: DataFrame, known: Bitmap, length: int, suffix: int, single: bool) -> DataFrame:
    """Places of stretches with a known suffix or, with ``single``, of all passages in stretches
    at known places. Of equal ones in the same slice of texts only the first is kept for
    comparison; the others get ``number`` 0 at once, so no passage is too frequent."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _texts(batches, length):
            number, at, sizes = part.stretches(suffix)
            if single:
                wanted = sent.value.holds(place_hash(*part.places(at)))
                at, sizes = at[wanted], sizes[wanted]
                at = np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                sizes = np.ones(len(at), np.int64)
                number, other = part.hashes(at, at + length), np.zeros(len(at), np.int64)
            else:
                wanted = sent.value.holds(number)
                number, at, sizes = number[wanted], at[wanted], sizes[wanted]
                other = part.hashes(at, at + sizes + length - 1).view(np.int64)
            ids, starts = part.places(at)
            order = np.lexsort((starts, ids, other, number))
            rows = [x[order] for x in (number.view(np.int64), other, ids, starts, sizes)]
            leads = np.r_[True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])][:len(order)]
            lead = np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
            later = (rows[2] != rows[2][lead]) | (rows[3] != rows[3][lead])
            yield _rows(*(x[leads] for x in rows))
            number, other, ids, starts, sizes = (x[later] for x in rows)
            yield _rows(np.zeros(len(ids), np.int64), number, ids, starts, sizes + length - 1)

    return texts.mapInArrow(find, PLACES)


def _contexts(texts: DataFrame, known: Bitmap, length: int, suffix: int) -> DataFrame:
    """The bytes of the stretches at known places, with their suffix and place."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _texts(batches, length):
            number, at, sizes = part.stretches(suffix)
            wanted = sent.value.holds(place_hash(*part.places(at)))
            number, at, sizes = number[wanted], at[wanted], sizes[wanted]
            found = [part.data[a:b] for a, b in zip(at.tolist(), (at + sizes + length - 1).tolist())]
            ids, starts = part.places(at)
            yield pa.RecordBatch.from_arrays([_signed(number), _signed(ids), _signed(starts), pa.array(found, pa.binary())],
                                             ["number", "doc_id", "start", "text"])

    return texts.mapInArrow(find, "number long, doc_id long, start long, text binary")


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes covered by later occurrences of passages, from contexts sorted by suffix."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        whole = []
        if batch is None:
            whole, held = held, []
        else:
            number = batch.column("number").to_numpy()
            last = int(np.argmax(number == number[-1]))  # where the group begins that may go on
            if last or (held and held[-1].column("number")[0].as_py() != number[0]):
                whole, held = [*held, batch.slice(0, last)], []
            held.append(batch.slice(last))
        rows = pa.Table.from_batches(whole) if whole else None
        if not rows:
            continue
        part = Texts(rows["text"].to_pylist(), rows["doc_id"].to_numpy(), rows["start"].to_numpy(), length)
        counts = part.sizes - length + 1
        at = np.repeat(part.starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        number = part.hashes(at, at + length)
        ids, starts = part.places(at)
        order = np.lexsort((starts, ids, number))
        number, ids, starts = number[order], ids[order], starts[order]
        lead = np.maximum.accumulate(np.where(np.r_[True, number[1:] != number[:-1]], np.arange(len(number)), 0))
        later = (ids != ids[lead]) | (starts != starts[lead])
        ids, starts = ids[later], starts[later]
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        begins = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)][:len(ids)])
        ends = starts[np.r_[begins[1:], len(ids)][:len(begins)] - 1]
        nothing = np.zeros(len(begins), np.int64)
        yield _rows(nothing, nothing, ids[begins], starts[begins], ends - starts[begins] + length)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping and touching spans (doc_id, start, stop), sorted by document and start."""
    last = np.empty((3, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            last = np.c_[last, np.array([column.to_numpy() for column in batch.columns], np.int64)]
        if not last.shape[1]:
            continue
        ids, starts, stops = last
        group = np.cumsum(np.r_[0, ids[1:] != ids[:-1]])
        reach = np.maximum.accumulate(stops + (group << 40)) - (group << 40)
        begins = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] > reach[:-1])])
        spans = np.array([ids[begins], starts[begins], reach[np.r_[begins[1:] - 1, len(ids) - 1]]])
        done = spans.shape[1] - (batch is not None)  # the last one may go on in the next batch
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in spans[:, :done]], ["doc_id", "start", "stop"])
        last = spans[:, done:]


def repeated_spans(docs: DataFrame, batches: int = 4, length: int = LENGTH, suffix: int = SUFFIX,
                   crowd: int = CROWD) -> DataFrame:
    """``doc_id`` and ``spans`` (start and stop, in bytes) of what repeats earlier text.

    A byte is in a span if a string of ``length`` bytes that covers it also starts earlier: in
    a document with a smaller id, or earlier in the same one. ``doc_id`` is a whole number; a
    null id comes before all others. Rows that share an id are one document to this
    comparison, so copies of a row don't remove each other. Passages are compared by
    64-bit hashes. The documents are indexed in as many ``batches``. Up to ``crowd`` different
    stretches with one suffix are compared in one place.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text")).filter(F.length("text") >= length)
    bound_batches(spark)
    index = SuffixIndex(spark, length, suffix)
    repeated = [stored(index.add(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i)), "repeated")
                for i in range(batches)]

    def settled(known: list[Bitmap], single: bool) -> DataFrame:
        spread = F.when(F.col("number") == 0, F.xxhash64("doc_id", "start")).otherwise(F.col("number"))
        found = (_each(known, lambda one: _occurrences(texts, one, length, suffix, single)).repartition(spread)
                 .sortWithinPartitions("number", "other", "doc_id", "start"))
        return found.mapInArrow(lambda rows: _first_of(rows, not single, length), PLACES)

    stretches = stored(settled(Bitmap.of(reduce(DataFrame.union, repeated)), False), "stretches")
    unlike = stretches.filter("number != 0").select("number", F.col("other").alias("place"))
    crowded = stored(unlike.groupBy("number").count().filter(F.col("count") > crowd).select("number"), "crowded")
    different = Bitmap.of(unlike.join(crowded, "number", "left_anti").select("place"))
    passages = (_each(different, lambda one: _contexts(texts, one, length, suffix))
                .repartition("number").sortWithinPartitions("number")
                .mapInArrow(lambda rows: _compared(rows, length), PLACES))
    if not crowded.isEmpty():
        # Each place found by mistake would give a row for every passage of its stretch.
        known = Bitmap.of(unlike.join(crowded, "number", "left_semi").select("place"), 32 * BITS_EACH)
        passages = passages.union(settled(known, True))
    covered = (stretches.filter("number = 0").union(passages)
               .select("doc_id", F.col("start").cast("long"), (F.col("start") + F.col("size")).cast("long").alias("stop")))
    return (covered.repartition("doc_id").sortWithinPartitions("doc_id", "start")
            .mapInArrow(_merged, "doc_id long, start long, stop long")
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans")))


def remove_repeats(docs: DataFrame, **options: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every document.

    Takes the options of ``repeated_spans``. A null text counts as an empty one.
    """
    spans = repeated_spans(docs, **options).withColumnRenamed("doc_id", "key")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            kept, sizes = [], []
            for text, found in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                edges = [0, *(edge for span in found or [] for edge in (span["start"], span["stop"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), part.column("spans"), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    span = "array<struct<start:long,stop:long>>"
    return (texts.join(spans.hint("shuffle_hash"), key == F.col("key"), "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"{schema_of(docs, ['doc_id'])}, n_bytes long, spans {span}, kept binary"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
