"""SimHash near-duplicate detection with pigeonhole blocks.

A document's fingerprint takes each of its 64 bits from the majority of its shingles'
hashes, so similar texts have fingerprints that differ in few bits. Fingerprints are cut
into blocks: two that differ in at most ``max_bits`` bits agree in all but as many blocks.
Only fingerprints that agree in the remaining blocks meet, and their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import documents_of, per_key, schema_of, stored, text_slices
from hydroweek.llm.components import component_roots
from hydroweek.sources.tables import read_table

HASH_SEED = 42
MEETING = 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, letters A-Z in lower case.

    Shingles count as often as they occur; a text of fewer words is one shingle, and one
    without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = np.r_[0, ends[:len(last) - 1] + 1]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                       for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [fingerprint(text.as_py(), shingle_words) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    docs = documents_of(docs)
    return docs.mapInArrow(compute, f"{schema_of(docs, ['doc_id'])}, fingerprint long")


def _block_keys(max_bits: int) -> list:
    """A key for each choice of blocks that two close fingerprints may agree in.

    With ``max_bits`` + 2 blocks, at least two of them agree.
    """
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    return [F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
            for i, mask in enumerate(signed)]


def _linked(group: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value that has close ones before it in its group, with the first that it is
    connected to. Groups are stretches of equal numbers."""
    root = np.arange(len(value))
    pairs = []
    at = root[:-1][group[:-1] == group[1:]]
    step = 1
    while len(at):
        close = at[np.bitwise_count((value[at] ^ value[at + step]).view(np.uint64)) <= max_bits]
        pairs.append((close, close + step))
        step += 1
        at = at[at + step < len(value)]
        at = at[group[at] == group[at + step]]
    if pairs:
        a, b = (np.concatenate(x) for x in zip(*pairs))
        while len(a):
            lower = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], lower)
            np.minimum.at(root, root[b], lower)
            root = root[root]
            unlike = root[a] != root[b]
            a, b = a[unlike], b[unlike]
        while (root != root[root]).any():
            root = root[root]
    later = np.flatnonzero(root != np.arange(len(value)))
    return value[later], value[root[later]]


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints differing in at most ``max_bits`` bits.

    A group of fingerprints with equal blocks gives as many links as connect it, not all its
    pairs. Groups of over MEETING members are dealt into parts, and each two parts meet in a
    task of their own.
    """
    keyed = distinct.select("fingerprint", F.explode(F.array(*_block_keys(max_bits))).alias("key"))
    shared = (keyed.groupBy("key").count().filter("count > 1")
              .select("key", F.ceil(F.col("count") / MEETING).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meeting = (keyed.join(shared, "key").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select(F.xxhash64("key.blocks", "key.bits", F.least("own", "other"), F.greatest("own", "other"))
                       .alias("meeting"), "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = value = np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                group = np.r_[group, batch.column(0).to_numpy()]
                value = np.r_[value, batch.column(1).to_numpy()]
            # The last group may go on in the next batch.
            whole = len(group) if batch is None or not len(group) else int(np.searchsorted(group, group[-1]))
            a, b = _linked(group[:whole], value[:whole], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            group, value = group[whole:], value[whole:]

    return (meeting.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed integer) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable by links. Documents without words
    share fingerprint 0 and are linked like any other.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(close_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = per_key(placed, "root", F.min("first").alias("component_id"))
    # Stored, so that the join with all documents can be split where a fingerprint is frequent.
    groups = stored(placed.join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (in hexadecimal) and group of near duplicates of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
