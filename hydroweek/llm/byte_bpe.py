"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte pieces.

A text is split by the vocabulary's pattern. The distinct words of a slice of texts are
encoded together: their byte arrays are folded by repeatedly merging the adjacent pair
of lowest rank, looked up in a literal map from piece pairs to ranks, until no pair is
left. Texts then take the ids of their words, and decoding concatenates the pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import documents_of, schema_of, text_slices
from hydroweek.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the split pattern runs from a character into white space after it, so texts
# can be cut there first. Python counts \x1c-\x1f as white space, the pattern doesn't.
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
REMEMBERED = 400_000
NO_RANK = np.int64(1) << 40


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 piece and rank per line), in order of rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


class RankedMerges:
    """Encodes words by folding ranked merges over their bytes."""

    def __init__(self, pieces: tuple[bytes, ...]):
        rank = {piece: i for i, piece in enumerate(pieces)}
        self.of_byte = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        pairs = [(rank[p[:k]] << 32 | rank[p[k:]], i) for i, p in enumerate(pieces)
                 for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.keys, self.merged = table[:, 0].copy(), table[:, 1].copy()
        # A merge may be done at all its places at once unless the merged piece can merge
        # again at a lower rank than its own.
        self.one_by_one = np.zeros(len(pieces), bool)
        for part in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            self.one_by_one[part[(self.merged < part) & (part > 255)]] = True

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NO_RANK)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers. Words aren't empty."""
        out: list[bytes] = [b""] * len(words)
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(ids), NO_RANK)  # of each piece with the next of its word
        if len(ids) > 1:
            ranks[:-1] = np.where(word[:-1] == word[1:], self.ranks_of(ids[:-1], ids[1:]), NO_RANK)
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[first, len(ids)])
            lowest = np.minimum.reduceat(ranks, first)
            done = lowest == NO_RANK
            if done.any():
                flat = ids.astype("<i4").tobytes()
                for w, a, n in zip(word[first[done]].tolist(), first[done].tolist(), sizes[done].tolist()):
                    out[w] = flat[4 * a:4 * (a + n)]
                left = np.repeat(~done, sizes)
                ids, word, ranks = ids[left], word[left], ranks[left]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            starts = np.r_[True, np.diff(at) != 1]  # of places that follow each other, as in "aaa"
            if len(at) > len(lowest):
                run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
                keep = (np.arange(len(at)) - run) % 2 == 0
                keep &= ~self.one_by_one[ranks[at]] | np.r_[True, word[at][1:] != word[at][:-1]]
                at = at[keep]
            ids[at] = ranks[at]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            ids, word, ranks = ids[stay], word[stay], ranks[stay]
            for i in (at, at[at > 0] - 1):
                i = i[i < len(ids)]
                ranks[i] = NO_RANK
                i = i[i + 1 < len(ids)]
                i = i[word[i] == word[i + 1]]
                ranks[i] = self.ranks_of(ids[i], ids[i + 1])
        return out


class TextEncoder:
    """Encodes texts, remembering the ids of up to REMEMBERED stretches and those of one more call."""

    def __init__(self, pieces: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.merges, self.pattern = RankedMerges(pieces), regex.compile(pattern)
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        stretches = [STRETCH.findall(text) for text in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = list(set().union(*stretches).difference(self.seen))
        if new:
            split = [self.pattern.findall(s) for s in new]
            distinct = list(set().union(*split))
            of_word = dict(zip(distinct, self.merges.encode([w.encode() for w in distinct])))
            self.seen.update((s, b"".join(map(of_word.__getitem__, found))) for s, found in zip(new, split))
        return [b"".join(map(self.seen.__getitem__, found)) for found in stretches]


@lru_cache(maxsize=1)
def worker_encoder(pieces: tuple[bytes, ...], pattern: str) -> TextEncoder:
    """The encoder of a Python worker, which runs many tasks one after another."""
    return TextEncoder(pieces, pattern)


def decode(ids: Iterable[int], pieces: Sequence[bytes]) -> bytes:
    """The bytes that token ids stand for: their pieces, one after another."""
    return b"".join(map(pieces.__getitem__, ids))


def encode_documents(docs: DataFrame, pieces: list[bytes], pattern: str = SPLIT_PATTERN,
                     decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document; an empty or null text has no ids.

    With ``decoded``, also the bytes that the ids decode to, made in the same task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tuple(pieces), pattern)
        for part in text_slices(batches):
            ids = encoder.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            columns = {"doc_id": part.column("doc_id"), "token_ids": pa.ListArray.from_arrays(ends, values)}
            if decoded:
                texts = [decode(np.frombuffer(x, "<i4").tolist(), pieces) for x in ids]
                columns["decoded"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    docs = documents_of(docs)
    return docs.mapInArrow(encode, f"{schema_of(docs, ['doc_id'])}, token_ids array<int>"
                           + ", decoded binary" * decoded)


def decode_documents(encoded: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Adds ``decoded``, the bytes of each row's ``token_ids``, and returns ``doc_id``,
    ``token_ids`` and ``decoded``. Null ids stay null."""

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            for start in range(0, batch.num_rows, 256):
                rows = [None if x is None else decode(x, pieces) for x in ids.slice(start, 256).to_pylist()]
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.binary())],
                                                 [*batch.schema.names, "decoded"])

    encoded = encoded.select("doc_id", "token_ids")
    return encoded.mapInArrow(concatenate, f"{schema_of(encoded, ['doc_id'])}, token_ids array<int>, decoded binary")


def run_byte_bpe(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document and their decoding, as counts and digests."""
    pieces = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    done = encode_documents(read_table(spark, data_dir, "documents"), pieces, decoded=True)
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
