"""Sharding of documents by fixed virtual slots.

Every record hashes to one of thousands of slots, for good. A small table maps slots to
shards; it is made from the bytes in each slot, stored under a version number, and edited
when shards are added or have grown apart. Only the slots that an edit names move.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.jobs.store import path_exists
from hydroweek.llm.batches import new_folder
from hydroweek.sources.tables import read_table

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, n_bytes long, n_rows long"


@dataclass
class Slot:
    virtual_slot: int
    n_bytes: int
    n_rows: int
    shard: int | None = None


def records_of(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (bytes of text plus one), ``text_crc32`` and ``virtual_slot``."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def slot_sizes(records: DataFrame) -> list[Slot]:
    """Bytes and rows of each used slot: at most as many entries as there are slots."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows"))
    return sorted((Slot(*row) for row in sums.collect()), key=lambda slot: slot.virtual_slot)


def assign(slots: list[Slot], shards: int, current: dict[int, int] | None = None) -> list[Slot]:
    """Gives every slot a shard, so that bytes are near equal and few slots of ``current`` move.

    Slots without a shard go to the shard that is lightest at the time, largest first. Then
    the heaviest shard hands slots to the lightest one as long as that brings them closer.
    """
    held: list[list[Slot]] = [[] for _ in range(shards)]
    free = []
    for slot in slots:
        slot.shard = (current or {}).get(slot.virtual_slot)
        (held[slot.shard] if slot.shard is not None and slot.shard < shards else free).append(slot)
    weights = [sum(slot.n_bytes for slot in own) for own in held]
    lightest = [(weight, shard) for shard, weight in enumerate(weights)]
    heapq.heapify(lightest)
    for slot in sorted(free, key=lambda s: (-s.n_bytes, s.virtual_slot)):
        weight, shard = heapq.heappop(lightest)
        held[shard].append(slot)
        weights[shard] = weight + slot.n_bytes
        heapq.heappush(lightest, (weights[shard], shard))
    while True:
        heavy = max(range(shards), key=lambda s: (weights[s], -s))
        light = min(range(shards), key=lambda s: (weights[s], s))
        gap = weights[heavy] - weights[light]
        movable = [slot for slot in held[heavy] if 0 < slot.n_bytes < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap - 2 * s.n_bytes), s.virtual_slot))
        held[heavy].remove(slot)
        held[light].append(slot)
        weights[heavy] -= slot.n_bytes
        weights[light] += slot.n_bytes
    for shard, own in enumerate(held):
        for slot in own:
            slot.shard = shard
    return slots


def latest_version(spark: SparkSession, map_dir: str) -> int | None:
    """The newest stored version of the slot map, or None."""
    if not path_exists(spark, map_dir):
        return None
    return spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(map_dir).agg(F.max("version")).first()[0]


def rebalance(docs: DataFrame, map_dir: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """Stores the next version of the slot map in ``map_dir``, edited from the latest one for
    the present bytes and number of shards, and returns it. Slots without records get none."""
    spark = docs.sparkSession
    version = latest_version(spark, map_dir)
    current = {} if version is None else {
        row.virtual_slot: row.shard
        for row in spark.read.schema(MAP_SCHEMA).parquet(f"{map_dir}/version={version}").collect()}
    placed = assign(slot_sizes(records_of(docs, slots)), shards, current)
    path = f"{map_dir}/version={0 if version is None else version + 1}"
    rows = [(slot.virtual_slot, slot.shard, slot.n_bytes, slot.n_rows) for slot in placed]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.schema(MAP_SCHEMA).parquet(path)


def place(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The records of ``docs`` with their ``shard`` and ``position`` in it, gapless from 0.

    A record's position is its rank within its slot after all rows of the shard's earlier
    slots, so that no shard is ever sorted as a whole.
    """
    before = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("n_rows")
    placed = slot_map.select("virtual_slot", "shard", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records_of(docs, slots).withColumn("rank", rank).join(F.broadcast(placed), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("before") + F.col("rank") - 1).alias("position")))


def run_shard_by_slots(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and position of every document, with shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents")
    slot_map = rebalance(docs, new_folder(spark, "slot-map"), shards)
    return place(docs, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
