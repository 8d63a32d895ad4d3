"""Shards of near equal size, by fixed virtual slots.

Every record is hashed into one of thousands of slots, and never changes it. A small map
says which shard each slot belongs to. Only the bytes per slot are summed up to balance
the shards: slots move from full shards to empty ones, or trade places, until the shards
are about equal. Each edit is stored as a new version of the map, so a reader can name
the version that its shards were written with.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import Scratch
from lapselens.sources.store import TableStore

SLOTS = 8192
RECORD_BYTES = 16
SLOT_MAP = "slot_map"


def rebalance(shard_of: np.ndarray, size_of: np.ndarray, shards: int, tolerance: float = 0.0005) -> np.ndarray:
    """Edit a slot-to-shard map until its shards differ by at most ``tolerance`` of their mean.

    Each step takes the fullest and the emptiest shard and moves one slot, or swaps two, to
    bring them as close to each other as one step can. It ends early if no step helps.
    """
    shard_of, totals = shard_of.copy(), np.bincount(shard_of, weights=size_of, minlength=shards)
    for _ in range(20 * len(shard_of)):
        full, empty = int(totals.argmax()), int(totals.argmin())
        gap = totals[full] - totals[empty]
        if gap <= tolerance * totals.mean():
            break
        give, take = np.nonzero(shard_of == full)[0], np.append(np.nonzero(shard_of == empty)[0], -1)
        back = np.where(take >= 0, size_of[take], 0)
        order = back.argsort(kind="stable")
        at = np.clip(np.searchsorted(back[order], size_of[give] - gap / 2), 0, len(order) - 1)
        choices = [(abs(gap / 2 - (size_of[g] - back[order[i]])), g, take[order[i]]) for g, k in zip(give, at) for i in {max(k - 1, 0), k}]
        off, give_slot, take_slot = min(choices, default=(gap, -1, -1))
        if off >= gap / 2:
            break
        moved = size_of[give_slot] - (size_of[take_slot] if take_slot >= 0 else 0)
        shard_of[give_slot] = empty
        if take_slot >= 0:
            shard_of[take_slot] = full
        totals[full] -= moved
        totals[empty] += moved
    return shard_of


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, place, map_version) for every row.

    ``size`` is the UTF-8 length of the text (0 if null) plus ``RECORD_BYTES``; ``place``
    numbers the rows of a shard from 0 without gaps. ``maps`` is the folder that holds the
    versions of the slot map; the latest one there is edited, and without any the slots
    start out dealt in turn. Repeated rows and null ids are rows like others. An empty
    table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = scratch.store(rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32"))), F.lit(slots)).cast("int")), "rows")

    count_of, size_of = np.zeros(slots, dtype=np.int64), np.zeros(slots)
    for slot, n, size in rows.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect():  # a row for each slot at most
        count_of[slot], size_of[slot] = n, size
    store = TableStore(spark, maps or scratch.root)
    version, shard_of = 0, np.arange(slots) % shards
    if store.exists(SLOT_MAP):
        last = store.read(SLOT_MAP).orderBy("slot").toPandas()
        version, shard_of = int(last["version"].iat[0]), np.minimum(last["shard"].to_numpy(), shards - 1)
    shard_of, version = rebalance(shard_of, size_of, shards), version + 1
    order = np.lexsort((np.arange(slots), shard_of))
    before = np.empty(slots, dtype=np.int64)
    before[order] = np.cumsum(count_of[order]) - count_of[order]
    before -= np.array([before[order[np.searchsorted(shard_of[order], s)]] for s in shard_of])
    edited = [(version, slot, int(shard_of[slot]), int(before[slot])) for slot in range(slots)]
    store.write(SLOT_MAP, spark.createDataFrame(edited, "version int, slot int, shard int, rows_before bigint").coalesce(1))

    slot_map = F.broadcast(store.read(SLOT_MAP).withColumnsRenamed({"slot": "virtual_slot", "version": "map_version"}))
    in_slot = F.expr("row_number() OVER (PARTITION BY virtual_slot ORDER BY doc_id, text_crc32, size) - 1")
    placed = rows.withColumn("in_slot", in_slot).join(slot_map, "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("rows_before") + F.col("in_slot")).cast("bigint").alias("place"), "map_version")
