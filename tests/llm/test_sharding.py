"""Shards: equal sizes, gapless places, slots that never change, versions of the map."""

from __future__ import annotations

import random

import numpy as np

from lapselens.llm import sharding
from lapselens.llm.scratch import Scratch


def test_rebalance_moves_few_slots():
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(10, 1, 4000)
    start = np.arange(4000) % 20
    after = sharding.rebalance(start, sizes, 20)
    totals = np.bincount(after, weights=sizes, minlength=20)
    assert np.ptp(totals) <= 0.0005 * totals.mean() and (after != start).mean() < 0.2
    grown = sharding.rebalance(after, sizes, 21)
    assert np.ptp(np.bincount(grown, weights=sizes, minlength=21)) <= 0.0005 * sizes.sum() / 21


def test_all_rows_are_placed(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(200), 0) for i in range(3000)] + [(7, None, 0), (7, None, 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int")
    maps = Scratch(spark, "test").root
    placed = sharding.shard_by_bytes(docs, 5, maps=maps).toPandas()
    assert len(placed) == len(rows) and placed["size"].sum() == sum(16 + len((t or "").encode()) for _, t, _ in rows)
    totals = placed.groupby("shard")["size"].sum()
    assert len(totals) == 5 and totals.max() - totals.min() <= 0.01 * totals.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["place"]) == list(range(len(shard)))
    more = sharding.shard_by_bytes(docs, 6, maps=maps).toPandas()
    assert set(placed["map_version"]) == {1} and set(more["map_version"]) == {2}
    both = placed.dropna().drop_duplicates("doc_id").merge(more.dropna().drop_duplicates("doc_id"), on="doc_id")
    assert (both["virtual_slot_x"] == both["virtual_slot_y"]).all() and (both["shard_x"] == both["shard_y"]).mean() > 0.6
    assert sharding.shard_by_bytes(docs.limit(0), 5).count() == 0
