"""Versioned tables: a new version replaces the old; unfinished versions are ignored."""

from __future__ import annotations

import os

import pytest

from lapselens.sources.store import TableMissing, TableStore


def test_versions(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(TableMissing):
        store.read("t")
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    os.makedirs(f"{scratch}/t/v00000003")  # a write that stopped before its commit
    assert store.read("t").count() == 5
    store.write("t", spark.range(7))
    assert store.current_path("t").endswith("v00000004") and store.read("t").count() == 7
    assert not store.marked("_done")
    store.mark("_done")
    assert store.marked("_done")
