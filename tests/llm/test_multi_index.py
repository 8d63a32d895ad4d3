"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lapselens.llm import multi_index


def brute_force(vectors, min_cosine=0.95):
    ids = [i for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = np.array([dict(vectors)[i] for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= min_cosine
    np.fill_diagonal(near, False)
    group = np.array(ids)
    while True:
        low = np.minimum(group, np.where(near, group, 1 << 60).min(1, initial=1 << 60))
        if (low == group).all():
            return {i: (int(n), int(g)) for i, n, g in zip(ids, near.sum(1), group)}
        group = low


@pytest.mark.parametrize("block", [16, 2048])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(multi_index, "CELL_ROWS", 20)
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", block)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 4 * block)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 16))
    near = base[:40].repeat(5, axis=0) + 0.05 * rng.normal(size=(200, 16))
    crowd = base[50] + 0.08 * rng.normal(size=(150, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([base, near, crowd, base[:10], 3 * base[10:20]]))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [1.0] * 15, [1.0] * 9]
    table = rows + [(10_000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in multi_index.near_duplicate_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<double>")).collect()}
    true = brute_force(rows)
    assert len(found) == len(table)
    links = sum(n for n, _ in true.values())
    assert 0.98 * links <= sum(found[i]["n_links"] for i in true) <= links
    assert all(found[i]["n_links"] <= n for i, (n, _) in true.items())
    assert sum(found[i]["component_id"] == g for i, (_, g) in true.items()) >= 0.98 * len(true)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in table if i >= 10_000)


def test_only_copies_or_nothing(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert multi_index.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    copies = multi_index.near_duplicate_vectors(spark.createDataFrame([(i, [1.0, 2.0], 0) for i in (5, 3, 9)], schema)).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in copies} == {(5, 2, 3, False), (3, 2, 3, True), (9, 2, 3, False)}


def test_every_length_is_compared(spark):
    rng = np.random.default_rng(5)
    rows = []
    for length in (1, 2, 16):
        base = rng.normal(size=(40, length))
        rows += [v.tolist() for v in np.concatenate([base, base[:15] * 2 + 0.01 * rng.normal(size=(15, length))])]
    rows = list(enumerate(rows))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in multi_index.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), target_recall=1.0).collect()}
    for length in (1, 2, 16):
        own = [(i, v) for i, v in rows if len(v) == length]
        assert {i: found[i] for i, _ in own} == brute_force(own)
