"""Whitened components against NumPy on the distinct rounded vectors."""

from __future__ import annotations

import numpy as np
import pytest

from lapselens.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, x int"


def test_components_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 64)
    rng = np.random.default_rng(4)
    turned = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 3
    rows = [*turned.tolist(), *[turned[7].tolist()] * 100, *(turned[:20] + 1e-7).tolist()]
    odd = [None, [], [float("nan")] * 6, [1.0] * 5 + [None], [float("inf")] * 6]
    table = [(i, v, 0) for i, v in enumerate(rows + odd)] + [(None, rows[0], 0)]
    result = whitening.whitened_vectors(spark.createDataFrame(table, SCHEMA).repartition(5)).toPandas()
    assert len(result) == 4 * (len(rows) + 1)

    x = np.floor(256 * np.array(rows)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    true = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    known = result[result["vec_id"].notna()].sort_values(["vec_id", "component"])
    found = known["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * true).sum(0)), true, atol=1e-8)
    assert (known["n"] == n).all() and known["identity_error"].max() < 1e-9
    assert [int(d) for d in known["deviation"][::4]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert known["explained"].to_numpy()[:4] == pytest.approx(values[:4] / values.sum())


def test_lengths_are_apart_and_flat_directions_are_null(spark):
    rows = [(1, [1.0, 1.0], 0), (2, [2.0, 2.0], 0), (3, [5.0], 0), (3, [5.0], 0), (4, [1e300, 0.0, 1.0], 0), (5, [0.0, 0.0, 1.0], 0)]
    found = {(r.vec_id, r.component): r for r in whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), *((i, c) for i in (4, 5) for c in (1, 2, 3))}
    assert abs(found[1, 1].whitened) == pytest.approx(1) and found[1, 2].whitened is None and found[1, 1].explained == pytest.approx(1)
    assert found[3, 1].n == 1 and found[3, 1].whitened is None and found[3, 1].deviation == 0
    assert abs(found[4, 1].whitened) == pytest.approx(1) and found[4, 1].identity_error < 1e-9


def test_no_usable_vector(spark):
    empty = whitening.whitened_vectors(spark.createDataFrame([(1, None, 0)], SCHEMA))
    assert empty.count() == 0 and empty.columns == ["vec_id", *whitening.RESULT]
