"""Planted benchmark passages are found, clean documents are left alone."""

from __future__ import annotations

import random

import numpy as np

from lapselens.llm import decontaminate
from lapselens.llm.scratch import Scratch


def test_common_subsequence_matches_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(1, 90))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontaminate.common_subsequence(decontaminate._places(a), len(a), b) == table[-1, -1]


def test_svd_finds_the_leading_space(spark):
    rng = np.random.default_rng(2)
    dense = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 40)) + 0.01 * rng.normal(size=(60, 40))
    rows = [(i, list(range(40)), [float(x) for x in r]) for i, r in enumerate(dense)]
    matrix = Scratch(spark, "test").store(spark.createDataFrame(rows, "item int, word array<int>, weight array<double>").repartition(3), "matrix")
    basis = decontaminate.randomised_svd(matrix, 40, 5)
    leading = np.linalg.svd(dense)[2][:5]
    assert np.allclose(np.abs(np.linalg.det(leading @ basis)), 1, atol=1e-3)


def test_planted_passages(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(decontaminate, "SEARCHED_AT_ONCE", 500)
    rng = random.Random(3)
    common, rare = ["the", "of", "and", "to", "in"], [f"word{i}" for i in range(3000)]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n)]
    items = {i: " ".join(prose(30)) + ". " + " ".join(prose(6)) + "." for i in range(20)}
    docs = {i: " ".join(prose(rng.choice([20, 300, 1500]))) for i in range(150)}
    planted = set()
    for i in range(0, 60, 3):  # made-up leaks: exact, with other case and marks, and paraphrased with the answer kept
        item = i // 3
        words = items[item].split()
        if i % 2:
            words = [w if k % 4 or k > 28 else rng.choice(rare) for k, w in enumerate(words)]
        own = docs[i].split()
        at = rng.randrange(len(own))
        docs[i] = " ".join(own[:at]) + " " + ("  ".join(words).upper() if i % 4 == 0 else ", ".join(words)) + " " + " ".join(own[at:])
        planted.add((i, item))
    rows = [(i, t, 0.0) for i, t in docs.items()] + [(900, None, 0.0), (901, "", 0.0), (902, items[5], 0.0), (902, items[5], 0.0)]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items.items()] + [(90, None, "x"), (91, "?!", "x")], "item_id int, text string, doc_id string")
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string, coverage double"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(902, 5)}
    assert sum(r.doc_id == 902 for r in found) == 2
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert decontaminate.benchmark_leaks(empty, benchmark).count() == 0
    assert decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string, x double"), benchmark.limit(0)).count() == 0


def test_short_items_among_many_long_ones(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(6000)]  # made-up items and documents
    texts = [" ".join(rng.choice(words) for _ in range(8 if i % 2 else 120)) for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(500)}


def test_copies_are_found_in_a_corpus_of_any_size(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(400)]  # made-up items, and documents that hold one among rare words
    items = [" ".join(rng.sample(words, 18)) for _ in range(20)]
    rare = lambda i: " ".join(f"rare{i}x{rng.randrange(10**9)}" for _ in range(40))
    texts = [f"{rare(i)} {items[i]} {rare(i)}" if i < 20 else " ".join(rng.sample(words, 20)) for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    counted = decontaminate._document_frequencies
    for times in (1, 30_000):  # as if the corpus were repeated so often
        monkeypatch.setattr(decontaminate, "_document_frequencies", lambda *given, times=times: times * counted(*given))
        found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
        assert found == {(i, i) for i in range(20)}, times


def test_blocks_may_begin_with_the_same_item_id(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 2)
    monkeypatch.setattr(decontaminate, "PASS_BLOCKS", 2)
    rng = random.Random(6)
    texts = [" ".join(f"word{rng.randrange(500)}" for _ in range(20)) for _ in range(9)]  # made-up items
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "item_id int, text string")
    found = decontaminate.benchmark_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 2) for i in range(9)}
