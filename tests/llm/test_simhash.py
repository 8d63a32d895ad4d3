"""Fingerprints and near-duplicate groups, against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from lapselens.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=2):
    """The smallest id reachable, by a search over all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def rows_of(result):
    return {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in result.collect()}


def test_groups_match_all_pairs(spark):
    # Made-up texts: near copies, exact copies, odd white space, accents, null and empty.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)]
    texts = [None, "", " \t\n", "One", "one two", "É é İ", "a\x1cb c d\x0be"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 400]))]
        texts += [" ".join(base), "  ".join(base).upper(), " ".join([*base, "tail"]), " ".join(base[:-1])]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    found = rows_of(simhash.near_duplicate_groups(docs))
    prints = {i: fp for i, (fp, _) in found.items()}
    for i, text, _ in rows:
        if text is None or text.isascii() and "\x0b" not in text and "\x1c" not in text:
            assert prints[i] == plain_fingerprint(text)
    assert {i: c for i, (_, c) in found.items()} == plain_groups(prints)
    assert prints[0] == prints[1] == prints[2] == 0 and found[2][1] == 0


@pytest.mark.parametrize("limit", [1, 32])
def test_crowded_blocks_find_the_same_links(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    from lapselens.llm.components import connected_components
    from lapselens.llm.scratch import Scratch

    rng = random.Random(9)
    prints = {}
    for c in range(6):  # made-up fingerprints: chains of close values
        value = rng.getrandbits(64)
        for _ in range(25):
            prints[len(prints)] = value
            for _ in range(rng.choice([1, 2, 3])):
                value ^= 1 << rng.randrange(64)
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()], "node bigint, fingerprint bigint")
    scratch = Scratch(spark, "test")
    links = simhash._links(scratch, nodes, 2, 4)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in links.collect())
    found = {r.node: r.component for r in connected_components(scratch, links).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_groups(prints)


def test_empty_table_and_bad_distance(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicate_groups(docs, max_distance=3)
