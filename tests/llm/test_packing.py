"""Packed sequences hold every token once, in as few sequences as the pieces allow."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lapselens.llm import packing
from lapselens.llm.scratch import Scratch


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fast_encoder_gives_the_tokenizer_ids(tokenizer):
    from tokenizers import Tokenizer

    plain, fast = Tokenizer.from_file(tokenizer), packing.encoder(tokenizer)
    rng = random.Random(1)
    parts = ["hello", " World", "é", "😀", "  ", "\n\n", "\t", "'s", "123", "<|endoftext|>", "!?", "中文", " ", "x" * 50]
    for text in ["", *("".join(rng.choice(parts) for _ in range(20)) for _ in range(300))]:
        assert fast(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(4))
def test_children_hold_the_same_pieces(seed):
    random_lengths = np.random.default_rng(seed)
    lengths = Counter(int(x) for x in random_lengths.integers(1, 101, 3000))
    start = packing.best_fit({}, lengths, 100)
    child = packing.crossed(start, packing.best_fit({(50, 50): 3}, lengths - Counter({50: 6}), 100) if lengths[50] >= 6 else start, lengths, 100, random_lengths)
    for made in (start, child):
        assert sum((Counter({k: v * n for k, v in Counter(p).items()}) for p, n in made.items()), Counter()) == lengths
        assert max(map(sum, made)) <= 100


def test_islands_improve_mixed_packings(spark):
    """Crossover, not best fit, gives the result, and it needs no more sequences than best fit."""
    random_lengths = np.random.default_rng(7)
    lengths = Counter(int(x) for x in random_lengths.gamma(2, 60, 4000).clip(1, 512))
    plain = packing.best_fit({}, lengths, 512)
    weakest = min(sum(packing.mixed(lengths, 512, seed).values()) for seed in range(packing.ISLANDS))
    found = packing.evolve(Scratch(spark, "packing-test"), lengths, 512)
    assert sum((Counter({k: v * n for k, v in Counter(p).items()}) for p, n in found.items()), Counter()) == lengths
    assert max(map(sum, found)) <= 512
    assert sum(found.values()) <= sum(plain.values()) < weakest and found != plain


def test_every_token_has_its_place(spark, tokenizer):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(rng.choice([1, 5, 20, 60, 300]))) for _ in range(400)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(900, None, 0), (901, "", 0), (902, texts[0], 0), (902, texts[0], 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    packed = packing.pack(docs, tokenizer, capacity=64).toPandas()
    encode = packing.encoder(tokenizer)
    tokens = {i: [*encode(t or "").tolist(), 0] for i, t, _ in rows if i is not None}
    assert packed["length"].sum() == sum(len(encode(t or "")) + 1 for _, t, _ in rows)
    for doc, own in packed[packed["doc_id"] < 902].groupby("doc_id"):
        own = own.sort_values("piece")
        assert own["piece"].tolist() == list(range(len(own))) and own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].iloc[1:].eq(64).all() and (len(own) > 1) == (len(tokens[doc]) > 64)
        for start, length, crc in zip(own["start"], own["length"], own["ids_crc32"]):
            assert crc == zlib.crc32(np.array(tokens[doc][start : start + length], dtype="<u4").tobytes())
    for _, own in packed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    rooms = []  # best fit, one piece at a time
    for length in sorted(packed["length"], reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((64 if room is None else room) - length)
    assert packed["sequence_id"].nunique() <= len(rooms)
    assert packing.pack(docs.limit(0), tokenizer).count() == 0
