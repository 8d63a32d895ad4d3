"""Runs against a search of every period, in texts of few words and of one phrase."""

from __future__ import annotations

import hashlib
import random
import time

import pytest

from lapselens.llm import repetition


def brute_force(words):
    """Every maximal stretch at every period; the smallest period of each counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                start = i - period if start is None else start
            elif start is not None:
                if i - start >= max(repetition.LEAST_WORDS, 2 * period):
                    found.setdefault((start, i - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    rng = random.Random(2)
    for size in range(120):
        yield [rng.choice([b"a", b"b"]) for _ in range(size)]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(150):
            phrase = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 25))]
            words += phrase * rng.randrange(1, 6) + phrase[: rng.randrange(len(phrase))]
        yield words
    odd = [b"a", b"b"] * 25 + [b"a"]
    yield from ([b"a"] * 60, odd + odd, (([b"a"] * 9 + [b"b"]) * 3 + [b"c"]) * 3)


@pytest.mark.parametrize("visited", [0, 24, 10_000])
def test_runs_match_brute_force(monkeypatch, visited):
    monkeypatch.setattr(repetition, "VISITED", visited)
    total = 0
    for words in made_up_texts():
        runs = repetition.runs_of(words)
        assert runs == brute_force(words)
        total += len(runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert repetition.collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]
    assert total > 300


def test_texts_of_one_phrase_take_no_square_of_their_length():
    begin = time.perf_counter()
    assert repetition.runs_of([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert (0, 100_100, 1001) in repetition.runs_of(([b"a"] * 1000 + [b"b"]) * 100)
    assert time.perf_counter() - begin < 60


def test_summary_of_odd_rows(spark):
    phrase = "one\ttwo\x0b three\u00a0four\n" * 6
    rows = [(1, phrase, 0), (1, phrase, 0), (2, None, 0), (3, "", 0), (None, "x " * 30, 0), (4, " \x1cé ", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = {r.doc_id: r for r in repetition.repetition_summary(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert repetition.repetition_summary(docs).count() == 6
    assert tuple(found[1])[1:] == (1, 0, 18, 3, 6000, sha("0,18,3\n"), sha("one two three\u00a0four"))
    assert tuple(found[None])[1:] == (1, 0, 30, 1, 30_000, sha("0,30,1\n"), sha("x"))
    for i, text in ((2, ""), (3, ""), (4, "\x1cé")):
        assert tuple(found[i])[1:] == (0, None, None, None, None, sha(""), sha(text))
    assert repetition.repetition_summary(docs.limit(0)).count() == 0
