"""Stretches of a text whose words repeat with a fixed period, and the text without the repeats.

A run is a stretch of consecutive words that equals itself moved by its smallest period,
holds at least two periods and ``LEAST_WORDS`` words, and can't be extended. Runs are found
while the words go by. Every word looks up its earlier occurrences; the distance to one is
a lag. If the words before matched at that lag too, the match grows by one word. A lag at
which the next word doesn't match has ended, and gives a run at once if its match is long
enough. Words are looked up together with the ones before them, as the shortest possible
run repeats ``SEED_WORDS`` words; that leaves few occurrences in ordinary text.

In texts made of few phrases, most words have very many earlier occurrences. There, lags
are only looked at where a long enough match must pass: a match at a lag between 2^k and
2^(k+1) spans at least 2^k words, so it holds a word whose number is divisible by 2^k. The
match around such a word is measured by doubling. Both ways find the same runs.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
# Half of the shortest run: so many words in a row match at the lag of any run.
SEED_WORDS = LEAST_WORDS // 2
# Earlier occurrences per word, on average, up to which all of them are visited.
VISITED = 24
FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _numbers(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))


def _phrases(ids: np.ndarray) -> np.ndarray:
    """Equal numbers for equal stretches of ``SEED_WORDS`` words, by their first word."""
    names, base = ids, int(ids.max()) + 1
    limit = base
    for more in range(1, SEED_WORDS):
        if limit * base >= 1 << 63:
            names = np.unique(names, return_inverse=True)[1]
            limit = int(names.max()) + 1
        names, limit = names[:-1] * base + ids[more:], limit * base
    return names


def _needed(lag):
    """Words that must match at a lag to make a run."""
    return np.maximum(lag, LEAST_WORDS - lag)


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), sorted."""
    if len(words) < LEAST_WORDS:
        return []
    ids = _numbers(words)
    names = _phrases(ids)
    ordered = np.sort(names)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    names = np.unique(names, return_inverse=True)[1]
    counts = np.bincount(names)
    few = (counts * (counts - 1)).sum() <= 2 * VISITED * len(words)
    stretches: dict[tuple[int, int], int] = {}
    for start, length, lag in _online(names, counts) if few else _anchored(ids):
        stretches[start, length] = min(lag, stretches.get((start, length), lag))
    return sorted((start, length, period) for (start, length), period in stretches.items())


def _online(names: np.ndarray, counts: np.ndarray):
    """(start, length, lag) of every long enough match, in the order in which they end."""
    earlier: dict[int, list[int]] = {}
    active: dict[int, int] = {}
    again = np.nonzero(counts[names] > 1)[0]
    next_word = 0
    for at, name in zip([*again.tolist(), len(names) + 1], [*names[again].tolist(), -1]):
        if at > next_word:  # the words between occur only once, so no match goes on
            yield from _ended(active, next_word)
            active = {}
        places = earlier.setdefault(name, [])
        grown = {at - place: active.pop(at - place, SEED_WORDS - 1) + 1 for place in places}
        if active:
            yield from _ended(active, at)
        active, next_word = grown, at + 1
        places.append(at)


def _ended(matches: dict[int, int], at: int):
    """Of the matches that end before phrase ``at``, those that make a run."""
    for lag, matched in matches.items():
        if matched >= lag and matched + lag >= LEAST_WORDS:
            yield at + SEED_WORDS - 1 - matched - lag, matched + lag, lag


def _anchored(ids: np.ndarray):
    """The same matches, from the words that each of them must hold."""
    n = len(ids)
    # Row k numbers the 2^k words that end at each place; places with fewer words are all different.
    doubled = [ids]
    while 2 << len(doubled) - 1 <= n:
        half, before = 1 << len(doubled) - 1, doubled[-1]
        pairs = before[half:] * (before.max() + 1) + before[:-half]
        number = np.unique(pairs, return_inverse=True)[1]
        doubled.append(np.concatenate([np.arange(half) + len(pairs), number]))
    for k in range(max(1, (n // 2).bit_length())):
        anchors, lags = np.arange(0, n, 1 << k), np.arange(1 << k, 2 << k)
        for lag_part in np.array_split(lags, max(1, len(anchors) * len(lags) >> 20)):
            at, lag = (g.ravel() for g in np.meshgrid(anchors, lag_part, indexing="ij"))
            same = at >= lag
            at, lag = at[same], lag[same]
            same = ids[at] == ids[at - lag]
            at, lag = at[same], lag[same]
            first, last = at.copy(), at.copy()  # before the match, and its last word
            for j in reversed(range(len(doubled))):
                size, number = 1 << j, doubled[j]
                possible = first - lag >= size - 1
                possible[possible] = number[first[possible]] == number[(first - lag)[possible]]
                first[possible] -= size
                possible = last + size < n
                possible[possible] = number[last[possible] + size] == number[(last - lag)[possible] + size]
                last[possible] += size
            matched = last - first
            long = matched >= _needed(lag)
            yield from zip((first + 1 - lag)[long].tolist(), (matched + lag)[long].tolist(), lag[long].tolist())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that come after the first period of a run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))


def periodic_runs(text: Column | str) -> Column:
    """A struct of ``runs`` (start, length, period; in words from 0) and ``collapsed`` for each text.

    Words are parted by ASCII white space. ``collapsed`` joins the words that aren't
    repeats by single spaces. A null, empty or short text has no run. The time grows
    little faster than the text, whatever it holds.
    """

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            runs = runs_of(words)
            kept = collapse(words, runs) if runs else words
            out.append(([dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    return found(text)


def repetition_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shortest period. Documents
    without a run have nulls there. Repeated rows and null ids are kept; an empty table
    gives an empty result. Other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), periodic_runs(text_col).alias("found")).select("doc_id", "found.*")
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period")))
    longest = found.withColumn("first", F.array_min(order))
    length, period = -F.col("first.size"), F.col("first.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "first.start",
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
