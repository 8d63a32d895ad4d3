"""Documents packed into as few fixed-length training sequences as possible.

Each text is tokenized and closed with an end mark; longer ones are cut into full pieces.
For packing, only the lengths matter, and there are no more different lengths than a
sequence has tokens. So a packing is a list of patterns (which lengths share a sequence)
with the number of sequences that use each, and its size doesn't grow with the corpus.

A grouping genetic algorithm finds the packing. It starts from mixed packings that place
the lengths in random order. A child takes over well-filled sequences of one parent whole,
then those of the other that the remaining pieces still allow, and places what was displaced
by best fit. Islands evolve apart as Spark tasks and pass their best packing on to the next
island. Plain best fit, longest pieces first, is the mark to meet: it is taken only if no
island needs as few sequences. At last every piece finds its sequence by its rank among the
pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import Scratch, small_table

END = 0
ISLANDS, EPOCHS, CHILDREN, SURVIVORS = 4, 8, 40, 4
# Pieces of one length are ranked in this many parts.
RANK_PARTS = 256
# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Packing = dict[tuple[int, ...], int]


@cache
def encoder(path: str):
    """A function from text to token ids, for a byte-level BPE tokenizer file.

    The vocabulary is handed to a faster encoder of the same merges. Texts that hold a
    special token's string go through the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.asarray(fast.encode_to_numpy(text, disallowed_special=()), dtype="<u4")

    return encode


def cut(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the pieces of every tokenized document.

    Only a document of more than ``capacity`` tokens is cut; its first piece is the short one.
    """

    def pieces(batches):
        encode = encoder(tokenizer)
        for rows in batches:
            out = []
            for doc, text in zip(rows["doc_id"], rows["text"]):
                ids = np.append(encode(text or ""), np.uint32(END)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                out += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(packing: Packing, pieces: Counter, capacity: int, order: list[int] | None = None) -> Packing:
    """Place pieces where they leave the least room; open new sequences if none has room.

    The lengths are taken in ``order``, by default the longest first.
    """
    by_room: dict[int, Packing] = {}
    for pattern, n in packing.items():
        by_room.setdefault(capacity - sum(pattern), {})[pattern] = n
    rooms = sorted(by_room)

    def put(pattern: tuple[int, ...], n: int) -> None:
        room = capacity - sum(pattern)
        if room not in by_room:
            by_room[room] = {}
            insort(rooms, room)
        by_room[room][pattern] = by_room[room].get(pattern, 0) + n

    for length in order or sorted(pieces, reverse=True):
        left = pieces[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                pattern, n, room = (), left, capacity
            else:
                room = rooms[at]
                pattern, n = by_room[room].popitem()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            each = min(room // length, left)
            used = min(n, left // each)
            if n > used and pattern:
                put(pattern, n - used)
            put(tuple(sorted((*pattern, *[length] * each))), used)
            left -= used * each
    return {p: n for group in by_room.values() for p, n in group.items()}


def _take(packing: Packing, order: list[tuple[int, ...]], supply: Counter, into: Packing) -> None:
    """Move whole sequences into a child, as many of each pattern as the pieces left allow."""
    for pattern in order:
        need = Counter(pattern)
        n = min(packing[pattern], *(supply[length] // k for length, k in need.items()))
        if n > 0:
            into[pattern] = into.get(pattern, 0) + n
            for length, k in need.items():
                supply[length] -= n * k


def crossed(one: Packing, other: Packing, lengths: Counter, capacity: int, random: np.random.Generator) -> Packing:
    """A child with well-filled sequences of ``other``, then of ``one``, and best fit for the rest."""
    supply, child = Counter(lengths), {}
    full = sorted(other, key=sum, reverse=True)
    chosen = [p for p in full[: max(1, len(full) // 2)] if random.random() < 0.5]
    _take(other, chosen, supply, child)
    # The least filled sequences of the first parent are broken up.
    keep = sorted(one, key=sum, reverse=True)
    _take(one, keep[: max(1, int(len(keep) * random.uniform(0.3, 1)))], supply, child)
    return best_fit(child, +supply, capacity)


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones beside emptier ones; the smallest is best."""
    return sum(packing.values()), -sum(n * (sum(p) / capacity) ** 2 for p, n in packing.items())


def mixed(lengths: Counter, capacity: int, seed: int) -> Packing:
    """A packing to start from: the lengths are placed in random order, so it wastes some room."""
    order = np.random.default_rng(seed).permutation(sorted(lengths))
    return best_fit({}, lengths, capacity, [int(length) for length in order])


def evolve(scratch: Scratch, lengths: Counter, capacity: int) -> Packing:
    """The best packing of all islands, or best fit if that needs fewer sequences.

    Stops as soon as no packing can be smaller.
    """
    least = -(-sum(length * n for length, n in lengths.items()) // capacity)
    elites = [mixed(lengths, capacity, seed) for seed in range(ISLANDS)]
    for epoch in range(EPOCHS):
        if min(sum(e.values()) for e in elites) == least:
            break
        # Each island also gets the elite of the one before it.
        rows = [(i, _written(elites[i]), _written(elites[i - 1])) for i in range(ISLANDS)]

        def island(batches, epoch=epoch):
            for table in batches:
                for number, *packings in table.itertuples(index=False):
                    random = np.random.default_rng([epoch, number])
                    people = [_read(p) for p in packings]
                    for _ in range(CHILDREN):
                        a, b = random.integers(0, len(people), 2)
                        people.append(crossed(people[a], people[b], lengths, capacity, random))
                        people = sorted(people, key=lambda p: fitness(p, capacity))[:SURVIVORS]
                    yield pd.DataFrame({"island": [number], "packing": [_written(people[0])]})

        table = small_table(scratch.spark, rows, "island int, own string, neighbour string").repartition(ISLANDS, "island")
        evolved = {r["island"]: _read(r["packing"]) for r in table.mapInPandas(island, "island int, packing string").collect()}
        elites = [evolved[i] for i in range(ISLANDS)]
    return min([*elites, best_fit({}, lengths, capacity)], key=lambda p: sum(p.values()))


def _written(packing: Packing) -> str:
    return json.dumps([[*p, n] for p, n in packing.items()])


def _read(packing: str) -> Packing:
    return {tuple(p): n for *p, n in json.loads(packing)}


def _places(packing: Packing) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of ranks: (first rank, first sequence, pieces a sequence, offset of the first)."""
    runs: dict[int, list] = {}
    ranks, sequence = Counter(), 0
    for pattern, n in packing.items():
        offset = 0
        for length, k in sorted(Counter(pattern).items()):
            runs.setdefault(length, []).append((ranks[length], sequence, k, offset))
            ranks[length] += n * k
            offset += length * k
        sequence += n
    return {length: tuple(np.array(column) for column in zip(*rows)) for length, rows in runs.items()}


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's.
    A null text is an empty one: it has only the end mark. Repeated rows and rows with a
    null id are packed like others. An empty table gives an empty result. Other columns
    are ignored.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.store(cut(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), tokenizer, capacity), "pieces")
    part = F.expr(f"pmod(xxhash64(doc_id, piece), {RANK_PARTS})").alias("part")
    counts = pieces.groupBy("length", part).agg(F.count("*").alias("n"))
    before = counts.select("length", "part", F.expr("coalesce(sum(n) OVER (PARTITION BY length ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("before"))
    lengths = Counter({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()})  # one row per length
    places = _places(evolve(scratch, lengths, capacity))

    def placed(batches):
        for rows in batches:
            sequence, offset = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
            for length, at in rows.groupby("length").indices.items():
                first, base, each, start = places[length]
                rank = rows["rank"].to_numpy()[at]
                run = np.searchsorted(first, rank, side="right") - 1
                turn, spot = np.divmod(rank - first[run], each[run])
                sequence[at], offset[at] = base[run] + turn, start[run] + spot * length
            yield rows.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    in_part = F.expr("row_number() OVER (PARTITION BY length, part ORDER BY doc_id, piece, ids_crc32) - 1")
    ranked = pieces.withColumn("part", part).withColumn("in_part", in_part).join(before, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("in_part")).alias("rank"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInPandas(placed, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
