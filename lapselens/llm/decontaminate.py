"""Benchmark passages in documents, copied or paraphrased, by latent semantic retrieval.

Benchmark items and windows of the documents become TF-IDF vectors over the benchmark's
words, with document frequencies counted over the whole corpus. A randomised singular
value decomposition of the items gives a latent space of low rank. Every window of every
document is projected there and compared with all items of about its length by cosine.
What comes close is checked word by word: the longest common subsequence must cover most
of the item, or a good part of it together with its answer, the item's last sentence.

The benchmark is a query set that is small next to the corpus. It is taken in blocks of at
most ``BLOCK_ITEMS`` items, each with a latent space of its own. Two passes over the
documents, one that counts words and one that searches, serve ``PASS_BLOCKS`` blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import Scratch, small_table

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
RANK = 256
# No more items than the latent space has dimensions: so each of them lies in it, short ones too.
BLOCK_ITEMS = RANK
# Blocks that one pass over the documents searches: bounds the memory of a task.
PASS_BLOCKS = 20
# A word in a smaller share of the documents weighs as much as one in this share. Without that
# bound, the rare words around a copy would outweigh it in a large corpus.
RAREST = 1e-4
# Cosine, estimated in the latent space, from which a window is checked word by word.
CANDIDATE_COSINE = 0.35
# Share of an item's words, in order, that a document must hold; less is enough with the answer.
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.5, 0.8
# Words of a document that are searched at once: bounds the memory of very long texts.
SEARCHED_AT_ONCE = 1 << 15
# Items whose lengths are within this factor share their windows.
LENGTH_STEP = 1.5

LEAK = "doc_id {id}, item_id {item}, coverage double, answer_coverage double, cosine double, first_word bigint, last_word bigint"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def common_subsequence(places: dict[str, int], length: int, words: list[str]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word."""
    full = (1 << length) - 1
    row = full
    for word in words:
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return length - row.bit_count()


def _places(words: list[str]) -> dict[str, int]:
    places: dict[str, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


@dataclass
class Items:
    """A block of benchmark items: their words, answers and latent vectors."""

    ids: list
    words: list[list[str]]
    answers: list[list[str]]
    vocabulary: dict[str, int]
    idf: np.ndarray
    basis: np.ndarray
    latent: np.ndarray

    def classes(self) -> list[tuple[int, np.ndarray]]:
        """(window length, items) for each class of items of about one length."""
        lengths = np.array([len(w) for w in self.words])
        step = np.ceil(np.log(np.maximum(lengths, 1)) / np.log(LENGTH_STEP)).astype(int)
        return [(int(np.ceil(LENGTH_STEP**k)), np.nonzero(step == k)[0]) for k in np.unique(step)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item found in it, with the best match.

    Columns: doc_id, item_id, coverage and answer_coverage (shares of the item's and the
    answer's words found in order), cosine, first_word and last_word (the searched part of
    the document). Case and punctuation don't count. Null and wordless texts and items
    match nothing; repeated rows give repeated results; an empty table gives an empty
    result. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col("text")).where("text rlike '\\\\w'")
    schema = LEAK.format(id=texts.schema["doc_id"].dataType.simpleString(), item=items.schema["item_id"].dataType.simpleString())
    found = small_table(spark, [], "doc_id bigint").selectExpr(*[f"CAST(NULL AS {part.split()[1]}) AS {part.split()[0]}" for part in schema.split(", ")])
    for number, blocks in enumerate(_passes(items)):
        found = found.unionByName(texts.mapInPandas(_search(_prepare(scratch, texts, blocks, number)), schema))
    return found


def _passes(items: DataFrame):
    """Lists of blocks that are searched in one pass."""
    blocks = [[]]
    for row in items.toLocalIterator():
        if len(blocks[-1]) == BLOCK_ITEMS:
            if len(blocks) == PASS_BLOCKS:
                yield blocks
                blocks = []
            blocks.append([])
        blocks[-1].append(row)
    if blocks[-1]:
        yield blocks


def _numbered(items: list[list[str]]) -> dict[str, int]:
    return {w: i + 1 for i, w in enumerate(sorted({w for item in items for w in item}))}


def _prepare(scratch: Scratch, texts: DataFrame, blocks: list[list], number: int) -> list[Items]:
    """Count the words of all blocks in one pass over the documents, then find each block's latent space."""
    words = [[words_of(r["text"]) for r in block] for block in blocks]
    everything = _numbered([item for block in words for item in block])
    n = _document_frequencies(texts, everything)
    prepared = []
    for i, (block, own) in enumerate(zip(blocks, words)):
        vocabulary = _numbered(own)
        idf = _inverse(n[[0, *(everything[w] for w in vocabulary)]])
        prepared.append(_latent(scratch, block, own, vocabulary, idf, f"items-{number}-{i}"))
    return prepared


def _latent(scratch: Scratch, block: list, words: list[list[str]], vocabulary: dict[str, int], idf: np.ndarray, name: str) -> Items:
    answers = [words_of([s for s in SENTENCE_END.split(r["text"].strip()) if WORD.search(s)][-1]) for r in block]
    rows = []
    for i, counts in enumerate(map(Counter, words)):
        places = [vocabulary[w] for w in counts]
        weights = np.array(list(counts.values())) * idf[places]
        rows.append((i, places, (weights / max(np.linalg.norm(weights), 1e-12)).tolist()))
    matrix = scratch.store(small_table(scratch.spark, rows, "item int, word array<int>, weight array<double>").repartition(8), name)
    basis = randomised_svd(matrix, len(vocabulary) + 1, min(RANK, len(block)))
    latent = np.stack([np.array(weight) @ basis[word] for _, word, weight in rows])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    basis[0] = 0
    return Items([r["item_id"] for r in block], words, answers, vocabulary, idf, (basis * idf[:, None]).astype(np.float32), latent.astype(np.float32))


def _document_frequencies(texts: DataFrame, vocabulary: dict[str, int]) -> np.ndarray:
    """In how many of all documents each of the benchmark's words stands; place 0 has the number of documents."""

    def counted(batches):
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for rows in batches:
            for text in rows["text"]:
                total[list({0, *map(vocabulary.get, words_of(text), repeat(0))})] += 1  # place 0 counts documents
        yield pd.DataFrame({"word": np.arange(len(total)), "n": total})

    n = np.zeros(len(vocabulary) + 1)
    for word, count in texts.select("text").mapInPandas(counted, "word int, n bigint").groupBy("word").agg(F.sum("n")).collect():
        n[word] = count
    return n


def _inverse(n: np.ndarray) -> np.ndarray:
    """Inverse document frequencies; they depend on shares of the corpus, not on its size."""
    idf = np.log((2 + n[0]) / (1 + n))
    idf[0] = np.log(2 + n[0])  # a word that no item has counts as a rare one
    return np.minimum(idf, -np.log(RAREST))


def _search(blocks: list[Items]):
    """Find the items of all blocks in each text of the batches."""
    columns = ["doc_id", "item_id", "coverage", "answer_coverage", "cosine", "first_word", "last_word"]

    def searched(batches):
        finders = [(items.ids, _finder(items)) for items in blocks]
        for rows in batches:
            found = []
            for doc, text in zip(rows["doc_id"], rows["text"]):
                words = words_of(text)
                found += [(doc, ids[item], *match) for ids, leaks in finders for item, match in leaks(words).items()]
            yield pd.DataFrame(found, columns=columns)

    return searched


def _finder(items: Items):
    """A function that finds the items of one block in the words of a text."""
    classes = items.classes()
    overlap = 2 * max(width for width, _ in classes)
    places, answers = [_places(w) for w in items.words], [_places(w) for w in items.answers]

    def candidates(words: list[str]):
        """(cosine, first word, last word, item) of windows that lie close to an item.

        A window can't come closer to any item than the share of its length that the
        items' words make up; only windows with enough of them are projected.
        """
        ids = np.fromiter(map(items.vocabulary.get, words, repeat(0)), dtype=np.int32, count=len(words))
        square = items.idf[ids] ** 2
        total, shared = np.append(0, np.cumsum(square)), np.append(0, np.cumsum(np.where(ids > 0, square, 0)))
        for width, members in classes:
            step = max(1, width // 4)
            first = np.arange(0, max(1, len(words) - width + step), step)
            last = np.minimum(first + width, len(words))
            length = total[last] - total[first]
            close = np.nonzero(shared[last] - shared[first] >= CANDIDATE_COSINE**2 * length)[0]
            for at in close:
                window = items.basis[ids[first[at] : last[at]]].sum(0)
                near = items.latent[members] @ window / max(length[at], 1e-12) ** 0.5
                for item in np.nonzero(near >= CANDIDATE_COSINE)[0]:
                    yield float(near[item]), max(0, first[at] - width // 2), last[at] + width // 2, members[item]

    def told(item: int, window: list[str]) -> float:
        """Share of the item's words that the window has, by their inverse document frequency."""
        weights = {w: items.idf[items.vocabulary[w]] for w in items.words[item]}
        return sum(weights[w] for w in weights.keys() & set(window)) / max(sum(weights.values()), 1e-12)

    def leaks(words: list[str]) -> dict:
        best: dict = {}
        for start in range(0, len(words), SEARCHED_AT_ONCE):
            part = words[start : start + SEARCHED_AT_ONCE + overlap]
            for cosine, first, last, item in candidates(part):
                if item in best and best[item][0] >= COPIED:
                    continue
                n, m, window = len(items.words[item]), len(items.answers[item]), part[first:last]
                coverage = common_subsequence(places[item], n, window) / n
                if coverage >= PARAPHRASED and coverage > best.get(item, (0,))[0]:
                    answered = common_subsequence(answers[item], m, window) / m
                    if coverage >= COPIED or answered >= ANSWERED and told(item, window) >= PARAPHRASED:
                        best[item] = (coverage, answered, cosine, start + first, start + min(last, len(part)) - 1)
        return best

    return leaks


def randomised_svd(matrix: DataFrame, n_words: int, rank: int, turns: int = 3, seed: int = 3) -> np.ndarray:
    """The leading right singular vectors of a sparse matrix whose rows are spread over tasks.

    A random start is multiplied by the matrix and its transpose ``turns`` times. Each task
    does so for its rows; only sums of the size of the result reach the driver.
    """
    basis = np.random.default_rng(seed).normal(size=(n_words, rank))
    for _ in range(turns):
        basis, _ = np.linalg.qr(basis)

        def multiplied(batches, basis=basis):
            total = np.zeros_like(basis)
            for rows in batches:
                for word, weight in zip(rows["word"], rows["weight"]):
                    total[word] += np.outer(weight, weight @ basis[word])
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = matrix.mapInPandas(multiplied, "total binary").toLocalIterator()
        basis = sum(np.frombuffer(p["total"]).reshape(basis.shape) for p in parts)
    return np.linalg.qr(basis)[0]
