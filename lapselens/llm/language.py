"""Language of a text by the nearest of several centroids per language.

A text becomes a vector of the letter n-grams of its words, weighted by TF-IDF and scaled
to length one. The texts of one language differ among themselves (short or long, prose or
lists), so each language has several centroids, found by clustering. A text gets the
language of the centroid with the highest cosine. It is rejected if it lies farther from
there than nearly all texts of that language and of its kind (short or long) that the
centroids were not fitted on: then it is in none of the languages.

The model is fitted on at most about ``sample`` labelled texts per language; whole texts
are used in fitting and in prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import small_table

UNKNOWN = "und"
FEATURES_LOG2 = 12
FEATURES = 1 << FEATURES_LOG2
# One odd multiplier for each place in an n-gram, by its length.
MIX = {1: (0x9E3779B1,), 2: (0x85EBCA77, 0xC2B2AE3D), 3: (0x27D4EB2F, 0x165667B1, 0xD3A2646D)}
# Texts of fewer letters than this are short; their vectors are sparse and lie farther out.
SHORT = 256
# Share of a language's texts that may be odd: they set no limit and have no centroid of their own.
ODD = 0.01
# A new text may lie a little farther out than those: its cosine must reach this share of theirs.
SLACK = 0.9
# From this cosine on no text is rejected: names or code may set it apart from very uniform ones.
NEAR = 0.5


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, int]:
    """Hashed counts of a text's letter n-grams, word boundaries included, and its number of letters."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])]
    counts = np.zeros(FEATURES, dtype=np.int64)
    for size, mix in MIX.items():
        if len(codes) >= size:
            mixed = sum(codes[i : len(codes) - size + 1 + i] * np.uint32(m) for i, m in enumerate(mix))
            counts += np.bincount((mixed ^ mixed >> 15) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - FEATURES_LOG2), minlength=FEATURES)
    return counts, int(letter.sum())


@dataclass
class LanguageModel:
    """Centroids of all languages, and the lowest cosines that each accepts of short and of long texts."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    lowest: tuple[tuple[float, float], ...] = ()

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether the text is rejected."""
        counts, letters = ngram_counts(text)
        if not letters or not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        score = float(min(max(near[best], 0.0), 1.0))
        return self.languages[best], score, score < self.lowest[best][letters >= SHORT]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample: int = 600, clusters: int = 4) -> LanguageModel:
    """Fit on about ``sample`` texts of each language, chosen by a hash of their id.

    Rows without a language or a letter teach nothing. Without any labelled row the model
    knows no language and rejects every text.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    spark = labelled.sparkSession
    if not sizes:
        return LanguageModel(np.ones(FEATURES), [], np.zeros((0, FEATURES)))
    shares = small_table(spark, [(k, sample / n) for k, n in sizes.items()], "lang string, share double")
    chosen = known.join(F.broadcast(shares), "lang").where(F.expr("pmod(xxhash64(id), 1000000) < 1000000 * share"))

    def counted(batches):
        for rows in batches:
            both = [ngram_counts(t) for t in rows["text"]]
            places = [np.nonzero(c)[0] for c, _ in both]
            counts = [c[at].astype("int32") for (c, _), at in zip(both, places)]
            out = pd.DataFrame({"lang": rows["lang"], "letters": [n for _, n in both], "places": [p.astype("int16") for p in places], "counts": counts})
            yield out[out["letters"] > 0]

    rows = chosen.select("lang", "text").mapInPandas(counted, "lang string, letters bigint, places array<smallint>, counts array<int>")
    rows = rows.toPandas().sort_values(["lang", "letters"], kind="stable")
    return _fit_sample(rows, clusters)


def _dense(rows: pd.DataFrame) -> np.ndarray:
    """The n-gram counts of texts as a matrix."""
    matrix = np.zeros((len(rows), FEATURES), dtype=np.float32)
    for row, places, counts in zip(matrix, rows["places"], rows["counts"]):
        row[places] = counts
    return matrix


def _fit_sample(rows: pd.DataFrame, clusters: int) -> LanguageModel:
    if rows.empty:
        return LanguageModel(np.ones(FEATURES), [], np.zeros((0, FEATURES)))
    model = _fit_centroids(rows, clusters)
    limits = _limits(rows, clusters)
    model.lowest = tuple(limits[lang] for lang in model.languages)
    return model


def _limits(rows: pd.DataFrame, clusters: int) -> dict[str, tuple[float, float]]:
    """By language, the lowest cosines accepted of short and of long texts.

    Each half of the texts is compared with centroids of the other half, as new texts will
    be. Texts that lie nearer to another language than their label's don't count.
    """
    languages, labels = sorted(set(rows["lang"])), rows["lang"].to_numpy()
    near = np.zeros((len(rows), len(languages)))
    for half in (0, 1) if len(rows) > 1 else ():
        model = _fit_centroids(rows.iloc[1 - half :: 2], clusters)
        cosines = model.vector(_dense(rows.iloc[half::2])) @ model.centroids.T
        for k, lang in enumerate(languages):
            near[half::2, k] = cosines[:, np.array(model.languages) == lang].max(1, initial=0.0)
    best, long = near.argmax(1), rows["letters"].to_numpy() >= SHORT
    limits = {}
    for k, lang in enumerate(languages):
        both = []
        for kind in (~long, long):
            own = near[kind & (labels == lang) & (best == k), k]
            both.append(min(NEAR, SLACK * float(np.quantile(own, ODD))) if len(own) else None)
        # Without training texts of a kind, the other kind's limit serves, halved for short texts.
        short_limit, long_limit = both
        limits[lang] = (
            (long_limit or 0.0) / 2 if short_limit is None else short_limit,
            (short_limit or 0.0) if long_limit is None else long_limit,
        )
    return limits


def _fit_centroids(rows: pd.DataFrame, clusters: int) -> LanguageModel:
    vectors = _dense(rows)
    idf = (np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(0))) + 1).astype(np.float32)
    vectors = np.log1p(vectors, out=vectors)
    vectors *= idf
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]  # makes no copy of the matrix
    labels = rows["lang"].to_numpy()
    books = {lang: _spherical_means(vectors[labels == lang], clusters) for lang in sorted(set(labels))}
    names, centroids = np.repeat(list(books), [len(b) for b in books.values()]), np.concatenate(list(books.values()))
    # Wrongly labelled texts can form a cluster inside another language: it goes, if most
    # of the texts that lie nearest to it have another label.
    near = vectors @ centroids.T
    own = near.argmax(1)
    agree = np.array([(labels[own == k] == names[k]).mean() if (own == k).any() else 0.0 for k in range(len(names))])
    share = np.array([(own == k).sum() / (labels == names[k]).sum() for k in range(len(names))])
    kept = (agree >= 0.5) & (share > ODD)
    kept |= ~np.isin(names, names[kept]) & (agree == [agree[names == n].max() for n in names])
    return LanguageModel(idf, names[kept].tolist(), centroids[kept])


def _spherical_means(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one; the first ones are chosen far apart."""
    mean = vectors.mean(0)
    book = [vectors[int((vectors @ mean).argmax())]]
    while len(book) < min(clusters, len(vectors)):
        near = np.max([vectors @ b for b in book], axis=0)
        if near.min() > 0.999:
            break
        book.append(vectors[int(near.argmin())])
    centroids = np.stack(book)
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        for k in range(len(centroids)):
            if (own == k).any():
                total = vectors[own == k].sum(0)
                centroids[k] = total / max(np.linalg.norm(total), 1e-12)
    return centroids


def predicted(model: LanguageModel, text: Column | str) -> Column:
    """A struct of lang, score (0 to 1) and rejected for each text; null texts are rejected."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return predict(text)
