"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.llm import decontaminate, html_text, language, multi_index, packing, personal_data, secret_scan, sharding, simhash, whitening
from lapselens.llm.scratch import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, tables, "documents"), shingle_words=3, max_distance=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """How many near copies every embedding has, and which vector of its group stays."""
    return multi_index.near_duplicate_vectors(_table(spark, tables, "embeddings"), min_cosine=0.95)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    whitened = whitening.whitened_vectors(_table(spark, tables, "embeddings"), components=4)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))


# A quarter of the documents is held out: it never teaches the language model.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = _table(spark, tables, "documents")
    model = language.fit(docs.where(f"NOT ({HELD_OUT})"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), language.predicted(model, "text").alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where secrets stand in every document, and how many of each kind."""
    ledger = f"{Scratch(spark, 'secret-ledger').root}/scanned"
    found = secret_scan.scan(_table(spark, tables, "documents"), ledger)
    counts = [F.expr(f"size(filter(spans, s -> s.rank = {i}))").cast("bigint").alias(f"n_{r.kind}") for i, r in enumerate(secret_scan.RULES)]
    spans = secret_scan.written(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where personal data stand in every document; the counts and the digest cover the standard forms only."""
    found = personal_data.find_personal_data(_table(spark, tables, "documents"))
    counts = [F.expr(f"size(filter(standard, s -> s.kind = {i}))").cast("bigint").alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    digest = F.sha2(personal_data.written(F.col("standard")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.written(F.concat("standard", "added")).alias("spans"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Forty shards of about equal size, with each document's place in its shard."""
    placed = sharding.shard_by_bytes(_table(spark, tables, "documents"), shards=40)
    law = (F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    return placed.select("doc_id", "size", "text_crc32", *law, "virtual_slot", "map_version")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage that a document holds, copied or paraphrased."""
    return decontaminate.benchmark_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


SEQUENCE_TOKENS = 2048


def _tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables, "documents"), _tokenizer(), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page, laid out in blocks, lists and aligned tables."""
    texts = _table(spark, tables, "pages").select("page_id", "url", html_text.rendered("html").alias("text"))
    return texts.withColumn("n_lines", F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n"))))
