"""From raw documents to packed training sequences, in five stages.

Every stage takes a session, the documents that the stage before it kept, and the folder
of tables. It returns a DataFrame that is written and read back before the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.llm import decontaminate, language, packing, secret_scan, simhash
from lapselens.llm.scratch import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are written in, and those without a letter."""
    predicted = language.predicted(language.fit(docs), "text")
    return docs.select(F.struct("*").alias("doc"), predicted.alias("language")).where("NOT language.rejected").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Ids may repeat or be missing, so rows are told apart by a key that is stored with them.
    """
    scratch = Scratch(spark, "rows")
    row = "_row" + "_" * max(map(len, docs.columns))  # longer than all names in use
    rows = scratch.store(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    groups = simhash.near_duplicate_groups(rows, id_col=row, shingle_words=3, max_distance=2).select(F.col("doc_id").alias(row), "component_id")
    members = scratch.store(rows.select(row, "doc_id").join(groups, row), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", row)).alias("first")).select(f"first.{row}")
    copies = scratch.store(members.select(row).join(first, row, "left_anti"), "copies")
    return rows.join(copies, row, "left_anti").select(docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Equal texts go together, whatever their ids."""
    content = F.xxhash64("text")  # short, so that the leaks are a small table
    leaks = decontaminate.benchmark_leaks(docs.select(content.alias("content"), "text"), spark.read.parquet(f"{tables}/benchmark.parquet"), id_col="content")
    found = Scratch(spark, "leaks").store(leaks.select("doc_id").distinct().withColumnRenamed("doc_id", "content"), "contents")
    return docs.join(found, content == found["content"], "left_anti")


def secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    scratch = Scratch(spark, "redaction")
    found = secret_scan.scan(docs, f"{scratch.root}/ledger").where(F.size("spans") > 0).dropDuplicates(["doc_id", "blob"])
    found = scratch.store(found.select(F.col("doc_id").alias("id"), "blob", "spans"), "found")
    suspect = secret_scan.may_hold(F.col("text"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.unhex(F.sha2("doc.text", 256)) == F.col("blob"))
    joined = docs.where(suspect).select(F.struct("*").alias("doc")).join(found, same, "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(secret_scan.redacted(F.col("doc.text"), F.col("spans")))
    clean = {"text": text, "n_chars": F.when(F.col("spans").isNull(), F.col("doc.n_chars")).otherwise(F.length(text).cast("bigint"))}
    cleaned = joined.select(*[clean.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
    return docs.where(~suspect).unionByName(cleaned)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the documents into pieces and place them in training sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("known languages", known_languages),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is kept in the shared folder."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
