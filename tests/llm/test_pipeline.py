"""The stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from lapselens.llm.scratch import Scratch

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_decisions_take_effect(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(3)) for _ in range(400)]
    prose = lambda n=80: " ".join(rng.choice(words) for _ in range(n))
    item = prose(40)
    texts = {i: prose() for i in range(60)}
    texts |= {60: texts[3], 61: texts[3].upper(), 62: f"{prose()} {item} {prose()}", 63: "Съешь же ещё этих мягких булок " * 9, 64: None, 65: " "}
    texts[66] = f"{texts[7]} token = abcdefgh12345678 {prose()}"  # a made-up secret
    docs = spark.createDataFrame([(i, t, "aa" if i < 60 else None, "s", len(t or "")) for i, t in texts.items()], COLUMNS)
    tables = Scratch(spark, "test").root
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    kept = {}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], [{63, 64, 65}, {60, 61}, {62}, set()]):
        after = Scratch(spark, "test").store(stage(spark, docs, tables), "docs")
        assert after.columns == docs.columns
        before, kept = {r.doc_id for r in docs.collect()}, {r.doc_id: r for r in after.collect()}
        assert before - set(kept) == gone, name
        docs = after
    assert "abcdefgh12345678" not in kept[66].text and "[secret]" in kept[66].text and kept[66].n_chars == len(kept[66].text)
    assert all(kept[i].text == texts[i] for i in kept if i != 66)
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == set(kept)


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    rng = random.Random(7)
    one, two, three, four = (" ".join(f"word{rng.randrange(5000)}" for _ in range(80)) for _ in range(4))  # made-up texts
    # Repeated rows, an id that a copy and another text share, and copies without an id.
    texts = [(5, one), (5, one), (7, two), (6, two), (7, three), (None, three), (None, four), (None, four)]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in texts], COLUMNS).repartition(3)
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(5, one), (6, two), (7, three), (0, four)])


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    tables = Scratch(spark, "test").root
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_leaks_without_an_id_go_too(spark):
    rng = random.Random(8)
    prose = lambda: " ".join(f"word{rng.randrange(900)}" for _ in range(30))  # made-up texts
    item, clean = prose(), prose()
    rows = [(None, f"{clean} {item}", "a"), (None, clean, "b"), (1, clean, "c"), (1, item, "d"), (2, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, content string")
    tables = Scratch(spark, "test").root
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    assert {r.content for r in corpus_pipeline.benchmark_passages(spark, docs, tables).collect()} == {"b", "c", "e"}
