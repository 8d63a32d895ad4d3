"""Held-out accuracy, rejection of foreign texts, and odd rows."""

from __future__ import annotations

import random

from lapselens.llm import language

# Made-up vocabularies of three invented languages.
SOUNDS = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ein", "ung", "pf", "er"], "cc": ["éa", "oux", "ill", "èq", "ant"]}


def made_up(lang, rng, words):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_and_rejection(spark):
    rng = random.Random(8)
    rows = [(i, made_up(lang, rng, rng.choice([4, 30, 300])), lang, "x") for i, lang in enumerate(list(SOUNDS) * 60)]
    wrong = [(1000 + i, made_up("aa", rng, 50), "bb", "x") for i in range(3)]
    docs = spark.createDataFrame(rows + wrong + [(2000, None, "aa", "x"), (2001, "12", "aa", "x")], "doc_id bigint, text string, lang string, score string")
    model = language.fit(docs)
    assert set(model.languages) == set(SOUNDS)
    held = {i: (made_up(lang, rng, 20), lang) for i, lang in enumerate(list(SOUNDS) * 30)}
    assert sum(model.predict(t)[0] == lang for t, lang in held.values()) >= 88
    assert not any(model.predict(t)[2] for t, _ in held.values())
    assert model.predict("Съешь же ещё этих мягких французских булок " * 9)[2]
    tested = spark.createDataFrame([(0, None), (1, ""), (2, "12 ?!"), (3, "Kalomi tu"), (4, "ka" * 200_000)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["p"] for r in tested.select("doc_id", language.predicted(model, "text").alias("p")).collect()}
    assert [found[i]["lang"] for i in range(5)] == ["und", "und", "und", "aa", "aa"]
    assert all(found[i]["rejected"] and found[i]["score"] == 0 for i in range(3)) and 0 < found[3]["score"] <= 1


def test_unlabelled_language_with_the_same_letters(spark):
    rng = random.Random(9)
    # Made-up languages that share their alphabet and some syllables; one odd text has a wrong label.
    sounds = {"dd": "ka lo mi tu re sa".split(), "ee": "kal om it ut er sa".split(), "ff": "ark ol imo tur se sa".split()}
    text = lambda lang: " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.choice([100, 300])))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["dd", "ee"] * 150)] + [(900, text("ff"), "dd")]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert sum(model.predict(text("ff"))[2] for _ in range(100)) >= 95
    assert sum(model.predict(text(lang))[2] for lang in ["dd", "ee"] * 50) <= 2


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "aa")], "doc_id bigint, text string, lang string")
    assert language.fit(docs).predict("text") == ("und", 0.0, True)
    assert language.fit(spark.createDataFrame([(1, "?", "aa")], "doc_id bigint, text string, lang string")).predict("text")[0] == "und"
