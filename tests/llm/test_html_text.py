"""Layout of made-up pages, and no visible word lost on damaged ones."""

from __future__ import annotations

import random

import pytest

from lapselens.llm.html_text import COLUMN_GAP, rendered, visible_text

PAGES = {
    "<p>one<p>two<br>three</p>four": "one\n\ntwo\nthree\n\nfour",
    "<title>no</title><body>a <b>b</b>c  <i> d</i>": "a bc d",
    "<ul><li>a<li>b<ol><li>c</li><li>d</ol><li>e</ul>f": "- a\n- b\n  1. c\n  2. d\n- e\n\nf",
    "<table><tr><th>name<th>n<tr><td>x</td><td>10<tr><td>longer<td>2</table>": "name    n\nx       10\nlonger  2",
    "<div hidden>a</div><p style='display: none'>b<p>c<script>var t='<p>d</p>'</script><!-- e -->": "c",
    "<pre>a\n  b</pre>x &amp; &eacute;": "a\n  b\n\nx & é",
    "<td>loose</td></div></p><li>item": "loose\n- item",
    "<dl><dt>t<dd>d1<dd>d2</dl>": "t\n  d1\n  d2",
    "<table><tr><td>a<table><tr><td>in<td>ner</table><td>b</table>": "a        b\n\nin  ner",
    "<head><title>T</title><p>Hello": "Hello",
    "<html><head><meta charset=utf-8>\n<style>p {}</style>\nHello <b>you</b>": "Hello you",
    "<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> holds": "so x=2 holds",
    "<svg><title>t</title><defs><text>no</text></defs><text>left</text><path d='M0'/><text>right</text></svg>": "left\nright",
    "": "",
    "plain < text &": "plain < text &",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


def test_no_visible_word_is_lost():
    rng = random.Random(3)
    tags = "p div ul ol li table tr td th b i br h1 pre blockquote dl dd span select option".split()
    for _ in range(400):
        words, parts = [], []
        for n in range(60):
            tag = rng.choice(tags)
            parts.append(rng.choice([f"<{tag}>", f"</{tag}>", f" w{n} "]))
            if parts[-1][0] == " ":
                words.append(parts[-1].strip())
        shown = visible_text("".join(parts)).split()
        assert sorted(w for w in shown if w[0] == "w") == sorted(words)


def test_deep_long_and_null_pages(spark):
    deep = "<div>" * 50_000 + "x"
    rows = [(1, None), (2, ""), (3, deep), (4, "word " * 200_000)]
    found = dict(spark.createDataFrame(rows, "id int, html string").select("id", rendered("html")).collect())
    assert found[1] == found[2] == "" and found[3] == "x" and len(found[4]) == 999_999


def test_damaged_declarations_are_comments(spark):
    pages = ["a<![foo[x]]>b", "a<![ x", "a<![if !IE]>b<![endif]>", "a<!x>b", "a<?php x ?>b", "a<!", "a<![CDATA[x]]>b"]
    texts = [r.t for r in spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, p string").select(rendered("p").alias("t")).collect()]
    assert [t.replace(" ", "")[:1] for t in texts] == ["a"] * len(pages)
    rng = random.Random(9)
    parts = ["<!", "<![", "<?", "]]>", ">", "<", "--", "[", "x", " ", "if", "CDATA", "<p>", "</p", "&", "'", '"', "<a b='", "DOCTYPE", "é"]
    for _ in range(20_000):
        assert isinstance(visible_text("".join(rng.choice(parts) for _ in range(rng.randrange(14)))), str)


def test_one_long_cell_does_not_widen_all_rows():
    page = "<table><tr><td>" + "x" * 50_000 + "<td>end" + "<tr><td>a<td>b" * 5000 + "</table>"
    text = visible_text(page)
    assert len(text) < 12 * len(page) and text.startswith("x" * 50_000 + COLUMN_GAP + "end\n") and text.endswith("a" + " " * 81 + "b")
