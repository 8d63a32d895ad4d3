"""Tool calls: linked, ordered, validated and written the same way each time."""

from __future__ import annotations

import json

from lapselens.llm import tool_calls

TOOLS = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "additionalProperties": False}}


def test_links_and_order(spark):
    # Made-up chat: c needs b, b needs a; d and e need each other; f has no result.
    use = lambda c: json.dumps({"q": {"$result": c}})
    calls = [(1, 1, "c", "find", use("b")), (1, 1, "b", "find", use("a")), (1, 1, "a", "find", '{"n": 2, "q": "é"}'), (1, 1, "a", "find", '{"n": 2, "q": "é"}'),
             (1, 3, "d", "find", use("e")), (1, 3, "e", "find", use("d")), (1, 3, "f", "find", '{"q":"x"}'), (2, 1, "a", "find", '{"n": true, "q": "x"}'),
             (2, 1, "g", "other", "{}"), (2, 1, "h", "find", None), (2, 1, "i", "find", use("gone"))]
    results = [(1, c, "r") for c in "abcde"] + [(2, "a", None), (2, "g", "r"), (2, "h", "r"), (2, "i", "r"), (2, "z", "r")]
    messages = [(1, 0, "user", "hi"), (1, 2, "assistant", None), (1, 2, "assistant", None)]
    frames = (
        spark.createDataFrame(messages, "conv_id bigint, turn bigint, role string, text string"),
        spark.createDataFrame(calls, "conv_id bigint, turn bigint, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id bigint, call_id string, content string"),
    )
    rows = tool_calls.linked_messages(*frames, TOOLS).collect()
    asked = {(r.conv_id, r.call_id): (r.level, r.state) for r in rows if r.part == 1}
    assert [asked[1, c] for c in "abcdef"] == [(0, "ok"), (1, "ok"), (2, "ok"), (None, "unordered"), (None, "unordered"), (0, "no result")]
    assert asked[2, "a"][1] == "arguments.n: not of type integer" and asked[2, "g"][1] == "unknown tool"
    assert asked[2, "h"][1] == "arguments: not JSON" and asked[2, "i"][1] == "unordered"
    given = {(r.conv_id, r.call_id): (r.turn, r.level, r.state) for r in rows if r.part == 2}
    assert given[1, "c"] == (1, 2, "ok") and given[2, "z"] == (None, None, "no call")
    assert sum(r.part == 0 for r in rows) == 3 and len(rows) == 3 + 10 + 10
    (first,) = [r.message for r in rows if r.part == 1 and (r.conv_id, r.call_id) == (1, "a")]
    assert first == '{"role":"assistant","tool_calls":[{"arguments":{"n":2,"q":"é"},"id":"a","name":"find"}]}'
    assert tool_calls.linked_messages(*(f.limit(0) for f in frames), TOOLS).count() == 0


def test_arguments_that_have_no_canonical_form():
    broken = {'{"q": "\\ud800"}': "half a character", "[" * 100_000: "nested too deeply", '{"n": NaN}': "not JSON", '{"n": 1e999}': "number out of range", '{"n": -Infinity}': "not JSON"}
    for body, why in broken.items():
        assert tool_calls.parsed(body) == (body, f"arguments: {why}")
    assert tool_calls.parsed('{"b": 1, "a": [null]}') == ({"b": 1, "a": [None]}, None)
    assert tool_calls.fault({"n": 1}, {"properties": {"n": {"type": "int64"}}}) == "arguments.n: the schema has the unknown type int64"
