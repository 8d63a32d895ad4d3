"""Revisits against a search through all earlier captures."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from lapselens.llm import revisits

SCHEMA = "record_id bigint, url string, captured_at timestamp, kind string, headers map<string,string>, payload_digest string, page int"


def plain(row, rows):
    full = [r for r in rows if r[3] == "response" and r[6] == row[6] and r[2] and row[2] and r[2] < row[2] and r[1] and row[1]]
    if not full:
        return "missing", None, None
    best = max(full, key=lambda r: (r[2], r[0]))
    same = best[4]["ETag"] == row[4]["etag"]
    return ("resolved" if same else "changed"), best[0], best[5] if same else None


@pytest.mark.parametrize("seconds", [60, 100_000_000])
def test_latest_earlier_response(spark, seconds):
    rng = random.Random(4)
    spellings = ["http://www.A.example/x/?b=2&a=1#top", "https://a.example:443/x?a=1&b=2"]
    rows = []  # made-up captures of three pages; many at one time
    for i in range(400):
        page = rng.randrange(3)
        url = rng.choice(spellings).replace("/x", f"/{page}") if i % 50 else None
        at = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(300)) if i % 60 else None
        kind = rng.choice(["response", "revisit", "revisit"])
        tag = rng.choice(["one", "two"])
        rows.append((i, url, at, kind, {"ETag" if kind == "response" else "etag": tag, "Date": str(i), "Content-Type": kind}, f"d{i}", page))
    found = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA), seconds).collect()
    asked = {r[0]: r for r in rows if r[3] == "revisit"}
    assert len(found) == len(asked)
    for r in found:
        assert (r.state, r.refers_to, r.payload_digest) == plain(asked[r.record_id], rows)
        headers = dict(r.headers)
        assert headers["date"] == str(r.record_id) and headers["content-type"] == ("response" if r.state == "resolved" else "revisit")
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_without_a_common_validator_nothing_is_resolved(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, "http://a.example/", at, "response", {"ETag": "x"}, "d", 0), (2, "http://a.example/", at + timedelta(days=1), "revisit", {"Last-Modified": "y"}, None, 0)]
    (found,) = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.state, found.refers_to, found.payload_digest) == ("unverified", 1, None)
