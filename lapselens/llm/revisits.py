"""Not-modified captures of a web archive, resolved to the response that they stand for.

A crawler that gets "304 Not Modified" stores a revisit: headers, but no body. The body is
that of the latest full response of the same page before it. The as-of join runs in two
steps, so that one page with very many captures is spread over tasks: within a slice of
time by a window, and from earlier slices by the latest response of each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 response that may replace those of the stored response (RFC 9110, 15.4.5).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
SLICE_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One spelling for a page: no scheme, ``www.``, default port, fragment or closing slash; query sorted."""
    trimmed = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i:https?)://(?i:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(trimmed, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(trimmed, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(trimmed, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _named(headers: Column) -> Column:
    """Headers as a list of lower-case names and values, sorted."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    return F.array_sort(F.coalesce(pairs, F.array().cast("array<struct<name:string,value:string>>")))


def _value(headers: Column, name: str) -> Column:
    return F.try_element_at(F.filter(headers, lambda h: h["name"] == name), F.lit(1))["value"]


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit: record_id, page, captured_at, state, refers_to, payload_digest, headers.

    ``captures`` has record_id, url, captured_at (timestamp), kind (``response`` or
    ``revisit``), headers (map) and payload_digest. The response must be strictly earlier;
    of several at one time, the one with the largest record_id counts. ``state`` is

    - ``unverified``: the revisit and the response have no validator in common;
    - ``resolved``: the validators agree, and ``headers`` are the response's with the
      permitted ones of the revisit put in;
    - ``changed``: the ETag (or without ETags, the Last-Modified date) differs;
    - ``missing``: there is no earlier response, or url or time is null.

    Only resolved revisits have a digest. Repeated revisits each get a row; records of
    another kind are ignored, and so are other columns. An empty table gives an empty result.
    """
    rows = captures.where("kind IN ('response', 'revisit')").select(
        "record_id", "captured_at", "kind", "payload_digest", canonical_url(F.col("url")).alias("page"), _named(F.col("headers")).alias("headers")
    )
    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = rows.withColumns({"at": micros, "slice": F.floor(micros / (slice_seconds * 1_000_000))})
    known = F.col("page").isNotNull() & F.col("at").isNotNull()
    full = F.when(F.col("kind") == "response", F.struct("at", "record_id", "payload_digest", "headers"))

    before = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.where(known).withColumn("near", F.max(full).over(before)).where("kind = 'revisit'")
    latest = rows.where(known).groupBy("page", "slice").agg(F.max(full).alias("latest"))
    slices = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = latest.select("page", "slice", F.max("latest").over(slices).alias("far"))
    found = within.join(earlier, ["page", "slice"], "left").withColumn("full", F.coalesce("near", "far")).drop("near", "far")
    lost = rows.where(~known & (F.col("kind") == "revisit")).withColumn("full", F.lit(None).cast(found.schema["full"].dataType))
    return _checked(found.unionByName(lost))


def _checked(found: DataFrame) -> DataFrame:
    """Compare the validators and merge the headers."""
    tag = lambda h: F.regexp_replace(_value(h, "etag"), "^W/", "")
    own, stored = F.col("headers"), F.col("full.headers")
    date = "last-modified"
    same = F.coalesce(tag(own) == tag(stored), _value(own, date) == _value(stored, date))
    state = F.when(F.col("full").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    update = F.filter(own, lambda h: h["name"].isin(*PERMITTED))
    names = F.transform(update, lambda h: h["name"])
    merged = F.array_sort(F.concat(F.filter(stored, lambda h: ~F.array_contains(names, h["name"])), update))
    resolved = F.col("state") == "resolved"
    return found.withColumn("state", state).select(
        "record_id", "page", "captured_at", "state",
        F.col("full.record_id").alias("refers_to"),
        F.when(resolved, F.col("full.payload_digest")).alias("payload_digest"),
        F.when(resolved, merged).otherwise(own).alias("headers"),
    )
