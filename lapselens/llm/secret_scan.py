"""Secrets in every version of every document, by a ledger of scanned contents.

A text is addressed by its SHA-256, so a content that occurs at many places, or that comes
back in a later delivery, is one blob. The ledger has a row for each pair of blob and rule
version that was scanned, findings or not. A scan reads only the texts of pairs that are
missing there, adds them, and joins the findings back to every row that holds the blob.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import Scratch, small_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


# In order of precedence for findings that start at the same place.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Change this with the rules: blobs scanned under another version count as unseen.
RULES_VERSION = "1"
FINDING = "struct<start:int,rank:int,end:int>"


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in a text, sorted by start, as (start, rank of the rule, end), in code points.

    Matches of one rule are leftmost and don't overlap each other. The text between the
    matches and the matches themselves give the positions.
    """
    none = F.array().cast(f"array<{FINDING}>")
    found = []
    for rank, rule in enumerate(rules):
        between = F.transform(F.split(text, rule.pattern, -1), F.length)
        whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
        checked = whole if not rule.group else F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
        ends = _running(F.zip_with(between, whole, lambda gap, size: gap + F.coalesce(size, F.lit(0))), lambda a, b: a + b)
        parts = F.filter(F.arrays_zip(ends.alias("end"), whole.alias("size"), checked.alias("checked")), lambda p: p["checked"] >= rule.least)
        spans = F.transform(parts, lambda p: F.struct((p["end"] - p["size"]).alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end")))
        found.append(F.when(text.rlike(rule.pattern), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _running(values: Column, merge) -> Column:
    """Each value of an array merged with all before it, by doubling the reach: no array is copied for each value."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int") - 1)
    reached = lambda a, step: F.transform(a, lambda x, i: F.coalesce(merge(x, F.get(a, i - F.call_function("shiftleft", F.lit(1), step))), x))
    return F.aggregate(steps, values, reached)


def may_hold(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """False only for texts without any finding: a cheap test before texts are moved."""
    return F.coalesce(text.rlike("|".join(f"(?:{r.pattern})" for r in rules)), F.lit(False))


def scan(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION) -> DataFrame:
    """(doc_id, blob, spans) for every row of ``docs``; new blobs are scanned and added to ``ledger``.

    ``ledger`` is the path of a Parquet table that is made on the first scan. A null text
    is an empty one. Repeated rows, and rows with a null id, each get their findings. An
    empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "secrets")
    given = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    addressed = given.withColumns({"blob": F.unhex(F.sha2("text", 256)), "place": F.coalesce(F.col("doc_id").cast("string"), F.lit(""))})
    versions = scratch.store(addressed.select("doc_id", "place", "blob"), "versions")

    scanned = f"blob binary, rules string, spans array<{FINDING}>"
    small_table(spark, [], "blob binary").selectExpr("blob", "string(null) AS rules", f"CAST(array() AS array<{FINDING}>) AS spans").write.mode("append").parquet(ledger)
    known = spark.read.schema(scanned).parquet(ledger).where(F.col("rules") == version)
    unseen = versions.groupBy("blob").agg(F.min("place").alias("place")).join(known, "blob", "left_anti")
    # One place is read for each unseen blob. A row may be there more than once.
    fresh = addressed.select("text", "blob", "place").join(unseen.hint("shuffle_hash"), ["blob", "place"])
    results = fresh.select("blob", F.lit(version).alias("rules"), find_spans(F.col("text"), rules).alias("spans")).dropDuplicates(["blob"])
    results.write.mode("append").parquet(ledger)

    known = spark.read.schema(scanned).parquet(ledger).where(F.col("rules") == version).select("blob", "spans")
    known = known.dropDuplicates(["blob"])  # two scans at one time may both have added a blob
    return versions.join(known, "blob").select("doc_id", "blob", "spans")


def written(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings as text: ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


# Characters of a text that are cut out at once.
CHUNK = 4096


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every finding, or run of overlapping ones, replaced by ``mark``."""

    def between(chunks: Column, start: Column, end: Column) -> Column:
        """Characters ``start`` to ``end``, taken from the chunks that hold them."""

        def cut(i: Column) -> Column:
            first = F.greatest(start - i * CHUNK, F.lit(0))
            return F.substring(F.get(chunks, i), first + 1, F.greatest(F.least(end - i * CHUNK, F.lit(CHUNK)) - first, F.lit(0)))

        places = F.sequence(F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int"))
        return F.array_join(F.transform(places, cut), "")

    def joined(given: Column) -> Column:
        chunks, reach = given["chunks"], given["reach"]
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        apart = F.filter(F.transform(spans, lambda s, i: F.struct(before(i).alias("from"), s["start"].alias("to"))), lambda p: p["to"] >= p["from"])
        clean = F.transform(apart, lambda p: F.concat(between(chunks, p["from"], p["to"]), F.lit(mark)))
        return F.concat(F.array_join(clean, ""), between(chunks, F.array_max(reach), F.length(text)))

    # A lambda's argument is computed once, however often it is used inside.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)).alias("chunks")
    reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("reach")
    return F.when(F.size(spans) > 0, F.get(F.transform(F.array(F.struct(chunks, reach)), joined), F.lit(0))).otherwise(text)
