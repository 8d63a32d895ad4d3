"""Collapsing copies and upserting delivered lines into the log.

Both are keyed by ``line_id``. Collapsing uses an aggregate that combines
map-side, so a line delivered many times shrinks before the shuffle. The
upsert keeps, for each line in the feed, the delivery with the latest
arrival (ties: greatest file name, then greatest row number); that rule is a
maximum over a total order, so the result does not depend on the order or
grouping in which deliveries are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.sources.feed import FEED_FIELDS
from lapselens.sources.transactions import LOG_COLUMNS

ROLE_FIELDS = [f for f in FEED_FIELDS if f != "line_id"]
PASS_THROUGH = ["line_no", "product_code", "product_desc", "quantity", "store_code"]


def dedupe_lines(log: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key``; copies agree in every column, so any copy will do."""
    return log.dropDuplicates([key])


def latest_delivery(accepted: DataFrame, within: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Per line id, the values of its latest delivery and that arrival time.

    Columns named in ``within`` keep deliveries apart (for example by month).
    """
    newest = F.max_by(
        F.struct(*ROLE_FIELDS, "received_at"),
        F.struct("received_at", "file_name", "row_no"),
    )
    return accepted.groupBy("line_id", *within).agg(newest.alias("_d")).select(
        "line_id", *within, *[F.col(f"_d.{c}").alias(c) for c in ROLE_FIELDS], F.col("_d.received_at").alias("received_at")
    )


def merge_feed_into_log(log: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted feed lines into ``log`` by ``line_id``.

    A line in the feed takes its four role values from its latest delivery and
    ``loaded_at`` = that arrival; its other columns come from the log when the
    line is there, else null. A line absent from the feed keeps its log row
    (copies collapsed), whatever its role columns hold.
    """
    base = dedupe_lines(log).alias("t")
    feed = latest_delivery(accepted).alias("f")
    joined = base.join(feed.hint("merge"), F.col("t.line_id") == F.col("f.line_id"), "full_outer")
    in_feed = F.col("f.line_id").isNotNull()
    cols = []
    for name in LOG_COLUMNS:
        if name == "line_id":
            cols.append(F.coalesce(F.col("f.line_id"), F.col("t.line_id")).alias(name))
        elif name in ROLE_FIELDS:
            cols.append(F.when(in_feed, F.col(f"f.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif name == "loaded_at":
            cols.append(F.when(in_feed, F.col("f.received_at")).otherwise(F.col("t.loaded_at")).alias(name))
        else:
            cols.append(F.col(f"t.{name}").alias(name))
    return joined.select(*cols)
