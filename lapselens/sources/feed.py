"""Validation of delivered store-file rows.

Store files arrive as text. Each field is trimmed of ASCII spaces and tabs,
then checked against a strict layout; a row is accepted only when every field
passes, and is otherwise quarantined with the first failing field as its
reason. All checks are built-in expressions (regular expressions and
``try_cast``), evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order in which fields are checked; the first failure names the reason.
FEED_FIELDS = ("line_id", "customer_no", "basket_id", "transaction_date", "item_net_amount")

# Accepted layouts, ASCII only.
ID_PATTERN = r"^[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

FEED_META = ("file_name", "row_no", "received_at")


def trimmed(col: Column) -> Column:
    """Strip leading and trailing ASCII spaces and tabs."""
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")


def parsed_fields() -> dict[str, Column]:
    """Typed value of each field; null when the field is malformed.

    The layout check comes first, so ``try_cast`` only ever sees plain digits
    or a plain time; it still turns overflow and impossible calendar times
    (30 February, hour 24) into null.
    """
    t = {name: trimmed(F.col(name)) for name in FEED_FIELDS}
    out = {name: F.when(t[name].rlike(ID_PATTERN), t[name].try_cast("bigint")) for name in ("line_id", "customer_no", "basket_id")}
    out["transaction_date"] = F.when(
        t["transaction_date"].rlike(TIME_PATTERN), t["transaction_date"].try_cast("timestamp_ntz")
    )
    out["item_net_amount"] = F.when(
        t["item_net_amount"].rlike(AMOUNT_PATTERN), t["item_net_amount"].try_cast("decimal(18,2)")
    )
    return out


def with_validation(feed: DataFrame) -> DataFrame:
    """Feed rows plus ``_p_<field>`` (typed value or null) and ``reason``.

    ``reason`` is null for a valid row, else the first failing field.
    """
    parsed = parsed_fields()
    staged = feed.select("*", *[parsed[n].alias(f"_p_{n}") for n in FEED_FIELDS])
    reason = F.lit(None).cast("string")
    for name in reversed(FEED_FIELDS):
        reason = F.when(F.col(f"_p_{name}").isNull(), F.lit(name)).otherwise(reason)
    return staged.withColumn("reason", reason)


def validate_feed(feed: DataFrame) -> DataFrame:
    """Accepted rows as typed line items, with their file, row and arrival."""
    v = with_validation(feed)
    return v.where(F.col("reason").isNull()).select(
        *FEED_META, *[F.col(f"_p_{n}").alias(n) for n in FEED_FIELDS]
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Rejected rows with every original text field untouched, plus ``reason``."""
    v = with_validation(feed)
    return v.where(F.col("reason").isNotNull()).select(*FEED_META, *FEED_FIELDS, "reason")


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Accepted and rejected counts per delivery (file, arrival), by reason."""
    v = with_validation(feed)
    reason = F.col("reason")
    return v.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        *[F.count_if(reason == F.lit(n)).alias(f"bad_{n}") for n in FEED_FIELDS],
    )


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from one validation pass over ``feed``."""
    v = with_validation(feed)
    accepted = v.where(F.col("reason").isNull()).select(*FEED_META, *[F.col(f"_p_{n}").alias(n) for n in FEED_FIELDS])
    rejected = v.where(F.col("reason").isNotNull()).select(*FEED_META, *FEED_FIELDS, "reason")
    return accepted, rejected
