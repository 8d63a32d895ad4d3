"""Loading transaction logs.

The log is read with a declared schema (never inferred), the four role
columns are checked, the time is brought to TIMESTAMP_NTZ, and rows missing a
customer, basket or time are dropped. Everything else is kept as delivered:
copies stay, a null amount stays null, and other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapselens.config import Roles
from lapselens.functions.time import to_ntz

# Declared layout of the line-item log as loaded.
TXN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("customer_no", T.LongType()),
        T.StructField("basket_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("item_net_amount", T.DecimalType(18, 2)),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_desc", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LOG_COLUMNS = [f.name for f in TXN_LINES_SCHEMA.fields]


class MissingRoleColumn(ValueError):
    """A role column named in :class:`Roles` is not in the input."""


def check_roles(columns: list[str], roles: Roles) -> None:
    missing = [c for c in roles.all if c not in columns]
    if missing:
        raise MissingRoleColumn(
            f"role column(s) {missing} not found; the input has {sorted(columns)}"
        )


def key_filter(roles: Roles) -> Column:
    cond = F.lit(True)
    for c in roles.keys:
        cond = cond & F.col(c).isNotNull()
    return cond


def bind_log(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Turn any DataFrame into a log: check roles, normalise time, drop null keys.

    Column order and all other columns are preserved. A DATE or TIMESTAMP
    time column becomes TIMESTAMP_NTZ with the same wall-clock value.
    """
    check_roles(df.columns, roles)
    ts_type = df.schema[roles.ts].dataType
    if not isinstance(ts_type, T.TimestampNTZType):
        if isinstance(ts_type, T.StringType):
            df = df.withColumn(roles.ts, F.to_timestamp_ntz(F.col(roles.ts)))
        else:
            df = df.withColumn(roles.ts, to_ntz(F.col(roles.ts)))
    return df.where(key_filter(roles))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table; with ``schema`` the declared layout wins over the file's."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_transactions(
    spark: SparkSession,
    path: str,
    roles: Roles = Roles(),
    schema: T.StructType = TXN_LINES_SCHEMA,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Load a line-item log with a declared schema and bind its roles.

    ``fmt`` may be ``"csv"`` (header expected) or any Spark source. A role
    column missing from the declared schema, or from a Parquet file's own
    footer, fails with :class:`MissingRoleColumn`.
    """
    check_roles(schema.fieldNames(), roles)
    if fmt == "csv":
        options = {"header": "true", **options}
    if fmt == "parquet":
        # The footer schema is metadata only; no data is read here.
        check_roles(spark.read.parquet(path).columns, roles)
    return bind_log(read_table(spark, path, schema, fmt, **options), roles)


def orders_log(orders: DataFrame, lineitem: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """A stand-in log from an order header table and its line items.

    One row per line item (repeats included): the ordering customer, the order
    as the basket, the order date as the time, and the discounted price as the
    amount, in exact decimals.
    """
    o = orders.select(
        F.col("o_orderkey").alias(roles.basket),
        F.col("o_custkey").alias(roles.customer),
        F.col("o_orderdate").alias(roles.ts),
    )
    price = F.col("l_extendedprice").cast("decimal(18,2)")
    discount = F.col("l_discount").cast("decimal(4,2)")
    li = lineitem.select(
        F.col("l_orderkey").alias(roles.basket),
        (price * (F.lit(1) - discount)).alias(roles.amount),
    )
    joined = o.join(li.hint("merge"), roles.basket, "inner")
    return bind_log(joined.select(*roles.all), roles)


def events_purchase_log(events: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """A stand-in log of purchase events: user, event id, event time, value."""
    purchases = events.where(F.col("event_type") == F.lit("purchase")).select(
        F.col("user_id").alias(roles.customer),
        F.col("event_id").alias(roles.basket),
        F.col("ts").alias(roles.ts),
        F.col("value").alias(roles.amount),
    )
    return bind_log(purchases, roles)
