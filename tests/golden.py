"""Small hand-made logs with known answers, shared by the tests.

The golden log has six customers chosen to hit the window edges and the
awkward cases: a two-line receipt, a gap across midnight, constant series,
a refund, customers silent in the look-back or label window, and a customer
first seen in the label window. Parameters: months=1, lag=1, churn_days=14.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

GOLDEN_ROWS = [
    (1, 101, "2024-01-01 00:00:00", "10"),
    (1, 101, "2024-01-01 00:00:00", "10"),
    (1, 102, "2024-01-11 00:00:00", "10"),
    (1, 103, "2024-02-01 00:00:00", "20"),
    (1, 104, "2024-02-21 23:00:00", "10"),
    (1, 105, "2024-02-22 01:00:00", "30"),
    (1, 106, "2024-03-31 12:00:00", "40"),
    (1, 107, "2024-04-30 12:00:00", "90"),
    (1, 108, "2024-05-31 12:00:00", "50"),
    (2, 201, "2024-01-05 00:00:00", "5"),
    (2, 202, "2024-01-25 00:00:00", "5"),
    (2, 203, "2024-02-14 00:00:00", "5"),
    (2, 204, "2024-03-05 00:00:00", "5"),
    (2, 205, "2024-03-25 00:00:00", "5"),
    (2, 206, "2024-04-14 00:00:00", "5"),
    (2, 207, "2024-05-17 12:00:00", "5"),
    (3, 301, "2024-01-02 00:00:00", "1"),
    (3, 302, "2024-01-09 00:00:00", "2"),
    (3, 303, "2024-01-23 00:00:00", "3"),
    (3, 304, "2024-02-13 00:00:00", "4"),
    (3, 305, "2024-03-12 00:00:00", "5"),
    (3, 306, "2024-04-16 00:00:00", "6"),
    (4, 401, "2024-01-03 00:00:00", "8"),
    (4, 402, "2024-02-03 00:00:00", "8"),
    (4, 403, "2024-03-03 00:00:00", "8"),
    (4, 404, "2024-04-03 00:00:00", "8"),
    (4, 405, "2024-04-04 00:00:00", "-4"),
    (4, 406, "2024-05-17 13:00:00", "7"),
    (5, 501, "2024-01-04 00:00:00", "12"),
    (5, 502, "2024-01-06 00:00:00", "14"),
    (5, 503, "2024-01-10 00:00:00", "12"),
    (5, 504, "2024-01-20 00:00:00", "18"),
    (5, 505, "2024-02-02 00:00:00", "14"),
    (5, 506, "2024-02-10 00:00:00", "20"),
    (5, 507, "2024-05-02 00:00:00", "9"),
    (6, 601, "2024-05-30 00:00:00", "25"),
]

GOLDEN_SCHEMA = T.StructType(
    [
        T.StructField("customer_no", T.LongType()),
        T.StructField("basket_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("item_net_amount", T.DecimalType(18, 2)),
    ]
)


def parse_rows(rows):
    return [
        (c, b, dt.datetime.fromisoformat(t), Decimal(a) if a is not None else None) for c, b, t, a in rows
    ]


def golden_log(spark, rows=None, partitions: int = 3):
    return spark.createDataFrame(parse_rows(rows or GOLDEN_ROWS), GOLDEN_SCHEMA).repartition(partitions)
