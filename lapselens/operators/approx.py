"""Per-customer summaries that hold up for a customer with a huge history.

The median keeps a bounded sketch per customer and merges sketches across
partitions, so a shared house account costs the same memory as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.config import Roles
from lapselens.operators.baskets import basket_totals


def approx_basket_median(log: DataFrame, roles: Roles = Roles(), accuracy: int = 10000) -> DataFrame:
    """A median receipt total per customer with rank error about 1/``accuracy``.

    The value is one of the customer's own totals. ``n_baskets`` is exact.
    """
    totals = basket_totals(log, roles)
    return totals.groupBy(roles.customer).agg(
        F.percentile_approx(F.col("basket").cast("double"), 0.5, accuracy).alias("approx_median_basket"),
        F.count(F.lit(1)).alias("n_baskets"),
    )


def approx_distinct_baskets(log: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Distinct receipts and lines per customer.

    Most customers have few receipts, for which a sketch is larger than the receipt numbers
    themselves. So lines are counted per (customer, receipt) first, which also spreads a
    customer with a huge history, and then per customer. The counts are exact.
    """
    receipts = log.groupBy(roles.customer, roles.basket).agg(F.count(F.lit(1)).alias("_lines"))
    return receipts.groupBy(roles.customer).agg(F.count(roles.basket).alias("approx_baskets"), F.sum("_lines").alias("lines"))
