"""Positions within per-customer series, without one task per customer.

Several features depend on order: the gap to the previous visit, a
customer's newest values, exponentially weighted means. A window partitioned
by customer alone would send a customer's whole history to one task, and a
shared house account can hold a large share of all rows. Instead the series
is ordered inside (customer, time slice) partitions, and each slice learns
from a small per-slice summary how many newer rows follow it and when the
previous slice ended. Both are exact; the summary has one row per
(customer, slice), so a hot customer's history is spread over many tasks.
The summary grows with the data, so it is joined back with a sort-merge
join (the ordered rows are already partitioned and sorted by customer and
slice), never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.functions.time import time_bucket


def series_positions(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    bucket_minutes: int = 60,
    with_previous: bool = False,
) -> DataFrame:
    """Add ``r`` (1 = newest) to each row of each ``key``'s series.

    Rows are ordered by (``ts``, ``tie``); ``(key, ts, tie)`` should be unique.
    With ``with_previous``, also add ``prev_ts``: the ``ts`` of the row just
    before in that order, null for the oldest row.
    """
    bucket = "_slice"
    x = df.withColumn(bucket, time_bucket(F.col(ts), bucket_minutes))
    newest_first = Window.partitionBy(key, bucket).orderBy(F.col(ts).desc(), F.col(tie).desc())
    x = x.withColumn("_q", F.row_number().over(newest_first))
    if with_previous:
        x = x.withColumn("_prev_in_slice", F.lead(ts).over(newest_first))

    slices = df.withColumn(bucket, time_bucket(F.col(ts), bucket_minutes)).groupBy(key, bucket).agg(
        F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_slice_last")
    )
    later_first = Window.partitionBy(key).orderBy(F.col(bucket).desc())
    slice_cols = [
        key,
        bucket,
        F.coalesce(
            F.sum("_n").over(later_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_newer"),
    ]
    if with_previous:
        slice_cols.append(F.lead("_slice_last").over(later_first).alias("_prev_slice_last"))
    slices = slices.select(*slice_cols)

    out = x.join(slices.hint("merge"), [key, bucket], "inner").withColumn("r", F.col("_newer") + F.col("_q"))
    if with_previous:
        out = out.withColumn("prev_ts", F.coalesce(F.col("_prev_in_slice"), F.col("_prev_slice_last")))
    return out.drop(bucket, "_q", "_newer", "_prev_in_slice", "_prev_slice_last")


def sliced_running_sums(rows: DataFrame, groups: list[str], order: str, sums: list[str], slices: int = 200) -> DataFrame:
    """Add ``upto_{c}``, the sum of ``c`` over the group's rows up to this one by ``order``, for each of ``sums``.

    ``order`` should be a number that is unique within a group. A group is cut
    into slices of about equal size at its own quantiles, so that no task
    sorts a whole group; a slice learns from the slices' totals what lies below it.
    Groups may be large but should be few, such as features: their quantiles and
    totals go to every task, so the rows are never dealt out by group alone.
    """
    edges = rows.groupBy(*groups).agg(F.percentile_approx(order, [i / slices for i in range(1, slices)], 10 * slices).alias("_edges"))
    # One row of edges per group joins each row; the slice is the number of edges below the value.
    cut = rows.join(F.broadcast(edges), groups).withColumn("_slice", F.size(F.filter("_edges", lambda e: e < F.col(order)))).drop("_edges")
    below = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*groups, "_slice").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    totals = totals.select(*groups, "_slice", *[F.coalesce(F.sum(f"_{c}").over(below), F.lit(0)).alias(f"_{c}") for c in sums])
    inside = Window.partitionBy(*groups, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # The rows are small, so by their bytes Spark would merge millions of them into a few tasks. A fixed number keeps them apart.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    running = cut.repartition(tasks, *groups, "_slice").select("*", *[F.sum(c).over(inside).alias(f"upto_{c}") for c in sums]).join(F.broadcast(totals), [*groups, "_slice"])
    return running.select(*rows.columns, *[(F.col(f"upto_{c}") + F.col(f"_{c}")).alias(f"upto_{c}") for c in sums])
