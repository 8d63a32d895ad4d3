"""Customer feature tables.

- behaviour features: the receipt-total profile and the visit-gap profile of
  each customer side by side (28 columns). A customer needs two visits.
- snapshot features: behaviour features of the history window and of the
  predict window, keeping complete rows only (at least six visits).
- lagged features: receipts and spend in the ``lag`` months before the
  training cutoff (``hi - months``) and before ``hi`` (for prediction).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.config import Horizon, Roles, SeriesOptions, behaviour_columns, lag_columns
from lapselens.operators.baskets import basket_totals
from lapselens.operators.series import Cutoffs, gap_profile, receipt_profile, series_keys
from lapselens.operators.windows import Bounds, resolve_bounds

#: Receipts up to which one task profiles a customer, and that a task gets on average.
TASK_RECEIPTS = 100_000


def behaviour_of(
    receipts: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions(), within: tuple[str, ...] = (), cutoffs: Cutoffs | None = None
) -> DataFrame:
    """Customer + 28 behaviour columns from receipt totals.

    Both profiles come out of aggregates hash-partitioned on the customer, so
    the inner join between them needs no further shuffle. Customers with
    fewer than two visits have no gap and get no row. Columns named in
    ``within`` keep series apart as well and come first. With ``cutoffs``,
    ``receipts`` have a ``period`` and count in all series that reach it;
    ``within`` names the new column that numbers the series.
    """
    keys = series_keys(roles, within, cutoffs)
    gaps = gap_profile(receipts, roles, options, within, cutoffs).hint("merge")
    return receipt_profile(receipts, roles, options, within, cutoffs).join(gaps, keys).select(*within, roles.customer, *behaviour_columns(options))


def behaviour_features(log: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """Customer + 28 behaviour columns of a line-item log."""
    return behaviour_of(basket_totals(log, roles), roles, options)


def complete_cases(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop(how="any", subset=columns)


def snapshot_features(
    log: DataFrame,
    horizon: Horizon = Horizon(),
    roles: Roles = Roles(),
    options: SeriesOptions = SeriesOptions(),
    bounds: Bounds | None = None,
    snapshots: tuple[str, ...] = ("history", "predict"),
    receipts: DataFrame | None = None,
) -> DataFrame:
    """Complete behaviour features per window, tagged ``snapshot``.

    The history window ends ``months`` before the latest sale; the predict
    window starts ``months`` after the earliest. Each is profiled on its own
    rows only. A receipt's total is fixed by its (customer, time, receipt)
    key, so a window of receipts is exactly the receipts of the window's
    lines; pass ``receipts`` to reuse one receipt table for several outputs.
    """
    b = resolve_bounds(log, roles, bounds)
    receipts = receipts if receipts is not None else basket_totals(log, roles)
    ts, cols = F.col(roles.ts), behaviour_columns(options)
    windows = {"history": ts <= b.hi_minus(horizon.months), "predict": ts >= b.lo_plus(horizon.months)}
    if unknown := set(snapshots) - set(windows):
        raise ValueError(f"unknown snapshots {sorted(unknown)}")
    if len(snapshots) == 1:  # its window's cutoff reaches the scan
        feats = behaviour_of(receipts.where(windows[snapshots[0]]), roles, options).withColumn("snapshot", F.lit(snapshots[0]))
    else:
        # Numbers sort faster than names, which come back with the finished features.
        tags = F.array_compact(F.array(*[F.when(windows[name], F.lit(i)) for i, name in enumerate(snapshots)]))
        feats = behaviour_of(receipts.withColumn("snapshot", F.explode(tags)), roles, options, ("snapshot",))
        feats = feats.withColumn("snapshot", F.get(F.array(*[F.lit(name) for name in snapshots]), F.col("snapshot")))
    return complete_cases(feats, cols).select("snapshot", roles.customer, *cols)


def stored_snapshot_features(
    receipts: DataFrame,
    horizon: Horizon = Horizon(),
    roles: Roles = Roles(),
    options: SeriesOptions = SeriesOptions(),
    bounds: Bounds | None = None,
    snapshots: tuple[str, ...] = ("history", "predict"),
) -> DataFrame:
    """:func:`snapshot_features` of a stored receipt table, which is shuffled once for all windows and series.

    The receipts are dealt out by customer, and no later step moves them again.
    The number of tasks follows that of the receipts, so a task's sorts stay in
    memory however long the log is. A customer with more than ``TASK_RECEIPTS``,
    such as a house account, is profiled by many tasks instead.
    """
    b = resolve_bounds(receipts, roles, bounds)
    if options.basket_scope == "global":  # a visit is looked for among all customers
        return snapshot_features(receipts, horizon, roles, options, b, snapshots, receipts)
    sizes = receipts.groupBy(roles.customer).agg(F.count(F.lit(1)).alias("_n"))
    # At most one customer in TASK_RECEIPTS receipts.
    busy = [row[0] for row in sizes.where(F.col("_n") > TASK_RECEIPTS).select(roles.customer).collect()]
    tasks = max(receipts.sparkSession.sparkContext.defaultParallelism, receipts.count() // TASK_RECEIPTS + 1)
    is_busy = F.col(roles.customer).isin(busy)
    ordinary = (receipts.where(~is_busy) if busy else receipts).repartition(tasks, roles.customer)
    feats = snapshot_features(ordinary, horizon, roles, replace(options, bucket_minutes=None), b, snapshots, ordinary)
    if not busy:
        return feats
    spread = receipts.where(is_busy)
    return feats.unionByName(snapshot_features(spread, horizon, roles, options, b, snapshots, spread))


def lagged_features(
    log: DataFrame,
    horizon: Horizon = Horizon(),
    roles: Roles = Roles(),
    bounds: Bounds | None = None,
    receipts: DataFrame | None = None,
    whole_look_back: bool = False,
) -> DataFrame:
    """Recent receipts and spend per (snapshot, customer).

    'train': ``hi - (lag + months) < ts <= hi - months`` (the offset taken in
    one step, so month ends clamp once). 'predict': ``hi - lag < ts <= hi``, but
    only rows of the predict window (``ts >= lo + months``), which starts later
    in a log shorter than both together; ``whole_look_back`` takes them all.
    ``events_lag{n}`` counts distinct receipts, ``amount_lag{n}`` sums amounts
    (0 when all are null). One scan serves both snapshots; a row in both
    windows is counted in each. Computed from receipt totals (given or derived
    from ``log``): their sum is the sum of the line amounts.
    """
    b = resolve_bounds(log, roles, bounds)
    rows = receipts if receipts is not None else basket_totals(log, roles)
    ts = F.col(roles.ts)
    train_from, train_to = b.hi_minus(horizon.lag + horizon.months), b.hi_minus(horizon.months)
    predict_from = b.hi_minus(horizon.lag)
    in_train = (ts > train_from) & (ts <= train_to)
    in_predict = ts > predict_from
    if not whole_look_back:
        in_predict &= ts >= b.lo_plus(horizon.months)
    earliest = F.least(train_from, predict_from)
    tagged = rows.where(ts > earliest).select(
        roles.customer,
        roles.basket,
        "basket",
        F.explode(
            F.array_compact(
                F.array(F.when(in_train, F.lit("train")), F.when(in_predict, F.lit("predict")))
            )
        ).alias("snapshot"),
    )
    events, amount = lag_columns(horizon)
    return tagged.groupBy("snapshot", roles.customer).agg(
        F.count_distinct(roles.basket).alias(events),
        F.coalesce(F.sum("basket"), F.lit(0)).cast("double").alias(amount),
    )


def recent_basket_count(log: DataFrame, horizon: Horizon = Horizon(), roles: Roles = Roles(), bounds: Bounds | None = None) -> DataFrame:
    """Distinct receipts per (snapshot, customer) in the look-back windows."""
    events, _ = lag_columns(horizon)
    return lagged_features(log, horizon, roles, bounds, whole_look_back=True).select("snapshot", roles.customer, events)


def recent_amount(log: DataFrame, horizon: Horizon = Horizon(), roles: Roles = Roles(), bounds: Bounds | None = None) -> DataFrame:
    """Spend per (snapshot, customer) in the look-back windows."""
    _, amount = lag_columns(horizon)
    return lagged_features(log, horizon, roles, bounds, whole_look_back=True).select("snapshot", roles.customer, amount)
