"""The training and prediction tables.

training set = complete history-window behaviour features
             ⋈ recent activity before the training cutoff
             ⋈ labels from the label window
prediction set = complete predict-window behaviour features
               ⋈ recent activity in the last ``lag`` months

Inner joins keep customers present everywhere (the default). Left joins keep
every feature customer, counting missing recent activity as zero and a
missing label as lapsed with no spend.

Plan shape: the history window is scanned once, and its line items are
aggregated map-side into receipt totals; all 28 behaviour features start from
that one shuffle. Recent activity and labels read a look-back and a label
window of a few months, whose cutoffs are pushed into their scans. Every
customer-level table is hash-partitioned on the customer, so the final joins
are partition-aligned sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.config import Horizon, Roles, SeriesOptions, behaviour_columns, lag_columns
from lapselens.operators.baskets import basket_totals
from lapselens.operators.features import lagged_features, snapshot_features
from lapselens.operators.joins import join_fill_zero
from lapselens.operators.labels import customer_labels
from lapselens.operators.windows import Bounds, resolve_bounds

LABEL_COLUMNS = ["active", "churned", "clv"]


def training_set(
    log: DataFrame,
    horizon: Horizon = Horizon(),
    roles: Roles = Roles(),
    options: SeriesOptions = SeriesOptions(),
    how: str = "inner",
    bounds: Bounds | None = None,
    receipts: DataFrame | None = None,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Customer, 28 behaviour features, the two lag features and the labels.

    ``receipts`` may hold the receipt totals of ``log`` already (for example
    a stored copy shared by several tables); otherwise they are derived here.
    ``snapshots`` may likewise hold the snapshot features.
    """
    b = resolve_bounds(log, roles, bounds)
    receipts = receipts if receipts is not None else basket_totals(log, roles)
    snapshots = snapshots if snapshots is not None else snapshot_features(log, horizon, roles, options, b, ("history",), receipts)
    history = snapshots.where(F.col("snapshot") == "history").drop("snapshot")
    lags = lagged_features(log, horizon, roles, b, receipts).where(F.col("snapshot") == "train").drop("snapshot")
    labels = customer_labels(log, horizon, roles, b, receipts)
    with_lags = join_fill_zero(history, lags, roles.customer, how)
    label_fill = {"active": 0, "churned": 1, "clv": 0.0}
    full = join_fill_zero(with_lags, labels, roles.customer, how, fill=label_fill)
    return full.select(roles.customer, *behaviour_columns(options), *lag_columns(horizon), *LABEL_COLUMNS)


def prediction_set(
    log: DataFrame,
    horizon: Horizon = Horizon(),
    roles: Roles = Roles(),
    options: SeriesOptions = SeriesOptions(),
    how: str = "inner",
    bounds: Bounds | None = None,
    receipts: DataFrame | None = None,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Customer, 28 behaviour features of the predict window and the two lag features."""
    b = resolve_bounds(log, roles, bounds)
    receipts = receipts if receipts is not None else basket_totals(log, roles)
    snapshots = snapshots if snapshots is not None else snapshot_features(log, horizon, roles, options, b, ("predict",), receipts)
    current = snapshots.where(F.col("snapshot") == "predict").drop("snapshot")
    lags = lagged_features(log, horizon, roles, b, receipts).where(F.col("snapshot") == "predict").drop("snapshot")
    full = join_fill_zero(current, lags, roles.customer, how)
    return full.select(roles.customer, *behaviour_columns(options), *lag_columns(horizon))
