"""Training rows at every past month's cutoff."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.config import Horizon, Roles, SeriesOptions, behaviour_columns, lag_columns
from lapselens.functions.time import whole_days
from lapselens.operators.baskets import basket_totals
from lapselens.operators.features import behaviour_of, complete_cases
from lapselens.operators.series import Cutoffs
from lapselens.operators.windows import Bounds, resolve_bounds


def months_before(moment: dt.datetime, months: int) -> dt.datetime:
    """``moment`` moved back in one step, clock time kept, clamped to the month's end."""
    year, month = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    return moment.replace(year=year, month=month + 1, day=min(moment.day, calendar.monthrange(year, month + 1)[1]))


def monthly_training_panel(
    log: DataFrame, churn_days: int = 14, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions(), bounds: Bounds | None = None
) -> DataFrame:
    """The training table as it stood ``months_back`` months before the latest sale, for every month of the log.

    Each month's rows use sales up to its cutoff as features, the month before
    the cutoff as recent activity and the month after it as labels. The line
    items are read once. A receipt counts in the features of every later month;
    it is copied into them only after the shuffles, so what crosses the network
    grows with the receipts, not with their number times that of the months.
    """
    b = resolve_bounds(log, roles, bounds)
    times = [b.hi]
    while times[-1] >= b.lo:
        times.append(months_before(b.hi, len(times)))
    cutoffs, ts = Cutoffs(tuple(times)), F.col(roles.ts)
    ends = cutoffs.ends
    receipts = basket_totals(log, roles).withColumn("period", cutoffs.period(roles.ts))
    keys, cols = ["months_back", roles.customer], behaviour_columns(options)
    features = complete_cases(behaviour_of(receipts.where("period > 0"), roles, options, ("months_back",), cutoffs), cols)

    events, amount = lag_columns(Horizon())
    monthly = receipts.groupBy("period", roles.customer).agg(
        F.count_distinct(roles.basket).alias(events), F.coalesce(F.sum("basket"), F.lit(0)).cast("double").alias(amount), F.max(ts).alias("last")
    )
    recent = monthly.select(F.col("period").alias("months_back"), roles.customer, events, amount)
    churned = F.when(whole_days(F.col("last"), F.get(ends, F.col("period"))) >= churn_days, 1).otherwise(0)
    labels = monthly.select(
        (F.col("period") + 1).alias("months_back"), roles.customer, (1 - churned).alias("active"), churned.alias("churned"), F.col(amount).alias("clv")
    )
    full = features.join(recent.hint("merge"), keys).join(labels.hint("merge"), keys)
    return full.select("months_back", F.get(ends, F.col("months_back")).alias("cutoff"), roles.customer, *cols, events, amount, "active", "churned", "clv")
