"""Per-customer series profiles.

A series is one value per receipt (its total) or per visit gap (days since
the previous visit), ordered by time then receipt. Its profile is fourteen
numbers: ten distribution statistics that ignore order and four that do not
(two exponentially weighted means and two trailing moving averages).

Receipt totals are the one shuffle of line-level data. From there three
flows end in aggregates hash-partitioned on the customer, so the joins
between them move nothing:

- distribution of the totals: one row per (customer, distinct value) with its
  count. Memory follows the distinct values, not the length of the series, so
  a house account with a huge history costs no more than its distinct totals.
- newest totals: each (customer, time slice) sums its own totals with the
  weights of their places in the slice and keeps its newest few. A customer
  has at most one row per slice of the log's time range, so one window over
  them tells how many newer receipts follow a slice, which scales its sum.
- visit gaps: a slice is no longer than a day, so every gap inside it is zero
  days and only the gap before its first visit counts. The slices' counts and
  end times therefore hold the whole gap series.

The functions take ``keys``, the columns that tell series apart: the customer,
and a snapshot's name before it where one plan profiles several time windows.
Windows that all start with the log, but end at different cutoffs, share most of
their receipts. :class:`Cutoffs` copies these into each window late: after the
shuffles, as counts and slices that no cutoff divides.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.config import STATS, Roles, SeriesOptions, profile_names, smoothing_names
from lapselens.functions.time import ntz_literal, time_bucket, whole_days
from lapselens.operators.baskets import basket_totals, distinct_visits


@dataclass(frozen=True)
class Cutoffs:
    """Times from the newest on. Series k holds what was sold up to cutoff k, for each k from 1 to the last but one.

    Period k lies after cutoff k + 1 and ends with cutoff k, so a receipt of
    period k counts in series 1 to k.
    """

    times: tuple[dt.datetime, ...]

    @property
    def ends(self) -> Column:
        return F.array(*[ntz_literal(t) for t in self.times])

    def period(self, ts: str) -> Column:
        return F.size(F.filter(self.ends, lambda end: F.col(ts) <= end)) - 1

    def spread(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Copy rows with a ``period`` into their series, which ``keys[0]`` numbers.

        The rows are dealt out by customer first. All series of a customer are then in one
        place, and what follows needs no shuffle of the copies. There are more tasks than
        usual, as each one's rows multiply.
        """
        tasks = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        series = F.explode(F.sequence(F.lit(1), F.least("period", F.lit(len(self.times) - 2))))
        return rows.repartition(tasks, keys[-1]).withColumn(keys[0], series).drop("period")


def _slice(ts: str, options: SeriesOptions, cutoffs: Cutoffs | None) -> Column:
    """The time slice of a row; a cutoff inside a slice divides it."""
    bucket = time_bucket(F.col(ts), options.bucket_minutes or 1440)
    return bucket if cutoffs is None else F.struct(bucket.alias("bucket"), (-cutoffs.period(ts)).alias("part"))


def distribution_aggs(value: str, suffix: str) -> list[Column]:
    """The ten distribution statistics, from rows prepared by :func:`_distribution`."""
    v, n = F.col(value), F.col("_n")
    size, constant = F.sum(n), F.min(v) == F.max(v)
    m2, m3, m4 = (F.sum(n * F.pow("_off", F.lit(float(p)))) for p in (2, 3, 4))
    stats = {
        "mean": F.max("_mean"),
        "median": F.percentile(v.cast("double"), F.lit(0.5), n),
        "std": F.when(size > 1, F.when(constant, F.lit(0.0)).otherwise(F.sqrt(m2 / (size - 1)))),
        "min": F.min(v).cast("double"),
        "max": F.max(v).cast("double"),
        "sum": F.sum(v * n).cast("double"),
        "skew": F.when(constant, F.lit(0.0)).otherwise(F.sqrt(size) * m3 / F.pow(m2, F.lit(1.5))),
        "kurtosis": F.when(constant, F.lit(-3.0)).otherwise(size * m4 / (m2 * m2) - 3),
        "mode": F.max_by(v, F.struct(n, -v)).cast("double"),
        "unique": F.count(F.lit(1)),
    }
    return [stats[name].alias(f"{name}_{suffix}") for name in STATS]


def _distribution(counts: DataFrame, keys: list[str], value: str, suffix: str, *more: Column) -> DataFrame:
    """Statistics per series from one row per (series, distinct value) with its count ``_n``.

    Deviations are taken from the exact mean, so large values with a small
    spread lose no precision.
    """
    series = Window.partitionBy(*keys)
    mean = F.sum(F.col(value) * F.col("_n")).over(series).cast("double") / F.sum("_n").over(series)
    rows = counts.withColumn("_mean", mean).withColumn("_off", F.col(value).cast("double") - F.col("_mean"))
    return rows.groupBy(*keys).agg(*distribution_aggs(value, suffix), *more)


def receipt_distribution(receipts: DataFrame, keys: list[str], roles: Roles = Roles(), cutoffs: Cutoffs | None = None) -> DataFrame:
    """The ten distribution statistics of each series of receipt totals."""
    # Counting receipt numbers, which are never null, reads the columns that the other flows read,
    # so receipts dealt out by customer are shuffled once for all of them.
    counts = receipts.groupBy(*_parts(keys, cutoffs), "basket").agg(F.count(roles.basket).alias("_n"))
    if cutoffs is not None:
        counts = cutoffs.spread(counts, keys).groupBy(*keys, "basket").agg(F.sum("_n").alias("_n"))
    return _distribution(counts, keys, "basket", "basket")


def series_keys(roles: Roles, within: tuple[str, ...], cutoffs: Cutoffs | None = None) -> list[str]:
    """The columns that tell series apart. The customer differs most, so sorts compare it first."""
    return [roles.customer, *within] if cutoffs is None else [*within, roles.customer]


def _parts(keys: list[str], cutoffs: Cutoffs | None) -> list[str]:
    """The columns that tell series apart before their receipts are copied into them."""
    return keys if cutoffs is None else ["period", *keys[1:]]


def _newest(options: SeriesOptions) -> list[int]:
    """How many of the newest values must be summed: one for each moving average, and the last value."""
    return sorted({*options.periods, 1})


def _weights(options: SeriesOptions, place: Column) -> list[Column]:
    return [F.pow(F.lit(1.0 - a), place.cast("double")) for a in options.alphas]


def _smoothing(options: SeriesOptions, suffix: str, size: Column, weighted: list[Column], newest: dict[int, Column]) -> list[Column]:
    """EWMA and moving-average columns from sums over a series of ``size`` values.

    ``weighted`` holds Σ x·(1-α)^place per α, with place 0 for the newest
    value; the weights themselves sum to (1-(1-α)^size)/α. ``newest`` holds the
    sums of the newest values. A moving average is null if the series is
    shorter. With ``options.ewma == "last"`` both EWMA columns hold the newest value.
    """
    means = [w * F.lit(a) / (1 - F.pow(F.lit(1.0 - a), size.cast("double"))) for a, w in zip(options.alphas, weighted)]
    if options.ewma == "last":
        means = [newest[1]] * len(options.alphas)
    averages = [F.when(size >= p, newest[p] / F.lit(float(p))) for p in options.periods]
    return [c.alias(f"{name}_{suffix}") for name, c in zip(smoothing_names(options), means + averages)]


def receipt_smoothing(
    receipts: DataFrame, keys: list[str], roles: Roles = Roles(), options: SeriesOptions = SeriesOptions(), cutoffs: Cutoffs | None = None
) -> DataFrame:
    """EWMAs and moving averages of each series of receipt totals at its newest receipt."""
    newest_first = [F.col(roles.ts).desc(), F.col(roles.basket).desc()]
    value, longest = F.col("basket").cast("double"), max(_newest(options))
    if options.bucket_minutes is None and cutoffs is None:
        place = F.col("_place")
        placed = receipts.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first)) - 1)
        weighted = [F.sum(value * w) for w in _weights(options, place)]
        newest = {p: F.sum(F.when(place < p, value)) for p in _newest(options)}
        return placed.groupBy(*keys).agg(*_smoothing(options, "basket", F.count(F.lit(1)), weighted, newest))
    parts = _parts(keys, cutoffs)
    in_slice = Window.partitionBy(*parts, "_slice").orderBy(*newest_first)
    placed = receipts.withColumn("_slice", _slice(roles.ts, options, cutoffs)).withColumn("_place", F.row_number().over(in_slice) - 1)
    head = F.collect_list(F.when(F.col("_place") < longest, F.struct(F.col("_place").alias("place"), value.alias("value"))))
    slices = placed.groupBy(*parts, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), head.alias("_head"), *[F.sum(value * w).alias(f"_w{i}") for i, w in enumerate(_weights(options, F.col("_place")))]
    )
    slices = (slices if cutoffs is None else cutoffs.spread(slices, keys)).withColumn("_newer", _newer(keys))
    weighted = [F.sum(F.col(f"_w{i}") * w) for i, w in enumerate(_weights(options, F.col("_newer")))]

    def head_sum(period: int) -> Column:
        among = F.filter("_head", lambda h: h["place"] + F.col("_newer") < period)
        return F.sum(F.aggregate(among, F.lit(0.0), lambda total, h: total + h["value"]))

    newest = {p: head_sum(p) for p in _newest(options)}
    return slices.groupBy(*keys).agg(*_smoothing(options, "basket", F.sum("_n"), weighted, newest))


def _newer(keys: list[str]) -> Column:
    """How many values of the series lie in later slices."""
    later = Window.partitionBy(*keys).orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(later), F.lit(0))


def receipt_profile(
    receipts: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions(), within: tuple[str, ...] = (), cutoffs: Cutoffs | None = None
) -> DataFrame:
    """Customer + 14 statistics of the receipt-total series (suffix ``_basket``)."""
    keys = series_keys(roles, within, cutoffs)
    smooth = receipt_smoothing(receipts, keys, roles, options, cutoffs)
    return receipt_distribution(receipts, keys, roles, cutoffs).join(smooth.hint("merge"), keys)


def _visits(receipts: DataFrame, roles: Roles, options: SeriesOptions, within: tuple[str, ...]) -> DataFrame:
    if options.basket_scope == "global":
        return distinct_visits(receipts, roles, "global", within)
    # The total comes along so that this flow reads the same columns of the receipts as
    # the others do; Spark then shuffles the line items once and reuses the result. It is never null.
    visits = receipts.groupBy(*within, roles.customer, roles.basket).agg(F.min(roles.ts).alias("visit_ts"), F.max("basket").alias("_total"))
    return visits.where("_total IS NOT NULL").select(*within, roles.customer, "visit_ts")


def gap_profile(
    receipts: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions(), within: tuple[str, ...] = (), cutoffs: Cutoffs | None = None
) -> DataFrame:
    """Customer + 14 statistics of the visit-gap series (suffix ``_visits``)."""
    keys = series_keys(roles, within, cutoffs)
    if cutoffs is None:
        visits = _visits(receipts, roles, options, within)
    else:  # a receipt's first time is the same in every series that reaches it
        visits = _visits(receipts, roles, options, ()).withColumn("period", cutoffs.period("visit_ts"))
    slices = visits.groupBy(*_parts(keys, cutoffs), _slice("visit_ts", options, cutoffs).alias("_slice")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("visit_ts").alias("_from"), F.max("visit_ts").alias("_to")
    )
    slices = slices if cutoffs is None else cutoffs.spread(slices, keys)
    before = F.lead("_to").over(Window.partitionBy(*keys).orderBy(F.col("_slice").desc()))
    slices = slices.select(*keys, "_n", _newer(keys).alias("_newer"), whole_days(before, F.col("_from")).alias("_gap"))
    # The visits of a slice but its first follow within a day; only gaps above zero need a place.
    first = F.struct(F.col("_gap").alias("visits"), F.lit(1).cast("bigint").alias("n"), (F.col("_newer") + F.col("_n") - 1).alias("place"))
    others = F.struct(F.lit(0).cast("bigint").alias("visits"), (F.col("_n") - 1).alias("n"), F.lit(0).cast("bigint").alias("place"))
    gaps = slices.select(*keys, F.inline(F.array(first, others))).where("visits IS NOT NULL AND n > 0")
    place, value = F.col("place"), F.col("visits")
    counts = gaps.groupBy(*keys, "visits").agg(
        F.sum("n").alias("_n"),
        *[F.sum(value * w).alias(f"_w{i}") for i, w in enumerate(_weights(options, place))],
        *[F.sum(F.when(place < p, value).otherwise(0)).alias(f"_m{p}") for p in _newest(options)],
    )
    weighted = [F.sum(f"_w{i}") for i in range(len(options.alphas))]
    newest = {p: F.sum(f"_m{p}").cast("double") for p in _newest(options)}
    return _distribution(counts, keys, "visits", "visits", *_smoothing(options, "visits", F.sum("_n"), weighted, newest))


def distribution_stats(log: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """The ten distribution statistics of each customer's receipt totals."""
    return receipt_distribution(basket_totals(log, roles), [roles.customer], roles)


def moving_average(log: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """Mean of each customer's newest 3 and 5 receipt totals (null if fewer)."""
    smooth = receipt_smoothing(basket_totals(log, roles), [roles.customer], roles, options)
    return smooth.select(roles.customer, *[f"ma{p}_basket" for p in options.periods])


def ewma(log: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """Adjusted EWMA of each customer's receipt totals at the newest receipt."""
    smooth = receipt_smoothing(basket_totals(log, roles), [roles.customer], roles, options)
    return smooth.drop(*[f"ma{p}_basket" for p in options.periods])


def latest_value(log: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Each customer's newest receipt total and its time: the greatest (time, receipt)."""
    totals = basket_totals(log, roles)
    newest = F.max_by(F.struct(roles.ts, "basket"), F.struct(roles.ts, roles.basket))
    return totals.groupBy(roles.customer).agg(newest.alias("_n")).select(
        roles.customer,
        F.col(f"_n.{roles.ts}").alias("last_ts"),
        F.col("_n.basket").cast("double").alias("last_basket"),
    )


def basket_profile(log: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """Receipt-total profile of each customer of a line-item log."""
    return receipt_profile(basket_totals(log, roles), roles, options)


def visits_profile(log: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """Visit-gap profile of each customer of a line-item log."""
    return gap_profile(basket_totals(log, roles), roles, options)


def series_profile(log: DataFrame, roles: Roles = Roles(), options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """Long form: one row per (customer, series) with the fourteen ``stat_v`` columns."""
    names = profile_names(options)
    receipts = basket_totals(log, roles)
    b = receipt_profile(receipts, roles, options).select(
        roles.customer, F.lit("basket").alias("series"), *[F.col(f"{n}_basket").alias(f"{n}_v") for n in names]
    )
    v = gap_profile(receipts, roles, options).select(
        roles.customer, F.lit("visits").alias("series"), *[F.col(f"{n}_visits").alias(f"{n}_v") for n in names]
    )
    return b.unionByName(v)
