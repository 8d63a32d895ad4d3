"""Column roles and job parameters.

A transaction log has four columns with a role: the customer, the basket
(receipt), the sale time and the line amount. Every other column passes
through untouched. The names are bound once here, so the same jobs run on a
log whose columns are named differently or whose ids are strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Roles:
    """Names of the four role columns of a transaction log."""

    customer: str = "customer_no"
    basket: str = "basket_id"
    ts: str = "transaction_date"
    amount: str = "item_net_amount"

    @property
    def keys(self) -> tuple[str, str, str]:
        """Columns that must be non-null for a row to count."""
        return (self.customer, self.basket, self.ts)

    @property
    def all(self) -> tuple[str, str, str, str]:
        return (self.customer, self.basket, self.ts, self.amount)


@dataclass(frozen=True)
class Horizon:
    """Window parameters.

    ``months`` is the prediction horizon: the label window is the last
    ``months`` calendar months of the log. ``lag`` is the look-back, in
    months, of the recent-activity features. ``churn_days`` is the recency
    from which a customer counts as lapsed.
    """

    months: int = 1
    lag: int = 1
    churn_days: int = 14

    def __post_init__(self) -> None:
        if self.months < 1 or self.lag < 1 or self.churn_days < 1:
            raise ValueError(f"months, lag and churn_days must be positive: {self}")


@dataclass(frozen=True)
class SeriesOptions:
    """How per-customer series are profiled.

    ``ewma`` is ``"adjusted"`` for the true exponentially weighted mean or
    ``"last"`` for the newest raw value in both smoothing columns.
    ``basket_scope`` is ``"customer"`` (a visit is a (customer, receipt)
    pair) or ``"global"`` (a receipt number is one visit, owned by its
    earliest customer). ``bucket_minutes`` sets the time slices in which a
    customer's series is ordered; it bounds the work of one task for a
    customer with a huge history. None orders each series in one piece, for
    customers whose receipts fit in one task.
    """

    alphas: tuple[float, ...] = (0.5, 0.9)
    periods: tuple[int, ...] = (3, 5)
    ewma: str = "adjusted"
    basket_scope: str = "customer"
    bucket_minutes: int | None = 60

    def __post_init__(self) -> None:
        if self.ewma not in ("adjusted", "last"):
            raise ValueError(f"ewma must be 'adjusted' or 'last', not {self.ewma!r}")
        if self.basket_scope not in ("customer", "global"):
            raise ValueError(f"basket_scope must be 'customer' or 'global', not {self.basket_scope!r}")
        if self.bucket_minutes is not None and not 1 <= self.bucket_minutes <= 1440:
            raise ValueError("bucket_minutes must lie between 1 and 1440 (a day)")
        if not all(0 < a <= 1 for a in self.alphas):
            raise ValueError(f"alphas must be above 0 and at most 1: {self.alphas}")


@dataclass(frozen=True)
class ModelSettings:
    """Settings of the model-preparation stage."""

    n_components: int | None = 8
    standardize: bool = True
    test_share: float = 0.3
    seed: int = 42
    targets: tuple[str, ...] = field(default=("churn", "clv"))


STATS = (
    "mean",
    "median",
    "std",
    "min",
    "max",
    "sum",
    "skew",
    "kurtosis",
    "mode",
    "unique",
)


def smoothing_names(options: SeriesOptions = SeriesOptions()) -> list[str]:
    """Names of the order-dependent statistics: ewma05, ewma09, ma3, ma5."""
    ewmas = ["ewma" + str(a).replace(".", "") for a in options.alphas]
    mas = [f"ma{p}" for p in options.periods]
    return ewmas + mas


def profile_names(options: SeriesOptions = SeriesOptions()) -> list[str]:
    """The fourteen statistics of one series, in output order."""
    return list(STATS) + smoothing_names(options)


def behaviour_columns(options: SeriesOptions = SeriesOptions()) -> list[str]:
    """The 28 behaviour feature columns: basket series, then visit gaps."""
    return [f"{s}_{v}" for v in ("basket", "visits") for s in profile_names(options)]


def lag_columns(horizon: Horizon) -> list[str]:
    return [f"events_lag{horizon.lag}", f"amount_lag{horizon.lag}"]


def feature_columns(horizon: Horizon, options: SeriesOptions = SeriesOptions()) -> list[str]:
    """All model features: 28 behaviour columns and the two recent-activity ones."""
    return behaviour_columns(options) + lag_columns(horizon)
