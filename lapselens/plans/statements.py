"""Plain SQL statements of what the jobs compute, for checking them.

Each constant is one DuckDB query over the input tables registered as views
under their own names (``txn_lines``, ``feed_rows``, ``scored_customers``,
``orders``, ``lineitem``, ``events``). They spell the definitions out with
whole-partition windows and exact arithmetic, with no attention to scale;
the tests run them next to the Spark jobs on small tables and compare.
"""

from __future__ import annotations

DAY_US = 86400000000

LOG = """log AS (
  SELECT * FROM txn_lines
  WHERE customer_no IS NOT NULL AND basket_id IS NOT NULL AND transaction_date IS NOT NULL
)"""

ORDERS_LOG = """log AS (
  SELECT o_custkey AS customer_no, o_orderkey AS basket_id, CAST(o_orderdate AS TIMESTAMP) AS transaction_date,
         CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))) AS item_net_amount
  FROM orders JOIN lineitem ON o_orderkey = l_orderkey
  WHERE o_custkey IS NOT NULL AND o_orderkey IS NOT NULL AND o_orderdate IS NOT NULL
)"""

BOUNDS = "bounds AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM log)"


def _days(a: str, b: str) -> str:
    return f"(date_diff('microsecond', {a}, {b}) // {DAY_US})"


def _profile(series: str, value: str, suffix: str, ewma_last: bool = False) -> str:
    """Per-customer 14 statistics of ``series`` (customer_no, ts, tie, value)."""
    ewmas = []
    for alpha, name in ((0.5, "ewma05"), (0.9, "ewma09")):
        if ewma_last:
            ewmas.append(f"max(CASE WHEN r = 1 THEN {value} END)::DOUBLE AS {name}_{suffix}")
        else:
            w = f"pow({1 - alpha!r}, r - 1)"
            ewmas.append(f"sum({value}::DOUBLE * {w}) / sum({w}) AS {name}_{suffix}")
    return f"""
  {series}_r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_no ORDER BY ts DESC, tie DESC) AS r,
           avg({value}::DOUBLE) OVER (PARTITION BY customer_no) AS mu
    FROM {series}
  ),
  {series}_mode AS (
    SELECT customer_no, {value} AS mode_value FROM (
      SELECT customer_no, {value}, row_number() OVER (PARTITION BY customer_no ORDER BY count(*) DESC, {value}) AS k
      FROM {series} GROUP BY customer_no, {value}
    ) WHERE k = 1
  ),
  {series}_profile AS (
    SELECT s.customer_no,
      sum({value})::DOUBLE / count(*) AS mean_{suffix},
      median({value}::DOUBLE) AS median_{suffix},
      stddev_samp({value}::DOUBLE) AS std_{suffix},
      min({value})::DOUBLE AS min_{suffix},
      max({value})::DOUBLE AS max_{suffix},
      sum({value})::DOUBLE AS sum_{suffix},
      CASE WHEN min({value}) = max({value}) THEN 0.0
           ELSE avg(pow({value}::DOUBLE - mu, 3)) / pow(avg(pow({value}::DOUBLE - mu, 2)), 1.5) END AS skew_{suffix},
      CASE WHEN min({value}) = max({value}) THEN -3.0
           ELSE avg(pow({value}::DOUBLE - mu, 4)) / pow(avg(pow({value}::DOUBLE - mu, 2)), 2) - 3 END AS kurtosis_{suffix},
      any_value(m.mode_value)::DOUBLE AS mode_{suffix},
      count(DISTINCT {value}) AS unique_{suffix},
      {ewmas[0]},
      {ewmas[1]},
      CASE WHEN count(*) >= 3 THEN sum(CASE WHEN r <= 3 THEN {value} END)::DOUBLE / 3 END AS ma3_{suffix},
      CASE WHEN count(*) >= 5 THEN sum(CASE WHEN r <= 5 THEN {value} END)::DOUBLE / 5 END AS ma5_{suffix}
    FROM {series}_r s JOIN {series}_mode m ON s.customer_no = m.customer_no
    GROUP BY s.customer_no
  )"""


STAT_NAMES = [
    "mean", "median", "std", "min", "max", "sum", "skew", "kurtosis", "mode", "unique",
    "ewma05", "ewma09", "ma3", "ma5",
]
BEHAVIOUR = [f"{s}_{v}" for v in ("basket", "visits") for s in STAT_NAMES]


def _series_ctes(source: str, prefix: str, ewma_last: bool = False, scope: str = "customer") -> str:
    """CTEs ``{prefix}_baskets_profile`` and ``{prefix}_gaps_profile`` over rows of ``source``."""
    if scope == "customer":
        visits = f"SELECT customer_no, basket_id, min(transaction_date) AS visit_ts FROM {source} GROUP BY customer_no, basket_id"
    else:
        visits = (
            f"SELECT first(customer_no ORDER BY transaction_date, customer_no) AS customer_no, basket_id, "
            f"min(transaction_date) AS visit_ts FROM {source} GROUP BY basket_id"
        )
    return f"""
  {prefix}_baskets AS (
    SELECT customer_no, transaction_date AS ts, basket_id AS tie, coalesce(sum(item_net_amount), 0) AS basket
    FROM {source} GROUP BY customer_no, transaction_date, basket_id
  ),
  {prefix}_visits AS ({visits}),
  {prefix}_gaps AS (
    SELECT customer_no, visit_ts AS ts, basket_id AS tie,
           {_days('lag(visit_ts) OVER (PARTITION BY customer_no ORDER BY visit_ts, basket_id)', 'visit_ts')} AS visits
    FROM {prefix}_visits
    QUALIFY lag(visit_ts) OVER (PARTITION BY customer_no ORDER BY visit_ts, basket_id) IS NOT NULL
  ),{_profile(prefix + '_baskets', 'basket', 'basket', ewma_last)},{_profile(prefix + '_gaps', 'visits', 'visits', ewma_last)},
  {prefix}_behaviour AS (
    SELECT b.*, {', '.join(c for c in BEHAVIOUR if c.endswith('_visits'))}
    FROM {prefix}_baskets_profile b JOIN {prefix}_gaps_profile g ON b.customer_no = g.customer_no
  ),
  {prefix}_complete AS (
    SELECT * FROM {prefix}_behaviour WHERE {' AND '.join(c + ' IS NOT NULL' for c in BEHAVIOUR)}
  )"""


def _windows(months: int) -> str:
    return f"""
  hist AS (SELECT log.* FROM log, bounds WHERE transaction_date <= hi - INTERVAL {months} MONTH),
  pred AS (SELECT log.* FROM log, bounds WHERE transaction_date >= lo + INTERVAL {months} MONTH),
  lab AS (SELECT log.* FROM log, bounds WHERE transaction_date > hi - INTERVAL {months} MONTH)"""


def _lags(months: int, lag: int, whole_look_back: bool = False) -> str:
    start = "" if whole_look_back else f" AND transaction_date >= lo + INTERVAL {months} MONTH"
    return f"""
  lag_train AS (
    SELECT customer_no, count(DISTINCT basket_id) AS events_lag{lag},
           coalesce(sum(item_net_amount), 0)::DOUBLE AS amount_lag{lag}
    FROM log, bounds
    WHERE transaction_date > hi - INTERVAL {lag + months} MONTH AND transaction_date <= hi - INTERVAL {months} MONTH
    GROUP BY customer_no
  ),
  lag_pred AS (
    SELECT customer_no, count(DISTINCT basket_id) AS events_lag{lag},
           coalesce(sum(item_net_amount), 0)::DOUBLE AS amount_lag{lag}
    FROM log, bounds WHERE transaction_date > hi - INTERVAL {lag} MONTH{start}
    GROUP BY customer_no
  )"""


def _labels(churn_days: int) -> str:
    return f"""
  labels AS (
    SELECT customer_no, max(transaction_date) AS last_purchase,
           {_days('max(transaction_date)', 'any_value(hi)')} AS recency_days,
           coalesce(sum(item_net_amount), 0)::DOUBLE AS clv
    FROM lab, bounds GROUP BY customer_no
  ),
  labels2 AS (
    SELECT customer_no, last_purchase, recency_days,
           CAST(CASE WHEN recency_days < {churn_days} THEN 1 ELSE 0 END AS INTEGER) AS active,
           CAST(CASE WHEN recency_days < {churn_days} THEN 0 ELSE 1 END AS INTEGER) AS churned, clv
    FROM labels
  )"""


def _training(log: str, months: int, lag: int, churn_days: int, how: str) -> str:
    lags = f"events_lag{lag}, amount_lag{lag}"
    if how == "inner":
        body = f"""
SELECT h.*, t.events_lag{lag}, t.amount_lag{lag}, l.active, l.churned, l.clv
FROM hist_complete h JOIN lag_train t ON h.customer_no = t.customer_no JOIN labels2 l ON h.customer_no = l.customer_no"""
    else:
        body = f"""
SELECT h.*, coalesce(t.events_lag{lag}, 0) AS events_lag{lag}, coalesce(t.amount_lag{lag}, 0.0) AS amount_lag{lag},
       coalesce(l.active, 0) AS active, coalesce(l.churned, 1) AS churned, coalesce(l.clv, 0.0) AS clv
FROM hist_complete h LEFT JOIN lag_train t ON h.customer_no = t.customer_no LEFT JOIN labels2 l ON h.customer_no = l.customer_no"""
    del lags
    return f"WITH {log}, {BOUNDS},{_windows(months)},{_lags(months, lag)},{_labels(churn_days)},{_series_ctes('hist', 'hist')}{body}"


def _prediction(log: str, months: int, lag: int, how: str) -> str:
    join = "JOIN" if how == "inner" else "LEFT JOIN"
    return f"""WITH {log}, {BOUNDS},{_windows(months)},{_lags(months, lag)},{_series_ctes('pred', 'pred')}
SELECT p.*, coalesce(t.events_lag{lag}, 0) AS events_lag{lag}, coalesce(t.amount_lag{lag}, 0.0) AS amount_lag{lag}
FROM pred_complete p {join} lag_pred t ON p.customer_no = t.customer_no"""


DATE_BOUNDS_SQL = f"WITH {LOG}, {BOUNDS} SELECT lo, hi FROM bounds"

HISTORY_WINDOW_SQL = f"WITH {LOG}, {BOUNDS} SELECT log.* FROM log, bounds WHERE transaction_date <= hi - INTERVAL 1 MONTH"

PREDICT_WINDOW_SQL = f"WITH {LOG}, {BOUNDS} SELECT log.* FROM log, bounds WHERE transaction_date >= lo + INTERVAL 1 MONTH"

LABEL_WINDOW_SQL = f"WITH {LOG}, {BOUNDS} SELECT log.* FROM log, bounds WHERE transaction_date > hi - INTERVAL 1 MONTH"

READ_TRANSACTIONS_SQL = f"WITH {LOG} SELECT * FROM log"

DISTINCT_VISITS_SQL = f"""WITH {LOG}
SELECT customer_no, basket_id, min(transaction_date) AS visit_ts FROM log GROUP BY customer_no, basket_id"""

BASKET_TOTALS_SQL = f"""WITH {LOG}
SELECT customer_no, transaction_date, basket_id, coalesce(sum(item_net_amount), 0) AS basket
FROM log GROUP BY customer_no, transaction_date, basket_id"""


def _gaps_sql(log: str, visits: str) -> str:
    return f"""WITH {log}, v AS ({visits}),
g AS (SELECT customer_no, basket_id, visit_ts,
             lag(visit_ts) OVER (PARTITION BY customer_no ORDER BY visit_ts, basket_id) AS previous_visit FROM v)
SELECT customer_no, basket_id, visit_ts, previous_visit, {_days('previous_visit', 'visit_ts')} AS visits
FROM g WHERE previous_visit IS NOT NULL"""


VISIT_GAPS_SQL = _gaps_sql(
    LOG, "SELECT customer_no, basket_id, min(transaction_date) AS visit_ts FROM log GROUP BY customer_no, basket_id"
)

VISIT_GAPS_GLOBAL_SQL = _gaps_sql(
    LOG,
    "SELECT first(customer_no ORDER BY transaction_date, customer_no) AS customer_no, basket_id, "
    "min(transaction_date) AS visit_ts FROM log GROUP BY basket_id",
)

EVENTS_PURCHASE_GAPS_SQL = _gaps_sql(
    """log AS (SELECT user_id AS customer_no, event_id AS basket_id, ts AS transaction_date, value AS item_net_amount
             FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL AND event_id IS NOT NULL)""",
    "SELECT customer_no, basket_id, min(transaction_date) AS visit_ts FROM log GROUP BY customer_no, basket_id",
)

_ALL = f"WITH {LOG},{_series_ctes('log', 'all')}"

DISTRIBUTION_STATS_SQL = (
    _ALL
    + "\nSELECT customer_no, "
    + ", ".join(f"{s}_basket" for s in STAT_NAMES[:10])
    + " FROM all_baskets_profile"
)

MOVING_AVERAGE_SQL = _ALL + "\nSELECT customer_no, ma3_basket, ma5_basket FROM all_baskets_profile"

EWMA_SQL = _ALL + "\nSELECT customer_no, ewma05_basket, ewma09_basket FROM all_baskets_profile"

LATEST_VALUE_SQL = f"""WITH {LOG},
b AS (SELECT customer_no, transaction_date, basket_id, coalesce(sum(item_net_amount), 0) AS basket
      FROM log GROUP BY customer_no, transaction_date, basket_id)
SELECT customer_no, transaction_date AS last_ts, basket::DOUBLE AS last_basket FROM b
QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY transaction_date DESC, basket_id DESC) = 1"""


def _long_profile(ewma_last: bool) -> str:
    head = f"WITH {LOG},{_series_ctes('log', 'all', ewma_last)}"
    b = ", ".join(f"{s}_basket AS {s}_v" for s in STAT_NAMES)
    v = ", ".join(f"{s}_visits AS {s}_v" for s in STAT_NAMES)
    return (
        head
        + f"\nSELECT customer_no, 'basket' AS series, {b} FROM all_baskets_profile"
        + f"\nUNION ALL SELECT customer_no, 'visits' AS series, {v} FROM all_gaps_profile"
    )


SERIES_PROFILE_SQL = _long_profile(False)

SERIES_PROFILE_LAST_SQL = _long_profile(True)

BEHAVIOUR_FEATURES_SQL = _ALL + "\nSELECT * FROM all_behaviour"

SNAPSHOT_FEATURES_SQL = (
    f"WITH {LOG}, {BOUNDS},{_windows(1)},{_series_ctes('hist', 'hist')},{_series_ctes('pred', 'pred')}"
    + "\nSELECT 'history' AS snapshot, * FROM hist_complete UNION ALL SELECT 'predict' AS snapshot, * FROM pred_complete"
)


def _recent(whole_look_back: bool) -> str:
    return (
        f"WITH {LOG}, {BOUNDS},{_lags(1, 1, whole_look_back)}"
        + "\nSELECT 'train' AS snapshot, * FROM lag_train UNION ALL SELECT 'predict' AS snapshot, * FROM lag_pred"
    )


LAGGED_FEATURES_SQL = _recent(False)

RECENT_BASKET_COUNT_SQL = f"SELECT snapshot, customer_no, events_lag1 FROM ({_recent(True)})"

RECENT_AMOUNT_SQL = f"SELECT snapshot, customer_no, amount_lag1 FROM ({_recent(True)})"

_LABELS = f"WITH {LOG}, {BOUNDS},{_windows(1)},{_labels(14)}"

CLV_LABEL_SQL = _LABELS + "\nSELECT customer_no, clv FROM labels2"

CHURN_LABEL_SQL = _LABELS + "\nSELECT customer_no, last_purchase, recency_days, active, churned FROM labels2"

CUSTOMER_LABELS_SQL = _LABELS + "\nSELECT customer_no, active, churned, clv FROM labels2"

LABEL_HORIZON_SWEEP_SQL = f"""WITH {LOG}, {BOUNDS},
h AS (SELECT * FROM (VALUES (1), (2), (3)) t(months)),
lab AS (SELECT h.months, log.* FROM log, bounds, h WHERE transaction_date > hi - to_months(h.months)),
agg AS (SELECT months, customer_no, {_days('max(transaction_date)', 'any_value(hi)')} AS recency_days,
               coalesce(sum(item_net_amount), 0)::DOUBLE AS clv
        FROM lab, bounds GROUP BY months, customer_no)
SELECT CAST(months AS INTEGER) AS months, customer_no,
       CAST(CASE WHEN recency_days < 14 THEN 1 ELSE 0 END AS INTEGER) AS active,
       CAST(CASE WHEN recency_days < 14 THEN 0 ELSE 1 END AS INTEGER) AS churned, clv
FROM agg"""

TRAINING_SET_SQL = _training(LOG, 1, 1, 14, "inner")

TRAINING_SET_LEFT_SQL = _training(LOG, 1, 1, 14, "left")

PREDICTION_SET_SQL = _prediction(LOG, 1, 1, "inner")

PREDICTION_SET_LEFT_SQL = _prediction(LOG, 1, 1, "left")

ORDERS_CUSTOMER_LABELS_SQL = (
    f"WITH {ORDERS_LOG}, {BOUNDS},{_windows(12)},{_labels(180)}"
    + "\nSELECT customer_no, active, churned, clv FROM labels2"
)

ORDERS_TRAINING_SET_SQL = _training(ORDERS_LOG, 12, 12, 180, "inner")

ORDERS_PREDICTION_SET_SQL = _prediction(ORDERS_LOG, 12, 12, "inner")

# Feed validation: trimmed text, strict layouts, then a cast that must succeed.
_FEED_PARSED = r"""feed AS (
  SELECT *,
    regexp_replace(line_id, '^[ \t]+|[ \t]+$', '', 'g') AS t_line_id,
    regexp_replace(customer_no, '^[ \t]+|[ \t]+$', '', 'g') AS t_customer_no,
    regexp_replace(basket_id, '^[ \t]+|[ \t]+$', '', 'g') AS t_basket_id,
    regexp_replace(transaction_date, '^[ \t]+|[ \t]+$', '', 'g') AS t_transaction_date,
    regexp_replace(item_net_amount, '^[ \t]+|[ \t]+$', '', 'g') AS t_item_net_amount
  FROM feed_rows
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_line_id, '[0-9]+') THEN TRY_CAST(t_line_id AS BIGINT) END AS p_line_id,
    CASE WHEN regexp_full_match(t_customer_no, '[0-9]+') THEN TRY_CAST(t_customer_no AS BIGINT) END AS p_customer_no,
    CASE WHEN regexp_full_match(t_basket_id, '[0-9]+') THEN TRY_CAST(t_basket_id AS BIGINT) END AS p_basket_id,
    CASE WHEN regexp_full_match(t_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(t_transaction_date AS TIMESTAMP) END AS p_transaction_date,
    CASE WHEN regexp_full_match(t_item_net_amount, '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(t_item_net_amount AS DECIMAL(18,2)) END AS p_item_net_amount
  FROM feed
),
checked AS (
  SELECT *, CASE WHEN p_line_id IS NULL THEN 'line_id' WHEN p_customer_no IS NULL THEN 'customer_no'
                 WHEN p_basket_id IS NULL THEN 'basket_id' WHEN p_transaction_date IS NULL THEN 'transaction_date'
                 WHEN p_item_net_amount IS NULL THEN 'item_net_amount' END AS reason
  FROM parsed
)"""

VALIDATE_FEED_SQL = f"""WITH {_FEED_PARSED}
SELECT file_name, row_no, received_at, p_line_id AS line_id, p_customer_no AS customer_no, p_basket_id AS basket_id,
       p_transaction_date AS transaction_date, p_item_net_amount AS item_net_amount
FROM checked WHERE reason IS NULL"""

FEED_REJECTS_SQL = f"""WITH {_FEED_PARSED}
SELECT file_name, row_no, received_at, line_id, customer_no, basket_id, transaction_date, item_net_amount, reason
FROM checked WHERE reason IS NOT NULL"""

FEED_FILE_SUMMARY_SQL = f"""WITH {_FEED_PARSED}
SELECT file_name, received_at, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'line_id') AS bad_line_id,
       count(*) FILTER (WHERE reason = 'customer_no') AS bad_customer_no,
       count(*) FILTER (WHERE reason = 'basket_id') AS bad_basket_id,
       count(*) FILTER (WHERE reason = 'transaction_date') AS bad_transaction_date,
       count(*) FILTER (WHERE reason = 'item_net_amount') AS bad_item_net_amount
FROM checked GROUP BY file_name, received_at"""

DEDUPE_LINES_SQL = "SELECT DISTINCT * FROM txn_lines"

MERGE_FEED_INTO_LOG_SQL = f"""WITH {_FEED_PARSED},
valid AS (SELECT * FROM checked WHERE reason IS NULL),
latest AS (
  SELECT p_line_id AS line_id, p_customer_no AS customer_no, p_basket_id AS basket_id,
         p_transaction_date AS transaction_date, p_item_net_amount AS item_net_amount, received_at
  FROM valid QUALIFY row_number() OVER (PARTITION BY p_line_id ORDER BY received_at DESC, file_name DESC, row_no DESC) = 1
),
base AS (SELECT DISTINCT * FROM txn_lines)
SELECT coalesce(f.line_id, b.line_id) AS line_id,
       CASE WHEN f.line_id IS NOT NULL THEN f.customer_no ELSE b.customer_no END AS customer_no,
       CASE WHEN f.line_id IS NOT NULL THEN f.basket_id ELSE b.basket_id END AS basket_id,
       CASE WHEN f.line_id IS NOT NULL THEN f.transaction_date ELSE b.transaction_date END AS transaction_date,
       CASE WHEN f.line_id IS NOT NULL THEN f.item_net_amount ELSE b.item_net_amount END AS item_net_amount,
       b.line_no, b.product_code, b.product_desc, b.quantity, b.store_code,
       CASE WHEN f.line_id IS NOT NULL THEN f.received_at ELSE b.loaded_at END AS loaded_at
FROM base b FULL OUTER JOIN latest f ON b.line_id = f.line_id"""

REFRESH_TRAINING_SET_SQL = _training(
    "merged AS (" + MERGE_FEED_INTO_LOG_SQL.replace("WITH ", "WITH ", 1) + "), "
    + "log AS (SELECT * FROM merged WHERE customer_no IS NOT NULL AND basket_id IS NOT NULL AND transaction_date IS NOT NULL)",
    1, 1, 14, "inner",
)

_SCORED = "s AS (SELECT * FROM scored_customers WHERE score IS NOT NULL AND NOT isnan(score))"

ROC_AUC_SQL = f"""WITH {_SCORED},
c AS (SELECT * FROM s WHERE model IN ('churn_pointwise', 'churn_ranker')),
pairs AS (
  SELECT p.model, p.split, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM c p JOIN c n ON p.model = n.model AND p.split = n.split AND p.actual = 1 AND n.actual <> 1
  GROUP BY p.model, p.split
),
counts AS (SELECT model, split, count(*) FILTER (WHERE actual = 1) AS n_pos, count(*) FILTER (WHERE actual <> 1) AS n_neg
           FROM c GROUP BY model, split)
SELECT counts.model, counts.split, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN coalesce(wins, 0) / (n_pos * n_neg) END AS auc
FROM counts LEFT JOIN pairs ON counts.model = pairs.model AND counts.split = pairs.split"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_SCORED}
SELECT model, split, count(*) AS n,
       avg(CASE WHEN (score > 0.5) = (actual = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-(actual * ln(least(greatest(score, 1e-7), 1 - 1e-7))
             + (1 - actual) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss
FROM s WHERE model IN ('churn_pointwise', 'churn_ranker') GROUP BY model, split"""

PAIRWISE_METRICS_SQL = f"""WITH {_SCORED},
c AS (SELECT * FROM s WHERE model IN ('churn_pointwise', 'churn_ranker')),
counts AS (SELECT model, split, count(*) FILTER (WHERE actual = 1) AS n_pos, count(*) FILTER (WHERE actual <> 1) AS n_neg
           FROM c GROUP BY model, split),
pairs AS (
  SELECT p.model, p.split, avg(CASE WHEN p.score > n.score THEN 1.0 ELSE 0.0 END) AS pair_accuracy,
         avg(ln(1 + exp(-(p.score - n.score)))) AS pair_loss
  FROM c p JOIN c n ON p.model = n.model AND p.split = n.split AND p.actual = 1 AND n.actual <> 1
  GROUP BY p.model, p.split
)
SELECT counts.model, counts.split, n_pos * n_neg AS pairs, pair_accuracy, pair_loss
FROM counts LEFT JOIN pairs ON counts.model = pairs.model AND counts.split = pairs.split"""

REGRESSION_ERROR_SQL = f"""WITH {_SCORED}
SELECT split, count(*) AS n, avg(pow(actual - score, 2)) AS mse, sqrt(avg(pow(actual - score, 2))) AS rmse
FROM s WHERE model = 'clv_gbt' GROUP BY split"""

VALUE_AT_RISK_TOPK_SQL = f"""WITH {_SCORED},
latest AS (
  SELECT customer_no, model, score FROM s WHERE model IN ('churn_pointwise', 'clv_gbt')
  QUALIFY row_number() OVER (PARTITION BY customer_no, model ORDER BY scored_at DESC) = 1
),
v AS (
  SELECT c.customer_no, c.score AS churn_score, g.score AS clv_score, c.score * g.score AS value_at_risk
  FROM latest c JOIN latest g ON c.customer_no = g.customer_no AND c.model = 'churn_pointwise' AND g.model = 'clv_gbt'
)
SELECT CAST(row_number() OVER (ORDER BY value_at_risk DESC, customer_no) AS INTEGER) AS rank, *
FROM v ORDER BY value_at_risk DESC, customer_no LIMIT 100"""

APPROX_DISTINCT_BASKETS_EXACT_SQL = f"""WITH {LOG}
SELECT customer_no, count(DISTINCT basket_id) AS baskets, count(*) AS lines FROM log GROUP BY customer_no"""


QUERY_SQL = {
    "read_transactions": READ_TRANSACTIONS_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "history_window": HISTORY_WINDOW_SQL,
    "predict_window": PREDICT_WINDOW_SQL,
    "label_window": LABEL_WINDOW_SQL,
    "distinct_visits": DISTINCT_VISITS_SQL,
    "basket_totals": BASKET_TOTALS_SQL,
    "visit_gaps": VISIT_GAPS_SQL,
    "visit_gaps_global": VISIT_GAPS_GLOBAL_SQL,
    "events_purchase_gaps": EVENTS_PURCHASE_GAPS_SQL,
    "distribution_stats": DISTRIBUTION_STATS_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "ewma": EWMA_SQL,
    "latest_value": LATEST_VALUE_SQL,
    "series_profile": SERIES_PROFILE_SQL,
    "series_profile_last": SERIES_PROFILE_LAST_SQL,
    "behaviour_features": BEHAVIOUR_FEATURES_SQL,
    "snapshot_features": SNAPSHOT_FEATURES_SQL,
    "recent_basket_count": RECENT_BASKET_COUNT_SQL,
    "recent_amount": RECENT_AMOUNT_SQL,
    "lagged_features": LAGGED_FEATURES_SQL,
    "clv_label": CLV_LABEL_SQL,
    "churn_label": CHURN_LABEL_SQL,
    "customer_labels": CUSTOMER_LABELS_SQL,
    "label_horizon_sweep": LABEL_HORIZON_SWEEP_SQL,
    "training_set": TRAINING_SET_SQL,
    "training_set_left": TRAINING_SET_LEFT_SQL,
    "prediction_set": PREDICTION_SET_SQL,
    "prediction_set_left": PREDICTION_SET_LEFT_SQL,
    "orders_customer_labels": ORDERS_CUSTOMER_LABELS_SQL,
    "orders_training_set": ORDERS_TRAINING_SET_SQL,
    "orders_prediction_set": ORDERS_PREDICTION_SET_SQL,
    "validate_feed": VALIDATE_FEED_SQL,
    "feed_rejects": FEED_REJECTS_SQL,
    "feed_file_summary": FEED_FILE_SUMMARY_SQL,
    "dedupe_lines": DEDUPE_LINES_SQL,
    "merge_feed_into_log": MERGE_FEED_INTO_LOG_SQL,
    "refresh_training_set": REFRESH_TRAINING_SET_SQL,
    "roc_auc": ROC_AUC_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "pairwise_metrics": PAIRWISE_METRICS_SQL,
    "regression_error": REGRESSION_ERROR_SQL,
    "value_at_risk_topk": VALUE_AT_RISK_TOPK_SQL,
}

STREAM_CUSTOMER_STATE_SQL = f"""WITH {LOG}
SELECT customer_no, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       count(DISTINCT basket_id) AS baskets, count(*) AS lines, coalesce(sum(item_net_amount), 0) AS spend
FROM log GROUP BY customer_no"""

STREAM_CHURN_FLAGS_SQL = f"""WITH {LOG}, {BOUNDS},
last AS (SELECT customer_no, max(transaction_date) AS last_purchase FROM log GROUP BY customer_no)
SELECT customer_no, last_purchase, {_days('last_purchase', 'hi')} AS recency_days,
       CAST(CASE WHEN {_days('last_purchase', 'hi')} >= 14 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM last, bounds"""


def _correlations() -> str:
    features = BEHAVIOUR + ["events_lag1", "amount_lag1"]
    selects = []
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            selects.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}::DOUBLE, {b}::DOUBLE) AS corr FROM ts"
            )
    body = "\nUNION ALL ".join(selects)
    return f"""WITH ts AS ({TRAINING_SET_SQL}),
pairs AS ({body}),
clean AS (SELECT col_a, col_b, CASE WHEN isnan(corr) THEN NULL ELSE corr END AS corr FROM pairs)
SELECT col_a, col_b, corr, abs(corr) AS abs_corr FROM clean"""


CORRELATION_PAIRS_SQL = _correlations()

QUERY_SQL.update(
    {
        "stream_feed_ingest": MERGE_FEED_INTO_LOG_SQL,
        "stream_dedupe_lines": DEDUPE_LINES_SQL,
        "stream_basket_totals": BASKET_TOTALS_SQL,
        "stream_customer_state": STREAM_CUSTOMER_STATE_SQL,
        "stream_churn_flags": STREAM_CHURN_FLAGS_SQL,
        "correlation_pairs": CORRELATION_PAIRS_SQL,
    }
)

CHURN_LIFT_SQL = """WITH latest AS (
  SELECT model, customer_no, unnest(max_by({'split': split, 'actual': actual, 'score': score}, scored_at))
  FROM scored_customers
  WHERE model IN ('churn_pointwise', 'churn_ranker') AND score IS NOT NULL AND NOT isnan(score)
  GROUP BY model, customer_no
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY score DESC, customer_no) AS place,
         count(*) OVER (PARTITION BY model, split) AS n,
         nullif(count(*) FILTER (actual = 1) OVER (PARTITION BY model, split), 0) AS hits
  FROM latest
),
tenths AS (
  SELECT model, split, CAST((10 * place + n - 1) // n AS INTEGER) AS decile, count(*) AS customers,
         count(*) FILTER (actual = 1) AS lapsed, min(score) AS min_score, any_value(n) AS n, any_value(hits) AS hits
  FROM placed GROUP BY ALL
)
SELECT model, split, decile, customers, lapsed, min_score, (lapsed / customers) / (hits / n) AS lift,
       sum(lapsed) OVER (PARTITION BY model, split ORDER BY decile) / hits AS captured_share
FROM tenths"""


def _drift() -> str:
    features = BEHAVIOUR + ["events_lag1", "amount_lag1"]
    long = "\nUNION ALL ".join(
        f"SELECT '{f}' AS feature, round({f}::DOUBLE, 6) AS v, {side} AS t FROM {table}" for f in features for table, side in (("ts", 1), ("ps", 0))
    )
    return f"""WITH ts AS ({TRAINING_SET_SQL}), ps AS ({PREDICTION_SET_SQL}), long AS ({long}),
running AS (
  SELECT *, sum(t) OVER w / sum(t) OVER (PARTITION BY feature) AS below_train,
         sum(1 - t) OVER w / sum(1 - t) OVER (PARTITION BY feature) AS below_predict
  FROM long WINDOW w AS (PARTITION BY feature ORDER BY v RANGE UNBOUNDED PRECEDING)
)
SELECT feature, avg(v) FILTER (t = 1) AS train_mean, avg(v) FILTER (t = 0) AS predict_mean,
       max(abs(below_train - below_predict)) AS distance
FROM running GROUP BY feature"""


FEATURE_DRIFT_SQL = _drift()

QUERY_SQL.update({"churn_lift": CHURN_LIFT_SQL, "feature_drift": FEATURE_DRIFT_SQL})

LOG_VERSIONS_SQL = f"""WITH {_FEED_PARSED},
valid AS (SELECT *, date_trunc('month', received_at) AS arrived FROM checked WHERE reason IS NULL),
months AS (
  SELECT CAST(0 AS INTEGER) AS version, CAST(NULL AS DATE) AS month
  UNION ALL SELECT CAST(row_number() OVER (ORDER BY arrived) AS INTEGER), CAST(arrived AS DATE) FROM (SELECT DISTINCT arrived FROM valid)
),
delivered AS (
  SELECT version, p_line_id AS line_id, p_customer_no AS customer_no, p_basket_id AS basket_id,
         p_transaction_date AS transaction_date, p_item_net_amount AS item_net_amount
  FROM months JOIN valid ON arrived <= month
  QUALIFY row_number() OVER (PARTITION BY version, p_line_id ORDER BY received_at DESC, file_name DESC, row_no DESC) = 1
),
state AS (
  SELECT * FROM delivered
  UNION ALL
  SELECT version, line_id, customer_no, basket_id, transaction_date, item_net_amount
  FROM months, (SELECT DISTINCT * FROM txn_lines) b
  WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.version = months.version AND d.line_id = b.line_id)
)
SELECT version, any_value(month) AS month, count(*) AS lines, count(*) FILTER (WHERE p.line_id IS NULL) AS added,
       count(*) FILTER (WHERE p.line_id IS NOT NULL AND (
         s.customer_no, s.basket_id, s.transaction_date, s.item_net_amount
       ) IS DISTINCT FROM (p.customer_no, p.basket_id, p.transaction_date, p.item_net_amount)) AS changed,
       coalesce(sum(s.item_net_amount), 0) AS amount
FROM state s JOIN months USING (version) LEFT JOIN (SELECT * REPLACE (version + 1 AS version) FROM state) p USING (version, line_id)
GROUP BY version"""

COHORT_RETENTION_SQL = f"""WITH {LOG},
buyers AS (SELECT customer_no, date_trunc('month', min(transaction_date)) AS cohort_month FROM log GROUP BY customer_no),
cohorts AS (SELECT cohort_month, count(*) AS customers FROM buyers GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, customers, unnest(range(datediff('month', cohort_month, (SELECT max(transaction_date) FROM log)) + 1)) AS months_since
  FROM cohorts
),
bought AS (
  SELECT cohort_month, datediff('month', cohort_month, transaction_date) AS months_since,
         count(DISTINCT customer_no) AS active, sum(item_net_amount) AS spend
  FROM log JOIN buyers USING (customer_no) GROUP BY ALL
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, customers,
       coalesce(active, 0) AS active_customers, coalesce(active, 0) / customers AS retained_share, coalesce(spend, 0) AS spend,
       CAST(sum(coalesce(spend, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DOUBLE) / customers AS value_to_date
FROM grid LEFT JOIN bought USING (cohort_month, months_since)"""

QUERY_SQL.update({"log_versions": LOG_VERSIONS_SQL, "cohort_retention": COHORT_RETENTION_SQL})
