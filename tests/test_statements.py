"""Jobs against plain DuckDB statements of their definitions on the small tables."""

from __future__ import annotations


import pytest

from compare import compare_frames, duckdb_result
from lapselens.plans import jobs, stream_jobs
from lapselens.plans import model_jobs
from lapselens.plans.statements import QUERY_SQL

JOBS = {
    "read_transactions": jobs.read_transactions_job,
    "stream_feed_ingest": stream_jobs.stream_feed_ingest,
    "stream_dedupe_lines": stream_jobs.stream_dedupe_lines,
    "stream_basket_totals": stream_jobs.stream_basket_totals,
    "stream_customer_state": stream_jobs.stream_customer_state,
    "stream_churn_flags": stream_jobs.stream_churn_flags,
    "correlation_pairs": model_jobs.correlation_pairs,
    "feature_drift": model_jobs.feature_drift,
}


def job(name):
    return JOBS.get(name) or getattr(jobs, name)


FAST = [
    "date_bounds", "label_window", "basket_totals", "visit_gaps", "visit_gaps_global", "events_purchase_gaps",
    "distribution_stats", "latest_value", "series_profile", "lagged_features", "customer_labels", "churn_label",
    "label_horizon_sweep", "training_set", "training_set_left", "prediction_set", "orders_customer_labels",
    "validate_feed", "feed_rejects", "feed_file_summary", "merge_feed_into_log", "roc_auc",
    "classification_metrics", "pairwise_metrics", "regression_error", "value_at_risk_topk", "churn_lift",
    "log_versions", "cohort_retention",
]


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_statement_small(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    problems = compare_frames(job(name)(spark, tables), duckdb_result(tables, QUERY_SQL[name]))
    assert not problems, problems


@pytest.mark.parametrize("name", FAST)
def test_job_matches_statement_odd_rows(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    problems = compare_frames(job(name)(spark, tables), duckdb_result(tables, QUERY_SQL[name]))
    assert not problems, problems
