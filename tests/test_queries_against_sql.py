"""Compare each query's results with an independent SQL reference implementation."""

import pytest

from loanloom.queries import evaluation, history, monitoring, preparation, scoring
from loanloom.queries.sql import load_sql
from tests.support import assert_same_rows, run_sql

FULL_RESULT_QUERIES = {
    history.credit_delinquency_rate: "credit_delinquency_rate",
    history.bureau_credits_with_delinquency: "bureau_credits_with_delinquency",
    history.payment_behaviour: "payment_behaviour",
    history.card_utilization: "card_utilization",
    history.bureau_features: "bureau_features",
    history.previous_application_features: "previous_application_features",
    history.pos_cash_features: "pos_cash_features",
    history.installment_features: "installment_features",
    history.credit_card_features: "credit_card_features",
    history.feature_store_build: "feature_store",
    history.feature_store_profile: "feature_store_profile",
    history.build_summary: "build_summary",
    history.history_link_audit: "history_link_audit",
    history.history_enrichment: "history_enrichment",
    history.cold_start_outcomes: "cold_start_outcomes",
    history.history_feature_separation: "history_feature_separation",
    history.request_history_lookup: "request_history_lookup",
    preparation.training_table_build: "training_table",
    preparation.training_medians: "training_medians",
    preparation.category_vocabulary: "category_vocabulary",
    preparation.design_matrix: "design_matrix",
    preparation.class_weight: "class_weight",
    scoring.request_validation: "request_validation",
    scoring.request_feature_vectors: "request_feature_vectors",
    scoring.batch_scoring: "request_answers",
    scoring.applicant_scoring: "applicant_scoring",
    scoring.applicant_scoring_with_medians: "applicant_scoring_with_medians",
    scoring.fill_skew_decisions: "fill_skew_decisions",
    scoring.feature_attribution: "feature_attribution",
    scoring.applicant_top_reasons: "applicant_top_reasons",
    scoring.decision_reason_counts: "decision_reason_counts",
    scoring.global_feature_importance: "global_feature_importance",
    evaluation.model_backtest: "model_backtest",
    evaluation.roc_curve: "roc_curve",
    evaluation.score_decile_table: "score_decile_table",
    evaluation.decision_band_outcomes: "decision_band_outcomes",
    evaluation.threshold_sweep: "threshold_sweep",
    evaluation.segment_performance: "segment_performance",
    evaluation.boosting_round_curve: "boosting_round_curve",
    evaluation.application_feature_separation: "application_feature_separation",
    monitoring.log_expand: "log_expand",
    monitoring.logged_decisions: "logged_decisions",
    monitoring.log_replay: "log_replay",
    monitoring.unseen_category_report: "unseen_category_report",
    monitoring.request_error_summary: "request_error_summary",
    monitoring.score_drift_by_month: "score_drift_by_month",
    monitoring.live_performance_report: "live_performance_report",
}

QUERIES_IGNORING_P_VALUES = {
    monitoring.drift_report: "drift_gaps",
    monitoring.drift_by_month: "monthly_drift_gaps",
    monitoring.drift_like_for_like: "observed_drift_gaps",
    monitoring.category_drift_report: "category_drift_gaps",
    monitoring.history_drift_report: "history_drift_gaps",
}


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query", QUERIES_IGNORING_P_VALUES, ids=lambda query: query.__name__
)
def test_drift_statistics_match_reference_sql(spark, data_dir, query):
    report_df = query(spark, data_dir).drop("p_value", "status")
    assert_same_rows(
        report_df, run_sql(load_sql(QUERIES_IGNORING_P_VALUES[query]), data_dir)
    )
