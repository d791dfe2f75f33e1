"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from loanloom.operators.history import feature_store
from loanloom.queries import evaluation, history, monitoring, preparation, scoring
from loanloom.schema import HISTORY_TABLES
from loanloom.sources.extracts import read_available_tables
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_aggregates_are_merged_without_extra_shuffle(spark, small_dir):
    plan = get_physical_plan(
        feature_store(read_available_tables(spark, small_dir, HISTORY_TABLES))
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(sk_id_curr.*\n(.*)", plan)
    assert len(shuffle_inputs) == len(HISTORY_TABLES) and all(
        "partial_" in child for child in shuffle_inputs
    )


def test_feature_store_query_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(history.cold_start_outcomes(spark, small_dir))
    assert not re.search(r"ReadSchema: .*:(double|string)", plan)


@pytest.mark.parametrize(
    "query, parses, model_calls, shuffles",
    [
        (scoring.request_feature_vectors, 1, 0, 0),
        (scoring.feature_attribution, 1, 1, 0),
        (scoring.applicant_top_reasons, 0, 1, 0),
        (scoring.decision_reason_counts, 1, 1, 2),
        (scoring.global_feature_importance, 0, 1, 2),
        (scoring.fill_skew_decisions, 0, 1, 1),
        (evaluation.threshold_sweep, 0, 1, 2),
        (evaluation.approx_model_backtest, 0, 1, 3),
        (monitoring.log_expand, 1, 0, 0),
        (monitoring.log_replay, 1, 1, 1),
        (monitoring.request_error_summary, 1, 0, 2),
        (monitoring.unseen_category_report, 1, 0, 1),
        (preparation.design_matrix, 0, 0, 0),
        (preparation.stratified_split, 0, 0, 0),
    ],
)
def test_expensive_operations_are_not_duplicated_in_plan(
    spark, small_dir, query, parses, model_calls, shuffles
):
    plan = get_physical_plan(query(spark, small_dir))
    counts = [
        plan.count(operation)
        for operation in ("from_json", "ArrowEvalPython", "Exchange")
    ]
    assert counts == [parses, model_calls, shuffles]
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)
