"""Queries that validate, score and explain requests and applicants with the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.operators import reasons
from loanloom.operators.encoding import with_features
from loanloom.plans.calibration import calibrate_model
from loanloom.plans.scoring import score_applicants, score_requests, validate_requests
from loanloom.queries.inputs import (
    read_valid_requests,
    prepare_scoring_input,
    load_deployed_scorer,
    read_labelled_applicants,
    read_unlabelled_applicants,
)
from loanloom.schema import APPLICANT_ID, REQUESTS
from loanloom.session import new_scratch_dir
from loanloom.sources.extracts import resolve_table_path
from loanloom.sources.model_store import load_manifest


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid and invalid requests separately, and return the fields that failed validation for each request."""
    return validate_requests(
        spark,
        resolve_table_path(spark, data_dir, REQUESTS),
        new_scratch_dir(spark, "validation"),
    )


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid request as a feature vector for the deployed model."""
    encoded_df = with_features(
        read_valid_requests(spark, data_dir), load_manifest(spark, data_dir)
    )
    return encoded_df.select("request_id", "features")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score, decide on, explain and log all requests, and return the saved responses."""
    return score_requests(
        spark,
        resolve_table_path(spark, data_dir, REQUESTS),
        data_dir,
        new_scratch_dir(spark, "scoring"),
    )


def calibrated_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the deployed model so that risk bands reflect default rates, then score all requests with it."""
    model_dir = new_scratch_dir(spark, "calibration")
    calibrate_model(spark, data_dir, data_dir, model_dir)
    return score_requests(
        spark,
        resolve_table_path(spark, data_dir, REQUESTS),
        model_dir,
        new_scratch_dir(spark, "scoring"),
    )


def applicant_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled applicant, imputing missing values with zero, and return the saved scores."""
    return score_applicants(
        spark, data_dir, data_dir, new_scratch_dir(spark, "scores")
    ).drop("n_filled")


def applicant_scoring_with_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled applicant, imputing missing values with the saved training medians."""
    scores_df = score_applicants(
        spark,
        data_dir,
        data_dir,
        new_scratch_dir(spark, "scores"),
        fill_with_medians=True,
    )
    return scores_df.drop("model_version")


def fill_skew_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions changed by training/serving skew: scoring imputes zeros while training used medians."""
    scorer = load_deployed_scorer(spark, data_dir)
    return scorer.compare_fills(
        prepare_scoring_input(
            scorer, read_unlabelled_applicants(spark, data_dir), data_dir
        )
    )


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Shapley contribution to each valid request's log-odds of default."""
    scorer = load_deployed_scorer(spark, data_dir)
    explained_df = scorer.explain(
        prepare_scoring_input(scorer, read_valid_requests(spark, data_dir), data_dir)
    )
    impacts_df = reasons.explode_impacts(
        explained_df, scorer.manifest.feature_names, "request_id"
    )
    return impacts_df.withColumn("base_value", lit(scorer.trees.base_value))


def applicant_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five reasons for each unlabelled applicant's decision."""
    scorer = load_deployed_scorer(spark, data_dir)
    explained_df = scorer.explain(
        prepare_scoring_input(
            scorer, read_unlabelled_applicants(spark, data_dir), data_dir
        )
    )
    return reasons.explode_reasons(
        explained_df, scorer.manifest.feature_names, APPLICANT_ID
    )


def decision_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feature is a reason for approval, review or rejection across all valid requests."""
    scorer = load_deployed_scorer(spark, data_dir)
    explained_df = scorer.explain(
        prepare_scoring_input(scorer, read_valid_requests(spark, data_dir), data_dir)
    )
    return reasons.count_reasons(explained_df, scorer.manifest.feature_names)


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed model's features by their mean impact across all labelled applicants."""
    scorer = load_deployed_scorer(spark, data_dir)
    explained_df = scorer.explain(
        prepare_scoring_input(
            scorer, read_labelled_applicants(spark, data_dir), data_dir
        )
    )
    return reasons.rank_features(explained_df, scorer.manifest.feature_names)
