"""Evaluate the deployed model and its decision policy on all labelled applicants."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import evaluation
from loanloom.operators.cleaning import clean_numeric
from loanloom.plans.calibration import calibrate_model
from loanloom.queries.inputs import (
    prepare_scoring_input,
    load_deployed_scorer,
    read_labelled_applicants,
)
from loanloom.schema import NUMERIC_FIELDS
from loanloom.session import new_scratch_dir

_TREES_PER_STEP = 25


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and KS statistic."""
    return evaluation.separation(_score_labelled_applicants(spark, data_dir))


def approx_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and KS in a single pass with bounded memory."""
    return evaluation.estimate_separation(_score_labelled_applicants(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and KS curves over the risk score range."""
    return evaluation.roc_curve(_score_labelled_applicants(spark, data_dir))


def score_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed defaults by score decile, highest risk first."""
    return evaluation.gains_table(_score_labelled_applicants(spark, data_dir))


def decision_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applicants, defaults and credit amounts by decision band."""
    return evaluation.band_outcomes(_score_labelled_applicants(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between approved bad loans and lost customers at each approval threshold."""
    return evaluation.threshold_sweep(_score_labelled_applicants(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decisions and model performance by gender, ownership and education segment."""
    return evaluation.segment_performance(_score_labelled_applicants(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and KS after every 25 trees to show where performance plateaus."""
    scorer = load_deployed_scorer(spark, data_dir)
    tree_counts = [
        *range(_TREES_PER_STEP, scorer.trees.count, _TREES_PER_STEP),
        scorer.trees.count,
    ]
    applicants_df = prepare_scoring_input(
        scorer, read_labelled_applicants(spark, data_dir), data_dir
    )
    return evaluation.quality_by_tree_count(
        scorer.score_in_stages(applicants_df, tree_counts)
    )


def application_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each raw numeric field alone separates defaulters from non-defaulters."""
    features = {column: clean_numeric(column) for column in NUMERIC_FIELDS}
    return evaluation.feature_separation(
        read_labelled_applicants(spark, data_dir), features
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the calibration, and return each applicant's raw and calibrated probability."""
    return calibrate_model(
        spark, data_dir, data_dir, new_scratch_dir(spark, "calibration")
    )


def _score_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = load_deployed_scorer(spark, data_dir)
    return scorer.score(
        prepare_scoring_input(
            scorer, read_labelled_applicants(spark, data_dir), data_dir
        )
    )
