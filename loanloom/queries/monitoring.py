"""Monitor the deployed model using incoming requests and the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.functions.decisions import DecisionPolicy, risk_score
from loanloom.functions.values import utc_month
from loanloom.operators import drift, monitoring
from loanloom.operators.cleaning import clean_applications, clean_numeric
from loanloom.operators.drift import DriftTest
from loanloom.operators.requests import parse_log
from loanloom.plans.drift import check_category_drift, check_drift, check_history_drift
from loanloom.plans.evaluation import report_live_performance
from loanloom.queries.inputs import (
    read_and_validate_requests,
    load_deployed_scorer,
    build_temp_feature_store,
    build_temp_training_table,
)
from loanloom.schema import (
    LABELLED_APPLICATIONS,
    NUMERIC_FIELDS,
    OUTCOMES,
    PREDICTION_LOG,
    PROBABILITY,
    REQUESTS,
)
from loanloom.session import new_scratch_dir
from loanloom.sources.extracts import read_table, resolve_table_path
from loanloom.sources.model_store import load_manifest
from loanloom.sources.prediction_log import read_log
from loanloom.sources.storage import repartition_if_needed


def log_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged requests into typed columns."""
    return parse_log(repartition_if_needed(_read_prediction_log(spark, data_dir)))


def logged_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's risk score and decision from its logged probability."""
    probability = col(PROBABILITY)
    decision = DecisionPolicy().decide(probability).alias("decision")
    return _read_prediction_log(spark, data_dir).select(
        "log_id", probability, risk_score(probability).alias("risk_score"), decision
    )


def log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore logged requests with the deployed model and report decision changes. The log has no credit history."""
    return monitoring.replay_log(
        repartition_if_needed(_read_prediction_log(spark, data_dir)),
        load_deployed_scorer(spark, data_dir),
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged categorical values that are not in the deployed model's vocabulary."""
    return monitoring.unseen_levels(
        repartition_if_needed(_read_prediction_log(spark, data_dir)),
        load_manifest(spark, data_dir),
    )


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by day and invalid field, to help detect broken clients."""
    return monitoring.errors_by_day(read_and_validate_requests(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, test the full log against it for drift, and return the saved report."""
    report_dir = new_scratch_dir(spark, "drift-report")
    check_drift(
        spark,
        build_temp_training_table(spark, data_dir),
        resolve_table_path(spark, data_dir, PREDICTION_LOG),
        report_dir,
    )
    return spark.read.schema(drift.DRIFT_REPORT.ddl).parquet(report_dir)


def category_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, test the full log against it for categorical drift, and return the saved report."""
    table_dir = build_temp_training_table(spark, data_dir)
    log_dir = resolve_table_path(spark, data_dir, PREDICTION_LOG)
    return check_category_drift(
        spark, table_dir, log_dir, new_scratch_dir(spark, "drift-report")
    )


def history_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test credit history features for drift between training and serving."""
    table_dir = build_temp_training_table(spark, data_dir)
    requests_dir = resolve_table_path(spark, data_dir, REQUESTS)
    store_dir = build_temp_feature_store(spark, data_dir)
    return check_history_drift(
        spark,
        table_dir,
        requests_dir,
        store_dir,
        new_scratch_dir(spark, "drift-report"),
    )


def live_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logged predictions by month to detect performance degradation or a rising default rate."""
    log_dir, outcomes_dir = (
        resolve_table_path(spark, data_dir, table)
        for table in (PREDICTION_LOG, OUTCOMES)
    )
    return report_live_performance(
        spark, log_dir, outcomes_dir, new_scratch_dir(spark, "performance")
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether enough requests were logged for a drift test, and which features drifted."""
    return DriftTest().summary(
        _read_cleaned_applications(spark, data_dir),
        _read_logged_numerics(spark, data_dir),
    )


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift report for each month of the log to show when drift began."""
    live_df = _read_logged_numerics(spark, data_dir).withColumn(
        "log_month", utc_month("logged_at")
    )
    return DriftTest().report_by_period(
        _read_cleaned_applications(spark, data_dir), live_df, "log_month"
    )


def drift_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift on observed values only, to avoid false alerts from imputation and the not-employed sentinel."""
    cleaned_columns = {column: clean_numeric(column) for column in NUMERIC_FIELDS}
    training_df = read_table(spark, data_dir, LABELLED_APPLICATIONS)
    return DriftTest().report(
        training_df.withColumns(cleaned_columns),
        _read_logged_numerics(spark, data_dir).withColumns(cleaned_columns),
    )


def approx_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift report's KS statistics with bounded memory."""
    return DriftTest().estimate(
        _read_cleaned_applications(spark, data_dir),
        _read_logged_numerics(spark, data_dir),
    )


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged probabilities and decisions by month, with their month-over-month drift."""
    return drift.score_drift_by_month(_read_prediction_log(spark, data_dir))


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, resolve_table_path(spark, data_dir, PREDICTION_LOG))


def _read_logged_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log(
        repartition_if_needed(_read_prediction_log(spark, data_dir)), NUMERIC_FIELDS, ()
    )


def _read_cleaned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_applications(
        read_table(spark, data_dir, LABELLED_APPLICATIONS, reused=True)
    )
