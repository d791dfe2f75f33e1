"""Detect drift between training and serving data in numeric, categorical and credit history features."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanloom.frames import create_small_dataframe
from loanloom.functions.values import COMPARISON_DECIMALS, round_half_even
from loanloom.operators.drift import DRIFTED, DRIFT_REPORT, DriftTest
from loanloom.operators.enrichment import enrich_applicants
from loanloom.operators.requests import parse_log, get_valid_requests
from loanloom.plans.feature_store import read_feature_store
from loanloom.plans.scoring import checked_once
from loanloom.schema import (
    APPLICANT_ID,
    MODEL_HISTORY_FEATURES,
    NOT_EMPLOYED_FLAG,
    REQUESTS,
)
from loanloom.sources.extracts import read_extract
from loanloom.sources.prediction_log import read_log
from loanloom.sources.storage import overwrite_table, repartition_if_needed
from loanloom.sources.training_folder import load_feature_list, read_training_table

logger = logging.getLogger(__name__)


class DriftResult(NamedTuple):
    training_rows: int
    logged_rows: int
    tested: bool
    flagged_features: list[str]


def build_drift_test(
    spark: SparkSession, table_dir: str, alpha: float = DriftTest.alpha
) -> DriftTest:
    """Build a drift test for the numeric training features.

    Excludes the derived ``NOT_EMPLOYED_FLAG`` because requests do not contain it.
    """
    medians = load_feature_list(spark, table_dir).medians
    return DriftTest(
        [column for column in medians if column != NOT_EMPLOYED_FLAG], alpha
    )


def check_drift(
    spark: SparkSession,
    table_dir: str,
    log_dir: str,
    report_dir: str,
    *,
    alpha: float = DriftTest.alpha,
) -> DriftResult:
    """Test each logged numeric feature for drift and overwrite the report.

    The report is empty if the log has too few rows.
    """
    drift_test = build_drift_test(spark, table_dir, alpha)
    training_df = read_training_table(spark, table_dir)
    log_df = read_log(spark, log_dir)
    n_logged_rows = log_df.count()
    has_enough_rows = _has_enough_rows(drift_test, n_logged_rows, log_dir)
    if has_enough_rows:
        report_df = drift_test.report(
            training_df,
            parse_log(repartition_if_needed(log_df), drift_test.features, ()),
        ).select(*DRIFT_REPORT.columns)
    else:
        report_df = create_small_dataframe(spark, [], DRIFT_REPORT.ddl)
    status_by_feature = dict(
        overwrite_table(report_df, report_dir).select("feature", "status").collect()
    )
    flagged_features = [
        name
        for name in map(str.upper, drift_test.features)
        if status_by_feature.get(name) == DRIFTED
    ]
    if flagged_features:
        logger.warning("drift in %s", ", ".join(flagged_features))
    return DriftResult(
        training_df.count(), n_logged_rows, has_enough_rows, flagged_features
    )


def check_category_drift(
    spark: SparkSession,
    table_dir: str,
    log_dir: str,
    report_dir: str,
    *,
    alpha: float = DriftTest.alpha,
) -> DataFrame:
    """Test each logged categorical feature for drift, then overwrite and return the report.

    The report is empty if the log has too few rows.
    """
    drift_test = DriftTest(load_feature_list(spark, table_dir).categories, alpha)
    log_df = read_log(spark, log_dir)
    serving_df = parse_log(
        repartition_if_needed(log_df), (), drift_test.features
    ).filter(lit(_has_enough_rows(drift_test, log_df.count(), log_dir)))
    return overwrite_table(
        drift_test.report_on_categories(
            read_training_table(spark, table_dir), serving_df
        ),
        report_dir,
    )


def check_history_drift(
    spark: SparkSession,
    table_dir: str,
    requests_dir: str,
    store_dir: str,
    report_dir: str,
    *,
    alpha: float = DriftTest.alpha,
) -> DataFrame:
    """Test the credit history of valid requests (provided or from the feature store) for drift from training data.

    Missing values are not imputed; each side's missing rate is reported instead. Overwrites and returns the report.
    """
    drift_test = DriftTest(MODEL_HISTORY_FEATURES, alpha)
    store_df = read_feature_store(spark, store_dir)
    rounded_cols = [
        round_half_even(col(name), COMPARISON_DECIMALS).alias(name)
        for name in MODEL_HISTORY_FEATURES
    ]
    training_df = enrich_applicants(
        read_training_table(spark, table_dir).select(APPLICANT_ID), store_df
    ).select(*rounded_cols)
    with checked_once(
        read_extract(spark, requests_dir, REQUESTS), store_df
    ) as validated_df:
        serving_df = get_valid_requests(validated_df).select(*rounded_cols)
        report_df = drift_test.report(
            training_df,
            serving_df.filter(
                lit(_has_enough_rows(drift_test, serving_df.count(), requests_dir))
            ),
        )
        return overwrite_table(report_df, report_dir)


def _has_enough_rows(drift_test: DriftTest, n_rows: int, source_dir: str) -> bool:
    if n_rows < drift_test.min_rows:
        logger.warning(
            "nothing tested: %s has %d usable rows, and a test needs %d",
            source_dir,
            n_rows,
            drift_test.min_rows,
        )
    return n_rows >= drift_test.min_rows
