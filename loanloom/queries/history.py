"""Queries on the credit history tables and the feature store built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.frames import union_all
from loanloom.functions.values import COMPARISON_DECIMALS, round_half_even
from loanloom.operators import enrichment, history, profiling
from loanloom.operators.evaluation import feature_separation
from loanloom.operators.lookup import find_hot_keys
from loanloom.operators.sketches import estimate_coverage
from loanloom.plans.feature_store import read_feature_store
from loanloom.queries.inputs import read_valid_requests, build_temp_feature_store
from loanloom.schema import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    CREDIT_ID,
    HISTORY_TABLES,
    HISTORY_FLAGS,
    LABEL,
    LABELLED_APPLICATIONS,
    LOAN_ID,
    UNLABELLED_APPLICATIONS,
    PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATIONS,
    REQUESTS,
    Table,
)
from loanloom.sources.extracts import read_available_tables, read_table


def credit_delinquency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of reported months in which each bureau credit was past due."""
    return history.delinquency_rates(
        history.count_credit_months(read_table(spark, data_dir, BUREAU_BALANCE))
    )


def bureau_credits_with_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau credit with its active flag and delinquency rate."""
    credits_df = history.credit_details(read_table(spark, data_dir, BUREAU)).select(
        CREDIT_ID, APPLICANT_ID, "is_active"
    )
    return history.with_delinquency(
        credits_df, credit_delinquency_rate(spark, data_dir)
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its late flag and its difference from the amount due."""
    payments_df = history.payment_details(read_table(spark, data_dir, PAYMENTS))
    return payments_df.select(APPLICANT_ID, LOAN_ID, "is_late", "payment_diff")


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit limit utilization of each monthly card snapshot."""
    return history.card_details(
        read_table(spark, data_dir, CREDIT_CARD_BALANCE)
    ).select(APPLICANT_ID, LOAN_ID, "utilization")


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit bureau history, first per credit and then per applicant."""
    balance_tables = read_available_tables(spark, data_dir, [BUREAU_BALANCE])
    return history.aggregate_histories(
        {BUREAU.name: read_table(spark, data_dir, BUREAU), **balance_tables}
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications to this lender per applicant."""
    return _aggregate_history(spark, data_dir, PREVIOUS_APPLICATIONS)


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delinquency on point-of-sale and cash loans per applicant."""
    return _aggregate_history(spark, data_dir, POS_CASH_BALANCE)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late instalment payments and differences from the amount due per applicant."""
    return _aggregate_history(spark, data_dir, PAYMENTS)


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card balances, utilization and delinquency per applicant."""
    return _aggregate_history(spark, data_dir, CREDIT_CARD_BALANCE)


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from all available history tables, and return the saved table."""
    return read_feature_store(
        spark, build_temp_feature_store(spark, data_dir, HISTORY_TABLES)
    )


def feature_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and range of every feature in the store."""
    store_df = feature_store_build(spark, data_dir)
    return profiling.profile_columns(store_df, store_df.drop(APPLICANT_ID).columns)


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training table size, feature store size and default rate."""
    store_df = history.feature_store(
        read_available_tables(spark, data_dir, HISTORY_TABLES)
    )
    return profiling.build_summary(_read_labels(spark, data_dir), store_df)


def history_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history rows that the feature build drops, double-counts or cannot join to an application."""
    application_dfs = [
        read_table(spark, data_dir, table)
        for table in (LABELLED_APPLICATIONS, UNLABELLED_APPLICATIONS)
    ]
    histories = read_available_tables(spark, data_dir, HISTORY_TABLES, keep_extra=True)
    balance_tables = {BUREAU_BALANCE.name: histories.pop(BUREAU_BALANCE.name)}
    applicant_audit_df = profiling.audit_foreign_keys(
        histories, APPLICANT_ID, union_all(application_dfs)
    )
    return applicant_audit_df.union(
        profiling.audit_foreign_keys(balance_tables, CREDIT_ID, histories[BUREAU.name])
    )


def approx_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct applicants per history table and the feature store size in a single scan."""
    return estimate_coverage(
        read_available_tables(spark, data_dir, APPLICANT_HISTORY_TABLES)
    )


def history_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every labelled applicant with the model's ten history features and the cold-start flags."""
    return enrichment.enrich_applicants(
        _read_labels(spark, data_dir),
        _build_store_without_bureau_balance(spark, data_dir),
    )


def cold_start_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and default rate of labelled applicants without credit history."""
    return enrichment.cold_start_outcomes(history_enrichment(spark, data_dir))


def history_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each history feature alone separates defaulters from non-defaulters."""
    store_df = history.feature_store(
        read_available_tables(spark, data_dir, HISTORY_TABLES)
    )
    aggregate_columns = store_df.drop(APPLICANT_ID, *HISTORY_FLAGS).columns
    enriched_df = enrichment.enrich_applicants(
        _read_labels(spark, data_dir), store_df, aggregate_columns
    )
    feature_names = [*aggregate_columns, *HISTORY_FLAGS]
    return feature_separation(
        enriched_df,
        {
            name: round_half_even(col(name), COMPARISON_DECIMALS)
            for name in feature_names
        },
    )


def request_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid request's credit history, if any, preferring caller-provided history to the store."""
    store_df = _build_store_without_bureau_balance(spark, data_dir)
    hot_keys = find_hot_keys(read_table(spark, data_dir, REQUESTS), APPLICANT_ID)
    enriched_df = enrichment.attach_history(
        read_valid_requests(spark, data_dir), store_df, hot_keys
    )
    return enriched_df.select("request_id", *enrichment.REQUEST_HISTORY)


def _aggregate_history(spark: SparkSession, data_dir: str, source: Table) -> DataFrame:
    return history.aggregate_histories(
        {source.name: read_table(spark, data_dir, source)}
    )


def _build_store_without_bureau_balance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return history.feature_store(
        read_available_tables(spark, data_dir, APPLICANT_HISTORY_TABLES)
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELLED_APPLICATIONS).select(
        APPLICANT_ID, LABEL
    )
