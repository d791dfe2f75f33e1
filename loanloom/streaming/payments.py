"""Streaming aggregation of payments into repayment features."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.operators.history import aggregate_histories
from loanloom.schema import APPLICANT_ID, PAYMENTS
from loanloom.sources.keyed_table import KeyedTable
from loanloom.streaming.runner import (
    TriggerConfig,
    read_file_stream,
    start_upsert_stream,
)


def start_payment_features(
    spark: SparkSession,
    payments_dir: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that upserts repayment features for the applicants in each micro-batch."""
    features_df = aggregate_histories(
        {PAYMENTS.name: read_file_stream(spark, payments_dir, PAYMENTS, pace)}
    )
    return start_upsert_stream(
        features_df, get_payment_features_table(spark, output_dir), output_dir, pace
    )


def get_payment_features_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/payment_features", [APPLICANT_ID])
