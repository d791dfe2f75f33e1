"""Streaming job that updates the drift report as the prediction log grows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.frames import cached
from loanloom.operators.drift import DRIFT_REPORT
from loanloom.operators.drift_buckets import TrainingBuckets
from loanloom.operators.requests import parse_log
from loanloom.plans.drift import build_drift_test
from loanloom.schema import PREDICTION_LOG
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.storage import overwrite_table, workspace
from loanloom.sources.training_folder import read_training_table
from loanloom.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
)


def start_drift_monitor(
    spark: SparkSession,
    table_dir: str,
    log_dir: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Stream the prediction log and overwrite the cumulative drift report after each micro-batch.

    Training values are counted and bucketed once at startup. Each batch parses only its own log rows and
    adds them to the stored counts. The report sorts only the few buckets that could contain the maximum CDF difference.
    """
    drift_test = build_drift_test(spark, table_dir)
    training_buckets = TrainingBuckets(
        drift_test.count_values(read_training_table(spark, table_dir), live=False)
    )
    live_counts = KeyedTable(
        spark, f"{output_dir}/logged_values", ["position", "value"]
    )

    def update_report(log_df: DataFrame, batch: MicroBatch) -> None:
        with cached(parse_log(log_df, drift_test.features, ())) as parsed_df:
            live_counts.add(drift_test.count_values(parsed_df, live=True), batch.number)
        with workspace(spark) as stage:
            report_df = drift_test.report_from_counts(
                training_buckets.beside(live_counts.read()), stage
            )
            overwrite_table(
                report_df.select(*DRIFT_REPORT.columns),
                f"{output_dir}/{DRIFT_REPORT.name}",
            )

    return start_foreach_batch(
        read_file_stream(spark, log_dir, PREDICTION_LOG, pace),
        update_report,
        output_dir,
        pace,
    )


def read_drift_report(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(DRIFT_REPORT.ddl).parquet(
        f"{output_dir}/{DRIFT_REPORT.name}"
    )
