"""Test that streaming results match batch results after failure recovery.

Each stream receives its input in three micro-batches. One failure is injected after a batch is written
but before Spark commits it to the checkpoint, so the restart replays that batch.
"""

from functools import partial
from pathlib import Path

from loanloom.operators.monitoring import outcomes_by_day
from loanloom.operators.requests import check_requests
from loanloom.plans.drift import check_drift
from loanloom.queries.inputs import load_deployed_scorer, build_temp_feature_store
from loanloom.queries.sql import load_sql
from loanloom.session import get_shared_dir
from loanloom.sources.prediction_log import read_log
from loanloom.sources.storage import read_parts
from loanloom.streaming import drift, payments, requests
from loanloom.streaming.runner import TriggerConfig
from tests.support import assert_same_rows, make_body, make_requests, run_sql


def test_scoring(spark, odd_dir, run_stream):
    start_query = partial(requests.start_scoring, spark, model_dir=odd_dir)
    output_dir = run_stream(f"{odd_dir}/scoring_requests.parquet", start_query)
    responses_df = requests.read_responses(spark, output_dir)
    valid_df = responses_df.filter("is_valid")
    invalid_df = responses_df.filter("NOT is_valid")
    assert_same_rows(
        responses_df.select(responses_df.columns[:3]),
        run_sql(load_sql("request_validation"), odd_dir),
    )
    assert_same_rows(
        valid_df.drop("is_valid", "bad_fields"),
        run_sql(load_sql("request_answers"), odd_dir),
    )
    assert invalid_df.select(responses_df.columns[3:]).dropna(how="all").isEmpty()
    logged_df = read_log(spark, f"{output_dir}/prediction_log").selectExpr(
        "log_id AS request_id"
    )
    assert_same_rows(logged_df, valid_df.select("request_id"))
    assert_same_rows(
        read_parts(spark, f"{output_dir}/refused").select("request_id"),
        invalid_df.select("request_id"),
    )


def test_history_lookup(spark, odd_dir, run_stream):
    start_query = partial(
        requests.start_history_lookup,
        spark,
        store_dir=build_temp_feature_store(spark, odd_dir),
    )
    output_dir = run_stream(f"{odd_dir}/scoring_requests.parquet", start_query)
    histories_df = requests.read_request_histories(spark, output_dir)
    assert_same_rows(histories_df, run_sql(load_sql("request_history_lookup"), odd_dir))
    assert (
        histories_df.count() + read_parts(spark, f"{output_dir}/refused").count() == 100
    )


def test_daily_totals(spark, odd_dir, run_stream):
    requests_path = f"{odd_dir}/scoring_requests.parquet"
    output_dir = run_stream(
        requests_path, partial(requests.start_daily_totals, spark, model_dir=odd_dir)
    )
    expected_df = outcomes_by_day(
        check_requests(spark.read.parquet(requests_path)),
        load_deployed_scorer(spark, odd_dir),
    )
    assert_same_rows(
        requests.get_daily_totals_table(spark, output_dir).read(), expected_df
    )


def test_payment_features(spark, odd_dir, run_stream):
    start_query = partial(payments.start_payment_features, spark)
    output_dir = run_stream(f"{odd_dir}/installments_payments.parquet", start_query)
    features_table = payments.get_payment_features_table(spark, output_dir)
    assert features_table.versions() == [0, 1, 2]
    assert "RocksDB" in Path(f"{output_dir}/checkpoint/offsets/0").read_text()
    assert_same_rows(
        features_table.read(), run_sql(load_sql("installment_features"), odd_dir)
    )


def test_drift_monitor(spark, odd_dir, table_dir, run_stream, tmp_path):
    log_path = f"{odd_dir}/prediction_log.parquet"
    output_dir = run_stream(
        log_path, partial(drift.start_drift_monitor, spark, table_dir)
    )
    assert check_drift(spark, table_dir, log_path, f"{tmp_path}/report").tested
    assert_same_rows(
        drift.read_drift_report(spark, output_dir),
        spark.read.parquet(f"{tmp_path}/report"),
    )


def test_running_drift_monitor_consumes_log_shared_by_two_streams(
    spark, small_dir, table_dir, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    log_dir = f"{tmp_path}/log"
    make_requests(spark, [make_body()] * 20).write.parquet(input_dir)
    requests.start_scoring(
        spark, input_dir, small_dir, f"{tmp_path}/north", log_dir=log_dir
    ).awaitTermination()
    monitor = drift.start_drift_monitor(
        spark,
        table_dir,
        log_dir,
        f"{tmp_path}/drift",
        pace=TriggerConfig(every="1 second"),
    )
    try:
        monitor.processAllAvailable()
        assert drift.read_drift_report(spark, f"{tmp_path}/drift").isEmpty()
        temp_paths_before = set(
            Path(get_shared_dir(spark).removeprefix("file:")).parent.glob("*/*")
        )
        requests.start_scoring(
            spark, input_dir, small_dir, f"{tmp_path}/south", log_dir=log_dir
        ).awaitTermination()
        monitor.processAllAvailable()
        assert (
            temp_paths_before
            >= set(Path(get_shared_dir(spark).removeprefix("file:")).parent.glob("*/*"))
            != set()
        )
    finally:
        monitor.stop()
    assert [
        row.n_live
        for row in drift.read_drift_report(spark, f"{tmp_path}/drift").collect()
    ] == [40] * 11
