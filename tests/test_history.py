import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from loanloom.frames import create_small_dataframe
from loanloom.operators.enrichment import attach_history, enrich_applicants
from loanloom.operators.history import feature_store
from loanloom.operators.lookup import (
    MAX_BROADCAST_KEYS,
    find_hot_keys,
    look_up,
    prune_lookup_table,
)
from loanloom.operators.requests import check_requests
from loanloom.plans.feature_store import build_feature_store, read_feature_store
from loanloom.queries.history import approx_history_coverage
from loanloom.queries.sql import load_sql
from loanloom.schema import (
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATIONS,
    REQUESTS,
)
from tests.support import NOON, assert_same_rows, make_body, run_sql, make_table


def make_applicant_history(spark, table, rows):
    """Return ``{table.name: df}``, with rows defaulting to applicant 1 and loan 10."""
    return {
        table.name: make_table(
            spark, table, [{"sk_id_curr": 1, "sk_id_prev": 10} | row for row in rows]
        )
    }


def test_delinquency_rate_is_averaged_over_credits_not_months(spark):
    statuses = [
        (7, "0"),
        (7, "1"),
        (7, "C"),
        (7, None),
        (8, "5"),
        (99, "5"),
        (None, "5"),
    ]
    monthly_balances = {
        BUREAU_BALANCE.name: create_small_dataframe(spark, statuses, BUREAU_BALANCE.ddl)
    }
    credits = [
        {"sk_id_bureau": 7, "credit_active": "Active", "credit_day_overdue": math.nan},
        {"sk_id_bureau": 8, "credit_active": "active", "credit_day_overdue": 3.0},
        {"sk_id_bureau": 9},
        {"sk_id_bureau": None, "credit_active": "Active"},
        {"sk_id_bureau": 8, "sk_id_curr": None},
    ]
    (row,) = feature_store(
        make_applicant_history(spark, BUREAU, credits) | monthly_balances
    ).collect()
    assert (
        row.bureau_count,
        row.bureau_active_count,
        row.bureau_credit_day_overdue_max,
    ) == (3, 2, 3.0)
    assert row.bureau_balance_dpd_rate_mean == 0.625
    assert row.bureau_credit_sum_mean is None


def test_rate_denominator_includes_other_and_null_outcomes(spark):
    outcomes = [
        {"name_contract_status": status}
        for status in ("Approved", "Refused", "Canceled", None)
    ]
    row = feature_store(
        make_applicant_history(spark, PREVIOUS_APPLICATIONS, outcomes)
    ).first()
    assert (row.prev_app_approved_rate, row.prev_app_refused_rate) == (0.25, 0.25)


def test_payment_with_missing_date_is_not_late(spark):
    payments = [
        {"days_instalment": -10.0, "days_entry_payment": day}
        for day in (-9.0, -10.0, -11.0, None, math.nan)
    ]
    assert (
        feature_store(make_applicant_history(spark, PAYMENTS, payments))
        .first()
        .installments_late_rate
        == 0.2
    )


def test_card_only_applicant_is_retained_as_cold_start(spark):
    snapshots = [(50.0, 100.0), (300.0, 200.0), (10.0, 0.0), (10.0, -0.0)]
    cards = [
        {"amt_balance": balance, "amt_credit_limit_actual": limit}
        for balance, limit in snapshots
    ]
    row = feature_store(
        make_applicant_history(spark, CREDIT_CARD_BALANCE, cards)
        | make_applicant_history(spark, BUREAU, [])
    ).first()
    assert (row.cc_count, row.cc_utilization_mean) == (4, 1.0)
    assert (row.bureau_count, row.has_bureau_history, row.has_previous_application) == (
        None,
        0,
        0,
    )


def test_zero_count_still_sets_history_flag(spark):
    row = feature_store(
        make_applicant_history(spark, BUREAU, [{"sk_id_bureau": None}])
    ).first()
    assert (row.bureau_count, row.has_bureau_history) == (0, 1)


def test_missing_sources_are_reported_and_skipped(spark, tmp_path, caplog):
    for table in (BUREAU, POS_CASH_BALANCE):
        df = make_applicant_history(spark, table, [{"sk_id_bureau": 7}])[table.name]
        df.write.parquet(f"{tmp_path}/in/{table.name}.parquet")
    for _ in range(2):
        report = build_feature_store(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    missing_sources = [
        "previous_application",
        "installments_payments",
        "credit_card_balance",
        "bureau_balance",
    ]
    assert report == (1, 13, missing_sources)
    assert "bureau_balance" in caplog.text
    row = read_feature_store(spark, f"{tmp_path}/store").first()
    assert row.bureau_balance_dpd_rate_mean is None and "cc_count" not in row


def test_build_fails_on_corrupt_source(spark, tmp_path):
    # Synthetic test file, deliberately corrupt.
    (tmp_path / "bureau.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="bureau.parquet"):
        build_feature_store(spark, str(tmp_path), f"{tmp_path}/store")


def test_build_fails_without_history_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one"):
        build_feature_store(spark, str(tmp_path), f"{tmp_path}/store")


def test_unmatched_applicants_get_nulls_and_zero_flags(spark):
    store_df = feature_store(
        make_applicant_history(spark, CREDIT_CARD_BALANCE, [{"sk_dpd": 4.0}])
    )
    matched, unmatched = sorted(
        enrich_applicants(
            create_small_dataframe(spark, [(1,), (2,)], "sk_id_curr bigint"), store_df
        ).collect()
    )
    assert (
        matched.cc_dpd_mean,
        matched.has_bureau_history,
        matched.used_credit_history,
    ) == (4.0, 0, True)
    assert (
        unmatched.cc_dpd_mean,
        unmatched.has_bureau_history,
        unmatched.used_credit_history,
    ) == (None, 0, False)


def test_request_history_fully_overrides_feature_store(spark):
    store_df = feature_store(
        make_applicant_history(spark, BUREAU, [{"sk_id_bureau": 7}])
    )
    cases = [
        (1, make_body(credit_history={"BUREAU_COUNT": 9}), ("request", 9.0, 1)),
        (1, make_body(credit_history={}), ("request", None, 0)),
        (
            1,
            make_body(credit_history={"BUREAU_COUNT": "9", "bureau_count": 9}),
            ("request", None, 0),
        ),
        (1, make_body(credit_history={"BUREAU_COUNT": True}), ("request", None, 0)),
        (
            1,
            make_body(credit_history={"BUREAU_COUNT": "Infinity"}),
            ("request", None, 0),
        ),
        (
            1,
            make_body()[:-1]
            + ', "credit_history": {"BUREAU_COUNT": 2, "BUREAU_COUNT": 3}}',
            ("request", 3.0, 1),
        ),
        (
            1,
            make_body(credit_history={"BUREAU_COUNT": 2})[:-1]
            + ', "credit_history": "none"}',
            ("store", 1.0, 1),
        ),
        (1, make_body(credit_history='{"BUREAU_COUNT": 9}'), ("store", 1.0, 1)),
        (1, make_body(credit_history=None), ("store", 1.0, 1)),
        (2, make_body(), ("none", None, 0)),
        (None, make_body(credit_history=[]), ("none", None, 0)),
    ]
    rows = [
        (request_id, NOON, applicant_id, body)
        for request_id, (applicant_id, body, _) in enumerate(cases)
    ]
    enriched_df = attach_history(
        check_requests(create_small_dataframe(spark, rows, REQUESTS.ddl)), store_df
    ).filter("is_valid")
    actual = (
        enriched_df.orderBy("request_id")
        .select("history_source", "bureau_count", "has_bureau_history")
        .collect()
    )
    assert actual == [expected for _, _, expected in cases]


@pytest.mark.usefixtures("as_if_large")
def test_look_up_distributes_hot_and_null_keys_and_matches_left_join(spark):
    join_key = expr("CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id END")
    df = spark.range(9_000, numPartitions=16).withColumn("key", join_key)
    lookup_df = spark.range(4_000).select(
        col("id").alias("key"), (col("id") * 2).alias("found")
    )
    assert 5 in find_hot_keys(df, "key")
    joined_df = look_up(df, lookup_df, "key")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    skewed_keys_df = joined_df.withColumn("task", spark_partition_id()).filter(
        "key = 5 OR key IS NULL"
    )
    assert (
        skewed_keys_df.groupBy("key", "task").count().agg(F.max("count")).first()[0]
        <= 1_500
    )


def test_lookup_table_is_pruned_only_within_broadcast_key_limit(spark):
    lookup_df = spark.range(50)
    keys_df = create_small_dataframe(spark, [(3,), (3,), (None,), (99,)], "id bigint")
    assert prune_lookup_table(lookup_df, keys_df, "id").collect() == [(3,)]
    assert (
        prune_lookup_table(lookup_df, spark.range(MAX_BROADCAST_KEYS + 1), "id")
        is lookup_df
    )


def test_coverage_estimates_are_within_three_percent(spark, large_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(load_sql("history_coverage"), large_dir).to_pylist()
    )
    estimated = sorted(approx_history_coverage(spark, large_dir).collect())
    assert estimated == [
        (source, n_rows, pytest.approx(n_applicants, rel=0.03))
        for source, n_rows, n_applicants in exact
    ]
