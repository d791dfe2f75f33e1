import random

import pytest
from pyspark.sql.functions import col, lit

from loanloom.frames import pin, create_small_dataframe
from loanloom.functions.chi_square import chi_square_quantile, chi_square_sf
from loanloom.operators.drift import DRIFT_REPORT, DriftTest
from loanloom.operators.drift_buckets import TrainingBuckets
from loanloom.operators.history import with_history_flags
from loanloom.plans.drift import check_category_drift, check_drift, check_history_drift
from loanloom.queries.monitoring import approx_drift_ks, drift_report, drift_summary
from loanloom.queries.sql import load_sql
from loanloom.schema import NUMERIC_FIELDS
from loanloom.sources.extracts import SourceError
from loanloom.sources.prediction_log import append_to_log
from tests.support import (
    assert_same_rows,
    make_body,
    make_prediction_log,
    make_requests,
    run_sql,
)


def sample(spark, rows):
    return create_small_dataframe(spark, rows, "z double, a double, gap double")


def test_disjoint_samples_of_three_are_not_significant(spark):
    training = sample(
        spark, [(1.0, 1.0, 1.0), (2.0, 2.0, 1.0), (3.0, 3.0, 1.0), (None, None, None)]
    )
    live = sample(spark, [(4.0, 1.0, None), (5.0, 2.0, None), (6.0, 3.0, None)])
    report = DriftTest(["z", "a", "gap"], min_rows=0).report(training, live)
    assert sorted(report.collect()) == [
        ("A", 3, 3, 0, 1, "ok", 0.25, 0),
        ("Z", 3, 3, 1, 0.1, "ok", 0.25, 0),
    ]


@pytest.mark.parametrize("logged, flagged", [(0, []), (29, []), (30, ["Z", "A"])])
def test_min_rows_is_checked_before_nulls_are_dropped(spark, logged, flagged):
    drift_test = DriftTest(["z", "a", "gap"])
    training = sample(spark, [(float(n), float(n), 1.0) for n in range(100)])
    live = sample(
        spark,
        [(500.0, 500.0, None) if n < 10 else (None, None, None) for n in range(logged)],
    )
    assert drift_test.summary(training, live).collect() == [
        (100, logged, logged >= 30, len(flagged), flagged)
    ]
    assert (
        drift_test.report(training, live).count()
        == drift_test.estimate(training, live).count()
        == len(flagged)
    )


@pytest.mark.usefixtures("as_if_large")
def test_report_by_period_matches_individual_reports(spark):
    rng = random.Random(8)
    drift_test = DriftTest(["z", "a", "gap"])

    def make_period_sample(count, shift):
        rows = [
            (rng.gauss(shift, 1), float(n % 3), rng.choice([None, shift]))
            for n in range(count)
        ]
        return sample(spark, rows).withColumn("period", lit(count))

    training = make_period_sample(600, 0.0).drop("period")
    periods = {
        29: make_period_sample(29, 0.0),
        30: make_period_sample(30, -0.5),
        90: make_period_sample(90, 0.5),
    }
    report = drift_test.report_by_period(
        training, periods[29].union(periods[30]).union(periods[90]), "period"
    )
    for period, live in periods.items():
        expected = drift_test.report(training, live).select(*DRIFT_REPORT.columns)
        assert_same_rows(
            report.filter(col("period") == period).drop("period"), expected
        )


def test_summary_lists_features_flagged_in_report(spark, medium_dir):
    status_by_feature = {
        row.feature: row.status for row in drift_report(spark, medium_dir).collect()
    }
    flagged = [
        name
        for name in map(str.upper, NUMERIC_FIELDS)
        if status_by_feature[name] == "DRIFT DETECTED"
    ]
    assert "DAYS_EMPLOYED" in flagged and len(flagged) < len(NUMERIC_FIELDS)
    assert drift_summary(spark, medium_dir).collect() == [
        (2_000, 1_200, True, len(flagged), flagged)
    ]


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_approximate_ks_statistics_are_close_to_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = sorted(
        tuple(row.values())
        for row in run_sql(load_sql("drift_gaps"), data_dir).to_pylist()
    )
    expected = [(*row[:3], pytest.approx(row[3], abs=0.002)) for row in exact]
    assert sorted(approx_drift_ks(spark, data_dir).collect()) == expected


def test_drift_job_reports_insufficient_log_rows(spark, table_dir, tmp_path, caplog):
    log_dir = f"{tmp_path}/log"
    report_dir = f"{tmp_path}/report"
    append_to_log(make_prediction_log(spark, [make_body()] * 29), log_dir)
    assert check_drift(spark, table_dir, log_dir, report_dir) == (2_000, 29, False, [])
    assert "nothing tested" in caplog.text and spark.read.parquet(report_dir).isEmpty()
    append_to_log(make_prediction_log(spark, [make_body()]), log_dir)
    result = check_drift(spark, table_dir, log_dir, report_dir)
    assert result.tested and "AMT_CREDIT" in result.flagged_features
    assert spark.read.parquet(report_dir).count() == len(NUMERIC_FIELDS)


def test_bucketing_reduces_rows_to_sort_and_keeps_ks_exact(spark, as_if_large):
    rng = random.Random(3)
    drift_test = DriftTest(["z", "a", "gap"])
    training = sample(
        spark,
        [(rng.gauss(), float(rng.randrange(9)), rng.random()) for _ in range(6_000)],
    )
    live = sample(
        spark,
        [
            (rng.gauss(0.3), rng.choice([None, 2.5, 8.0]), 1 + rng.random())
            for _ in range(6_000)
        ],
    )
    counts = TrainingBuckets(drift_test.count_values(training, live=False)).beside(
        drift_test.count_values(live, live=True)
    )
    assert counts.count() < 4_000
    assert_same_rows(
        drift_test.report_from_counts(counts, pin), drift_test.report(training, live)
    )


@pytest.mark.parametrize(
    "freedom, critical",
    [(1, 3.841459), (2, 5.991465), (7, 14.06714), (1_000, 1074.679)],
)
def test_chi_square_matches_published_critical_values(freedom, critical):
    assert chi_square_sf(critical, freedom) == pytest.approx(0.05, abs=1e-5)
    assert chi_square_quantile(0.95, freedom) == pytest.approx(critical, rel=1e-6)


def test_categorical_drift_compares_level_frequencies(spark):
    schema = "moved string, constant string, absent string"
    training = create_small_dataframe(
        spark, [("a", "x", "x")] * 30 + [("", "x", "x")] * 10, schema
    )
    live = create_small_dataframe(
        spark, [("a", "x", None)] * 20 + [("", None, None)] * 20, schema
    )
    assert sorted(
        DriftTest(training.columns).report_on_categories(training, live).collect()
    ) == [
        ("CONSTANT", 40, 20, 1, 0, 0, 1, "ok"),
        ("MOVED", 40, 40, 2, 0.25, pytest.approx(16 / 3), 0.0209, "DRIFT DETECTED"),
    ]


def test_insufficient_rows_are_logged_and_missing_feature_store_raises(
    spark, table_dir, tmp_path, caplog
):
    log_dir, requests_dir, store_dir = (
        f"{tmp_path}/{name}" for name in ("log", "requests", "store")
    )
    append_to_log(make_prediction_log(spark, [make_body()] * 29), log_dir)
    make_requests(
        spark, [make_body(credit_history={"BUREAU_COUNT": 1})] * 29 + [None]
    ).write.parquet(requests_dir)
    with pytest.raises(SourceError, match="no feature store"):
        check_history_drift(
            spark, table_dir, requests_dir, store_dir, f"{tmp_path}/history"
        )
    with_history_flags(
        spark.range(10**6).selectExpr("id AS sk_id_curr", "1 AS bureau_count")
    ).write.parquet(store_dir)
    assert check_history_drift(
        spark, table_dir, requests_dir, store_dir, f"{tmp_path}/history"
    ).isEmpty()
    assert check_category_drift(
        spark, table_dir, log_dir, f"{tmp_path}/categories"
    ).isEmpty()
    assert caplog.text.count("has 29 usable rows") == 2
