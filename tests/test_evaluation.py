import math
import random

import numpy as np
import pytest

from loanloom.frames import create_small_dataframe
from loanloom.operators.calibration import fit_calibration
from loanloom.operators.evaluation import (
    estimate_separation,
    gains_table,
    separation,
    threshold_sweep,
)
from loanloom.plans.calibration import calibrate_model
from loanloom.queries.evaluation import approx_model_backtest, model_backtest
from loanloom.queries.inputs import load_deployed_scorer, read_labelled_applicants
from loanloom.queries.scoring import batch_scoring, calibrated_request_scoring
from tests.support import assert_same_rows


def make_scored_applicants(
    spark, repaid, defaulted, score_column="probability_of_default"
):
    labelled = [(0, value) for value in repaid] + [(1, value) for value in defaulted]
    rows = [(applicant_id, *row) for applicant_id, row in enumerate(labelled)]
    return create_small_dataframe(
        spark, rows, f"sk_id_curr bigint, target int, {score_column} double"
    )


def brute_force_auc_ks(repaid, defaulted):
    good, bad = np.array(repaid), np.array(defaulted)
    auc = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
    return auc, max(
        abs((good <= value).mean() - (bad <= value).mean())
        for value in {*repaid, *defaulted}
    )


def test_auc_gives_ties_half_credit(spark):
    assert separation(
        make_scored_applicants(spark, [0.1, 0.4], [0.4, 0.8])
    ).first() == (4, 2, 0.875, 0.5)


@pytest.mark.parametrize("measure", [separation, estimate_separation])
def test_auc_and_ks_are_null_without_both_classes(spark, measure):
    assert measure(make_scored_applicants(spark, [0.1, 0.4], [])).first() == (
        2,
        0,
        None,
        None,
    )
    assert measure(make_scored_applicants(spark, [], [])).first() == (0, 0, None, None)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "measure, error", [(separation, 1e-12), (estimate_separation, 0.002)]
)
def test_auc_and_ks_match_brute_force(spark, measure, error):
    rng = random.Random(3)
    repaid = [rng.choice([0.3, rng.random(), rng.gauss(0, 1e6)]) for _ in range(9_000)]
    defaulted = [rng.choice([0.3, -0.0, rng.random() ** 0.5]) for _ in range(700)]
    actual = measure(
        make_scored_applicants(spark, [*repaid, 0.0, None], defaulted)
    ).first()
    assert actual[:2] == (9_701, 700)
    assert actual[2:] == pytest.approx(
        brute_force_auc_ks([*repaid, 0.0], defaulted), abs=error
    )


def test_approximate_backtest_is_close_to_exact(spark, large_dir):
    exact, estimated = (
        query(spark, large_dir).first()
        for query in (model_backtest, approx_model_backtest)
    )
    assert tuple(estimated) == pytest.approx(tuple(exact), abs=0.002)


def test_probability_at_threshold_is_not_approved(spark):
    boundary_values = [percent / 100 for percent in range(101)]
    repaid = boundary_values + [math.nextafter(p, 0) for p in boundary_values]
    defaulted = [math.nextafter(p, 1) for p in boundary_values]
    sweep = sorted(
        threshold_sweep(
            make_scored_applicants(spark, repaid, defaulted), bad_loan_cost=2
        ).collect()
    )
    assert [row.threshold_percent for row in sweep] == list(range(1, 100))
    for row in sweep:
        threshold = row.threshold_percent / 100
        assert row.n_bad_approved == sum(p < threshold for p in defaulted)
        assert row.n_good_refused == sum(p >= threshold for p in repaid)
    assert len({row.total_cost for row in sweep}) == 1
    assert [row.threshold_percent for row in sweep if row.is_best] == [1]


def test_gains_table_with_fewer_applicants_than_deciles(spark):
    gains = sorted(
        gains_table(make_scored_applicants(spark, [0.2, 0.2], [0.2])).collect()
    )
    assert [(row.decile, row.n_defaults, row.captured_share) for row in gains] == [
        (1, 0, 0),
        (4, 0, 0),
        (7, 1, 1),
    ]


def test_calibration_solves_the_likelihood_equations(spark, medium_dir, tmp_path):
    calibrated = calibrate_model(spark, medium_dir, medium_dir, f"{tmp_path}/fit")
    pdf = calibrated.join(
        spark.read.parquet(f"{medium_dir}/application_train.parquet"), "sk_id_curr"
    ).toPandas()
    residuals = pdf.target - pdf.calibrated_probability
    log_odds = np.log(pdf.probability_of_default / (1 - pdf.probability_of_default))
    assert len(pdf) == 2_000
    assert (residuals.mean(), (residuals * log_odds).mean()) == pytest.approx(
        (0, 0), abs=1e-10
    )
    saved_calibration = spark.read.parquet(
        f"{tmp_path}/fit/calibration.parquet"
    ).collect()
    assert saved_calibration == [("2025-12-31", pdf.intercept[0], pdf.slope[0])]
    rescored = load_deployed_scorer(spark, f"{tmp_path}/fit").score(
        read_labelled_applicants(spark, medium_dir)
    )
    served_scores = rescored.selectExpr(
        "sk_id_curr", "probability_of_default AS calibrated_probability"
    )
    assert_same_rows(
        served_scores, calibrated.select("sk_id_curr", "calibrated_probability")
    )


def test_calibration_lowers_probabilities_and_preserves_ranking_and_reasons(
    spark, medium_dir
):
    raw, calibrated = (
        sorted(query(spark, medium_dir).collect())
        for query in (batch_scoring, calibrated_request_scoring)
    )
    pairs = sorted(
        (old.probability_of_default, new.probability_of_default)
        for old, new in zip(raw, calibrated)
    )
    assert all(new < old for old, new in pairs) and [new for _, new in pairs] == sorted(
        new for _, new in pairs
    )
    for old, new in zip(raw, calibrated, strict=True):
        assert [reason.feature for reason in old.top_reasons] == [
            reason.feature for reason in new.top_reasons
        ]
        assert new.model_version == "2025-12-31+calibrated"


def test_calibration_converges_on_nearly_separable_classes(spark):
    repaid = [-step / 10 for step in range(1, 400)] + [0.01]
    defaulted = [step / 10 for step in range(1, 30)] + [-0.01]
    intercept, slope = fit_calibration(
        make_scored_applicants(spark, repaid, defaulted, "log_odds")
    )
    log_odds = np.array(repaid + defaulted)
    residuals = (np.arange(len(log_odds)) >= len(repaid)) - (
        1 + np.tanh((intercept + slope * log_odds) / 2)
    ) / 2
    assert (residuals.sum(), residuals @ log_odds) == pytest.approx((0, 0), abs=1e-8)


@pytest.mark.parametrize(
    "repaid, defaulted",
    [
        ([1.0, 2.0], []),
        ([1.0, 1.0], [1.0]),
        ([1.0, 2.0], [3.0]),
        ([1.0, 2.0], [2.0, 3.0]),
        ([2.0, 3.0], [1.0, 2.0]),
    ],
)
def test_calibration_is_undefined_without_unique_finite_mle(spark, repaid, defaulted):
    assert fit_calibration(
        make_scored_applicants(spark, repaid, defaulted, "log_odds")
    ) == (None, None)
