import json

import pytest
from pyspark.sql.functions import udf

from loanloom.cli import COMMANDS, main
from loanloom.functions.trees import TreeFunctions
from loanloom.model import FeatureManifest, Model, ModelError, Node
from loanloom.operators.cleaning import clean_applications
from loanloom.operators.scoring import Scorer
from loanloom.plans.scoring import (
    answered_once,
    checked_once,
    score_applicants,
    score_requests,
    read_store_if_needed,
)
from loanloom.plans.training_table import save_medians
from loanloom.queries.inputs import load_deployed_scorer, read_unlabelled_applicants
from loanloom.sources.prediction_log import read_log
from tests.support import (
    SAMPLE_APPLICATION,
    assert_same_rows,
    make_body,
    collect_column,
    make_prediction_log,
    make_requests,
)

REQUEST_BODIES = [make_body(), make_body(), make_body(AMT_INCOME_TOTAL=-1000), None]


@pytest.fixture
def requests_dir(spark, tmp_path) -> str:
    make_requests(spark, REQUEST_BODIES).write.parquet(f"{tmp_path}/requests")
    return f"{tmp_path}/requests"


def test_scores_and_logs_valid_requests_and_quarantines_invalid_ones(
    spark, requests_dir, small_dir, tmp_path
):
    first, second = sorted(
        score_requests(spark, requests_dir, small_dir, f"{tmp_path}/out").collect()
    )
    assert (first.request_id, second.request_id) == (0, 1) and first[1:] == second[1:]
    assert 0 <= first.probability_of_default <= 1 and 300 <= first.risk_score <= 850
    assert (
        first.decision in {"APPROVE", "REVIEW", "REJECT"}
        and len(first.top_reasons) == 5
    )

    invalid_df = spark.read.parquet(f"{tmp_path}/out/refused").select(
        "request_id", "body", "bad_fields"
    )
    assert sorted(invalid_df.collect()) == [
        (2, REQUEST_BODIES[2], ["AMT_INCOME_TOTAL"]),
        (3, None, ["body"]),
    ]

    log_rows = sorted(read_log(spark, f"{tmp_path}/out/prediction_log").collect())
    assert [(row.log_id, json.loads(row.features_json)) for row in log_rows] == [
        (0, SAMPLE_APPLICATION),
        (1, SAMPLE_APPLICATION),
    ]
    unrounded = log_rows[0].probability_of_default
    assert unrounded != first.probability_of_default == round(unrounded, 4)


def test_log_is_append_only_and_idempotent_per_run_id(
    spark, requests_dir, small_dir, tmp_path
):
    make_prediction_log(spark, ["{}"]).write.parquet(f"{tmp_path}/log")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "log").iterdir()
    }
    for run_id in ("monday", "monday", None):
        score_requests(
            spark,
            requests_dir,
            small_dir,
            f"{tmp_path}/out",
            log_dir=f"{tmp_path}/log",
            run_id=run_id,
        )
    log_rows = read_log(spark, f"{tmp_path}/log").select("origin", "log_id").collect()
    assert sorted(log_rows) == [
        ("log", 0),
        ("request", 0),
        ("request", 0),
        ("request", 1),
        ("request", 1),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_run_id_cannot_be_reused_for_different_requests(
    spark, requests_dir, small_dir, tmp_path
):
    score_requests(spark, requests_dir, small_dir, f"{tmp_path}/out", run_id="monday")
    make_requests(spark, [make_body(), make_body(CNT_CHILDREN=1), None]).write.parquet(
        f"{tmp_path}/others"
    )
    with pytest.raises(ValueError, match="monday"):
        score_requests(
            spark, f"{tmp_path}/others", small_dir, f"{tmp_path}/out", run_id="monday"
        )
    assert read_log(spark, f"{tmp_path}/out/prediction_log").count() == 2
    assert spark.read.parquet(f"{tmp_path}/out/refused").count() == 2


def test_model_is_called_once_per_valid_request(
    spark, requests_dir, small_dir, tmp_path, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda features: call_count.add(1) or features, "array<double>")
    for name in ("explanation", "log_odds"):
        method = getattr(TreeFunctions, name)
        monkeypatch.setattr(
            TreeFunctions,
            name,
            lambda trees, features, fn=method: fn(trees, counting_udf(features)),
        )
    assert (
        score_requests(
            spark, requests_dir, small_dir, f"{tmp_path}/out", run_id="monday"
        ).count()
        == 2
    )
    assert call_count.value == 2


def test_scoring_without_a_model_fails_before_writing(spark, requests_dir, tmp_path):
    with pytest.raises(ModelError, match="model_manifest"):
        score_requests(spark, requests_dir, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_history_model_imputes_training_medians_for_new_customers(spark):
    leaves = Node(None, None, None, None, -9.0, 1.0), Node(
        None, None, None, None, 9.0, 1.0
    )
    tree = (Node("BUREAU_COUNT", 2.0, 1, 2, None, 2.0), *leaves)
    scorer = Scorer(
        spark, Model(FeatureManifest("v", {"bureau_count": 3.0}, {}), (tree,))
    )
    requests_df = make_requests(
        spark, [make_body(), make_body(credit_history={"BUREAU_COUNT": 0})]
    )
    with checked_once(
        requests_df, read_store_if_needed(spark, scorer, None)
    ) as checked, answered_once(checked, scorer) as result:
        responses_df = result.answers
        assert collect_column(responses_df, "decision") == ["REJECT", "APPROVE"]
        assert collect_column(responses_df, "used_credit_history") == [False, True]


def test_applicants_can_be_scored_with_separately_saved_medians(
    spark, small_dir, tmp_path
):
    median_rows = save_medians(spark, small_dir, f"{tmp_path}/medians").collect()
    scores_df = score_applicants(
        spark,
        small_dir,
        small_dir,
        f"{tmp_path}/scores",
        medians_dir=f"{tmp_path}/medians",
    )
    medians = {row.feature.lower(): row.median_value for row in median_rows}
    expected_df = load_deployed_scorer(spark, small_dir).score(
        clean_applications(read_unlabelled_applicants(spark, small_dir), medians)
    )
    assert_same_rows(
        scores_df.drop("n_filled"),
        expected_df.select(scores_df.drop("n_filled").columns),
    )


def test_cli_runs_all_stages_and_reruns_selected_stages(
    spark, small_dir, tmp_path, capsys
):
    main(["run", small_dir, str(tmp_path), "--trees", "2"])
    n_scored = spark.read.parquet(f"{tmp_path}/scoring/answers").count()
    assert n_scored + spark.read.parquet(f"{tmp_path}/scoring/refused").count() == 100
    assert len(spark.read.parquet(f"{tmp_path}/feature_store").columns) == 27

    main(["run", "no input needed", str(tmp_path), "--stages", "drift_report"])
    report = spark.read.parquet(f"{tmp_path}/drift_report").toArrow()
    assert report.num_rows == 11

    main(["run", small_dir, str(tmp_path), "--stages", "scoring", "drift_report"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/drift_report"), report)

    main(
        [
            "check-drift",
            f"{tmp_path}/training",
            f"{tmp_path}/scoring/prediction_log",
            f"{tmp_path}/again",
        ]
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["training_rows"], summary["logged_rows"], summary["tested"]) == (
        200,
        n_scored,
        True,
    )


def test_cli_passes_options_to_streams_and_queries(
    spark, requests_dir, small_dir, tmp_path
):
    main(
        [
            "stream-scoring",
            requests_dir,
            small_dir,
            f"{tmp_path}/out",
            "--review-from",
            "1",
            "--reject-from",
            "1",
        ]
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/out/answers/*"), "decision"
    ) == ["APPROVE", "APPROVE", None, None]
    main(["query", "logged_decisions", small_dir, "--save-to", f"{tmp_path}/audit"])
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 120


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "_dir" in capsys.readouterr().out
