"""Score a table of raw requests or applicants with a saved model."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from loanloom.frames import cached, create_small_dataframe
from loanloom.functions.decisions import DecisionPolicy
from loanloom.operators.cleaning import fill_categories, count_missing_numerics
from loanloom.operators.enrichment import USED_HISTORY, attach_history
from loanloom.operators.lookup import find_hot_keys, prune_lookup_table
from loanloom.operators.requests import (
    PROVIDED_HISTORY_FIELD,
    check_requests,
    log_columns,
    get_rejected_requests,
    get_valid_requests,
)
from loanloom.operators.scoring import Scorer
from loanloom.plans.feature_store import read_feature_store, join_history_if_needed
from loanloom.schema import APPLICANT_ID, UNLABELLED_APPLICATIONS, PROBABILITY, REQUESTS
from loanloom.sources.extracts import read_extract, read_table
from loanloom.sources.model_store import load_model
from loanloom.sources.prediction_log import append_once, append_to_log
from loanloom.sources.storage import overwrite_table, repartition_if_needed
from loanloom.sources.training_folder import load_medians

# Output table names for the request validation and scoring jobs.
ANSWERS = "answers"
VALID = "valid"
REFUSED = "refused"
LOG = "prediction_log"


class ScoringResult(NamedTuple):
    """Outputs of scoring a batch of requests. ``details`` has one row per response, with any requested columns."""

    answers: DataFrame
    refused: DataFrame
    log_entries: DataFrame
    details: DataFrame


@contextmanager
def checked_once(
    requests: DataFrame, store: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the validated requests, cached so that each body is parsed only once across all outputs.

    If ``store`` is given, the requests are enriched with credit history.
    """
    checked = check_requests(repartition_if_needed(requests)).withColumn(
        "body", when(~col("is_valid"), col("body"))
    )
    if store is not None:
        checked = attach_history(
            checked,
            prune_lookup_table(store, requests, APPLICANT_ID),
            find_hot_keys(requests, APPLICANT_ID),
        )
    with cached(checked.drop(PROVIDED_HISTORY_FIELD)) as cached_df:
        yield cached_df


@contextmanager
def answered_once(
    checked: DataFrame, scorer: Scorer, *details: str
) -> Iterator[ScoringResult]:
    """Yield the scoring result, cached so that each valid request is scored once. Invalid requests are not scored."""
    response_columns = [
        "request_id",
        *([USED_HISTORY] if scorer.manifest.reads_history else []),
        *scorer.answer_columns(),
    ]
    columns_by_output = {
        "answer": response_columns,
        "entry": log_columns(),
        "detail": ["request_id", *details],
    }
    explained_df = scorer.explain(get_valid_requests(checked))
    with cached(
        explained_df.select(
            *(
                struct(*columns).alias(name)
                for name, columns in columns_by_output.items()
            )
        )
    ) as cached_df:
        responses_df, log_entries_df, details_df = (
            cached_df.select(f"{name}.*") for name in columns_by_output
        )
        yield ScoringResult(
            responses_df, get_rejected_requests(checked), log_entries_df, details_df
        )


def read_store_if_needed(
    spark: SparkSession, scorer: Scorer, store_dir: str | None
) -> DataFrame | None:
    """Read the feature store if the model needs it. Without ``store_dir``, only caller-provided history is used."""
    if not scorer.manifest.reads_history:
        return None
    return (
        read_feature_store(spark, store_dir)
        if store_dir
        else create_small_dataframe(spark, [], f"{APPLICANT_ID} bigint")
    )


def validate_requests(
    spark: SparkSession, requests_dir: str, output_dir: str
) -> DataFrame:
    """Split raw requests into the ``valid`` and ``refused`` tables. Returns each request's saved validation result."""
    with checked_once(read_extract(spark, requests_dir, REQUESTS)) as checked:
        valid_df = overwrite_table(get_valid_requests(checked), f"{output_dir}/{VALID}")
        rejected_df = overwrite_table(
            get_rejected_requests(checked), f"{output_dir}/{REFUSED}"
        )
    return union_rejected_requests(valid_df.select("request_id"), rejected_df)


def union_rejected_requests(
    responses_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return one row per request with ``is_valid`` and ``bad_fields``. Rejected requests have null response columns."""
    valid_df = responses_df.withColumns(
        {"is_valid": lit(True), "bad_fields": array().cast("array<string>")}
    )
    invalid_df = rejected_df.select(
        "request_id", lit(False).alias("is_valid"), "bad_fields"
    )
    return invalid_df.unionByName(valid_df, allowMissingColumns=True)


def score_requests(
    spark: SparkSession,
    requests_dir: str,
    model_dir: str,
    output_dir: str,
    *,
    log_dir: str | None = None,
    store_dir: str | None = None,
    run_id: str | None = None,
    log_once: bool = False,
    policy: DecisionPolicy = DecisionPolicy(),
    fill_with_medians: bool = False,
) -> DataFrame:
    """Validate, score and log raw requests. Returns the saved responses, with decisions and explanations.

    The ``answers`` and ``refused`` tables are overwritten. The prediction log is appended to first, so every
    published response is logged. The log is in the output directory unless ``log_dir`` is given. Logging is
    idempotent for retries with the same ``run_id``; reusing that id with different input is an error. With
    ``log_once``, no id is needed: the append is skipped if an earlier such run logged identical entries.
    """
    scorer = Scorer(
        spark, load_model(spark, model_dir), policy, fill_with_medians=fill_with_medians
    )
    requests = read_extract(spark, requests_dir, REQUESTS)
    append_fn = append_once if run_id or log_once else append_to_log
    store = read_store_if_needed(spark, scorer, store_dir)
    with checked_once(requests, store) as checked, answered_once(
        checked, scorer
    ) as result:
        append_fn(result.log_entries, log_dir or f"{output_dir}/{LOG}", run_id)
        overwrite_table(result.refused, f"{output_dir}/{REFUSED}")
        return overwrite_table(result.answers, f"{output_dir}/{ANSWERS}")


def score_applicants(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    scores_dir: str,
    *,
    store_dir: str | None = None,
    policy: DecisionPolicy = DecisionPolicy(),
    fill_with_medians: bool = False,
    medians_dir: str | None = None,
) -> DataFrame:
    """Compute a score and decision for every unlabelled applicant. Overwrites and returns the scores table.

    Missing numeric values are imputed with 0, the model's medians (``fill_with_medians``), or the medians that
    ``save_medians`` wrote to ``medians_dir``. ``n_filled`` counts the imputed values.
    """
    model = load_model(spark, model_dir)
    if medians_dir:
        saved_medians = load_medians(spark, medians_dir)
        medians = {
            column: saved_medians.get(column, median)
            for column, median in model.manifest.medians.items()
        }
        model = replace(model, manifest=replace(model.manifest, medians=medians))
    scorer = Scorer(
        spark, model, policy, fill_with_medians=fill_with_medians or bool(medians_dir)
    )
    applications_df = fill_categories(
        repartition_if_needed(read_table(spark, input_dir, UNLABELLED_APPLICATIONS))
    )
    scored_df = scorer.score(
        join_history_if_needed(model.manifest, applications_df, store_dir)
    )
    columns = (
        APPLICANT_ID,
        count_missing_numerics().alias("n_filled"),
        PROBABILITY,
        "risk_score",
        "decision",
        "model_version",
    )
    return overwrite_table(scored_df.select(*columns), scores_dir)
