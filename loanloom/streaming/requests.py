"""Streaming jobs for loan requests: scoring, credit history lookup and daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.decisions import DecisionPolicy
from loanloom.operators.enrichment import REQUEST_HISTORY, attach_history
from loanloom.operators.monitoring import (
    SERVED_HISTORY_COLUMNS,
    history_source_report,
    outcomes_by_day,
    totals_by_history_source,
)
from loanloom.operators.requests import (
    check_requests,
    get_rejected_requests,
    get_valid_requests,
)
from loanloom.operators.scoring import Scorer
from loanloom.plans.feature_store import read_feature_store
from loanloom.plans.scoring import (
    ANSWERS,
    LOG,
    REFUSED,
    ScoringResult,
    answered_once,
    checked_once,
    read_store_if_needed,
    union_rejected_requests,
)
from loanloom.schema import REQUESTS
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.model_store import load_model
from loanloom.sources.prediction_log import append_to_log
from loanloom.sources.storage import publish_part, read_parts
from loanloom.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
    start_upsert_stream,
)

_HISTORIES_DIR = "histories"


def start_scoring(
    spark: SparkSession,
    requests_dir: str,
    model_dir: str,
    output_dir: str,
    *,
    log_dir: str | None = None,
    store_dir: str | None = None,
    policy: DecisionPolicy = DecisionPolicy(),
    fill_with_medians: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score or reject each request and log the predictions. The model is loaded once, at startup.

    Writes one row per request, valid or not, to ``answers``, and invalid requests with their payloads to ``refused``.
    """
    scorer = Scorer(
        spark, load_model(spark, model_dir), policy, fill_with_medians=fill_with_medians
    )

    def score_batch(requests_df: DataFrame, batch: MicroBatch) -> None:
        store = read_store_if_needed(spark, scorer, store_dir)
        with checked_once(requests_df, store) as validated_df, answered_once(
            validated_df, scorer
        ) as result:
            _publish_batch(result, batch, output_dir, log_dir)

    return start_foreach_batch(
        read_file_stream(spark, requests_dir, REQUESTS, pace),
        score_batch,
        output_dir,
        pace,
    )


def start_history_monitor(
    spark: SparkSession,
    requests_dir: str,
    model_dir: str,
    store_dir: str,
    output_dir: str,
    *,
    log_dir: str | None = None,
    policy: DecisionPolicy = DecisionPolicy(),
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score requests like ``start_scoring`` and maintain daily totals by credit history source."""
    scorer = Scorer(spark, load_model(spark, model_dir), policy)
    totals_table = _get_history_totals_table(spark, output_dir)

    def score_batch(requests_df: DataFrame, batch: MicroBatch) -> None:
        store = read_feature_store(spark, store_dir)
        with checked_once(requests_df, store) as validated_df, answered_once(
            validated_df, scorer, *SERVED_HISTORY_COLUMNS
        ) as result:
            _publish_batch(result, batch, output_dir, log_dir)
            totals_table.add(totals_by_history_source(result.details), batch.number)

    return start_foreach_batch(
        read_file_stream(spark, requests_dir, REQUESTS, pace),
        score_batch,
        output_dir,
        pace,
    )


def read_history_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    return history_source_report(_get_history_totals_table(spark, output_dir).read())


def _get_history_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/history_totals", ["request_date", "history_source"]
    )


def _publish_batch(
    result: ScoringResult, batch: MicroBatch, output_dir: str, log_dir: str | None
) -> None:
    append_to_log(result.log_entries, log_dir or f"{output_dir}/{LOG}", batch.name)
    publish_part(result.refused, f"{output_dir}/{REFUSED}", batch.name)
    publish_part(
        union_rejected_requests(result.answers, result.refused),
        f"{output_dir}/{ANSWERS}",
        batch.name,
    )


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_parts(spark, f"{output_dir}/{ANSWERS}")


def start_history_lookup(
    spark: SparkSession,
    requests_dir: str,
    store_dir: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Write each valid request's credit history to ``histories``, and the invalid requests to ``refused``.

    The feature store is reloaded for each micro-batch, so a refresh takes effect without a restart.
    """

    def look_up_histories(requests_df: DataFrame, batch: MicroBatch) -> None:
        with checked_once(
            requests_df, read_feature_store(spark, store_dir)
        ) as validated_df:
            histories_df = get_valid_requests(validated_df).select(
                "request_id", *REQUEST_HISTORY
            )
            publish_part(histories_df, f"{output_dir}/{_HISTORIES_DIR}", batch.name)
            publish_part(
                get_rejected_requests(validated_df),
                f"{output_dir}/{REFUSED}",
                batch.name,
            )

    return start_foreach_batch(
        read_file_stream(spark, requests_dir, REQUESTS, pace),
        look_up_histories,
        output_dir,
        pace,
    )


def read_request_histories(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_parts(spark, f"{output_dir}/{_HISTORIES_DIR}")


def start_daily_totals(
    spark: SparkSession,
    requests_dir: str,
    model_dir: str,
    output_dir: str,
    *,
    store_dir: str | None = None,
    policy: DecisionPolicy = DecisionPolicy(),
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain totals by UTC date and outcome. Late-arriving requests update the totals for their request date."""
    scorer = Scorer(spark, load_model(spark, model_dir), policy)
    validated_df = check_requests(read_file_stream(spark, requests_dir, REQUESTS, pace))
    if (store := read_store_if_needed(spark, scorer, store_dir)) is not None:
        validated_df = attach_history(validated_df, store, hot_applicants=[])
    return start_upsert_stream(
        outcomes_by_day(validated_df, scorer),
        get_daily_totals_table(spark, output_dir),
        output_dir,
        pace,
    )


def get_daily_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/daily_totals", ["request_date", "outcome"])
