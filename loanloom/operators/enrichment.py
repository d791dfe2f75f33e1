"""Enrich applicants and requests with credit history. Missing history is flagged, never treated as zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from loanloom.functions.values import safe_divide
from loanloom.operators.history import with_history_flags
from loanloom.operators.lookup import look_up
from loanloom.operators.requests import PROVIDED_HISTORY_FIELD
from loanloom.schema import APPLICANT_ID, HISTORY_FLAGS, LABEL, MODEL_HISTORY_FEATURES

USED_HISTORY = "used_credit_history"

# The columns that ``attach_history`` adds.
REQUEST_HISTORY = (
    "history_source",
    USED_HISTORY,
    *MODEL_HISTORY_FEATURES,
    *HISTORY_FLAGS,
)


def enrich_applicants(
    applicants: DataFrame,
    store: DataFrame,
    features: Sequence[str] = MODEL_HISTORY_FEATURES,
) -> DataFrame:
    """Add feature store columns, both cold-start flags and ``used_credit_history``. Expects one row per applicant.

    Applicants missing from the store get null features, flags of 0 and ``used_credit_history`` set to false.
    """
    stored_features = _add_missing_feature_columns(store, features).select(
        APPLICANT_ID, *features, *HISTORY_FLAGS, lit(True).alias(USED_HISTORY)
    )
    return applicants.join(stored_features, APPLICANT_ID, "left").fillna(
        {**dict.fromkeys(HISTORY_FLAGS, 0), USED_HISTORY: False}
    )


def attach_history(
    requests: DataFrame, store: DataFrame, hot_applicants: Sequence[int] | None = None
) -> DataFrame:
    """Add the history provided in each validated request, falling back to the applicant's stored history, if any.

    Provided history takes precedence as a whole, even if it has null fields. ``history_source`` records the source used.
    """
    history_struct = struct(
        *(col(name).cast("double").alias(name) for name in MODEL_HISTORY_FEATURES)
    )
    histories = _add_missing_feature_columns(store, MODEL_HISTORY_FEATURES).select(
        APPLICANT_ID, history_struct.alias("stored_history")
    )
    provided_history = col(PROVIDED_HISTORY_FIELD)
    stored_history = col("stored_history")
    resolved_history = coalesce(provided_history, stored_history)
    source = (
        when(provided_history.isNotNull(), "request")
        .when(stored_history.isNotNull(), "store")
        .otherwise("none")
    )
    enriched = look_up(requests, histories, APPLICANT_ID, hot_applicants).withColumns(
        {"history_source": source, USED_HISTORY: resolved_history.isNotNull()}
        | {name: resolved_history[name] for name in MODEL_HISTORY_FEATURES}
    )
    return with_history_flags(enriched.drop("stored_history"))


def cold_start_outcomes(enriched: DataFrame) -> DataFrame:
    """Summarize applicants and defaults by cold-start flags and ``used_credit_history``."""
    group_stats = enriched.groupBy(*HISTORY_FLAGS, USED_HISTORY).agg(
        count("*").alias("n_applicants"),
        F.sum(LABEL).alias("n_defaults"),
        avg(LABEL).alias("default_rate"),
    )
    total_applicants = F.sum("n_applicants").over(Window.partitionBy())
    return group_stats.withColumn(
        "applicant_share", safe_divide("n_applicants", total_applicants)
    )


def _add_missing_feature_columns(
    store: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add null columns for features that are absent because the store was built without their source."""
    return store.withColumns(
        {
            name: lit(None).cast("double")
            for name in features
            if name not in store.columns
        }
    )
