"""Monitoring reports for a deployed model: validation errors, outcomes, unseen categories and log replays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from loanloom.functions.decisions import APPROVE, REJECT, REVIEW
from loanloom.functions.values import feature_name_at, flag, safe_divide, utc_date
from loanloom.model import FeatureManifest
from loanloom.operators.ordering import unpivot_values
from loanloom.operators.requests import parse_log
from loanloom.operators.scoring import Scorer
from loanloom.schema import MODEL_HISTORY_FEATURES, PROBABILITY, UNKNOWN_LEVEL

INVALID = "INVALID"

# Columns of a scored request that ``totals_by_history_source`` requires.
SERVED_HISTORY_COLUMNS = (
    "received_at",
    "history_source",
    *MODEL_HISTORY_FEATURES,
    "decision",
    PROBABILITY,
)
_DECISION_COUNTS = {"n_approve": APPROVE, "n_review": REVIEW, "n_reject": REJECT}


def errors_by_day(validated_df: DataFrame) -> DataFrame:
    """Count validation failures by UTC date and field, with their share of that date's requests."""
    # Append one null entry per request to get daily totals in the same pass over the request bodies.
    bad_field = explode(array_append("bad_fields", lit(None).cast("string"))).alias(
        "bad_field"
    )
    counts_df = (
        validated_df.select(utc_date("received_at").alias("request_date"), bad_field)
        .groupBy("request_date", "bad_field")
        .agg(count("*").alias("n_failed"))
    )
    is_total = col("bad_field").isNull()
    n_requests = F.max(when(is_total, col("n_failed"))).over(
        Window.partitionBy("request_date")
    )
    failures_df = counts_df.withColumn("n_requests", n_requests).filter(~is_total)
    return failures_df.withColumn("failed_share", safe_divide("n_failed", "n_requests"))


def outcomes_by_day(validated_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate request count, mean probability and total credit by UTC date and decision (or ``INVALID``).

    Supports batch and streaming input.
    """
    is_valid = col("is_valid")
    outcome = when(is_valid, col("decision")).otherwise(INVALID)
    return (
        scorer.score(validated_df)
        .groupBy(
            utc_date("received_at").alias("request_date"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("n_requests"),
            avg(when(is_valid, col(PROBABILITY))).alias("mean_probability"),
            F.sum(when(is_valid, col("amt_credit"))).alias("credit_sum"),
        )
    )


def unseen_levels(log_df: DataFrame, manifest: FeatureManifest) -> DataFrame:
    """Report logged categorical values that are unknown to the model and therefore encoded as zeros."""
    unseen_exprs = []
    for column, known_levels in manifest.levels.items():
        value = coalesce(col(column), lit(UNKNOWN_LEVEL))
        unseen_exprs.append(when(~value.isin(list(known_levels)), value))
    category = feature_name_at(manifest.levels, "position")
    return (
        unpivot_values(
            parse_log(log_df, (), list(manifest.levels)), unseen_exprs, "logged_at"
        )
        .dropna(subset="value")
        .groupBy(category.alias("category"), col("value").alias("category_value"))
        .agg(
            count("*").alias("n_requests"),
            safe_divide(count("*"), lit(log_df.count())).alias("request_share"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def replay_log(log_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore logged requests with ``scorer`` and aggregate them by logged and new decision."""
    rescored_df = scorer.score(
        parse_log(log_df).withColumnRenamed(PROBABILITY, "logged_probability")
    )
    return rescored_df.groupBy(
        scorer.policy.decide(col("logged_probability")).alias("logged_decision"),
        col("decision").alias("new_decision"),
    ).agg(
        count("*").alias("n_requests"),
        avg("logged_probability").alias("mean_logged_probability"),
        avg(PROBABILITY).alias("mean_new_probability"),
    )


def totals_by_history_source(scored_df: DataFrame) -> DataFrame:
    """Aggregate ``SERVED_HISTORY_COLUMNS`` by UTC date and credit history source.

    The totals are additive, so later batches can be merged in incrementally.
    """
    decision_counts = (
        count_if(col("decision") == decision).alias(name)
        for name, decision in _DECISION_COUNTS.items()
    )
    return scored_df.groupBy(
        utc_date("received_at").alias("request_date"), "history_source"
    ).agg(
        count("*").alias("n_requests"),
        F.sum(sum(flag(col(name).isNull()) for name in MODEL_HISTORY_FEATURES)).alias(
            "n_filled"
        ),
        *decision_counts,
        F.sum(PROBABILITY).alias("probability_sum"),
    )


def history_source_report(totals_df: DataFrame) -> DataFrame:
    """Derive the history feature imputation rate and mean probability from ``totals_by_history_source`` output."""
    return totals_df.select(
        "request_date",
        "history_source",
        "n_requests",
        safe_divide("n_filled", col("n_requests") * len(MODEL_HISTORY_FEATURES)).alias(
            "filled_share"
        ),
        *_DECISION_COUNTS,
        safe_divide("probability_sum", "n_requests").alias("mean_probability"),
    )
