"""Reshape and aggregate the output of ``Scorer.explain`` into reason code and feature importance reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    posexplode,
    posexplode_outer,
    row_number,
)

from loanloom.functions.decisions import MAX_REASON_CODES
from loanloom.functions.values import name_at, safe_divide, round_half_even
from loanloom.operators.ordering import pad_missing_positions


def explode_impacts(
    explained_df: DataFrame, feature_names: Sequence[str], *keep: str
) -> DataFrame:
    """Explode each explanation into one row per feature, with its value and unrounded impact."""
    return explained_df.select(
        *keep, "features", posexplode_outer("impacts").alias("position", "impact")
    ).select(
        *keep,
        name_at(feature_names, "position").alias("feature"),
        get("features", "position").alias("feature_value"),
        "impact",
    )


def explode_reasons(
    explained_df: DataFrame, feature_names: Sequence[str], *keep: str
) -> DataFrame:
    """Explode each explanation into one row per top reason, with its 1-based rank, decision and rounded impact."""
    reasons = posexplode(F.slice("ranking", 1, MAX_REASON_CODES)).alias(
        "place", "position"
    )
    return explained_df.select(
        *keep, "decision", "features", "impacts", reasons
    ).select(
        *keep,
        (col("place") + 1).alias("reason_rank"),
        "decision",
        name_at(feature_names, "position").alias("feature"),
        get("features", "position").alias("feature_value"),
        round_half_even(get("impacts", "position")).alias("impact"),
    )


def count_reasons(explained_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Count how often each feature is a top reason, the first reason and an adverse reason, per decision."""
    counts_df = (
        explode_reasons(explained_df, feature_names)
        .groupBy("decision", "feature")
        .agg(
            count("*").alias("n_listed"),
            count_if(col("reason_rank") == 1).alias("n_first"),
            count_if(col("impact") > 0).alias("n_adverse"),
        )
    )
    decision_total = F.sum("n_first").over(Window.partitionBy("decision"))
    return counts_df.withColumn("listed_share", safe_divide("n_listed", decision_total))


def rank_features(explained_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Rank all features by mean absolute impact, breaking ties by position. Also reports mean signed impact."""
    impacts_df = explained_df.select(
        posexplode_outer("impacts").alias("position", "impact")
    )
    mean_impacts_df = (
        pad_missing_positions(impacts_df, len(feature_names))
        .groupBy("position")
        .agg(
            avg(F.abs("impact")).alias("mean_abs_impact"),
            avg("impact").alias("mean_impact"),
        )
    )
    return mean_impacts_df.select(
        name_at(feature_names, "position").alias("feature"),
        "mean_abs_impact",
        "mean_impact",
        row_number()
        .over(Window.orderBy(desc("mean_abs_impact"), "position"))
        .alias("importance_rank"),
    )
