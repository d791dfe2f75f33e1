"""Incremental feature store aggregates, so that a new batch can be merged without reprocessing history.

Means are stored as ``<feature>_sum`` and ``<feature>_n``. Counts, sums and maxima are stored directly.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, lit

from loanloom.frames import union_all
from loanloom.functions.values import flag, number, safe_divide
from loanloom.operators.history import (
    DELINQUENCY_RATE,
    FEATURES,
    Feature,
    detail_rows,
    with_history_flags,
)
from loanloom.operators.lookup import look_up
from loanloom.schema import APPLICANT_ID, CREDIT_ID

_ALL_FEATURES = [feature for features in FEATURES.values() for feature in features]
_MAX_FEATURE_NAMES = {
    feature.name for feature in _ALL_FEATURES if feature.kind == "max"
}
_MEAN_RATE_FEATURE = next(
    feature.name for feature in _ALL_FEATURES if feature.column == DELINQUENCY_RATE
)


def delivery_totals(histories: Mapping[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Aggregate a batch into totals per applicant and source, using the credits' current delinquency rates."""
    return union_all(
        df.groupBy(APPLICANT_ID).agg(
            *(total for feature in FEATURES[source] for total in _totals(feature))
        )
        for source, df in detail_rows(histories, rates).items()
    )


def add_credit_months(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return updated month counts for each credit in ``delivered``, with its previous delinquency rate as ``old_rate``."""
    stored_counts = stored.select(
        CREDIT_ID,
        col("n_months").alias("old_months"),
        col("n_past_due").alias("old_past_due"),
    )
    joined = delivered.join(stored_counts, CREDIT_ID, "left").fillna(
        0, ["old_months", "old_past_due"]
    )
    return joined.select(
        CREDIT_ID,
        (col("n_months") + col("old_months")).alias("n_months"),
        (col("n_past_due") + col("old_past_due")).alias("n_past_due"),
        safe_divide("old_past_due", "old_months").alias("old_rate"),
    )


def rate_corrections(
    existing_credits: DataFrame, updated_counts: DataFrame
) -> DataFrame:
    """Compute per-applicant deltas to the delinquency rate totals of existing credits from ``add_credit_months`` output."""
    old_rate = col("old_rate")
    rate_deltas = updated_counts.select(
        CREDIT_ID,
        (safe_divide("n_past_due", "n_months") - coalesce(old_rate, lit(0.0))).alias(
            "change"
        ),
        flag(old_rate.isNull()).alias("is_first_rate"),
    )
    return (
        look_up(existing_credits, rate_deltas, CREDIT_ID)
        .filter(col("change").isNotNull())
        .groupBy(APPLICANT_ID)
        .agg(
            F.sum("change").alias(f"{_MEAN_RATE_FEATURE}_sum"),
            F.sum("is_first_rate").alias(f"{_MEAN_RATE_FEATURE}_n"),
        )
    )


def add_totals(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge batch and stored totals, returning one row per applicant in ``delivered`` with an ``is_new`` flag."""
    # Co-partition the stored totals with the batch totals so that merging them needs no further shuffle.
    stored_totals = stored.select(
        *delivered.columns, lit(True).alias("is_stored")
    ).repartition(APPLICANT_ID)
    agg_exprs = [
        (F.max if name in _MAX_FEATURE_NAMES else F.sum)(name).alias(name)
        for name in delivered.drop(APPLICANT_ID).columns
    ]
    is_delivered = col("is_stored").isNull()
    return (
        union_all([delivered, stored_totals])
        .groupBy(APPLICANT_ID)
        .agg(
            *agg_exprs,
            bool_and(is_delivered).alias("is_new"),
            bool_or(is_delivered).alias("is_touched"),
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def features_from_totals(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the feature store columns from ``totals``, followed by ``passthrough_cols``."""
    features = [
        (
            safe_divide(f"{name}_sum", f"{name}_n").alias(name)
            if kind == "mean"
            else col(name)
        )
        for name, kind, _ in _ALL_FEATURES
    ]
    store = with_history_flags(
        totals.select(APPLICANT_ID, *features, *passthrough_cols)
    )
    return store.select(
        *(column for column in store.columns if column not in passthrough_cols),
        *passthrough_cols,
    )


def _totals(feature: Feature) -> list[Column]:
    if feature.kind != "mean":
        return [feature.aggregate()]
    value = number(feature.column)
    return [
        F.sum(value).alias(f"{feature.name}_sum"),
        count(value).alias(f"{feature.name}_n"),
    ]
