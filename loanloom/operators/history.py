"""Build the feature store by aggregating credit histories to one row per applicant.

Each source is aggregated before being combined with the others, so even a heavily skewed applicant
produces only one partial aggregate per task. Rows are not deduplicated, and rows with a null applicant
ID are dropped. ``histories`` maps source table names to their DataFrames.
"""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from loanloom.frames import union_all
from loanloom.functions.values import flag, number, safe_divide
from loanloom.operators.lookup import look_up
from loanloom.schema import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    CREDIT_ID,
    HISTORY_FLAGS,
    LOAN_ID,
    PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATIONS,
)

# Monthly bureau statuses that mean "past due". 0 is on time, C closed, X unknown.
PAST_DUE_STATUSES = ("1", "2", "3", "4", "5")
DELINQUENCY_RATE = "bureau_balance_dpd_rate"


class Feature(NamedTuple):
    """A feature store column, defined as an aggregate of one source column. Missing values are ignored."""

    name: str
    kind: Literal["count", "sum", "mean", "max"]
    column: str

    def aggregate(self) -> Column:
        value = number(self.column) if self.kind in ("mean", "max") else self.column
        return {"count": count, "sum": F.sum, "mean": avg, "max": F.max}[self.kind](
            value
        ).alias(self.name)


FEATURES = {
    BUREAU.name: (
        Feature("bureau_count", "count", CREDIT_ID),
        Feature("bureau_active_count", "sum", "is_active"),
        Feature("bureau_days_credit_mean", "mean", "days_credit"),
        Feature("bureau_credit_sum_mean", "mean", "amt_credit_sum"),
        Feature("bureau_credit_sum_debt_mean", "mean", "amt_credit_sum_debt"),
        Feature("bureau_credit_day_overdue_max", "max", "credit_day_overdue"),
        Feature("bureau_credit_sum_overdue_mean", "mean", "amt_credit_sum_overdue"),
    ),
    BUREAU_BALANCE.name: (
        Feature("bureau_balance_dpd_rate_mean", "mean", DELINQUENCY_RATE),
    ),
    PREVIOUS_APPLICATIONS.name: (
        Feature("prev_app_count", "count", LOAN_ID),
        Feature("prev_app_approved_rate", "mean", "is_approved"),
        Feature("prev_app_refused_rate", "mean", "is_refused"),
        Feature("prev_app_amt_credit_mean", "mean", "amt_credit"),
        Feature("prev_app_amt_annuity_mean", "mean", "amt_annuity"),
        Feature("prev_app_days_decision_mean", "mean", "days_decision"),
    ),
    POS_CASH_BALANCE.name: (
        Feature("pos_cash_count", "count", LOAN_ID),
        Feature("pos_cash_dpd_mean", "mean", "sk_dpd"),
        Feature("pos_cash_dpd_def_mean", "mean", "sk_dpd_def"),
    ),
    PAYMENTS.name: (
        Feature("installments_count", "count", LOAN_ID),
        Feature("installments_late_rate", "mean", "is_late"),
        Feature("installments_payment_diff_mean", "mean", "payment_diff"),
    ),
    CREDIT_CARD_BALANCE.name: (
        Feature("cc_count", "count", LOAN_ID),
        Feature("cc_balance_mean", "mean", "amt_balance"),
        Feature("cc_utilization_mean", "mean", "utilization"),
        Feature("cc_dpd_mean", "mean", "sk_dpd"),
    ),
}


def count_credit_months(bureau_balance: DataFrame) -> DataFrame:
    """Count reported months (``n_months``) and past-due months (``n_past_due``) per bureau credit."""
    return (
        bureau_balance.filter(col(CREDIT_ID).isNotNull())
        .groupBy(CREDIT_ID)
        .agg(
            count("*").alias("n_months"),
            count_if(col("status").isin(*PAST_DUE_STATUSES)).alias("n_past_due"),
        )
    )


def delinquency_rates(month_counts: DataFrame) -> DataFrame:
    """Compute the share of past-due months per bureau credit. The denominator includes closed and unknown months."""
    return month_counts.select(
        CREDIT_ID,
        "n_months",
        safe_divide("n_past_due", "n_months").alias(DELINQUENCY_RATE),
    )


def with_delinquency(credits: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each credit's delinquency rate, which is null if it has no monthly records."""
    return look_up(credits, rates.select(CREDIT_ID, DELINQUENCY_RATE), CREDIT_ID)


def credit_details(credits: DataFrame) -> DataFrame:
    """Add ``is_active`` to bureau credits."""
    return credits.withColumn("is_active", flag(col("credit_active") == "Active"))


def application_details(applications: DataFrame) -> DataFrame:
    """Add ``is_approved`` and ``is_refused`` to previous applications. Both are 0 for any other status."""
    status = col("name_contract_status")
    return applications.withColumns(
        {
            "is_approved": flag(status == "Approved"),
            "is_refused": flag(status == "Refused"),
        }
    )


def payment_details(payments: DataFrame) -> DataFrame:
    """Add ``is_late`` (0 if the payment or due day is missing) and ``payment_diff`` (negative if underpaid)."""
    return payments.withColumns(
        {
            "is_late": flag(number("days_entry_payment") > number("days_instalment")),
            "payment_diff": number(col("amt_payment") - col("amt_instalment")),
        }
    )


def card_details(cards: DataFrame) -> DataFrame:
    """Add ``utilization``: balance divided by credit limit, not clipped, and null for a limit of 0."""
    return cards.withColumn(
        "utilization", safe_divide("amt_balance", "amt_credit_limit_actual")
    )


_DETAIL_BUILDERS = {
    BUREAU.name: credit_details,
    PREVIOUS_APPLICATIONS.name: application_details,
    POS_CASH_BALANCE.name: lambda df: df,
    PAYMENTS.name: payment_details,
    CREDIT_CARD_BALANCE.name: card_details,
}


def detail_rows(
    histories: Mapping[str, DataFrame], rates: DataFrame | None
) -> dict[str, DataFrame]:
    """Prepare each source for aggregation by dropping null applicant IDs and adding derived columns.

    The bureau balance entry holds the credits joined to their ``rates``. Only the applicant and credit IDs
    are selected for that join, so the other credit columns are not shuffled before aggregation.
    """
    details = {
        source: build_details(histories[source].filter(col(APPLICANT_ID).isNotNull()))
        for source, build_details in _DETAIL_BUILDERS.items()
        if source in histories
    }
    if BUREAU.name in details:
        credit_keys = details[BUREAU.name].select(APPLICANT_ID, CREDIT_ID)
        if rates is None:
            credits_with_rates = credit_keys.withColumn(
                DELINQUENCY_RATE, lit(None).cast("double")
            )
        else:
            credits_with_rates = with_delinquency(credit_keys, rates)
        details[BUREAU_BALANCE.name] = credits_with_rates.filter(
            col(DELINQUENCY_RATE).isNotNull()
        )
    return {source: details[source] for source in FEATURES if source in details}


def aggregate_histories(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per applicant found in any source, with the features of the provided sources.

    Equivalent to a full outer join of the per-source aggregates. Chained joins would shuffle again after
    each step, whereas the aggregates' union is already partitioned by applicant. Streaming input is
    supported for a single source other than bureau.
    """
    bureau_balance = histories.get(BUREAU_BALANCE.name)
    rates = (
        None
        if bureau_balance is None
        else delinquency_rates(count_credit_months(bureau_balance))
    )
    source_aggregates = [
        df.groupBy(APPLICANT_ID).agg(
            *(feature.aggregate() for feature in FEATURES[source])
        )
        for source, df in detail_rows(histories, rates).items()
    ]
    if not source_aggregates:
        raise ValueError(
            f"a feature store needs at least one of {', '.join(_DETAIL_BUILDERS)}"
        )
    if len(source_aggregates) == 1:
        return source_aggregates[0]
    unioned = union_all(source_aggregates)
    return unioned.groupBy(APPLICANT_ID).agg(
        *(F.max(name).alias(name) for name in unioned.drop(APPLICANT_ID).columns)
    )


def feature_store(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``aggregate_histories`` and add cold-start flags. If a source lacks an applicant, even its counts are null."""
    return with_history_flags(aggregate_histories(histories))


def with_history_flags(df: DataFrame) -> DataFrame:
    """Add the cold-start flags: 1 where the source's count is not null, even if it is 0."""
    return df.withColumns(
        {
            name: (
                flag(col(count_col).isNotNull()) if count_col in df.columns else lit(0)
            )
            for name, count_col in HISTORY_FLAGS.items()
        }
    )
