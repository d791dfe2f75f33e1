"""Discrimination metrics for model scores and individual features, and cost analysis for decision policies.

``scored`` is a labelled DataFrame from ``Scorer.score``. Window functions here run only on aggregated rows,
such as the 551 risk scores or ten deciles; applicant-level sorting is delegated to ``ordering``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    rint,
    row_number,
    when,
)

from loanloom.frames import pin
from loanloom.functions.decisions import APPROVE, REJECT, DecisionPolicy
from loanloom.functions.values import (
    feature_name_at,
    flag,
    number,
    safe_divide,
    utc_month,
)
from loanloom.operators.ordering import unpivot_values, pad_missing_positions, with_rank
from loanloom.operators.two_samples import (
    compare_samples,
    compare_sketches,
    count_values,
)
from loanloom.schema import APPLICANT_ID, CATEGORICAL_FIELDS, LABEL, PROBABILITY


def separation(
    rows: DataFrame, score: str = PROBABILITY, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_applicants``, ``n_defaults`` and the exact ``auc`` and ``ks_statistic`` per group, ignoring null scores."""
    samples = rows.select(*groups, col(score).alias("value"), _is_defaulter())
    return compare_samples(count_values(samples, groups), groups).select(
        *groups, *_sample_size_columns(), *_metric_columns()
    )


def estimate_separation(rows: DataFrame, score: str = PROBABILITY) -> DataFrame:
    """Approximate ``separation`` over all rows in a single pass with bounded memory."""
    estimates = compare_sketches(
        rows.select(col(score).alias("value"), _is_defaulter()), []
    )
    return estimates.select(
        *_sample_size_columns(),
        col("auc").alias("auc_estimate"),
        col("ks").alias("ks_estimate"),
    )


def feature_separation(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Compute univariate AUC and KS per feature, ignoring nulls. An AUC below 0.5 means higher values are lower risk."""
    samples = pad_missing_positions(
        unpivot_values(rows, list(features.values()), _is_defaulter()), len(features)
    )
    return compare_samples(count_values(samples, ["position"]), ["position"]).select(
        feature_name_at(features, "position").alias("feature"),
        *_sample_size_columns("n_values"),
        *_metric_columns(),
    )


def segment_performance(
    scored: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_FIELDS,
    policy: DecisionPolicy = DecisionPolicy(),
) -> DataFrame:
    """Compute default and decision rates, AUC and KS for each level of each categorical column."""
    groups = ["position", "category_level"]
    levels = posexplode(array(*categorical_cols)).alias(*groups)
    samples = scored.select(levels, col(PROBABILITY).alias("value"), _is_defaulter())
    rates = decision_rates(col("value"), col("n_first") + col("n_second"), policy)
    n_applicants, n_defaults = _sample_size_columns()
    return compare_samples(count_values(samples, groups), groups, *rates).select(
        feature_name_at(categorical_cols, "position").alias("category"),
        "category_level",
        n_applicants,
        safe_divide(n_defaults, n_applicants).alias("default_rate"),
        "approve_rate",
        "reject_rate",
        *_metric_columns(),
    )


def decision_rates(
    probability: Column, count: Column, policy: DecisionPolicy
) -> list[Column]:
    """Return aggregate expressions for ``approve_rate`` and ``reject_rate``, weighted by ``count``."""
    decision = policy.decide(probability)
    return [
        safe_divide(F.sum(flag(decision == band) * count), F.sum(count)).alias(
            f"{band.lower()}_rate"
        )
        for band in (APPROVE, REJECT)
    ]


def performance_by_month(
    request_log: DataFrame,
    outcomes: DataFrame,
    policy: DecisionPolicy = DecisionPolicy(),
) -> DataFrame:
    """Compute default rates, AUC and KS by UTC log month for requests with a reported outcome.

    Outcomes are deduplicated per request, and a reported default takes precedence over any other outcome.
    """
    labels = (
        outcomes.filter(col(LABEL).isin(0, 1))
        .groupBy("log_id")
        .agg(F.max(LABEL).alias(LABEL))
    )
    samples = request_log.join(labels, "log_id", "left").select(
        utc_month("logged_at").alias("log_month"),
        when(col(LABEL).isNotNull(), col(PROBABILITY)).alias("value"),
        col(LABEL).eqNullSafe(1).alias("is_second"),
    )
    count = col("n_first") + col("n_second")
    approved_flag = flag(policy.decide(col("value")) == APPROVE)
    mean_probability = safe_divide(F.sum(col("value") * count), F.sum(count)).alias(
        "mean_probability"
    )
    approved_default_rate = safe_divide(
        F.sum(approved_flag * col("n_second")), F.sum(approved_flag * count)
    ).alias("approved_default_rate")
    return compare_samples(
        count_values(samples, ["log_month"]),
        ["log_month"],
        mean_probability,
        approved_default_rate,
    ).select(
        "log_month",
        (count + col("n_first_missing")).alias("n_requests"),
        *_sample_size_columns("n_labelled"),
        safe_divide("n_second", count).alias("default_rate"),
        "mean_probability",
        "approved_default_rate",
        *_metric_columns(),
    )


def quality_by_tree_count(staged_scores: DataFrame) -> DataFrame:
    """Compute AUC and KS per stage of ``Scorer.score_in_stages``. Flag the best by highest AUC, then fewest trees."""
    metrics = separation(staged_scores, "log_odds", ["n_trees"]).select(
        "n_trees", "auc", "ks_statistic"
    )
    auc_rank = row_number().over(Window.orderBy(desc("auc"), "n_trees"))
    return metrics.withColumn("is_best", (auc_rank == 1) & col("auc").isNotNull())


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute true and false positive rates per risk score, predicting default at or below that score."""
    score_counts = scored.groupBy("risk_score").agg(*_outcome_aggregates())
    n_repaid = col("n_applicants") - col("n_defaults")
    return score_counts.withColumns(
        {
            "true_positive_rate": _cumulative_share(col("n_defaults"), "risk_score"),
            "false_positive_rate": _cumulative_share(n_repaid, "risk_score"),
        }
    )


def gains_table(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Compare predicted and observed defaults by risk quantile, highest risk first. Ties are broken by applicant ID."""
    # Materialize first, because range partitioning reads its input twice.
    ranked = with_rank(
        pin(scored.select(APPLICANT_ID, LABEL, PROBABILITY)),
        [desc(PROBABILITY), APPLICANT_ID],
    )
    decile = expr(f"cast({groups:d} * (rank - 1) div n_rows + 1 as int)")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        *_outcome_aggregates(),
        avg(LABEL).alias("default_rate"),
        F.min(PROBABILITY).alias("min_probability"),
        avg(PROBABILITY).alias("mean_probability"),
        F.max(PROBABILITY).alias("max_probability"),
    )
    return deciles.withColumn(
        "captured_share", _cumulative_share(col("n_defaults"), "decile")
    )


def band_outcomes(scored: DataFrame) -> DataFrame:
    """Summarize applicants, defaults and credit amounts by decision. Missing amounts are treated as 0."""
    credit_amount = coalesce(number("amt_credit"), lit(0.0))
    bands = scored.groupBy("decision").agg(
        *_outcome_aggregates(),
        avg(LABEL).alias("default_rate"),
        avg(PROBABILITY).alias("mean_probability"),
        F.sum(credit_amount).alias("credit_sum"),
        F.sum(credit_amount * col(LABEL)).alias("defaulted_credit_sum"),
    )
    share = safe_divide(
        "n_applicants", F.sum("n_applicants").over(Window.partitionBy())
    )
    return bands.select(
        *bands.columns[:3], share.alias("applicant_share"), *bands.columns[3:]
    )


def threshold_sweep(
    scored: DataFrame, bad_loan_cost: int = 10, lost_customer_cost: int = 1
) -> DataFrame:
    """Compute the cost of approving applicants strictly below each threshold from 1% to 99%, and flag the minimum."""
    probability = col(PROBABILITY)
    # The product may have floating-point rounding error, so compare against the threshold itself.
    nearest_percent = rint(probability * 100)
    min_approval_threshold = nearest_percent.cast("int") + flag(
        probability >= nearest_percent / 100
    )
    threshold_counts = (
        pad_missing_positions(
            scored.select(min_approval_threshold.alias("position"), LABEL), 100
        )
        .groupBy(col("position").alias("threshold_percent"))
        .agg(
            count_if(col(LABEL) == 0).alias("n_good"),
            count_if(col(LABEL) == 1).alias("n_bad"),
        )
    )
    cumulative_window = Window.orderBy("threshold_percent")
    sweep = threshold_counts.select(
        "threshold_percent",
        F.sum(col("n_good") + col("n_bad")).over(cumulative_window).alias("n_approved"),
        F.sum("n_bad").over(cumulative_window).alias("n_bad_approved"),
        (
            F.sum("n_good").over(Window.partitionBy())
            - F.sum("n_good").over(cumulative_window)
        ).alias("n_good_refused"),
    ).filter(col("threshold_percent").between(1, 99))
    cost = (
        col("n_bad_approved") * bad_loan_cost
        + col("n_good_refused") * lost_customer_cost
    )
    cost_rank = row_number().over(Window.orderBy("total_cost", "threshold_percent"))
    return sweep.withColumn("total_cost", cost).withColumn("is_best", cost_rank == 1)


def _is_defaulter() -> Column:
    return (col(LABEL) == 1).alias("is_second")


def _sample_size_columns(total_name: str = "n_applicants") -> list[Column]:
    return [
        (col("n_first") + col("n_second")).alias(total_name),
        col("n_second").alias("n_defaults"),
    ]


def _metric_columns() -> list[Column]:
    return [col("auc"), col("ks").alias("ks_statistic")]


def _outcome_aggregates() -> list[Column]:
    return [F.count("*").alias("n_applicants"), F.sum(LABEL).alias("n_defaults")]


def _cumulative_share(count: Column, order_col: str) -> Column:
    return safe_divide(
        F.sum(count).over(Window.orderBy(order_col)),
        F.sum(count).over(Window.partitionBy()),
    )
