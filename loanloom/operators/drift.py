"""Drift detection between training data and logged requests, using a Kolmogorov-Smirnov (KS) test per feature.

All features are tested in a single query plan over value counts. Nulls are dropped separately for each
feature and sample. P-values are not corrected for multiple comparisons.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from loanloom.frames import pin, create_small_dataframe, union_all
from loanloom.functions.chi_square import chi_square_sf
from loanloom.functions.decisions import DecisionPolicy
from loanloom.functions.kolmogorov import ks_p_value
from loanloom.functions.values import (
    DISPLAY_DECIMALS,
    feature_name_at,
    flag,
    number,
    safe_divide,
    round_half_even,
    utc_month,
)
from loanloom.operators.evaluation import decision_rates
from loanloom.operators.ordering import (
    with_running_totals,
    range_partition,
    unpivot_values,
)
from loanloom.operators.two_samples import (
    compare_samples,
    compare_sketches,
    count_values,
)
from loanloom.schema import NUMERIC_FIELDS, PROBABILITY, Table
from loanloom.sources.storage import Stage

DRIFTED, STABLE = "DRIFT DETECTED", "ok"
MIN_LOGGED_ROWS = 30
DRIFT_REPORT = Table(
    "drift_report",
    {
        "feature": "string",
        "n_train": "bigint",
        "n_live": "bigint",
        "ks": "double",
        "p_value": "double",
        "status": "string",
    },
)
_CATEGORY_REPORT_SCHEMA = (
    "category string, n_train bigint, n_live bigint, n_levels bigint, share_shift double, chi_square double,"
    " p_value double, status string"
)


@dataclass(frozen=True)
class DriftTest:
    """Test ``features`` for drift at significance level ``alpha``, given at least ``min_rows`` logged rows."""

    features: Sequence[str] = NUMERIC_FIELDS
    alpha: float = 0.05
    min_rows: int = MIN_LOGGED_ROWS

    def report(self, training: DataFrame, live: DataFrame) -> DataFrame:
        """Return one row per feature with values in both samples, or no rows if ``live`` is below ``min_rows``.

        The output has the ``DRIFT_REPORT`` columns plus ``train_missing_share`` and ``live_missing_share``.
        """
        return self._report(
            count_values(self._both_samples(training, live), ["position"])
        )

    def count_values(self, df: DataFrame, *, live: bool) -> DataFrame:
        """Count one sample's rows by feature ``position`` and ``value``. Supports streaming DataFrames."""
        return count_values(self._samples(df, live), ["position"])

    def report_from_counts(self, counts: DataFrame, stage: Stage) -> DataFrame:
        """Build ``report`` from both samples' ``count_values`` output. ``stage`` materializes the sorted counts."""
        grouped = counts.groupBy("position", "value")
        return self._report(
            grouped.agg(
                F.sum("n_first").alias("n_first"), F.sum("n_second").alias("n_second")
            ),
            stage,
        )

    def report_on_categories(self, training: DataFrame, live: DataFrame) -> DataFrame:
        """Report drift in categorical columns using Pearson's chi-square test over all levels, including rare ones.

        ``share_shift`` is the total variation distance between the two distributions.
        """
        datasets = {False: training, True: live}
        samples = (
            unpivot_values(df, self.features, lit(is_live).alias("is_second"))
            for is_live, df in datasets.items()
        )
        counts = pin(count_values(union_all(samples), ["position"]))
        non_null_flag = flag(col("value").isNotNull())
        sample_sizes = counts.groupBy("position").agg(
            F.sum(col("n_first") * non_null_flag).alias("n_train"),
            F.sum(col("n_second") * non_null_flag).alias("n_live"),
            F.sum("n_second").alias("live_rows"),
        )
        share_diff = safe_divide("n_first", "n_train") - safe_divide(
            "n_second", "n_live"
        )
        level_counts = counts.filter(non_null_flag == 1).join(
            broadcast(sample_sizes.filter(self._is_testable())), "position"
        )
        category_stats = level_counts.groupBy(
            self._feature_name(), "n_train", "n_live"
        ).agg(
            count("*").alias("n_levels"),
            F.sum(F.abs(share_diff)) / 2,
            F.sum(
                share_diff
                * share_diff
                * col("n_train")
                * col("n_live")
                / expr("n_first + n_second")
            ).alias("chi_square"),
        )
        rows = []
        for category in category_stats.collect():
            p_value = chi_square_sf(category.chi_square, category.n_levels - 1)
            rows.append(
                (
                    *category,
                    round(p_value, DISPLAY_DECIMALS),
                    DRIFTED if p_value < self.alpha else STABLE,
                )
            )
        return create_small_dataframe(
            training.sparkSession, rows, _CATEGORY_REPORT_SCHEMA
        )

    def summary(self, training: DataFrame, live: DataFrame) -> DataFrame:
        """Return one row with both row counts, whether ``min_rows`` was met, and the drifted features in order."""
        ks_stats = _with_train_live_columns(
            compare_samples(
                count_values(self._both_samples(training, live), ["position"]),
                ["position"],
            )
        )
        is_drifted = self._is_testable() & (col("status") == DRIFTED)
        drifted_features = sort_array(
            collect_list(when(is_drifted, struct("position", "feature")))
        )
        logged_rows = coalesce(F.max("live_rows"), lit(0))
        return self._with_status(ks_stats).agg(
            coalesce(F.max("train_rows"), lit(0)).alias("training_rows"),
            logged_rows.alias("logged_rows"),
            (logged_rows >= self.min_rows).alias("tested"),
            count_if(is_drifted).alias("n_flagged"),
            drifted_features.getField("feature").alias("flagged_features"),
        )

    def estimate(self, training: DataFrame, live: DataFrame) -> DataFrame:
        """Return exact sample sizes and a ``ks_estimate`` for the same features as ``report``, in bounded memory."""
        has_min_rows = len(live.select(lit(1)).take(self.min_rows)) >= self.min_rows
        estimates = compare_sketches(self._both_samples(training, live), ["position"])
        return estimates.filter(
            lit(has_min_rows) & (least("n_first", "n_second") > 0)
        ).select(
            self._feature_name().alias("feature"),
            col("n_first").alias("n_train"),
            col("n_second").alias("n_live"),
            col("ks").alias("ks_estimate"),
        )

    def report_by_period(
        self, training: DataFrame, live: DataFrame, period_col: str
    ) -> DataFrame:
        """Report drift against the full training set for each value of ``period_col``, a non-null column of ``live``.

        Training values are not replicated per period. Between a period's consecutive values only the
        training CDF changes, so the maximum CDF difference occurs at one of those values or just below it.
        """
        samples = self._samples(training, False).unionByName(
            self._samples(live, True, period_col), allowMissingColumns=True
        )
        non_null_flag = flag(col("value").isNotNull())
        # Evaluate the CDFs twice per live value: before its training rows (step 0) and after them,
        # including the period's own rows (step 2).
        steps = when(col("n_first") > 0, lit([1])).otherwise(lit([0, 2]))
        live_rows = col("n_second") * flag(col("step") == 2)
        counts = (
            count_values(samples, ["position", period_col])
            .withColumn("step", explode(steps))
            .withColumns(
                {
                    "train": col("n_first") * non_null_flag,
                    "live": live_rows * non_null_flag,
                    "live_rows": live_rows,
                }
            )
            .drop("n_first", "n_second")
        )
        order_cols = ["value", "step"]
        train_running_totals = with_running_totals(
            range_partition(counts, ["position", *order_cols]),
            ["position"],
            order_cols,
            ["train"],
        )
        running_totals = with_running_totals(
            train_running_totals.filter(col("step") != 1),
            ["position", period_col],
            order_cols,
            ["live"],
        )
        ks_stats = running_totals.groupBy("position", period_col).agg(
            F.max("train_total").alias("n_train"),
            F.sum("live").alias("n_live"),
            F.sum("live_rows").alias("live_rows"),
            F.max(
                F.abs(
                    safe_divide("train_so_far", "train_total")
                    - safe_divide("live_so_far", "live_total")
                )
            ).alias("ks"),
        )
        return self._with_status(ks_stats.filter(self._is_testable())).select(
            period_col, *DRIFT_REPORT.columns
        )

    def _samples(self, df: DataFrame, live: bool, *passthrough_cols: str) -> DataFrame:
        return unpivot_values(
            df,
            [number(column) for column in self.features],
            lit(live).alias("is_second"),
            *passthrough_cols,
        )

    def _both_samples(self, training: DataFrame, live: DataFrame) -> DataFrame:
        return self._samples(training, False).unionByName(self._samples(live, True))

    def _report(self, counts: DataFrame, stage: Stage = pin) -> DataFrame:
        ks_stats = _with_train_live_columns(
            compare_samples(counts, ["position"], store=stage)
        )
        return self._with_status(ks_stats.filter(self._is_testable())).select(
            *DRIFT_REPORT.columns,
            safe_divide("n_first_missing", "train_rows").alias("train_missing_share"),
            safe_divide("n_second_missing", "live_rows").alias("live_missing_share"),
        )

    def _is_testable(self) -> Column:
        return (col("live_rows") >= self.min_rows) & (least("n_train", "n_live") > 0)

    def _with_status(self, ks_stats: DataFrame) -> DataFrame:
        return ks_stats.withColumn(
            "p_value", ks_p_value("ks", "n_train", "n_live")
        ).withColumns(
            {
                "feature": self._feature_name(),
                "status": when(col("p_value") < self.alpha, DRIFTED).otherwise(STABLE),
                "p_value": round_half_even(col("p_value")),
            }
        )

    def _feature_name(self) -> Column:
        return feature_name_at(self.features, "position")


def score_drift_by_month(
    request_log: DataFrame,
    policy: DecisionPolicy = DecisionPolicy(),
    min_rows: int = MIN_LOGGED_ROWS,
) -> DataFrame:
    """Summarize logged probabilities and decisions by month, with the KS statistic against the previous calendar month."""
    value = col("value")
    n_current = col("n_second")
    n_previous = col("n_first")
    # Each row is in the current sample of its own month and in the previous sample of the next.
    exploded = request_log.select(
        "logged_at", PROBABILITY, explode(lit([True, False])).alias("is_second")
    )
    samples = exploded.select(
        add_months(utc_month("logged_at"), flag(~col("is_second"))).alias("log_month"),
        col(PROBABILITY).alias("value"),
        "is_second",
    )
    mean_probability = safe_divide(F.sum(value * n_current), F.sum(n_current)).alias(
        "mean_probability"
    )
    rates = decision_rates(value, n_current, policy)
    monthly_stats = compare_samples(
        count_values(samples, ["log_month"]), ["log_month"], mean_probability, *rates
    )
    return monthly_stats.filter(n_current > 0).select(
        "log_month",
        n_current.alias("n_requests"),
        "mean_probability",
        "approve_rate",
        "reject_rate",
        when(least(n_current, n_previous) >= min_rows, col("ks")).alias(
            "ks_to_previous"
        ),
    )


def _with_train_live_columns(comparison: DataFrame) -> DataFrame:
    return comparison.withColumnsRenamed(
        {"n_first": "n_train", "n_second": "n_live"}
    ).withColumns(
        {
            "train_rows": col("n_train") + col("n_first_missing"),
            "live_rows": col("n_live") + col("n_second_missing"),
        }
    )
