"""Two-sample comparison metrics: AUC and the Kolmogorov-Smirnov (KS) statistic.

Model evaluation compares defaulters with non-defaulters, and drift detection compares logged rows with
training rows. Both use the same input schema: grouping columns, a ``value``, and an ``is_second`` flag
marking rows of the second sample. Null values are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from loanloom.frames import pin
from loanloom.functions.values import flag
from loanloom.operators.ordering import with_running_totals, range_partition
from loanloom.operators.sketches import build_quantile_sketch, count_sketched_values
from loanloom.sources.storage import Stage

_COUNTS = ("n_first", "n_second")


def count_values(samples_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_first`` and ``n_second`` per group and value. Ties are aggregated map-side before any shuffle."""
    is_second = col("is_second")
    return samples_df.groupBy(*group_cols, "value").agg(
        count_if(~is_second).alias("n_first"), count_if(is_second).alias("n_second")
    )


def compare_samples(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    store: Stage = pin,
) -> DataFrame:
    """Compute exact comparison metrics from the output of ``count_values``, one row per group.

    ``n_first`` and ``n_second`` count non-null values; ``n_first_missing`` and ``n_second_missing`` count
    nulls. ``auc`` is the fraction of pairs in which the second sample's value is higher, with ties counting
    as half, and ``ks`` is the maximum distance between the empirical CDFs. Both are null if either sample is
    empty. ``extra_aggs`` are additional aggregates over ``value``, ``n_first`` and ``n_second``.
    """
    is_missing = col("value").isNull()
    counts_df = counts_df.withColumns(
        {count: when(is_missing, 0).otherwise(col(count)) for count in _COUNTS}
        | {
            f"{count}_missing": when(is_missing, col(count)).otherwise(0)
            for count in _COUNTS
        }
    )
    cumulative_df = with_running_totals(
        range_partition(counts_df, [*group_cols, "value"], store),
        group_cols,
        ["value"],
        _COUNTS,
    )
    count_cols = [*_COUNTS, *(f"{count}_missing" for count in _COUNTS)]
    count_aggs = [coalesce(F.sum(count), lit(0)).alias(count) for count in count_cols]
    return cumulative_df.groupBy(*group_cols).agg(
        *count_aggs, *_auc_and_ks_columns(), *extra_aggs
    )


def compare_sketches(samples_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate ``compare_samples`` in a single pass with bounded memory.

    Sample sizes are exact; ``auc`` and ``ks`` are accurate to within 0.0007.
    """
    is_second = col("is_second")
    weight = col("weight")
    counts_df = (
        build_quantile_sketch(samples_df, [*group_cols, "is_second"])
        .groupBy(*group_cols, "value")
        .agg(
            F.sum(weight * flag(~is_second)).alias("n_first"),
            F.sum(weight * flag(is_second)).alias("n_second"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = counts_df.withColumns(
        {
            f"{count}_so_far": F.sum(count).over(group_window.orderBy("value"))
            for count in _COUNTS
        }
        | {f"{count}_total": F.sum(count).over(group_window) for count in _COUNTS}
    )
    return cumulative_df.groupBy(*group_cols).agg(
        *(count_sketched_values(count).alias(count) for count in _COUNTS),
        *_auc_and_ks_columns(),
    )


def _auc_and_ks_columns() -> list[Column]:
    # Multiply counts as doubles to avoid 64-bit integer overflow.
    concordant_pairs = F.sum(
        col("n_second") * (col("n_first_so_far") - col("n_first") / 2)
    )
    total_pairs = F.sum("n_first").cast("double") * F.sum("n_second")
    cdf_diff = try_divide("n_first_so_far", "n_first_total") - try_divide(
        "n_second_so_far", "n_second_total"
    )
    return [
        try_divide(concordant_pairs, total_pairs).alias("auc"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    ]
