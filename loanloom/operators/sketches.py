"""Single-pass, bounded-memory approximations for tables where exact computation is too expensive.

Spark merges the sketches of all input partitions in one task per group, which is slow when there are a
million partitions. To avoid this bottleneck, sketches are first merged into 64 shards.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    when,
)

from loanloom.frames import union_all
from loanloom.functions.values import feature_name_at
from loanloom.operators.cleaning import clean_numeric
from loanloom.operators.ordering import unpivot_values, pad_missing_positions
from loanloom.schema import APPLICANT_ID

_SHARDS = 64

# The error of the approximate CDF is at most 1 / accuracy + 1 / (2 * quantiles) = 0.00035.
_ACCURACY = 10_000
_QUANTILES = 2_000

# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4%.
_REGISTER_BITS = 16


def build_quantile_sketch(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize each group's non-null values as at most 128,000 (``value``, ``weight``) rows.

    The error bound is on rank, so ties and outliers do not increase it.
    """
    percentages = ",".join(
        str((index + 0.5) / _QUANTILES) for index in range(_QUANTILES)
    )
    quantiles = percentile_approx(
        "value", split(lit(percentages), ",").cast("array<double>"), _ACCURACY
    )
    shards_df = (
        _with_shard(df)
        .groupBy(*group_cols, "shard")
        .agg(count("value").alias("weight"), quantiles.alias("grid"))
    )
    return shards_df.select(*group_cols, explode("grid").alias("value"), "weight")


def count_sketched_values(weight_col: str) -> Column:
    """Return an aggregate expression that recovers the exact value count from a quantile sketch's weights."""
    return expr(f"coalesce(sum({weight_col}), 0) div {_QUANTILES}")


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-missing count and approximate median of each numeric column."""
    sketch_df = build_quantile_sketch(
        unpivot_values(df, [clean_numeric(column) for column in columns]), ["position"]
    )
    feature_window = Window.partitionBy("position")
    in_upper_half = 2 * F.sum("weight").over(feature_window.orderBy("value")) >= F.sum(
        "weight"
    ).over(feature_window)
    return (
        pad_missing_positions(sketch_df, len(columns))
        .withColumn("upper_value", when(in_upper_half, col("value")))
        .groupBy("position")
        .agg(
            count_sketched_values("weight").alias("n_values"),
            F.min("upper_value").alias("median_estimate"),
        )
        .select(
            feature_name_at(columns, "position").alias("feature"),
            "n_values",
            "median_estimate",
        )
    )


def estimate_coverage(history_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and approximate distinct applicants per source and overall (``all``), scanning each table once."""
    n_rows = F.sum("n_rows").alias("n_rows")
    merged_sketch = hll_union_agg("sketch", True)
    sketches_df = union_all(
        _with_shard(df.select(APPLICANT_ID))
        .groupBy("shard")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(APPLICANT_ID, _REGISTER_BITS).alias("sketch"),
        )
        .agg(n_rows, merged_sketch.alias("sketch"))
        .withColumn("source_table", explode(lit([source, "all"])))
        for source, df in history_tables.items()
    )
    estimate = hll_sketch_estimate(merged_sketch).alias("applicants_estimate")
    return sketches_df.groupBy("source_table").agg(n_rows, estimate).fillna(0)


def _with_shard(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", pmod(spark_partition_id(), lit(_SHARDS)))
