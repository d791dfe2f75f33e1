"""Exact order statistics computed without moving an entire group into a single task.

A window over all scores or all values of one feature would sort them in a single task, and
Spark's exact median holds all of a column's values in one buffer. This module avoids both by using
running totals over slices of a distributed sort, and rank selection by iterative histogram refinement.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    rint,
    shiftright,
    signum,
)

from loanloom.frames import pin, create_small_dataframe

# A slice is a contiguous range of at most 2^15 sorted rows.
SLICE = "_slice"
SLICE_BITS = 15

# The initial histogram uses a log scale because the value range is unknown. Doubles have exponents from
# -1074 to 1023, so it has fewer than 140,000 buckets per group.
_BUCKETS_PER_DOUBLING = 32
_LOWEST_EXPONENT = -1075
_BUCKETS_PER_RANGE = 2**20


def unpivot_values(
    df: DataFrame, value_cols: Sequence[Column | str], *keep: Column | str
) -> DataFrame:
    """Unpivot ``value_cols`` into (``position``, ``value``) rows, retaining the ``keep`` columns."""
    return df.select(*keep, posexplode(array(*value_cols)).alias("position", "value"))


def pad_missing_positions(unpivoted_df: DataFrame, count: int) -> DataFrame:
    """Append a null placeholder row per position so every position has a group, even for empty input."""
    positions_df = unpivoted_df.sparkSession.range(count, numPartitions=1)
    padding_df = positions_df.select(col("id").cast("int").alias("position"))
    return unpivoted_df.unionByName(padding_df, allowMissingColumns=True)


def range_partition(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    store: Callable[[DataFrame], DataFrame] = pin,
) -> DataFrame:
    """Range-partition and sort the rows, then split them into bounded-size slices numbered in ``SLICE``.

    Spark picks partition boundaries by random sampling, so the result is materialized to keep the slices stable
    for downstream reads. Rows that tie on ``sort_cols`` go to one task; aggregate or break large ties first.
    """
    # IDs increase across and within partitions, so their high bits identify ranges of consecutive rows.
    slice_id = shiftright(monotonically_increasing_id(), SLICE_BITS)
    return store(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(SLICE, slice_id)
    )


def with_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    counts: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<count>_so_far`` and the total ``<count>_total`` within each group.

    ``sliced_df`` must have a ``SLICE`` column that increases with the sort order (see ``range_partition``) and
    no null grouping keys. Each slice is summed independently, then offset by the totals of preceding slices.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*group_cols, SLICE)
        .agg(*(F.sum(count).alias(count) for count in counts))
        .select(
            *group_cols,
            SLICE,
            *(
                coalesce(F.sum(count).over(preceding_window), lit(0)).alias(
                    f"{count}_offset"
                )
                for count in counts
            ),
            *(
                F.sum(count).over(group_window).alias(f"{count}_total")
                for count in counts
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{count}_so_far": col(f"{count}_offset") + F.sum(count).over(slice_window)
        for count in counts
    }
    joined_df = sliced_df.join(offsets_df, [*group_cols, SLICE], "left")
    return joined_df.withColumns(running_totals).drop(
        *(f"{count}_offset" for count in counts)
    )


def with_rank(df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``rank`` and the total row count ``n_rows``. The sort order must have no ties."""
    sliced_df = range_partition(df, sort_cols).withColumn("row", lit(1))
    ranked_df = with_running_totals(sliced_df, [], sort_cols, ["row"]).drop(
        "row", SLICE
    )
    return ranked_df.withColumnsRenamed({"row_so_far": "rank", "row_total": "n_rows"})


def get_values_at_ranks(
    unpivoted_df: DataFrame, ranks: Column
) -> dict[int, dict[int, float | int]]:
    """Return the non-null ``value`` at each requested 1-based rank, keyed by position and then by rank.

    ``ranks`` is an array expression that may reference ``position`` and its count ``n_values``. Each pass
    counts values per bucket and narrows to the bucket containing a target rank, until that bucket has one
    distinct value. This typically takes two or three passes. Only counts are shuffled, and one row per
    target rank is collected to the driver.
    """
    value = col("value")
    non_null_df = unpivoted_df.select("position", "value").filter(value.isNotNull())
    magnitude = rint(
        (log2(F.abs(value.cast("double"))) - _LOWEST_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    histogram_df = (
        _build_histogram(
            non_null_df, ["position"], coalesce(signum(value) * magnitude, lit(0.0))
        )
        .withColumn("n_values", F.sum("n").over(Window.partitionBy("position")))
        .withColumn("rank", explode(array_distinct(ranks.cast("array<bigint>"))))
        .withColumn("rank_in_range", col("rank"))
    )
    value_type = unpivoted_df.schema["value"].dataType.simpleString()
    range_schema = f"position int, rank bigint, rank_in_range bigint, low {value_type}, high {value_type}"
    values_by_position: dict[int, dict[int, float | int]] = {}
    while True:
        rank_ranges = _find_rank_ranges(histogram_df)
        for rank_range in rank_ranges:
            values_by_position.setdefault(rank_range.position, {})[
                rank_range.rank
            ] = rank_range.low
        unresolved_ranges = [
            rank_range for rank_range in rank_ranges if rank_range.low < rank_range.high
        ]
        if not unresolved_ranges:
            return values_by_position
        ranges_df = broadcast(
            create_small_dataframe(
                unpivoted_df.sparkSession, unresolved_ranges, range_schema
            )
        )
        in_range_df = non_null_df.join(ranges_df, "position").filter(
            value.between(col("low"), col("high"))
        )
        bucket = floor(
            (value - col("low")) / (col("high") - col("low")) * _BUCKETS_PER_RANGE
        )
        histogram_df = _build_histogram(
            in_range_df, ["position", "rank", "rank_in_range"], bucket
        )


def _build_histogram(
    df: DataFrame, group_cols: Sequence[str], bucket: Column
) -> DataFrame:
    buckets_df = df.groupBy(*group_cols, bucket.alias("bucket")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return buckets_df.withColumn(
        "n_below",
        F.sum("n").over(Window.partitionBy(*group_cols).orderBy("low")) - col("n"),
    )


def _find_rank_ranges(histogram_df: DataFrame) -> list[Row]:
    relative_ranks_df = histogram_df.withColumn(
        "rank_in_range", col("rank_in_range") - col("n_below")
    )
    target_buckets_df = relative_ranks_df.filter(
        col("rank_in_range").between(1, col("n"))
    )
    return target_buckets_df.select(
        "position", "rank", "rank_in_range", "low", "high"
    ).collect()


def compute_exact_medians(
    df: DataFrame, value_cols: Sequence[Column | str]
) -> list[float | None]:
    """Return each column's exact median, ignoring nulls. For even counts, average the two middle values."""
    middle_ranks = expr("array((n_values + 1) div 2, n_values div 2 + 1)")
    values_by_position = get_values_at_ranks(
        unpivot_values(df, value_cols), middle_ranks
    )
    medians = {
        position: sum(by_rank.values()) / len(by_rank)
        for position, by_rank in values_by_position.items()
    }
    return [medians.get(position) for position in range(len(value_cols))]
