"""Exact KS statistics against a fixed training sample, without re-sorting either sample for each report.

Each feature's training values are split once into ordered, equal-frequency buckets. The bucket totals give the CDF
difference at every boundary and an upper bound within every bucket. Only a bucket whose upper bound exceeds the
largest boundary difference can raise the KS statistic, so every other bucket is aggregated to a single row.
"""

import json
import math
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, floor, from_json, lit, when

from loanloom.frames import create_small_dataframe
from loanloom.operators.ordering import with_running_totals, range_partition
from loanloom.sources.storage import materialize, workspace

BUCKETS = 256

_BUCKET_SCHEMA = (
    "position int, bucket int, value double, n_first bigint, n_second bigint"
)


class TrainingBuckets:
    """Bucketed training counts by feature ``position`` and ``value``, built from ``DriftTest.count_values`` output."""

    def __init__(self, counts: DataFrame) -> None:
        with workspace(counts.sparkSession) as stage:
            partitioned = range_partition(counts, ["position", "value"], stage)
            running_totals = with_running_totals(
                partitioned.filter(col("value").isNotNull()),
                ["position"],
                ["value"],
                ["n_first"],
            )
            bucket = floor(
                (col("n_first_so_far") - col("n_first"))
                / col("n_first_total")
                * BUCKETS
            )
            bucket_ranges = sorted(
                running_totals.groupBy("position", bucket)
                .agg(F.min("value"), F.max("value"))
                .collect()
            )
            self._borders = {}
            for position, _, low, high in bucket_ranges:
                # Live values outside the training range get their own bucket.
                self._borders.setdefault(position, [])[-1:] = low, math.nextafter(
                    high, math.inf
                )
            self._counts = materialize(self._with_bucket(partitioned))
        self._totals = create_small_dataframe(
            counts.sparkSession, _totals(self._counts), _BUCKET_SCHEMA
        )

    def beside(self, live_counts: DataFrame) -> DataFrame:
        """Union training and live counts, aggregating buckets where this preserves sample sizes and the KS statistic."""
        bucketed_live = self._with_bucket(live_counts)
        totals = _totals(self._totals.union(bucketed_live))
        non_null_totals = sorted(row for row in totals if row.bucket is not None)
        candidate_buckets = {
            bucket
            for _, rows in groupby(non_null_totals, lambda row: row.position)
            for bucket in _find_candidate_buckets([*rows])
        }
        non_candidate_totals = create_small_dataframe(
            bucketed_live.sparkSession,
            [row for row in totals if row.bucket not in candidate_buckets],
            _BUCKET_SCHEMA,
        )
        return non_candidate_totals.union(
            self._counts.union(bucketed_live).filter(
                col("bucket").isin(sorted(candidate_buckets))
            )
        ).drop("bucket")

    def _with_bucket(self, counts: DataFrame) -> DataFrame:
        boundaries = from_json(
            lit(json.dumps(self._borders)), "map<string, array<double>>"
        )
        lower_boundaries = F.filter(
            boundaries[col("position").cast("string")],
            lambda boundary: boundary <= col("value"),
        )
        bucket = when(
            col("value").isNotNull(),
            col("position") * (BUCKETS + 2) + array_size(lower_boundaries),
        )
        return counts.select(
            "position", bucket.alias("bucket"), "value", "n_first", "n_second"
        )


def _totals(bucketed: DataFrame) -> list[Row]:
    sums = (F.sum(count_col).alias(count_col) for count_col in ("n_first", "n_second"))
    return bucketed.groupBy("position", "bucket").agg(F.min("value"), *sums).collect()


def _find_candidate_buckets(buckets: list[Row]) -> list[int]:
    counts = np.cumsum(
        [(0, 0), *((row.n_first, row.n_second) for row in buckets)], axis=0
    )
    train_cdf, live_cdf = (counts / np.maximum(counts[-1], 1)).T
    upper_bounds = np.maximum(
        train_cdf[1:] - live_cdf[:-1], live_cdf[1:] - train_cdf[:-1]
    )
    max_boundary_diff = np.abs(train_cdf - live_cdf).max()
    return [
        row.bucket
        for row, upper_bound in zip(buckets, upper_bounds, strict=True)
        if upper_bound > max_boundary_diff
    ]
