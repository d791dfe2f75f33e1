"""Minimum covariance determinant (MCD) estimates for many groups of any size (Rousseeuw and Van Driessen 1999).

A concentration step (C-step) refits the estimate on the points nearest to the current one. Here each step is a single
pass over all points: their moments are aggregated map-side into narrow distance buckets (shells), and the nearest
shells are summed. A task therefore receives only a few hundred rows per group, regardless of the group's size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    lit,
    log2,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from loanloom.functions.chi_square import chi_square_quantile, chi_square_sf
from loanloom.llm.texts import make_batch_udf
from loanloom.sources.storage import materialize, workspace

_SHELLS_PER_DOUBLING = 64
_REWEIGHTED_SHARE = 0.975
_MIN_IMPROVEMENT = 0.01
_ESTIMATE_SCHEMA = (
    "struct<centre: array<double>, whitening: array<double>, log_determinant: double>"
)


def squared_mahalanobis_distance(
    point: Column, estimate: Column, dimensions: int
) -> Column:
    """Return the squared Mahalanobis distance of a point from an estimate."""
    offsets = [point[axis] - estimate["centre"][axis] for axis in range(dimensions)]
    whitened = (
        reduce(
            add,
            (
                estimate["whitening"][row * dimensions + axis] * offsets[axis]
                for axis in range(row + 1)
            ),
        )
        for row in range(dimensions)
    )
    return reduce(add, (F.pow(value, 2) for value in whitened))


def fit_robust_estimates(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    max_steps: int = 10,
) -> DataFrame:
    """Fit a reweighted ``estimate`` of centre and covariance for each ``group`` in a DataFrame of ``point`` arrays.

    The raw estimate uses the ``support_fraction`` of the group with the smallest covariance determinant found by
    C-steps from two initializations: the group's empirical covariance, and a sphere around its mean. Iteration stops
    once no determinant shrinks by 1%. Every covariance is regularized by adding the squares of ``min_stddevs`` to its
    diagonal (Boudt et al. 2020), so tiny groups and constant coordinates also get an estimate.
    """
    dimensions = len(min_stddevs)
    ridge = np.diag(np.square(min_stddevs, dtype=float))
    factors = {
        fraction: _consistency_factor(fraction, dimensions)
        for fraction in (support_fraction, _REWEIGHTED_SHARE)
    }
    solver = _Solver(
        dimensions,
        ridge,
        support_fraction,
        factors,
        chi_square_quantile(_REWEIGHTED_SHARE, dimensions),
    )
    with workspace(points.sparkSession) as stage:
        group_moments = _aggregate_shell_moments(
            points.withColumn("shell", lit(0)), ["group"], dimensions
        )
        initial_estimates = _apply_solver(
            group_moments, f"array<{_ESTIMATE_SCHEMA}>", solver.starts
        )
        estimates = stage(
            group_moments.select("group", initial_estimates.alias("starts"))
        )
        estimates = estimates.select(
            "group", posexplode("starts").alias("start", "estimate")
        )
        for _ in range(max_steps):
            bucketed = _assign_distance_shells(
                points, estimates, dimensions
            ).withColumn("before", col("estimate.log_determinant"))
            shells = _aggregate_shell_moments(
                bucketed, ["group", "start", "before"], dimensions
            )
            next_estimate = _apply_solver(shells, _ESTIMATE_SCHEMA, solver.concentrated)
            estimates = stage(
                shells.withColumn("estimate", next_estimate).drop("shells")
            )
            if estimates.filter(
                F.abs(col("before") - col("estimate.log_determinant"))
                > _MIN_IMPROVEMENT
            ).isEmpty():
                break
        best_estimate = min_by(
            "estimate", struct("estimate.log_determinant", "start")
        ).alias("estimate")
        bucketed = _assign_distance_shells(
            points, stage(estimates.groupBy("group").agg(best_estimate)), dimensions
        )
        shells = _aggregate_shell_moments(bucketed, ["group"], dimensions)
        return materialize(
            shells.select(
                "group",
                _apply_solver(shells, _ESTIMATE_SCHEMA, solver.reweighted).alias(
                    "estimate"
                ),
            )
        )


def _assign_distance_shells(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    distance = squared_mahalanobis_distance(col("point"), col("estimate"), dimensions)
    return points.join(estimates, "group").withColumn(
        "shell", floor(log2(1 + distance) * _SHELLS_PER_DOUBLING)
    )


def _aggregate_shell_moments(
    bucketed: DataFrame, keys: list[str], dimensions: int
) -> DataFrame:
    """Collect each key's ``shells``, nearest first. Each holds its index, count, sums and upper-triangular products."""
    point = col("point")
    products = (
        point[row] * point[axis]
        for row in range(dimensions)
        for axis in range(row, dimensions)
    )
    moments = map(
        F.sum, [lit(1.0), *(point[axis] for axis in range(dimensions)), *products]
    )
    shells = bucketed.groupBy(*keys, "shell").agg(
        array(col("shell").cast("double"), *moments).alias("moments")
    )
    return shells.groupBy(*keys).agg(
        sort_array(collect_list("moments")).alias("shells")
    )


def _apply_solver(
    df: DataFrame, return_type: str, solve: Callable[[np.ndarray, np.ndarray], object]
) -> Column:
    def solve_batch(batch: pa.ListArray) -> pa.Array:
        matrices = (
            shells.values.flatten().to_numpy().reshape(len(shells), -1)
            for shells in batch
        )
        return pa.array([solve(matrix[:, 0], matrix[:, 1:]) for matrix in matrices])

    return make_batch_udf(df.sparkSession, return_type, lambda: solve_batch)("shells")


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``fraction``."""
    return fraction / (
        1 - chi_square_sf(chi_square_quantile(fraction, dimensions), dimensions + 2)
    )


@dataclass(frozen=True)
class _Solver:
    """Computes estimates from the shell indices and moments of a single group."""

    dimensions: int
    ridge: np.ndarray
    support: float
    widening: dict[float, float]
    inlier_distance: float

    def starts(self, _: np.ndarray, moments: np.ndarray) -> list[dict]:
        return [self._estimate(moments.sum(axis=0), scale) for scale in (1, 0)]

    def concentrated(self, _: np.ndarray, moments: np.ndarray) -> dict:
        counts = moments[:, 0]
        support_size = max(
            np.ceil(self.support * counts.sum()), min(counts.sum(), self.dimensions + 1)
        )
        weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
        return self._estimate(weights @ moments, self.widening[self.support])

    def reweighted(self, shells: np.ndarray, moments: np.ndarray) -> dict:
        is_inlier = shells <= max(
            np.log2(1 + self.inlier_distance) * _SHELLS_PER_DOUBLING, shells[0]
        )
        return self._estimate(is_inlier @ moments, self.widening[_REWEIGHTED_SHARE])

    def _estimate(self, moments: np.ndarray, scale: float) -> dict:
        centre, products = np.split(moments[1:] / moments[0], [self.dimensions])
        second_moments = np.empty_like(self.ridge)
        upper_indices = np.triu_indices(self.dimensions)
        second_moments[upper_indices] = second_moments.T[upper_indices] = products
        cholesky_factor = np.linalg.cholesky(
            scale * (second_moments - np.outer(centre, centre)) + self.ridge
        )
        return {
            "centre": centre,
            "whitening": np.linalg.inv(cholesky_factor).ravel(),
            "log_determinant": 2 * np.log(cholesky_factor.diagonal()).sum(),
        }
