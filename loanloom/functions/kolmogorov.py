"""P-values for the two-sample Kolmogorov-Smirnov test, evaluated once per tested feature."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The exact two-sample distribution is used when neither sample exceeds this size.
EXACT_SAMPLE_SIZE = 10_000

# Above this effective sample size, the series matches the matrix method to about eight decimal places.
_MATRIX_SAMPLE_SIZE = 2_000

# The p-value is below 1e-15 once effective_n * ks^2 reaches this cutoff.
_TAIL_CUTOFF = 18


def ks_p_value(
    ks: Column | str, n_first: Column | str, n_second: Column | str
) -> Column:
    """Return P(D >= ``ks``) for two samples of the given sizes drawn from the same continuous distribution."""

    @arrow_udf("double")
    def compute_p_values(
        statistics: pa.Array, first_sizes: pa.Array, second_sizes: pa.Array
    ) -> pa.Array:
        rows = zip(
            statistics.to_pylist(), first_sizes.to_pylist(), second_sizes.to_pylist()
        )
        return pa.array(
            [
                _p_value(statistic, n, m) if n and m else None
                for statistic, n, m in rows
            ],
            pa.float64(),
        )

    return compute_p_values(ks, n_first, n_second)


def _p_value(ks: float, n: int, m: int) -> float:
    effective_n = n * m / (n + m)
    if ks == 0:
        return 1.0
    if effective_n * ks * ks >= _TAIL_CUTOFF:
        return 0.0
    if max(n, m) <= EXACT_SAMPLE_SIZE:
        cdf = _two_sample_exact_cdf(ks, min(n, m), max(n, m))
    elif effective_n <= _MATRIX_SAMPLE_SIZE:
        cdf = _one_sample_cdf_by_matrix(ks, round(effective_n))
    else:
        cdf = _one_sample_cdf_by_series(ks, round(effective_n))
    return min(1.0, max(0.0, 1.0 - cdf))


def _two_sample_exact_cdf(ks: float, n_small: int, n_large: int) -> float:
    """Compute the exact two-sample P(D < ks) by counting lattice paths (Hodges 1958)."""
    max_distance = round(ks * n_small * n_large) - 1
    paths = np.zeros(n_large + 1)
    paths[0] = 1.0
    log_cdf = (
        math.lgamma(n_small + 1)
        + math.lgamma(n_large + 1)
        - math.lgamma(n_small + n_large + 1)
    )
    for i in range(n_small + 1):
        start = max(0, -((max_distance - i * n_large) // n_small))
        band = paths[start : (i * n_large + max_distance) // n_small + 1]
        band_sum = band.sum()
        if band_sum == 0:
            return 0.0
        band[:] = band.cumsum() / band_sum
        log_cdf += math.log(band_sum)
    return math.exp(log_cdf)


def _one_sample_cdf_by_matrix(ks: float, n: int) -> float:
    """Compute P(D < ks) from the central entry of a matrix power (Marsaglia, Tsang and Wang 2003)."""
    center = math.floor(n * ks)
    h = center + 1 - n * ks
    dim = 2 * center + 1
    counts = np.arange(1, dim + 1)
    jumps = counts[:, None] - counts[None, :] + 1
    transition = (jumps >= 0).astype(float)
    transition[:, 0] -= h**counts
    transition[-1, :] -= h ** counts[::-1]
    transition[-1, 0] += max(0.0, 2 * h - 1) ** dim
    # Scale to Poisson probabilities so the entries stay in [0, 1] for every matrix power.
    poisson_pmf = np.cumprod(np.append(math.exp(-1), 1 / counts))
    transition *= poisson_pmf[jumps.clip(min=0)]
    normalizer = math.exp(n * math.log(n) - n - math.lgamma(n + 1))
    return float(np.linalg.matrix_power(transition, n)[center, center]) / normalizer


def _one_sample_cdf_by_series(ks: float, n: int) -> float:
    """Approximate P(D < ks) with the first four terms of its expansion in 1 / sqrt(n) (Pelz and Good 1976)."""
    z = ks * math.sqrt(n)
    s = z * z
    half_int_squares = (math.pi * (np.arange(32) + 0.5)) ** 2
    int_squares = (math.pi * (np.arange(32) + 1.0)) ** 2

    def theta(squares: np.ndarray, *coefficients: float) -> float:
        return float(np.polyval(coefficients, squares) @ np.exp(-squares / (2 * s)))

    cubic_coeffs = (
        5 - 30 * s,
        212 * s**2 - 60 * s,
        135 * s**2 - 96 * s**3,
        -30 * s**3 - 90 * s**4,
    )
    terms = (
        theta(half_int_squares, 1) / z,
        theta(half_int_squares, 1, -s) / (6 * z**4),
        theta(half_int_squares, 1 - 2 * s, 2 * s**2 - 5 * s, 6 * s**3 + 2 * s**2)
        / (72 * z**7)
        - theta(int_squares, 1, 0) / (36 * z**3),
        theta(half_int_squares, *cubic_coeffs) / (6480 * z**10)
        + theta(int_squares, -1, 3 * s, 0) / (216 * z**6),
    )
    return math.sqrt(2 * math.pi) * sum(
        term / n ** (order / 2) for order, term in enumerate(terms)
    )
