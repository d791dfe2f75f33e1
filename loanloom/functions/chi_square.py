"""Scalar functions for the chi-square distribution."""

import math

# Terms this many standard deviations from the largest term are negligible in double precision.
_MAX_STD_DEVS = 40


def chi_square_sf(statistic: float, dof: int) -> float:
    """Return P(X > ``statistic``) as a finite sum of Poisson terms, or 1 for zero degrees of freedom."""
    if dof == 0 or statistic <= 0:
        return 1.0
    mean, offset = statistic / 2, dof % 2 / 2
    radius = _MAX_STD_DEVS * (math.sqrt(mean) + 1)
    powers = (
        k + offset
        for k in range(max(0, int(mean - radius)), min(dof // 2, int(mean + radius)))
    )
    poisson_sum = math.fsum(
        math.exp(power * math.log(mean) - mean - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, poisson_sum + (math.erfc(math.sqrt(mean)) if offset else 0.0))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse CDF at ``probability``, computed by bisection."""
    low = 0.0
    high = dof + 2 * _MAX_STD_DEVS * (math.sqrt(dof) + 1)
    while high - low > 1e-10 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if 1 - chi_square_sf(mid, dof) < probability else (low, mid)
        )
    return high
