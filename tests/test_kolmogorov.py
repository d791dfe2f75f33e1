import math
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest

from loanloom.frames import create_small_dataframe
from loanloom.functions.kolmogorov import ks_p_value
from tests.support import collect_column


def compute_p_values(spark, cases):
    indexed_cases = [(index, *case) for index, case in enumerate(cases)]
    df = create_small_dataframe(
        spark, indexed_cases, "place int, ks double, n long, m long"
    )
    return collect_column(df.withColumn("p", ks_p_value("ks", "n", "m")), "p")


def two_sample_tail(gap: int, n: int, m: int) -> float:
    """Return the fraction of lattice paths that reach ``|i * m - j * n| >= gap``, using exact integer counts."""
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (
                path_counts[j] + (path_counts[j - 1] if j else 0)
                if abs(i * m - j * n) < gap
                else 0
            )
    return float(1 - Fraction(path_counts[m], math.comb(n + m, n)))


def one_sample_tail(ks: float, size: int) -> float:
    """Compute the one-sample KS tail probability by propagating a Poisson process between the band's breakpoints."""
    steps = np.arange(size + 1) / size
    breakpoints = np.unique(np.concatenate([steps - ks, steps + ks]).clip(0, 1))
    counts = np.arange(size + 1)
    probs = (counts == 0).astype(float)
    for start, end in zip(breakpoints, breakpoints[1:]):
        rate = size * (end - start)
        poisson_pmf = np.cumprod(np.append(math.exp(-rate), rate / np.arange(1, 25)))
        midpoint = (start + end) / 2
        in_band = (steps > midpoint - ks) & (steps < midpoint + ks)
        probs = np.convolve(probs * in_band, poisson_pmf)[: size + 1] * in_band
    return 1 - probs[size] / math.exp(
        size * math.log(size) - size - math.lgamma(size + 1)
    )


def test_small_samples_match_exact_permutation_test(spark):
    cases, expected = [], []
    for n, m in [(1, 1), (3, 3), (1, 6), (7, 4), (6, 9)]:
        gaps = [
            max(
                map(
                    abs,
                    accumulate(
                        m if index in first_sample_indices else -n
                        for index in range(n + m)
                    ),
                )
            )
            for first_sample_indices in combinations(range(n + m), n)
        ]
        for gap in set(gaps):
            cases.append((gap / (n * m), n, m))
            expected.append(sum(other >= gap for other in gaps) / len(gaps))
    assert compute_p_values(spark, cases) == pytest.approx(expected, abs=1e-12)


def test_larger_samples_match_exact_path_counts(spark):
    cases = [(gap, 400, 310) for gap in (4_000, 9_000, 15_000, 30_000, 45_000)] + [
        (70_000, 30, 10_000)
    ]
    expected = [two_sample_tail(*case) for case in cases]
    assert compute_p_values(
        spark, [(gap / (n * m), n, m) for gap, n, m in cases]
    ) == pytest.approx(expected, abs=1e-9)


def test_samples_at_exact_size_limit_match_reflection_formula(spark):
    size, gaps = 10_000, (60, 192, 400, 590)
    terms = [
        [(-1) ** (k + 1) * math.comb(2 * size, size - k * gap) for k in range(1, 16)]
        for gap in gaps
    ]
    expected = [
        float(Fraction(2 * sum(series), math.comb(2 * size, size))) for series in terms
    ]
    assert compute_p_values(
        spark, [(gap / size, size, size) for gap in gaps]
    ) == pytest.approx(expected, abs=1e-9)


def test_samples_above_exact_size_limit_use_one_sample_distribution(spark):
    sizes = {
        (10_001, 1): 1,
        (20_000, 30): 30,
        (20_000, 1_000): 952,
        (20_000, 2_300): 2_063,
        (20_000, 12_000): 7_500,
    }
    cases = [
        (min(z / math.sqrt(size), 1), *pair)
        for pair, size in sizes.items()
        for z in (0.3, 0.8, 1.36, 2.2)
    ]
    expected = [one_sample_tail(ks, sizes[n, m]) for ks, n, m in cases]
    assert compute_p_values(spark, cases) == pytest.approx(expected, abs=1e-7)


def test_known_values(spark):
    cases = [
        (0.0, 50, 50),
        (0.2417, 10**9, 30),
        (1.3581 / math.sqrt(10**11), 2 * 10**11, 2 * 10**11),
        (1.0, 99, 99),
    ]
    assert compute_p_values(spark, cases) == pytest.approx([1, 0.05, 0.05, 0], abs=1e-4)
    assert compute_p_values(spark, [(None, 5, 0)]) == [None]
