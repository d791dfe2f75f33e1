"""Convert model output to applicant-facing results: probability, risk score, decision and reason codes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, get, struct, transform, when

from loanloom.functions.values import name_at, round_half_even

APPROVE = "APPROVE"
REVIEW = "REVIEW"
REJECT = "REJECT"

# Risk scores range from 300 (default probability of 1) to 850.
MIN_SCORE = 300
SCORE_RANGE = 550

MAX_REASON_CODES = 5


@dataclass(frozen=True)
class DecisionPolicy:
    """Probability-of-default thresholds for reviewing and rejecting an application."""

    review_from: float = 0.10
    reject_from: float = 0.25

    def __post_init__(self) -> None:
        if not 0 <= self.review_from <= self.reject_from <= 1:
            raise ValueError(f"thresholds must rise from 0 to 1: {self}")

    def decide(self, probability: Column) -> Column:
        """Map an unrounded probability to a decision. A value equal to a threshold gets the stricter decision."""
        return (
            when(probability < self.review_from, APPROVE)
            .when(probability < self.reject_from, REVIEW)
            .when(probability.isNotNull(), REJECT)
        )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def risk_score(probability: Column) -> Column:
    """Scale a probability to a risk score, rounded down. Higher scores mean lower risk."""
    return floor(MIN_SCORE + (1 - probability) * SCORE_RANGE).cast("int")


def top_reasons(
    impacts: Column,
    ranking: Column,
    feature_names: Sequence[str],
    top_k: int = MAX_REASON_CODES,
) -> Column:
    """Return the top-ranked features as ``(feature, impact)`` structs. Impacts are signed and rounded."""
    return transform(
        F.slice(ranking, 1, top_k),
        lambda index: struct(
            name_at(feature_names, index).alias("feature"),
            round_half_even(get(impacts, index)).alias("impact"),
        ),
    )
