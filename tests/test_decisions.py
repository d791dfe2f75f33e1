from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from loanloom.frames import create_small_dataframe
from loanloom.functions.decisions import DecisionPolicy, risk_score
from loanloom.functions.values import utc_date, utc_month
from loanloom.model import FeatureManifest, Model, Node
from loanloom.operators.scoring import Scorer
from tests.support import session_settings


def apply_to_literals(spark, function, values):
    return list(
        spark.range(1).select([function(lit(value)) for value in values]).first()
    )


def test_probability_at_threshold_gets_stricter_decision(spark):
    decisions = apply_to_literals(
        spark, DecisionPolicy().decide, [0.099996, 0.10, 0.249999, 0.25, None]
    )
    assert decisions == ["APPROVE", "REVIEW", "REVIEW", "REJECT", None]


def test_thresholds_must_be_ascending():
    with pytest.raises(ValueError):
        DecisionPolicy(review_from=0.3, reject_from=0.2)


def test_risk_score_is_truncated(spark):
    assert apply_to_literals(spark, risk_score, [0.0, 0.084, 1.0]) == [850, 803, 300]


@pytest.mark.parametrize(
    "impacts, expected",
    [
        (
            [0.1, -0.5, 0.5, 0.0, 0.2, -0.3],
            [("B", -0.5), ("C", 0.5), ("F", -0.3), ("E", 0.2), ("A", 0.1)],
        ),
        ([0.0, -0.0, 0.0, 0.00001, 0.00002, 0.0], [(name, 0.0) for name in "EDABC"]),
    ],
)
def test_reasons_are_ranked_before_rounding_with_ties_broken_by_position(
    spark, impacts, expected
):
    def make_stump(feature: str, impact: float) -> tuple[Node, ...]:
        leaves = (
            Node(None, None, None, None, value, 1.0) for value in (impact, -impact)
        )
        return Node(feature, 1.0, 1, 2, None, 2.0), *leaves

    model = Model(
        FeatureManifest("v", dict.fromkeys("abcdef", 0.0), {}),
        tuple(map(make_stump, "ABCDEF", impacts)),
    )
    assert Scorer(spark, model).answer(spark.range(1)).first().top_reasons == expected


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        (datetime(2026, 3, 1, 0, 30, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates = (
            create_small_dataframe(spark, timestamps, "at timestamp")
            .select(utc_date("at"), utc_month("at"))
            .collect()
        )
    assert dates == [
        (date(2026, 3, 1), date(2026, 3, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]
