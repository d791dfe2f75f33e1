"""End-to-end pipeline from raw extracts to request scoring and drift detection."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from loanloom.operators.boosting import Boosting
from loanloom.plans.drift import check_drift
from loanloom.plans.feature_store import build_feature_store
from loanloom.plans.scoring import LOG, score_requests
from loanloom.plans.training import train_model
from loanloom.plans.training_table import build_training_table
from loanloom.schema import REQUESTS
from loanloom.sources.extracts import resolve_table_path

# Each stage writes to ``<output_dir>/<stage>``.
STAGES = ("feature_store", "training", "model", "scoring", "drift_report")


def run_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    stages: Collection[str] = STAGES,
    settings: Boosting = Boosting(),
) -> None:
    """Run the selected stages in order. They share data only through storage, so each can be rerun independently."""
    unknown_stages = sorted(set(stages) - set(STAGES))
    if unknown_stages:
        raise ValueError(
            f"unknown stage(s) {', '.join(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    store_dir, table_dir, model_dir, scoring_dir, report_dir = (
        f"{output_dir}/{stage}" for stage in STAGES
    )
    if "feature_store" in stages:
        build_feature_store(spark, input_dir, store_dir)
    if "training" in stages:
        build_training_table(spark, input_dir, table_dir)
    if "model" in stages:
        train_model(spark, table_dir, model_dir, settings=settings)
    if "scoring" in stages:
        score_requests(
            spark,
            resolve_table_path(spark, input_dir, REQUESTS),
            model_dir,
            scoring_dir,
            log_once=True,
        )
    if "drift_report" in stages:
        check_drift(spark, table_dir, f"{scoring_dir}/{LOG}", report_dir)
