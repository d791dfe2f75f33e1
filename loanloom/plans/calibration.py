"""Calibrate a saved model's predicted probabilities to match observed default rates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_dataframe
from loanloom.operators.calibration import fit_calibration
from loanloom.operators.cleaning import fill_categories
from loanloom.operators.scoring import Scorer
from loanloom.plans.feature_store import join_history_if_needed
from loanloom.schema import APPLICANT_ID, LABEL, LABELLED_APPLICATIONS, PROBABILITY
from loanloom.sources.extracts import read_table
from loanloom.sources.model_store import load_model, save_model
from loanloom.sources.storage import materialize, overwrite_table, repartition_if_needed

logger = logging.getLogger(__name__)

_CALIBRATION_SCHEMA = "model_version string, intercept double, slope double"


def calibrate_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    calibration_dir: str,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Calibrate a model on the labelled applicants and return their raw and calibrated probabilities.

    Writes the ``calibration`` table (intercept, slope and model version) and the calibrated model to
    ``calibration_dir``, which can then be used as any job's ``model_dir``. If no best fit exists, e.g. with
    single-class labels, the model is saved unchanged under its original version.
    """
    model = load_model(spark, model_dir)
    applications_df = fill_categories(
        repartition_if_needed(read_table(spark, input_dir, LABELLED_APPLICATIONS))
    )
    applications_df = join_history_if_needed(model.manifest, applications_df, store_dir)
    scored_df = materialize(
        Scorer(spark, model)
        .score(applications_df)
        .select(APPLICANT_ID, LABEL, "log_odds", PROBABILITY)
    )
    calibration = fit_calibration(scored_df)
    calibration_df = create_small_dataframe(
        spark, [(model.manifest.version, *calibration)], _CALIBRATION_SCHEMA
    )
    overwrite_table(calibration_df, f"{calibration_dir}/calibration.parquet")
    if calibration.slope is None:
        logger.warning(
            "no calibration exists for model %s, so it stays as it is",
            model.manifest.version,
        )
    save_model(
        spark,
        model if calibration.slope is None else calibration.apply_to(model),
        None,
        calibration_dir,
    )
    return scored_df.withColumns(calibration.columns()).drop(LABEL, "log_odds")
