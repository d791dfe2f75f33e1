"""Retrain when drift is detected, and promote the candidate only if it outperforms the deployed model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_dataframe
from loanloom.model import ModelError
from loanloom.operators.boosting import Boosting
from loanloom.operators.cleaning import fill_categories
from loanloom.operators.splitting import VALIDATION, with_split
from loanloom.operators.training import evaluate
from loanloom.plans.drift import check_drift
from loanloom.plans.feature_store import join_history_if_needed
from loanloom.plans.training import train_model
from loanloom.schema import APPLICANT_ID, LABELLED_APPLICATIONS, Table
from loanloom.sources.extracts import read_table
from loanloom.sources.model_store import load_model, load_training_run, save_model
from loanloom.sources.storage import materialize, overwrite_table
from loanloom.sources.training_folder import read_training_table

logger = logging.getLogger(__name__)

RETRAINING_RECORD = Table(
    "retraining",
    {
        "flagged_features": "array<string>",
        "retrained": "boolean",
        "n_val": "bigint",
        "deployed_version": "string",
        "deployed_auc": "double",
        "deployed_ks": "double",
        "candidate_version": "string",
        "candidate_auc": "double",
        "candidate_ks": "double",
        "replaced": "boolean",
        "serving_version": "string",
    },
)


def retrain_if_drifted(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    log_dir: str,
    model_dir: str,
    output_dir: str,
    *,
    store_dir: str | None = None,
    promote_to: str | None = None,
    min_gain: float = 0.0,
    fill_with_medians: bool = False,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Retrain if the prediction log shows drift. Returns the saved one-row summary of the run.

    Both models are evaluated under serving conditions: on the raw applications in ``input_dir`` from the candidate's
    validation split, with missing values imputed as zero unless ``fill_with_medians`` is set. If the candidate
    improves AUC by more than ``min_gain``, it is saved to ``promote_to`` if given, or else overwrites ``model_dir``.
    The drift report and the candidate remain in the output directory either way. With ``store_dir``, the candidate
    uses credit history features.
    """
    deployed = load_model(spark, model_dir)
    if deployed.manifest.reads_history and store_dir is None:
        raise ModelError(
            f"the model in {model_dir} reads credit history, so retraining it needs a store_dir"
        )
    drift_result = check_drift(spark, table_dir, log_dir, f"{output_dir}/drift_report")
    record = {
        "flagged_features": drift_result.flagged_features,
        "retrained": bool(drift_result.flagged_features),
        "deployed_version": deployed.manifest.version,
        "replaced": False,
        "serving_version": deployed.manifest.version,
    }
    if drift_result.flagged_features:
        train_model(
            spark,
            table_dir,
            f"{output_dir}/candidate",
            store_dir=store_dir,
            settings=settings,
        )
        candidate, metrics = load_training_run(spark, f"{output_dir}/candidate")
        split_df = with_split(
            read_training_table(spark, table_dir), seed=metrics.split_seed
        )
        applications_df = fill_categories(
            read_table(spark, input_dir, LABELLED_APPLICATIONS)
        )
        validation_df = materialize(
            applications_df.join(
                split_df.filter(split_df.split_name == VALIDATION),
                APPLICANT_ID,
                "left_semi",
            )
        )
        deployed_metrics, candidate_metrics = (
            evaluate(
                model,
                join_history_if_needed(model.manifest, validation_df, store_dir),
                fill_with_medians=fill_with_medians,
            )
            for model in (deployed, candidate)
        )
        record |= {
            "n_val": metrics.n_val,
            "deployed_auc": deployed_metrics.auc,
            "deployed_ks": deployed_metrics.ks_statistic,
            "candidate_version": candidate.manifest.version,
            "candidate_auc": candidate_metrics.auc,
            "candidate_ks": candidate_metrics.ks_statistic,
        }
        if (
            candidate_metrics.auc is not None
            and candidate_metrics.auc > deployed_metrics.auc + min_gain
        ):
            save_model(spark, candidate, metrics, promote_to or model_dir)
            record |= {"replaced": True, "serving_version": candidate.manifest.version}
    logger.info("retraining: %s", record)
    row = [record.get(column) for column in RETRAINING_RECORD.columns]
    return overwrite_table(
        create_small_dataframe(spark, [row], RETRAINING_RECORD.ddl),
        f"{output_dir}/{RETRAINING_RECORD.name}",
    )
