"""Train the credit default model from a training directory, and report on saved models."""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_dataframe
from loanloom.model import TrainingMetrics
from loanloom.operators.boosting import Boosting
from loanloom.operators.cleaning import fill_categories, fit_medians
from loanloom.operators.enrichment import enrich_applicants
from loanloom.operators.scoring import Scorer
from loanloom.operators.splitting import with_split
from loanloom.operators.training import fit_manifest, train_and_validate
from loanloom.plans.feature_store import read_feature_store, join_history_if_needed
from loanloom.schema import (
    APPLICANT_ID,
    HISTORY_FLAGS,
    LABEL,
    LABELLED_APPLICATIONS,
    MODEL_HISTORY_FEATURES,
    PROBABILITY,
)
from loanloom.sources.extracts import read_table
from loanloom.sources.model_store import load_training_run, save_model
from loanloom.sources.storage import materialize
from loanloom.sources.training_folder import (
    load_feature_list,
    load_levels,
    read_training_table,
)

logger = logging.getLogger(__name__)


def train_model(
    spark: SparkSession,
    table_dir: str,
    model_dir: str,
    *,
    store_dir: str | None = None,
    vocabulary_dir: str | None = None,
    settings: Boosting = Boosting(),
    trained_on: date | None = None,
) -> TrainingMetrics:
    """Fit and evaluate a model, overwriting the one in ``model_dir``. The model version is the training date.

    With ``store_dir``, the model also uses credit history features. With ``vocabulary_dir``, it reuses a saved
    vocabulary so that its features align with those of an earlier model.
    """
    trained_on = trained_on or datetime.now(UTC).date()
    features = load_feature_list(spark, table_dir)
    training_df = read_training_table(spark, table_dir).withColumnRenamed(
        features.label, LABEL
    )
    medians = features.medians
    if store_dir:
        training_df = materialize(
            enrich_applicants(training_df, read_feature_store(spark, store_dir))
        )
        medians = medians | fit_medians(
            training_df, [*MODEL_HISTORY_FEATURES, *HISTORY_FLAGS]
        )
    manifest = fit_manifest(
        training_df, medians, trained_on.isoformat(), features.categories
    )
    if vocabulary_dir:
        manifest = replace(manifest, levels=load_levels(spark, vocabulary_dir))
    model, metrics = train_and_validate(training_df, manifest, trained_on, settings)
    save_model(spark, model, metrics, model_dir)
    logger.info(
        "%s holds a model with validation AUC %s and KS %s",
        model_dir,
        metrics.auc,
        metrics.ks_statistic,
    )
    return metrics


def describe_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return a saved model's version and metrics as one row. Fails if any model artifact is missing."""
    model, metrics = load_training_run(spark, model_dir)
    row = (
        model.manifest.version,
        metrics.auc,
        metrics.ks_statistic,
        metrics.trained_on.isoformat(),
        metrics.n_train,
    )
    schema = "model_version string, auc double, ks_statistic double, trained_on string, n_train bigint"
    return create_small_dataframe(spark, [row], schema)


def audit_predictions(
    spark: SparkSession, input_dir: str, model_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return a saved model's training and validation applicants with their split and predicted probability."""
    model, metrics = load_training_run(spark, model_dir)
    applications_df = fill_categories(
        read_table(spark, input_dir, LABELLED_APPLICATIONS, reused=True)
    )
    split_df = with_split(applications_df, seed=metrics.split_seed)
    scored_df = Scorer(spark, model, fill_with_medians=True).score(
        join_history_if_needed(model.manifest, split_df, store_dir)
    )
    return scored_df.select(APPLICANT_ID, LABEL, "split_name", PROBABILITY)
