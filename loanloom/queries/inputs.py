"""Shared helpers for loading and preparing query inputs from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.cleaning import fill_categories
from loanloom.operators.enrichment import attach_history, enrich_applicants
from loanloom.operators.requests import (
    PROVIDED_HISTORY_FIELD,
    check_requests,
    get_valid_requests,
)
from loanloom.operators.scoring import Scorer
from loanloom.plans.feature_store import build_feature_store, read_feature_store
from loanloom.plans.training import train_model
from loanloom.plans.training_table import build_training_table
from loanloom.schema import (
    APPLICANT_HISTORY_TABLES,
    LABELLED_APPLICATIONS,
    UNLABELLED_APPLICATIONS,
    REQUESTS,
    Table,
)
from loanloom.session import new_scratch_dir, get_shared_dir
from loanloom.sources.extracts import read_table
from loanloom.sources.model_store import has_trained_model, load_model
from loanloom.sources.storage import fingerprint_dir, repartition_if_needed

APPLICATION_ONLY = "application"
WITH_HISTORY = "with_history"


def load_deployed_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer(spark, load_model(spark, data_dir))


def prepare_scoring_input(scorer: Scorer, df: DataFrame, data_dir: str) -> DataFrame:
    """Enrich applicants or validated requests with credit history from ``data_dir`` if the model uses it."""
    if not scorer.manifest.reads_history:
        return df
    store_df = read_feature_store(
        df.sparkSession, build_temp_feature_store(df.sparkSession, data_dir)
    )
    return (
        attach_history(df, store_df)
        if PROVIDED_HISTORY_FIELD in df.columns
        else enrich_applicants(df, store_df)
    )


def read_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled applicants, filling missing categorical values with ``Unknown``."""
    return fill_categories(
        repartition_if_needed(read_table(spark, data_dir, LABELLED_APPLICATIONS))
    )


def read_unlabelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applicants to be scored, filling missing categorical values with ``Unknown``."""
    return fill_categories(
        repartition_if_needed(read_table(spark, data_dir, UNLABELLED_APPLICATIONS))
    )


def read_and_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with their parsed fields and the names of any fields that failed validation."""
    return check_requests(repartition_if_needed(read_table(spark, data_dir, REQUESTS)))


def read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that pass validation, parsed into typed columns."""
    return get_valid_requests(read_and_validate_requests(spark, data_dir))


def build_temp_training_table(spark: SparkSession, data_dir: str) -> str:
    """Build the training table in a scratch directory, and return its path."""
    table_dir = new_scratch_dir(spark, "training")
    build_training_table(spark, data_dir, table_dir)
    return table_dir


def build_temp_feature_store(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Table] = APPLICANT_HISTORY_TABLES,
) -> str:
    """Build a feature store in a scratch directory. Bureau balances are excluded by default, as no model uses them."""
    store_dir = new_scratch_dir(spark, "feature-store")
    build_feature_store(spark, data_dir, store_dir, sources)
    return store_dir


def get_model_dir(spark: SparkSession, data_dir: str, feature_set: str) -> str:
    """Return this Spark application's model path, keyed by feature set and the current fingerprint of ``data_dir``."""
    return f"{get_shared_dir(spark)}/model-{feature_set}-{fingerprint_dir(spark, data_dir)}"


def prepare_history_model_dirs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Build a new feature store and train the history model if none exists. Returns ``(model_dir, store_dir)``."""
    model_dir = get_model_dir(spark, data_dir, WITH_HISTORY)
    store_dir = build_temp_feature_store(spark, data_dir)
    if not has_trained_model(spark, model_dir):
        train_model(
            spark,
            build_temp_training_table(spark, data_dir),
            model_dir,
            store_dir=store_dir,
        )
    return model_dir, store_dir
