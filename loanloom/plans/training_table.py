"""Build the training table, imputation medians and category vocabulary from the labelled applications."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from loanloom.operators.cleaning import (
    clean_applications,
    fill_categories,
    fit_medians,
    not_employed_flag,
)
from loanloom.operators.encoding import MODEL_NUMERICS, vocabulary
from loanloom.operators.profiling import profile_columns
from loanloom.schema import (
    CATEGORICAL_FIELDS,
    LABEL,
    LABELLED_APPLICATIONS,
    NOT_EMPLOYED_FLAG,
    NUMERIC_FIELDS,
)
from loanloom.sources.extracts import read_table
from loanloom.sources.storage import overwrite_table
from loanloom.sources.training_folder import FeatureList, save_training_table

logger = logging.getLogger(__name__)


class TrainingTableReport(NamedTuple):
    rows: int
    default_rate: float | None


def build_training_table(
    spark: SparkSession, input_dir: str, table_dir: str
) -> TrainingTableReport:
    """Clean the labelled applications and overwrite the training table and its feature manifest."""
    applications_df = read_table(spark, input_dir, LABELLED_APPLICATIONS, reused=True)
    medians = fit_medians(
        applications_df.withColumn(NOT_EMPLOYED_FLAG, not_employed_flag()),
        MODEL_NUMERICS,
    )
    cleaned_df = clean_applications(
        applications_df, {column: medians[column] for column in NUMERIC_FIELDS}
    )
    training_df = save_training_table(
        cleaned_df, FeatureList(medians, CATEGORICAL_FIELDS, LABEL), table_dir
    )
    report = TrainingTableReport(*training_df.agg(count("*"), avg(LABEL)).first())
    logger.info("%s holds %d applicants with a default rate of %s", table_dir, *report)
    return report


def save_medians(spark: SparkSession, input_dir: str, medians_dir: str) -> DataFrame:
    """Fit and save the medians for imputing numeric fields. ``score_applicants`` can load the returned table."""
    profile_df = profile_columns(
        read_table(spark, input_dir, LABELLED_APPLICATIONS, reused=True), NUMERIC_FIELDS
    )
    return overwrite_table(
        profile_df.select("feature", "n_values", "n_missing", "median_value"),
        medians_dir,
    )


def save_vocabulary(
    spark: SparkSession, input_dir: str, vocabulary_dir: str
) -> DataFrame:
    """Fit and save the levels of each categorical feature. ``train_model`` can load the returned table."""
    applications_df = fill_categories(
        read_table(spark, input_dir, LABELLED_APPLICATIONS)
    )
    return overwrite_table(vocabulary(applications_df), vocabulary_dir)
