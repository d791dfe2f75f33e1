"""Queries that prepare model training data from raw labelled applications."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.cleaning import clean_applications
from loanloom.operators.encoding import MODEL_NUMERICS, assemble_features, fit_levels
from loanloom.operators.sketches import estimate_medians
from loanloom.operators.splitting import class_weights, with_split
from loanloom.plans.training_table import save_medians, save_vocabulary
from loanloom.queries.inputs import build_temp_training_table
from loanloom.schema import APPLICANT_ID, LABEL, LABELLED_APPLICATIONS, NUMERIC_FIELDS
from loanloom.session import new_scratch_dir
from loanloom.sources.extracts import read_table
from loanloom.sources.training_folder import read_training_table


def training_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled applications, save them with their manifest, and return the saved table."""
    return read_training_table(spark, build_temp_training_table(spark, data_dir))


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the exact medians used to impute missing numeric values."""
    return save_medians(spark, data_dir, new_scratch_dir(spark, "medians"))


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in a single pass with bounded memory."""
    return estimate_medians(
        read_table(spark, data_dir, LABELLED_APPLICATIONS), NUMERIC_FIELDS
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the sorted levels of each categorical column, with their feature names and positions."""
    return save_vocabulary(spark, data_dir, new_scratch_dir(spark, "vocabulary"))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled applicant's cleaned numeric and one-hot encoded features into a vector."""
    cleaned_df = clean_applications(
        read_table(spark, data_dir, LABELLED_APPLICATIONS, reused=True)
    )
    return cleaned_df.select(
        APPLICANT_ID,
        LABEL,
        assemble_features(MODEL_NUMERICS, fit_levels(cleaned_df)).alias("features"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applicants 80/20 into training and validation sets with the same default rate."""
    return with_split(
        read_table(spark, data_dir, LABELLED_APPLICATIONS, reused=True).select(
            APPLICANT_ID, LABEL
        )
    )


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance defaulters (the minority class) against all other training rows."""
    return class_weights(read_table(spark, data_dir, LABELLED_APPLICATIONS))
