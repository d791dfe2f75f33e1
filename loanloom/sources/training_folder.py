"""Read and write a training directory: the cleaned ``training_table`` and its ``feature_manifest``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_dataframe
from loanloom.model import collect_features
from loanloom.sources.storage import overwrite_table

_MANIFEST_SCHEMA = "position int, feature string, role string, median_value double"


class FeatureList(NamedTuple):
    """The training table's numeric columns (with medians), categorical columns and label, in order."""

    medians: dict[str, float | None]
    categories: tuple[str, ...]
    label: str


def save_training_table(
    cleaned_df: DataFrame, features: FeatureList, table_dir: str
) -> DataFrame:
    """Overwrite the training table and its manifest, and return the saved table."""
    entries = [
        (column, "numeric", median) for column, median in features.medians.items()
    ]
    entries += [(column, "category", None) for column in features.categories] + [
        (features.label, "label", None)
    ]
    rows = [
        (position, column.upper(), role, median)
        for position, (column, role, median) in enumerate(entries)
    ]
    saved_df = overwrite_table(cleaned_df, f"{table_dir}/training_table.parquet")
    manifest_df = create_small_dataframe(
        cleaned_df.sparkSession, rows, _MANIFEST_SCHEMA
    ).coalesce(1)
    overwrite_table(manifest_df, f"{table_dir}/feature_manifest.parquet")
    return saved_df


def read_training_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/training_table.parquet")


def load_feature_list(spark: SparkSession, table_dir: str) -> FeatureList:
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{table_dir}/feature_manifest.parquet"
    )
    features_by_role: dict[str, dict[str, float | None]] = {
        "numeric": {},
        "category": {},
        "label": {},
    }
    for row in sorted(collect_features(manifest_df)):
        features_by_role[row.role][row.feature.lower()] = row.median_value
    (label,) = features_by_role["label"]
    return FeatureList(
        features_by_role["numeric"], tuple(features_by_role["category"]), label
    )


def load_medians(spark: SparkSession, path: str) -> dict[str, float]:
    """Load medians keyed by column name from a table with ``feature`` and ``median_value``, skipping nulls."""
    medians_df = spark.read.parquet(path).select("feature", "median_value").dropna()
    return {feature.lower(): median for feature, median in collect_features(medians_df)}


def load_levels(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """Load each categorical column's levels from a saved vocabulary, in feature order."""
    vocabulary_df = spark.read.parquet(path).select(
        "feature_position", "category", "category_level"
    )
    levels_by_column: dict[str, list[str]] = {}
    for _, category, level in sorted(collect_features(vocabulary_df)):
        levels_by_column.setdefault(category.lower(), []).append(level)
    return {column: tuple(levels) for column, levels in levels_by_column.items()}
