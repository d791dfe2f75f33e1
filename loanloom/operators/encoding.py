"""Categorical vocabularies, one-hot encoding and feature vector assembly."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
)

from loanloom.functions.values import feature_name_at, string_array_literal
from loanloom.model import FeatureManifest, collect_features
from loanloom.operators.cleaning import not_employed_flag, clean_numeric
from loanloom.operators.ordering import unpivot_values, with_rank
from loanloom.schema import (
    CATEGORICAL_FIELDS,
    NOT_EMPLOYED_FLAG,
    NUMERIC_FIELDS,
    UNKNOWN_LEVEL,
)

Levels = dict[str, tuple[str, ...]]

# The numeric features of the application-only model, in vector order.
MODEL_NUMERICS = (*NUMERIC_FIELDS, NOT_EMPLOYED_FLAG)


def vocabulary(
    cleaned: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_FIELDS,
    first_position: int = len(MODEL_NUMERICS),
) -> DataFrame:
    """Return one row per category and level with its feature name and position. Cardinality is not capped."""
    category = feature_name_at(categorical_cols, "position")
    return with_rank(
        unpivot_values(cleaned, categorical_cols).distinct(), ["position", "value"]
    ).select(
        category.alias("category"),
        col("value").alias("category_level"),
        concat_ws("_", category, "value").alias("feature"),
        (col("rank") - 1 + first_position).cast("int").alias("feature_position"),
    )


def fit_levels(
    cleaned: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_FIELDS
) -> Levels:
    """Collect each categorical column's levels in ``vocabulary`` order. No levels are dropped or merged."""
    level_rows = collect_features(unpivot_values(cleaned, categorical_cols).distinct())
    return {
        column: tuple(
            sorted(row.value for row in level_rows if row.position == position)
        )
        for position, column in enumerate(categorical_cols)
    }


def assemble_features(numeric_cols: Sequence[Column | str], levels: Levels) -> Column:
    """Concatenate numeric and one-hot features. Nulls are encoded as ``Unknown`` and unseen levels as all zeros."""
    parts = [array(*numeric_cols).cast("array<double>")]
    for column, known_levels in levels.items():
        level_index = array_position(
            string_array_literal(known_levels),
            coalesce(col(column), lit(UNKNOWN_LEVEL)),
        ).cast("int")
        # Slice the one-hot vector from a zero array with a 1 in the middle. For an unseen level (index 0),
        # the slice starts just after the 1.
        zeros = array_repeat(lit(0.0), len(known_levels))
        parts.append(
            F.slice(
                concat(zeros, lit([1.0]), zeros),
                len(known_levels) + 2 - level_index,
                len(known_levels),
            )
        )
    return concat(*parts)


def feature_vector(
    manifest: FeatureManifest,
    columns: Collection[str],
    *,
    fill_with_medians: bool = False
) -> Column:
    """Build a null-free feature vector for raw or cleaned rows with the given ``columns``.

    Missing numeric values and absent numeric columns are imputed with 0 or the saved training median.
    """

    def impute_numeric(column: str, median: float) -> Column:
        fill_value = lit(median if fill_with_medians else 0.0)
        if column in columns:
            return coalesce(clean_numeric(column), fill_value)
        return (
            not_employed_flag()
            if column == NOT_EMPLOYED_FLAG and "days_employed" in columns
            else fill_value
        )

    return assemble_features(
        [impute_numeric(column, median) for column, median in manifest.medians.items()],
        manifest.levels,
    )


def with_features(
    df: DataFrame, manifest: FeatureManifest, *, fill_with_medians: bool = False
) -> DataFrame:
    """Add ``feature_vector`` as ``features``. Missing categorical columns are treated as ``Unknown``."""
    missing_cols = {
        column: lit(UNKNOWN_LEVEL)
        for column in manifest.levels
        if column not in df.columns
    }
    vector = feature_vector(manifest, df.columns, fill_with_medians=fill_with_medians)
    return (
        df.withColumns(missing_cols).withColumn("features", vector).drop(*missing_cols)
    )
