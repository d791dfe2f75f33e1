"""Detect and impute missing values in application data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from loanloom.functions.values import flag, number, text
from loanloom.operators.ordering import compute_exact_medians
from loanloom.schema import (
    CATEGORICAL_FIELDS,
    NOT_EMPLOYED_SENTINEL,
    NOT_EMPLOYED_FLAG,
    NUMERIC_FIELDS,
    UNKNOWN_LEVEL,
)

Medians = dict[str, float | None]


def clean_numeric(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and the not-employed sentinel in days_employed with null."""
    value = number(col(column).cast("double"))
    return (
        when(value != NOT_EMPLOYED_SENTINEL, value)
        if column == "days_employed"
        else value
    )


def not_employed_flag() -> Column:
    """Return 1 where days_employed equals the not-employed sentinel and 0 otherwise, including when it is missing."""
    return flag(col("days_employed") == NOT_EMPLOYED_SENTINEL)


def count_missing_numerics(columns: Sequence[str] = NUMERIC_FIELDS) -> Column:
    """Count the numeric values in each row that need imputation."""
    return sum(flag(clean_numeric(column).isNull()) for column in columns)


def fit_medians(df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> Medians:
    """Compute the exact median of each column's non-missing values, or None if there are none."""
    return dict(
        zip(
            columns,
            compute_exact_medians(df, [clean_numeric(column) for column in columns]),
        )
    )


def fill_numerics(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    return df.withColumns(
        {
            column: coalesce(clean_numeric(column), lit(value))
            for column, value in fill_values.items()
        }
    )


def fill_categories(
    applications: DataFrame, columns: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Replace nulls, empty strings and missing-value markers with ``Unknown``. Other values are unchanged."""
    return applications.withColumns(
        {
            column: coalesce(text(col(column).cast("string")), lit(UNKNOWN_LEVEL))
            for column in columns
        }
    )


def clean_applications(
    applications: DataFrame, medians: Medians | None = None
) -> DataFrame:
    """Flag the not-employed sentinel and impute all missing values. No rows are dropped, and outliers are kept.

    ``medians`` are computed from the input by default. Pass the training medians to clean held-out data.
    """
    fill_values = fit_medians(applications) if medians is None else medians
    return fill_categories(
        fill_numerics(
            applications.withColumn(NOT_EMPLOYED_FLAG, not_employed_flag()), fill_values
        )
    )
