"""Data profiling: column completeness, value ranges and referential integrity of the history tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from loanloom.frames import union_all
from loanloom.operators.cleaning import fit_medians, clean_numeric
from loanloom.schema import APPLICANT_ID, LABEL


def build_summary(applications_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return one row with the labelled applicant count, default rate, and feature store applicant and feature counts."""
    combined_df = union_all(
        [applications_df.select(LABEL), store_df.select(APPLICANT_ID)]
    )
    return combined_df.agg(
        count(LABEL).alias("training_rows"),
        avg(LABEL).alias("default_rate"),
        count(APPLICANT_ID).alias("store_applicants"),
        lit(len(store_df.columns) - 1).alias("store_features"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, missing count, min, exact median, mean and max of each numeric column.

    Scans ``df`` multiple times.
    """
    medians = fit_medians(df, columns)

    def build_profile(column: str) -> Column:
        value = clean_numeric(column)
        return struct(
            lit(column.upper()).alias("feature"),
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            lit(medians[column]).cast("double").alias("median_value"),
            avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )


def audit_foreign_keys(
    history_tables: Mapping[str, DataFrame], foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Count total rows, null-key rows, orphans (key not in ``parent_df``) and duplicates per history table.

    Rows are pre-aggregated by ``foreign_key``, so a hot key contributes only one row per table to the join.
    """
    key_counts_df = union_all(
        df.groupBy(foreign_key).agg(
            count("*").alias("n_rows"), lit(source).alias("source_table")
        )
        for source, df in history_tables.items()
    )
    distinct_count_dfs = [
        df.distinct().agg(
            count("*").alias("n_different"), lit(source).alias("source_table")
        )
        for source, df in history_tables.items()
    ]
    parent_keys_df = (
        parent_df.select(foreign_key).distinct().withColumn("is_known", lit(True))
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))

    n_rows = count_rows_where(lit(True))
    return (
        union_all(
            [
                key_counts_df.join(parent_keys_df, foreign_key, "left"),
                *distinct_count_dfs,
            ]
        )
        .groupBy("source_table")
        .agg(
            n_rows.alias("n_rows"),
            count_rows_where(col(foreign_key).isNull()).alias("n_null_link"),
            count_rows_where(
                col(foreign_key).isNotNull() & col("is_known").isNull()
            ).alias("n_unmatched"),
            (n_rows - F.sum("n_different")).alias("n_repeats"),
        )
    )
