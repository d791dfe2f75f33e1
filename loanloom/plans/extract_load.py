"""Convert CSV extracts to Parquet once so downstream jobs benefit from column pruning."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.schema import (
    HISTORY_TABLES,
    LABELLED_APPLICATIONS,
    UNLABELLED_APPLICATIONS,
    Table,
)
from loanloom.sources.extracts import read_available_tables, read_extract
from loanloom.sources.storage import overwrite_table


def load_extract(
    spark: SparkSession, csv_path: str, table: Table, parquet_path: str
) -> DataFrame:
    """Overwrite the Parquet table with the extract's declared, typed columns and return the written table."""
    return overwrite_table(
        read_extract(spark, csv_path, table, is_csv=True), parquet_path
    )


def load_extracts(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, int]:
    """Write every available application and history extract as typed Parquet and return row counts by table."""
    extracts = read_available_tables(
        spark,
        input_dir,
        (LABELLED_APPLICATIONS, UNLABELLED_APPLICATIONS, *HISTORY_TABLES),
    )
    return {
        name: overwrite_table(df, f"{output_dir}/{name}.parquet").count()
        for name, df in extracts.items()
    }
