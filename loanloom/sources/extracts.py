"""Readers for input tables delivered as CSV extracts or Parquet.

A table is the file or directory ``<name>.parquet``, ``<name>.csv`` or ``<name>.csv.gz`` in an input
directory. Table and column names are case-insensitive, and columns are resolved by name, never by position.
"""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from loanloom.frames import union_all
from loanloom.functions.values import number, text
from loanloom.schema import Table
from loanloom.session import run_concurrently
from loanloom.sources.csv_text import SourceError, read_csv
from loanloom.sources.storage import list_names, materialize

_CSV_SUFFIXES = (".csv", ".csv.gz")
_SUFFIXES = (".parquet", *_CSV_SUFFIXES)


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the table's path in ``data_dir``."""
    path = _locate(data_dir, list_names(spark, data_dir), table)
    if path is None:
        raise SourceError(f"{data_dir} holds no table named {table.name}")
    return path


def read_table(
    spark: SparkSession, data_dir: str, table: Table, *, reused: bool = False
) -> DataFrame:
    """Read the table's declared columns, cast to their declared types.

    Set ``reused`` when making multiple passes, so that a CSV extract is materialized and parsed only once.
    """
    return read_extract(
        spark, resolve_table_path(spark, data_dir, table), table, reused=reused
    )


def read_available_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    *,
    keep_extra: bool = False,
    reused: Collection[Table] = (),
) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by name. Missing tables are skipped; unreadable ones raise an error."""
    entries = list_names(spark, data_dir)
    readers = {
        table.name: partial(
            read_extract,
            spark,
            path,
            table,
            keep_extra=keep_extra,
            reused=table in reused,
        )
        for table in tables
        if (path := _locate(data_dir, entries, table))
    }
    return dict(zip(readers, run_concurrently(spark, *readers.values())))


def read_extract(
    spark: SparkSession,
    path: str,
    table: Table,
    *,
    is_csv: bool = False,
    keep_extra: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Read a file or directory as CSV if ``is_csv`` is set or it has a CSV extension, otherwise as Parquet.

    Columns that are not in the table's schema are dropped, unless ``keep_extra`` is set.
    """
    is_csv = is_csv or _is_csv(path)

    def apply_schema(raw_df: DataFrame) -> DataFrame:
        source_columns = {name.lower(): name for name in raw_df.columns}
        missing_columns = [name for name in table.columns if name not in source_columns]
        if missing_columns:
            raise SourceError(
                f"{path} lacks the needed column(s) {', '.join(missing_columns)}"
            )
        typed_columns = {}
        for name, data_type in table.columns.items():
            column = col(source_columns[name])
            typed_columns[name] = (
                _parse_cell(column, data_type, f"{table.name}.{name}")
                if is_csv
                else column.cast(data_type)
            )
        if keep_extra:
            return raw_df.withColumns(typed_columns)
        return raw_df.select(
            [column.alias(name) for name, column in typed_columns.items()]
        )

    raw_dfs = read_csv(spark, path) if is_csv else [spark.read.parquet(path)]
    if not raw_dfs:
        raise SourceError(f"{path} is empty; an extract needs at least its header line")
    df = union_all(map(apply_schema, raw_dfs))
    return materialize(df) if reused and is_csv else df


def _locate(data_dir: str, entries: Iterable[str], table: Table) -> str | None:
    matches = [
        entry
        for entry in entries
        if entry.lower() in {table.name + suffix for suffix in _SUFFIXES}
    ]
    if len(matches) > 1:
        raise SourceError(
            f"{data_dir} holds {table.name} more than once: {', '.join(matches)}"
        )
    return f"{data_dir}/{matches[0]}" if matches else None


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(_CSV_SUFFIXES)


def _parse_cell(raw_value: Column, data_type: str, column_name: str) -> Column:
    """Cast a CSV value to its declared type. Missing-value markers become null; other invalid values fail the job."""
    if data_type == "string":
        return text(raw_value)
    value = raw_value.try_cast(data_type)
    if data_type == "double":
        value = number(value)
    elif data_type in ("int", "bigint"):
        # Some exporters write integers as 12.0 when the column contains nulls.
        value = coalesce(
            value, regexp_replace(raw_value, r"\.0*$", "").try_cast(data_type)
        )
    parse_error = raise_error(
        concat(lit(f"{column_name} holds a value that is no {data_type}: "), raw_value)
    )
    return coalesce(value, when(text(raw_value).isNotNull(), parse_error))
