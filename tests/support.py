"""Shared test data builders and assertion helpers."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_dataframe
from loanloom.schema import PREDICTION_LOG, REQUESTS, Table

NOON = datetime(2026, 1, 15, 12, tzinfo=UTC)

# Synthetic applicant data for tests.
SAMPLE_APPLICATION = {
    "AMT_INCOME_TOTAL": 96000.0,
    "AMT_CREDIT": 310000.5,
    "AMT_ANNUITY": 17250.0,
    "DAYS_BIRTH": -15321,
    "DAYS_EMPLOYED": -812,
    "DAYS_ID_PUBLISH": -2204,
    "DAYS_LAST_PHONE_CHANGE": -97,
    "CNT_CHILDREN": 2,
    "EXT_SOURCE_1": 0.41,
    "EXT_SOURCE_2": 0.72,
    "EXT_SOURCE_3": 0.33,
    "CODE_GENDER": "M",
    "FLAG_OWN_CAR": "Y",
    "FLAG_OWN_REALTY": "N",
    "NAME_EDUCATION_TYPE": "Some college",
}


def make_body(**overrides) -> str:
    return json.dumps(SAMPLE_APPLICATION | overrides)


def make_table(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    return create_small_dataframe(
        spark,
        [[row.get(column) for column in table.columns] for row in rows],
        table.ddl,
    )


def make_requests(spark: SparkSession, bodies: Iterable[str | None]) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(request_id, NOON, None, body) for request_id, body in enumerate(bodies)],
        REQUESTS.ddl,
    )


def make_prediction_log(spark: SparkSession, bodies: Iterable[str]) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(log_id, NOON, body, 0.5) for log_id, body in enumerate(bodies)],
        PREDICTION_LOG.ddl,
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet files in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error from summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of shuffle records it writes."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    # In a long session, Spark quickly evicts skipped stages from the status store.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    stage_ids = filter(
        get_stage_info, range(first_stage_id, context.dagScheduler().nextStageId())
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
