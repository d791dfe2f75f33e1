"""Column expressions for missing values, flags, ratios and calendar dates."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_json,
    get,
    lit,
    nanvl,
    rint,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from loanloom.schema import MISSING_MARKERS

DISPLAY_DECIMALS = 4

# Means are rounded to this precision before ranking so that floating-point summation order cannot break ties.
COMPARISON_DECIMALS = 6

_SECONDS_PER_DAY = 86_400


def number(column: Column | str) -> Column:
    """Replace NaN with null, because Spark propagates NaN through means and sorts it above every number."""
    return nanvl(column, lit(None))


def text(column: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~column.isin(*MISSING_MARKERS), column)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, else 0. Null maps to 0 so the row still counts in a rate's denominator."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if either operand is missing or the denominator is zero."""
    return number(try_divide(numerator, denominator))


def round_half_even(value: Column, decimals: int = DISPLAY_DECIMALS) -> Column:
    """Round half to even and normalize -0.0 to 0.0. Avoids the string conversion in Spark's built-in rounding."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array as a single expression. ``lit`` would build and plan one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Return the name at a zero-based index."""
    return get(string_array_literal(names), index)


def feature_name_at(columns: Iterable[str], index: Column | str) -> Column:
    """Return the feature name (the uppercased column name) at a zero-based index."""
    return name_at([column.upper() for column in columns], index)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")
