"""Schema validation for raw JSON requests, and serialization to and from the prediction log.

All transformations are row-wise, so they support both batch and streaming DataFrames.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    rint,
    size,
    struct,
    to_json,
    when,
)

from loanloom.functions.json_values import (
    prevent_filter_pushdown,
    json_number,
    json_numbers,
    parse_json_object,
    json_text,
    lenient_number,
    allow_duplicate_json_keys,
)
from loanloom.schema import (
    CATEGORICAL_FIELDS,
    APPLICATION_FIELDS,
    MODEL_HISTORY_FEATURES,
    NUMERIC_FIELDS,
    PROBABILITY,
    REQUESTS,
)

ColumnFunction = Callable[[Column], Column]

PROVIDED_HISTORY_FIELD = "credit_history"

# Reported in ``bad_fields`` when the body is not a single JSON object.
MALFORMED_BODY_FIELD = "body"

# Request schema constraints. Every field is required; these must also be integers or fall within a range or set.
INTEGER_FIELDS = (
    "days_birth",
    "days_employed",
    "days_id_publish",
    "days_last_phone_change",
    "cnt_children",
)
VALIDATION_RULES: dict[str, ColumnFunction] = {
    "amt_income_total": lambda amount: amount > 0,
    "amt_credit": lambda amount: amount > 0,
    "amt_annuity": lambda amount: amount > 0,
    "days_birth": lambda days: days < 0,
    "cnt_children": lambda count: count >= 0,
    "ext_source_1": lambda score: score.between(0, 1),
    "ext_source_2": lambda score: score.between(0, 1),
    "ext_source_3": lambda score: score.between(0, 1),
    "code_gender": lambda code: code.isin("M", "F", "Unknown"),
    "flag_own_car": lambda code: code.isin("Y", "N"),
    "flag_own_realty": lambda code: code.isin("Y", "N"),
}

_PARSED_JSON_COL = "_document"


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Parse and validate requests, adding the 15 typed fields, ``credit_history``, ``bad_fields`` and ``is_valid``.

    ``bad_fields`` lists every field that is missing, is null or fails its validation rule. Values are cast
    but not cleaned, and ``credit_history`` is null unless the body contains an object under that key.
    """
    parsed_json = col(_PARSED_JSON_COL)
    history_parsers = {
        PROVIDED_HISTORY_FIELD: partial(json_numbers, columns=MODEL_HISTORY_FEATURES)
    }
    parsed_df = _with_json_fields(
        requests_df,
        "body",
        _parsers_by_json_key(NUMERIC_FIELDS, lenient_number)
        | _parsers_by_json_key(CATEGORICAL_FIELDS, json_text)
        | history_parsers,
    )
    field_errors = array(
        *(
            when(_is_valid_field(name), "").otherwise(name.upper())
            for name in APPLICATION_FIELDS
        )
    )
    bad_fields = when(parsed_json.isNull(), lit([MALFORMED_BODY_FIELD])).otherwise(
        array_remove(field_errors, "")
    )
    validated_df = parsed_df.withColumn(
        "bad_fields", prevent_filter_pushdown(bad_fields)
    ).drop(_PARSED_JSON_COL)
    return validated_df.withColumn("is_valid", size("bad_fields") == 0)


def get_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return valid requests as typed columns, without the raw body."""
    return validated_df.filter("is_valid").drop("body", "is_valid", "bad_fields")


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return invalid requests in their raw form, with the fields that failed validation."""
    return validated_df.filter(~col("is_valid")).select(*REQUESTS.columns, "bad_fields")


def log_columns() -> list[Column | str]:
    """Return the prediction log columns: ID, timestamp, uncleaned request fields and unrounded probability."""

    def to_log_field(name: str) -> Column:
        value = col(name)
        if name in INTEGER_FIELDS:
            value = coalesce(
                value.try_cast("bigint").cast("variant"), value.cast("variant")
            )
        return value.alias(name.upper())

    return [
        col("request_id").alias("log_id"),
        col("received_at").alias("logged_at"),
        to_json(struct(*map(to_log_field, APPLICATION_FIELDS))).alias("features_json"),
        PROBABILITY,
    ]


def parse_log(
    log_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FIELDS,
    categorical_cols: Sequence[str] = CATEGORICAL_FIELDS,
) -> DataFrame:
    """Parse logged requests into typed columns without cleaning them. Values of the wrong JSON type become null."""
    parsed_df = _with_json_fields(
        log_df,
        "features_json",
        _parsers_by_json_key(numeric_cols, json_number)
        | _parsers_by_json_key(categorical_cols, json_text),
    )
    return parsed_df.select(
        "log_id", "logged_at", *numeric_cols, *categorical_cols, PROBABILITY
    )


def _parsers_by_json_key(
    columns: Sequence[str], parser: ColumnFunction
) -> dict[str, ColumnFunction]:
    return {column.upper(): parser for column in columns}


def _with_json_fields(
    df: DataFrame, json_col: str, parsers: Mapping[str, ColumnFunction]
) -> DataFrame:
    """Add the parsed JSON object and one column per key, converted by that key's parser."""
    allow_duplicate_json_keys(df.sparkSession)
    parsed_df = df.withColumn(
        _PARSED_JSON_COL,
        prevent_filter_pushdown(parse_json_object(col(json_col), parsers)),
    )
    return parsed_df.withColumns(
        {
            key.lower(): parser(col(f"{_PARSED_JSON_COL}.{key}"))
            for key, parser in parsers.items()
        }
    )


def _is_valid_field(name: str) -> Column:
    value = col(name)
    is_valid = F.abs(value) < math.inf if name in NUMERIC_FIELDS else value.isNotNull()
    if name in INTEGER_FIELDS:
        is_valid &= value == rint(value)
    return (
        is_valid & VALIDATION_RULES[name](value)
        if name in VALIDATION_RULES
        else is_valid
    )
