"""Extract typed values from JSON. Values are parsed as variants to distinguish between 5, "5" and true."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.functions.values import number

# The grammar of a JSON number (RFC 8259).
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate variant key instead of raising an error."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` to block filter pushdown, which would re-evaluate it for each reference in a predicate."""
    return explode(array(value))


def parse_json_object(raw_json: Column, keys: Iterable[str]) -> Column:
    """Parse top-level ``keys`` into a struct of variants, or return null unless the input is exactly one JSON object.

    Keys are case-sensitive, and a duplicate key takes its last value. Spark's parser ignores trailing
    content after the first value. To detect it, the input is parsed as the first element of an array
    and accepted only if the second element is the appended checksum.
    """
    checksum = xxhash64(raw_json)
    wrapped = concat(
        lit('{"items":['),
        raw_json,
        lit(',{"checksum":'),
        checksum.cast("string"),
        lit("}]}"),
    )
    schema = f"items array<struct<{_variant_fields_ddl(keys)}, checksum: variant>>, unreadable string"

    def extract_valid_object(parsed: Column) -> Column:
        checksum_matches = (
            get(parsed["items"], 1)["checksum"].try_cast("bigint") == checksum
        )
        return when(
            parsed["unreadable"].isNull() & checksum_matches, get(parsed["items"], 0)
        )

    return _bind_once(from_json(wrapped, schema, _PARSER_OPTIONS), extract_valid_object)


def json_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        number(value.try_cast("double")),
    )


def lenient_number(value: Column) -> Column:
    """Cast a JSON number, a string containing only a JSON number, or a boolean (as 1 or 0) to a double."""
    is_castable = (schema_of_variant(value) != "STRING") | value.cast("string").rlike(
        _JSON_NUMBER
    )
    return when(is_castable, number(value.try_cast("double")))


def json_numbers(value: Column, columns: Sequence[str]) -> Column:
    """Extract a struct of numbers from a JSON object by uppercased column name. Return null for non-objects."""

    def extract_numbers(parsed: Column) -> Column:
        fields = [
            json_number(parsed[column.upper()]).alias(column) for column in columns
        ]
        return when(parsed.isNotNull(), struct(*fields))

    return _bind_once(
        value.try_cast(f"struct<{_variant_fields_ddl(map(str.upper, columns))}>"),
        extract_numbers,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _variant_fields_ddl(keys: Iterable[str]) -> str:
    return ", ".join(f"`{key}`: variant" for key in keys)
