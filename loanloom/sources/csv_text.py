"""Read and write CSV as string columns: UTF-8, a header row, and quotes escaped by doubling (RFC 4180).

Every file is read with Spark's parser in strict mode, regardless of size. Rows with the wrong number of fields,
text after a closing quote, and unclosed quotes raise errors that identify the file. Inside a quoted field,
the parser converts the file's line ending to a line feed.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from loanloom.frames import cached

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",][^,]*+)?+'
_ENDS_IN_QUOTED_FIELD = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z"

_STRICT_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}


class SourceError(ValueError):
    """Raised when an input table is missing, ambiguous or malformed, or lacks a required column."""


def read_csv(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read CSV files into one DataFrame per distinct header, since Spark applies one header to all files in a read.

    Files are split across tasks unless they contain multiline fields, which requires a scan of the raw lines to detect.
    """
    with cached(_inspect_files(spark, path)) as files_df:
        unclosed_quote_file = F.min(when(col("ends_inside"), col("file")))
        header_groups = (
            files_df.groupBy("header")
            .agg(bool_or("spans_lines"), unclosed_quote_file)
            .collect()
        )
        dfs = []
        for header_hash, is_multiline, malformed_file in header_groups:
            if malformed_file:
                raise SourceError(
                    f"a quote is never closed in {unquote(malformed_file)}"
                )
            paths = [path]
            if len(header_groups) > 1:
                paths = [
                    unquote(row.file)
                    for row in files_df.filter(col("header") == header_hash)
                    .select("file")
                    .collect()
                ]
            dfs.append(
                spark.read.options(**_STRICT_READ_OPTIONS).csv(
                    paths, multiLine=is_multiline
                )
            )
    return dfs


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV extract, encoding nulls as NA and preserving whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        nullValue="NA",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _inspect_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``header`` hash and quoting flags for each non-blank ``file``.

    ``spans_lines`` flags a multiline field and ``ends_inside`` an unclosed quote. Each line is a quote-state
    transition: it always ends inside quotes (I), always ends outside (O), swaps the state (S), or leaves it unchanged.
    """
    line = col("value")
    opens_quote, stays_in_quote = (
        text.rlike(_ENDS_IN_QUOTED_FIELD) for text in (line, concat(lit('"'), line))
    )
    transition = when(opens_quote, when(stays_in_quote, "I").otherwise("S")).when(
        ~stays_in_quote, "O"
    )
    lines_df = (
        spark.read.text(path)
        .filter(trim(line) != "")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            xxhash64(line).alias("header"),
            when(line.contains('"'), transition).alias("moves"),
        )
        .withColumn("spans_lines", col("moves").isin("I", "S").eqNullSafe(True))
    )
    files_df = (
        lines_df.groupBy("file", "block")
        .agg(*_header_and_quote_state_aggs("place"))
        .groupBy("file")
        .agg(*_header_and_quote_state_aggs("block"))
    )
    return files_df.withColumn("ends_inside", col("moves").isin("S", "I", "OS"))


def _header_and_quote_state_aggs(order_col: str) -> list[Column]:
    """Build aggregates for the first header, the multiline flag and the net quote-state transition.

    Only the last absolute transition (I or O) and the swaps after it affect the final state.
    """
    transitions = sort_array(
        collect_list(when(col("moves") != "", struct(order_col, "moves")))
    ).getField("moves")
    net_transition = replace(
        regexp_replace(array_join(transitions, ""), r"\A.*(?=[IO])", ""), lit("SS")
    )
    header_hash = min_by("header", order_col)
    is_multiline = bool_or("spans_lines")
    return [
        header_hash.alias("header"),
        is_multiline.alias("spans_lines"),
        net_transition.alias("moves"),
    ]
