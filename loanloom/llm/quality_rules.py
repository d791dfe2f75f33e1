"""Reject documents that are too short, too repetitive, or outliers for their language and source."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    log,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from loanloom.frames import unused_column_name
from loanloom.functions.chi_square import chi_square_quantile
from loanloom.llm.documents import left_join_results, with_struct_fields
from loanloom.llm.robust_covariance import (
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from loanloom.llm.texts import (
    Spans,
    TextBlock,
    make_batch_udf,
    lengths_to_offsets,
    make_struct_array,
    sanitize_text,
    window_hashes,
)
from loanloom.sources.storage import workspace

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

# Ratio features as (numerator, denominator, minimum spread). The minimum spread is the variation in the ratio's
# square root that is always tolerated.
_SHARES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.04),
    ("n_marks", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.15),
)
_MIN_WORD_LENGTH_SPREAD = 0.05


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text`` with words split on ASCII whitespace.

    - ``word_chars``: code points in words. Of these, ``n_symbols`` counts those in ``SYMBOLS``, ``n_capitals``
      counts A to Z, and ``n_marks`` counts ASCII non-letters.
    - ``n_lines``: non-blank lines. ``n_dup_lines`` counts those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that is repeated in the text, including its first occurrence.
    """
    schema = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
    statistics_udf = make_batch_udf(
        documents.sparkSession, schema, lambda: _compute_text_statistics
    )
    return with_struct_fields(documents, statistics_udf(sanitize_text()), *STATISTICS)


def apply_quality_rules(
    documents: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    confidence: float = 0.999,
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the robust Mahalanobis ``distance``, and ``kept``.

    A document fails the base rules if it has fewer than 10 words, or over 20% of them are in repeated 5-grams. A
    minimum covariance determinant (MCD) estimate is fitted on each group's remaining documents, using the log of the
    mean word length and the square roots of five ratios. A document is kept if it passes the base rules and lies
    within the ``confidence`` ellipsoid. Document length itself is not a feature. Groups of up to seven documents
    have no outliers.

    A null or empty text has no words and fails; failed documents have a null distance. Null is a valid group value.
    Duplicate rows each count and get the same result. Existing columns with the output names are overwritten.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    group_key = unused_column_name(documents)
    with_stats = with_text_statistics(documents).withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            group_key: to_json(struct(*group_cols)),
        }
    )
    min_spreads = [_MIN_WORD_LENGTH_SPREAD, *(spread for _, _, spread in _SHARES)]
    passes_base_rules = ~col("base_failed")
    with workspace(documents.sparkSession) as stage:
        features = stage(
            with_stats.where(passes_base_rules).select(
                col(group_key).alias("group"), _quality_feature_vector().alias("point")
            )
        )
        estimates = fit_robust_estimates(features, min_spreads).toDF(
            group_key, "distance"
        )

    squared_distance = when(
        passes_base_rules,
        squared_mahalanobis_distance(
            _quality_feature_vector(), col("distance"), len(min_spreads)
        ),
    )
    scored = (
        left_join_results(with_stats, estimates, group_key)
        .withColumn("distance", sqrt(squared_distance))
        .drop(group_key)
    )
    max_distance = chi_square_quantile(confidence, len(min_spreads)) ** 0.5
    return scored.withColumn(
        "kept", passes_base_rules & (col("distance") <= max_distance)
    )


def _quality_feature_vector() -> Column:
    sqrt_ratios = (
        sqrt(try_divide(numerator, denominator))
        for numerator, denominator, _ in _SHARES
    )
    return array(log(try_divide("word_chars", "n_words")), *sqrt_ratios)


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    block = TextBlock(texts)
    words = block.words()
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    n_spaces = np.diff(block.offsets) - word_bytes
    is_uppercase = block.between("A", "Z")
    is_ascii_non_letter = (block.data < 128) & ~(
        is_uppercase
        | block.between("a", "z")
        | block.between("\t", "\r")
        | (block.data == 32)
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return make_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - n_spaces,
        n_symbols=block.count(
            np.logical_or.reduce([block.data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=np.array([len(lines) - len(set(lines)) for lines in lines_by_text]),
        n_repeat_words=_count_repeated_words(block, words),
        n_lines=np.array([len(lines) for lines in lines_by_text]),
        n_capitals=block.count(is_uppercase),
        n_marks=block.count(is_ascii_non_letter),
    )


def _count_repeated_words(block: TextBlock, words: Spans) -> np.ndarray:
    text_indices = words.owners
    ngram_hashes = window_hashes(block.hashes(words.starts, words.ends), REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    repeated_starts = starts[
        pd.Index(
            ngram_hashes[starts] + text_indices[starts].view(np.uint64)
        ).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_repeated], minlength=len(block))
