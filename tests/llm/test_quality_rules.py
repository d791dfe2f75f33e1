import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loanloom.frames import create_small_dataframe
from loanloom.llm.quality_rules import apply_quality_rules
from loanloom.llm.queries import quality_verdicts
from loanloom.llm.robust_covariance import fit_robust_estimates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    read_rows,
    read_texts,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeats = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * n_repeats > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_report_matches_brute_force_and_filters_low_quality_documents(
    spark, medium_dir
):
    actual = collect_by_id(quality_verdicts(spark, medium_dir))
    labels = read_rows(medium_dir, "labels")
    for doc_id, text in read_texts(medium_dir).items():
        assert tuple(actual[doc_id][name] for name in BASE_COLUMNS) == brute_force(text)
    bad_keep_rate, good_keep_rate = (
        fmean(actual[row["doc_id"]].kept for row in labels if row["quality"] == quality)
        for quality in (0, 1)
    )
    assert bad_keep_rate < 0.1 and good_keep_rate > 0.95


def test_handles_edge_cases_and_detects_outliers_per_source(spark):
    prose_texts, table_texts = (
        [separator.join(random_words(seed, 80)) for seed in range(40)]
        for separator in (" ", " | ")
    )
    edge_cases = [
        table_texts[0],
        " ".join(random_words(1, 200_000)),
        "a " * 10,
        "a b c d e\n \n \na b c d e\n" + prose_texts[0],
        *EDGE_CASE_TEXTS,
    ]
    small_group_columns = {"source": lit("tiny"), "lang": lit(None)}
    documents = (
        make_documents(spark, [*prose_texts, *edge_cases])
        .union(
            make_documents(
                spark, [*table_texts, prose_texts[0]], [None] * 41
            ).withColumn("source", lit(None))
        )
        .union(
            make_documents(
                spark, [prose_texts[0], prose_texts[0], table_texts[0]]
            ).withColumns(small_group_columns)
        )
    )
    actual = apply_quality_rules(
        with_conflicting_columns(documents, "distance", "group", "point", "n_words")
    ).collect()
    assert len(actual) == documents.count()
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == brute_force(row.text)
        for row in actual
    )
    assert all(
        row.kept is False and row.distance is None for row in actual if row.base_failed
    )
    outliers = {
        (row.source, row.text) for row in actual if not (row.kept or row.base_failed)
    }
    assert outliers == {("web", table_texts[0]), (None, prose_texts[0])}


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([3, -2], covariance, 4000),
            rng.normal([9, -8], 0.5, (1000, 2)),
        ]
    )
    points_df = create_small_dataframe(
        spark,
        [("all", point) for point in points.tolist()],
        "group string, point array<double>",
    )
    estimate = fit_robust_estimates(points_df, [0.001, 0.001]).first().estimate
    whitening = np.reshape(estimate.whitening, (2, 2))
    assert estimate.centre == pytest.approx([3, -2], abs=0.1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.15)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
