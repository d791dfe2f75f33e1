import math
import re
import zlib
from collections import Counter
from statistics import fmean

import pytest

from loanloom.frames import create_small_dataframe
from loanloom.llm.language_id import fit_language_profiles, identify_language
from loanloom.llm.queries import predicted_languages
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_words,
    read_rows,
    with_conflicting_columns,
)

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "αβγδab"}
TRAINING_TEXTS = {
    lang: " ".join(random_words(seed, 400, alphabet))
    for seed, (lang, alphabet) in enumerate(ALPHABETS.items())
}


def features(word: str, ngram_size: int) -> list[str]:
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [
            padded[start : start + ngram_size]
            for start in range(len(padded) + 1 - ngram_size)
        ]
        if ngram_size
        else [word]
    )


NGRAM_COUNTS = {
    ngram_size: [
        Counter(ngram for word in text.split() for ngram in features(word, ngram_size))
        for text in TRAINING_TEXTS.values()
    ]
    for ngram_size in (0, 4, 3, 2, 1)
}


def word_scores(word: str) -> list[float]:
    for ngram_size, lang_counts in NGRAM_COUNTS.items():
        if known_ngrams := [
            ngram
            for ngram in features(word, ngram_size)
            if any(ngram in counts for counts in lang_counts)
        ]:
            return [
                fmean(
                    math.log(counts[ngram] / counts.total() or 1e-7)
                    for ngram in known_ngrams
                )
                for counts in lang_counts
            ]
    return [math.log(1e-7)] * len(TRAINING_TEXTS)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [*TRAINING_TEXTS.items(), (None, "zzz zzz"), ("aa", None), ("dd", "123")]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "lang string, text string"), "word", "n"
    )


def test_scores_match_reference_backoff_model(spark, labelled):
    texts = [
        *(
            " ".join(random_words(seed, 1 + seed % 9, alphabet))
            for seed in range(10, 40)
            for alphabet in ALPHABETS.values()
        ),
        TRAINING_TEXTS["cc"].upper().replace(" ", ", 7"),
        "zazzz 漢字 hhq",
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "LANG_PRED"
    )
    for row in identify_language(
        documents_df, fit_language_profiles(labelled)
    ).collect():
        means = list(
            map(
                fmean,
                zip(
                    *map(word_scores, re.findall(r"[^\W\d]+", row.text.lower())),
                    strict=True,
                ),
            )
        )
        assert row.lang_pred == list(TRAINING_TEXTS)[means.index(max(means))]
        assert row.score == pytest.approx(
            1 / sum(math.exp(mean - max(means)) for mean in means)
        )


@pytest.mark.parametrize("max_entries", [0, 200, 3000])
def test_scores_include_entries_beyond_broadcast_limit(
    spark, labelled, as_if_large, max_entries
):
    texts = [
        *(
            " ".join(random_words(seed, 1 + seed % 9, alphabet))
            for seed in range(20)
            for alphabet in ALPHABETS.values()
        ),
        *TRAINING_TEXTS.values(),
        *["zazzz 漢字 hhq"] * 2,
    ]
    profiles = fit_language_profiles(labelled, max_entries=max_entries)
    documents_df = (
        make_documents(spark, texts, [None] * len(texts))
        .repartition(3)
        .union(make_documents(spark, [None, "1"]))
    )
    actual = identify_language(
        with_conflicting_columns(documents_df, "score", "digest"), profiles
    ).collect()
    assert profiles.entries.num_rows <= max_entries
    assert Counter(row.text for row in actual if row.lang_pred != "und") == Counter(
        texts
    )
    assert [row.score for row in actual if row.lang_pred == "und"] == [0, 0]
    for row in (row for row in actual if row.text in texts):
        means = list(map(fmean, zip(*map(word_scores, row.text.split()), strict=True)))
        assert row.lang_pred == list(TRAINING_TEXTS)[means.index(max(means))]
        assert row.score == pytest.approx(
            1 / sum(math.exp(mean - max(means)) for mean in means)
        )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    actual = collect_by_id(predicted_languages(spark, medium_dir))
    documents = read_rows(medium_dir, "documents")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    held_out = [row for row in documents if actual[row["doc_id"]].held_out]
    assert (
        fmean(actual[row["doc_id"]].lang_pred == row["lang"] for row in held_out) > 0.96
    )


def test_handles_edge_case_texts_ties_and_duplicate_rows(spark, labelled):
    profiles = fit_language_profiles(labelled, max_entries=200)
    texts = [None, "", "12 !́", "漢字", "ghg " * 200_000, "h" * 300_000, "h" * 300_000]
    actual = identify_language(
        make_documents(spark, texts, [None] * len(texts)), profiles
    ).collect()
    assert 0 < profiles.entries.num_rows <= 200
    expected = [*[("und", 0)] * 3, ("aa", 0.33), *[("bb", 1)] * 3]
    assert [(row.lang_pred, round(row.score, 2)) for row in actual] == expected


def test_handles_empty_training_data_or_documents(spark):
    profiles = fit_language_profiles(make_documents(spark, []))
    assert (
        identify_language(make_documents(spark, ["word"]), profiles).first().lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), profiles).collect() == []
