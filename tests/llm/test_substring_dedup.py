import hashlib
import os
import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.collection_bwt import END_MARKER, build_suffix_index
from loanloom.llm.queries import repeated_substrings
from loanloom.llm.substring_dedup import remove_repeated_substrings
from loanloom.llm.texts import TextBlock
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    read_texts,
    with_conflicting_columns,
)
from tests.support import session_settings


def brute_force(
    texts: dict[int, str | None], window: int = 100
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], kept_bytes
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=12).map(str.encode), min_size=1, max_size=6),
    st.integers(1, 300),
)
def test_suffix_index_matches_naive_suffix_sort(strings, max_lcp):
    block = TextBlock(pa.array(strings, pa.binary()))
    suffixes = sorted(
        (string[start:], row, start)
        for row, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    padded_suffixes = [b"", *(suffix for suffix, _, _ in suffixes)]
    index = build_suffix_index(block, max_lcp)
    assert index.starts.tolist() == [
        block.offsets[row] + start for _, row, start in suffixes
    ]
    assert index.transform.tolist() == [
        strings[row][start - 1] if start else END_MARKER for _, row, start in suffixes
    ]
    assert index.common.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in pairwise(padded_suffixes)
    ]


def test_report_matches_brute_force(spark, small_dir):
    texts = read_texts(small_dir)
    actual = collect_by_id(repeated_substrings(spark, small_dir))
    assert actual.keys() == texts.keys()
    for doc_id, (spans, kept_bytes) in brute_force(texts).items():
        size = len(texts[doc_id].encode())
        assert actual[doc_id][1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


@pytest.mark.parametrize(("window", "shard_pieces"), [(100, 8192), (100, 12), (40, 50)])
def test_overlaps_periodic_text_skewed_anchors_and_edge_cases_match_brute_force(
    spark, as_if_large, window, shard_pieces
):
    passage = " ".join(random_words(1, 40))
    long_text = " ".join(random_words(2, 40_000))
    texts = [
        *(
            f"{seed % 7 * 'xyz'}{passage[: 60 + seed]}{seed % 5 * 'é'}{seed % 11}"
            for seed in range(120)
        ),
        *(
            " ".join(apply_random_edits(random_words(3, 80), seed, 1))
            for seed in range(40)
        ),
        # A match one byte shorter than the window, and one that would span two documents.
        *(
            long_text[:99],
            long_text[:50],
            long_text[50:100],
            long_text[:100],
            long_text[:100],
        ),
        long_text + "!" + long_text[70_000:140_000],
        *(
            "a" * 100,
            "a" * 101,
            "b" * 101,
            "c" * 70_000,
            "de" * 52,
            "fgh i" * 300,
            "é" * 49 + "è",
            "é" * 49 + "èè",
        ),
        *("ü" * 60 + "ä", "ö" + "ü" * 50 + "ö"),
        *EDGE_CASE_TEXTS,
    ]
    ids = [(i * 7919 % 1009 - 500) * 2**40 for i in range(len(texts))]
    documents = with_conflicting_columns(
        make_documents(spark, texts, ids), "start", "piece", "removed_spans", "N_BYTES"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = remove_repeated_substrings(documents, window, shard_pieces).collect()
    expected = brute_force(dict(zip(ids, texts, strict=True)), window)
    assert {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in actual
    } == expected
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace")
        and row.piece == "extra"
        for row in actual
    )


def test_deduplicates_ids_and_preserves_rows_with_null_id(spark):
    text = " ".join(random_words(1, 30))
    actual = remove_repeated_substrings(
        make_documents(spark, [text, text, "", text, text], [1, 1, 2, 2, None])
    ).collect()
    assert sorted(((row.doc_id, row.kept_text) for row in actual), key=str) == [
        (1, text),
        (2, ""),
        (None, text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []
