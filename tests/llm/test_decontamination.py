import hashlib
import re
from collections import defaultdict

import pytest

from loanloom.frames import create_small_dataframe
from loanloom.llm.decontamination import find_benchmark_passages
from loanloom.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    read_rows,
    read_texts,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(texts: dict[int, str | None], items: list[tuple]) -> dict[int, tuple]:
    ngram_index, results = defaultdict(set), {}
    for item_id, text in items:
        for start in range(max(len(words := tokenize_words(text)) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words, hit_positions, item_ids = tokenize_words(text), set(), set()
        for start, size in (
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if words[start : start + size] in ngram_index:
                hit_positions.update(range(start, start + size))
                item_ids |= ngram_index[words[start : start + size]]
        results[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return results


def test_report_matches_brute_force(spark, medium_dir):
    items = [tuple(row.values()) for row in read_rows(medium_dir, "benchmark")]
    actual = collect_by_id(benchmark_contamination(spark, medium_dir))
    assert any(row.contaminated for row in actual.values())
    for doc_id, (n_words, n_hit, item_ids) in brute_force(
        read_texts(medium_dir), items
    ).items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc_id][1:6] == (n_words, n_hit, len(item_ids), digest, n_hit > 0)


@pytest.mark.parametrize("automaton_bytes", [2**22, 700])
def test_short_items_and_edge_cases_match_brute_force_for_any_automaton_size(
    spark, automaton_bytes
):
    question = random_words(1, 30)
    items = [
        (9, " ".join(question)),
        (10, "-".join(question[:12])),
        (10, "É é"),
        (3, "x"),
        (None, "12 34"),
        (4, None),
    ]
    texts = [
        ", ".join(question[:11]).upper(),
        " ".join(question[3:12]),
        " ".join([*random_words(2, 100_000), *question[15:], "and", *question[:10]]),
        "xx É é x é é x",
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts), "item_ids", "n_hit", "words"
    )
    benchmark_df = create_small_dataframe(spark, [*items, *items], ITEMS_SCHEMA)
    actual = find_benchmark_passages(
        documents_df.union(documents_df), benchmark_df, automaton_bytes=automaton_bytes
    ).collect()
    expected = brute_force(dict(enumerate(texts)), items)
    assert len(actual) == 2 * len(texts)
    assert all(
        (row.n_words, row.n_hit, row.item_ids) == expected[row.doc_id] for row in actual
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "Né 😀?  WHAT is...\nthis? Well: forty-two."
    schema = "item_id string, question string, answer string"
    benchmark_df = create_small_dataframe(
        spark, [("q1", "what is this", "Forty two")], schema
    )
    actual = find_benchmark_passages(
        make_documents(spark, [text], [None]), benchmark_df, ("question", "answer")
    ).first()
    assert [text[span.start : span.end] for span in actual.hit_spans] == [
        "WHAT is...\nthis",
        "forty-two",
    ]


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        not find_benchmark_passages(
            make_documents(spark, ["a"]),
            create_small_dataframe(spark, [], ITEMS_SCHEMA),
        )
        .first()
        .contaminated
    )
    assert (
        find_benchmark_passages(
            make_documents(spark, []),
            create_small_dataframe(spark, [(1, "a")], ITEMS_SCHEMA),
        ).collect()
        == []
    )
