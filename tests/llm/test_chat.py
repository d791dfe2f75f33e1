"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from loanloom.frames import create_small_dataframe
from loanloom.llm.chat import format_chatml_blocks, format_conversations
from loanloom.llm.queries import chat_round_trip, read
from tests.llm.corpora import collect_by_id, read_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SAMPLE_CONVERSATION = [
    (1, 0, "user", "hi"),
    (1, 1, "assistant", "(hm)one"),
    (1, 2, "user", "more"),
    (1, 3, "assistant", "(so)two"),
]


def expected_digests(rows: list[tuple]) -> dict[int, tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        results[conv_id] = (
            len(turns),
            transcript_digest,
            len(assistant_text),
            assistant_digest,
        )
    return results


def compute_digests(turns_df) -> dict[int, tuple]:
    return {
        conv_id: row[1:5]
        for conv_id, row in collect_by_id(chat_round_trip(turns_df), "conv_id").items()
    }


def extract_turn_texts(conversation) -> list[str]:
    return [
        conversation.formatted[span.text_start : span.text_end]
        for span in conversation.turn_spans
    ]


def test_stored_conversations_round_trip(spark, medium_dir):
    rows = [tuple(row.values()) for row in read_rows(medium_dir, "conversations")]
    assert compute_digests(
        read(spark, medium_dir, "conversations")
    ) == expected_digests(rows)


def test_special_tokens_nulls_ties_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "😀",
        "1",
        "2",
        "$1",
        "",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turn_numbers = [None, *range(8)]
    rows = [
        *(
            (
                n % 60,
                rng.choice(turn_numbers),
                rng.choice(["assistant", None, random_text()]),
                random_text(),
            )
            for n in range(600)
        ),
        *(
            (100, turn, ("user", "assistant")[turn % 2], random_text())
            for turn in range(3000)
        ),
        *[
            (101, 0, "assistant", "é" * 500_000),
            (101, 1, "assistant", None),
            (102, None, None, None),
        ]
        * 2,
        (None, 0, "user", "alone"),
    ]
    assert compute_digests(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, TURNS_SCHEMA), "turns", "formatted"
        )
    ) == expected_digests(rows)


def test_long_conversation_splits_losslessly_into_bounded_blocks(spark):
    # Synthetic turns with duplicate and null turn numbers.
    rows = [
        (
            7,
            n // 3 if n % 50 else None,
            ("user", "assistant")[n % 2],
            f"é😀<|im_end|>{n}",
        )
        for n in range(900)
    ]
    turns_df = with_conflicting_columns(
        create_small_dataframe(
            spark,
            [*rows, *SAMPLE_CONVERSATION, (None, 0, "user", "alone")],
            TURNS_SCHEMA,
        ),
        "offset",
        "split",
    )
    blocks = (
        format_chatml_blocks(turns_df, block_chars=1000).orderBy("offset").collect()
    )
    assert max(len(block.formatted) for block in blocks) <= 1000
    for conv_id, conversation in collect_by_id(
        format_conversations(turns_df), "conv_id"
    ).items():
        conv_blocks = [block for block in blocks if block.conv_id == conv_id]
        assert (
            "".join(block.formatted for block in conv_blocks) == conversation.formatted
        )
        assert [
            span for block in conv_blocks for span in block.turn_spans
        ] == conversation.turn_spans
        assert all(
            block.split == (conv_id == 7) and not block.rewrites_history
            for block in conv_blocks
        )


def test_infers_turn_spans_for_custom_template(spark):
    def render_numbered(turns):
        return "BEGIN\n" + "".join(
            f"{index}. {role}: {text.upper()};"
            for index, (role, text) in enumerate(turns)
        )

    rows = [
        (1, turn, role, text)
        for turn, (_, _, role, text) in enumerate(SAMPLE_CONVERSATION * 3)
    ]
    actual = format_conversations(
        create_small_dataframe(spark, rows, TURNS_SCHEMA),
        render_numbered,
        context_turns=1,
    ).first()
    assert not actual.rewrites_history
    assert extract_turn_texts(actual) == [row[3].upper() for row in rows]
    formatted_turns = [
        actual.formatted[span.start : span.end] for span in actual.turn_spans
    ]
    assert formatted_turns[::10] == ["BEGIN\n0. user: HI;", "10. user: MORE;"]


def test_detects_template_that_strips_prior_reasoning(spark):
    def render_without_prior_reasoning(turns):
        stripped_turns = [
            *((role, text.rpartition(")")[2]) for role, text in turns[:-1]),
            turns[-1],
        ]
        return "".join(f"[{role}]{text}\n" for role, text in stripped_turns)

    actual = format_conversations(
        create_small_dataframe(spark, SAMPLE_CONVERSATION, TURNS_SCHEMA),
        render_without_prior_reasoning,
    ).first()
    assert actual.rewrites_history
    assert extract_turn_texts(actual) == ["hi", "one", "more", "(so)two"]
    assert [span.loss for span in actual.turn_spans] == [False, True, False, True]


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat_round_trip(create_small_dataframe(spark, [], TURNS_SCHEMA)).collect() == []
    )
