"""Format conversations with any chat template and locate each turn's span, treating the template as a black box."""

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from loanloom.llm.count_shards import iter_row_groups
from loanloom.llm.documents import task_count, with_struct_fields
from loanloom.llm.texts import make_batch_udf, limit_arrow_batch_size, sanitize_text
from loanloom.sources.storage import materialize, workspace

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_RESULT_SCHEMA = """struct<
    formatted: string,
    turn_spans: array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>,
    rewrites_history: boolean
>"""

# ChatML turn delimiters.
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"

# Placeholders substituted for a turn's text. They must differ in both their first and last characters.
_PROBES = ("1", "2")

# Approximate size that a turn's delimiters and span add to a block.
_TURN_OVERHEAD = 64


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML. Each ``<|``, ``<\\|`` and so on is escaped with a backslash to prevent turn injection."""
    return "".join(
        f"{_OPEN}{_escape(_escape_role(role))}\n{_escape(text)}{_CLOSE}"
        for role, text in turns
    )


def _escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text) if "<" in text else text


def _escape_role(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A")


def unescape_chatml(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def parse_chatml(formatted: Column) -> Column:
    """Parse ``chatml`` output into an array with one (``role``, ``text``) struct per turn."""

    def parse_turn(raw_turn: Column) -> Column:
        body = unescape_chatml(substr(raw_turn, lit(len(_OPEN) + 1)))
        role, text = (split(body, "\n", 2)[part] for part in (0, 1))
        role = replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%"))
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, re.escape(_CLOSE)), ""), parse_turn)


def extract_loss_texts(
    formatted: Column, turn_spans: Column, offset: Column | int = 0
) -> Column:
    """Extract the texts included in the loss, in order, from a formatted conversation or its block at ``offset``."""

    def extract_text(span: Column) -> Column:
        return substr(
            formatted, span.text_start - offset + 1, span.text_end - span.text_start
        )

    return transform(F.filter(turn_spans, lambda span: span.loss), extract_text)


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    loss_roles: Collection[str] = ("assistant",),
    context_turns: int = 32,
) -> DataFrame:
    """Format a table of ``turn``, ``role`` and ``text`` into one row per ``conv_id``, with these columns:

    - ``formatted``: the result of applying ``template`` to all (role, text) pairs;
    - ``turn_spans``: for each turn, its ``role``, the half-open character ranges of the turn and of its text, and
      whether that text is included in the ``loss``;
    - ``rewrites_history``: whether adding a turn changed the output for earlier ones, as when a template drops
      old reasoning. The spans then refer to the final output.

    A turn's span is the output added by appending it to the preceding turns. To keep the cost linear, prefixes are
    first rendered with a sliding window of at least ``context_turns`` turns, falling back to full prefixes if the
    pieces do not reproduce the full output. Each conversation must fit in a single output row;
    ``format_chatml_blocks`` has no such limit.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are preserved. Each row with a null ``conv_id`` is a separate conversation. Other columns are ignored.
    """
    spark = turns.sparkSession
    loss_role_set = frozenset(loss_roles)
    turn_struct = struct(
        col("turn").isNull(),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    grouped_turns = (
        turns.where(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(collect_list(turn_struct).alias("turns"))
    )
    conversations = grouped_turns.union(
        turns.where(col("conv_id").isNull()).select("conv_id", array(turn_struct))
    )
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def format_batch(batch: pa.ListArray) -> pa.Array:
        turn_lists = (
            [(turn["role"], turn["text"]) for turn in conversation]
            for conversation in batch.to_pylist()
        )
        return pa.array(
            [
                _format_conversation(turn_list, template, loss_role_set, context_turns)
                for turn_list in turn_lists
            ],
            result_type,
        )

    formatted = make_batch_udf(spark, _RESULT_SCHEMA, lambda: format_batch)(
        sort_array("turns")
    )
    return with_struct_fields(
        conversations, formatted, "formatted", "turn_spans", "rewrites_history"
    ).drop("turns")


def format_chatml_blocks(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    block_chars: int = 2**17,
) -> DataFrame:
    """Like ``format_conversations`` with ChatML, but return one row per block to support conversations of any length.

    Conversations longer than roughly ``block_chars`` are ``split`` at turn boundaries and rendered in parallel.
    ChatML renders each turn independently, so concatenating the blocks in ``offset`` order exactly reproduces
    the full output. Spans are 64-bit offsets into that full output.
    """
    spark = turns.sparkSession
    limit_arrow_batch_size(spark)
    turns = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    size = F.sum(length("role") + length("text") + _TURN_OVERHEAD).alias("size")
    sizes = turns.where(col("conv_id").isNotNull()).groupBy("conv_id").agg(size)
    oversized_ids = materialize(
        sizes.where(col("size") > block_chars).select("conv_id")
    )
    blocks = format_conversations(
        turns.join(oversized_ids, "conv_id", "left_anti"), chatml, loss_roles
    )
    blocks = blocks.withColumns({"offset": lit(0).cast("long"), "split": lit(False)})
    if not oversized_ids.isEmpty():
        split_blocks = _split_blocks(
            turns.join(oversized_ids, "conv_id", "left_semi"),
            frozenset(loss_roles),
            block_chars,
        )
        blocks = blocks.unionByName(split_blocks.withColumn("split", lit(True)))

    def shift_span(span: Column) -> Column:
        offsets = ((span[name] + col("offset")).alias(name) for name in _Span._fields)
        return struct(span.role.alias("role"), *offsets, span.loss.alias("loss"))

    return blocks.withColumn("turn_spans", transform("turn_spans", shift_span))


def _split_blocks(
    turns: DataFrame, loss_roles: Collection[str], block_chars: int
) -> DataFrame:
    """Split conversations into formatted blocks, each with its ``offset`` and block-relative spans."""
    spark = turns.sparkSession
    schema = StructType(
        [turns.schema["conv_id"], *DataType.fromDDL(_RESULT_SCHEMA).fields]
    )
    arrow_schema = pa.schema(to_arrow_type(schema))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in iter_row_groups(batches, "conv_id"):
            for block in _chunk_turns(rows, block_chars):
                formatted = _format_conversation(
                    block, chatml, loss_roles, context_turns=1
                )
                yield pa.RecordBatch.from_pylist(
                    [formatted | {"conv_id": conv_id}], arrow_schema
                )

    sort_cols = ("conv_id", col("turn").asc_nulls_last())
    sorted_turns = turns.repartitionByRange(
        task_count(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols, "role", "text")
    with workspace(spark) as stage:
        blocks = stage(
            sorted_turns.mapInArrow(render_partition, schema).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        lengths = blocks.select("conv_id", "block", length("formatted").alias("length"))
        offset = F.sum("length").over(
            Window.partitionBy("conv_id").orderBy("block")
        ) - col("length")
        return materialize(
            blocks.join(lengths.select("block", offset.alias("offset")), "block").drop(
                "block"
            )
        )


def _chunk_turns(rows: Iterator[dict], block_chars: int) -> Iterator[list[Turn]]:
    block, size = [], 0
    for row in rows:
        if size > block_chars:
            yield block
            block, size = [], 0
        block.append((row["role"], row["text"]))
        size += len(row["role"]) + len(row["text"]) + _TURN_OVERHEAD
    yield block


class _Span(NamedTuple):
    start: int
    end: int
    text_start: int
    text_end: int


def _format_conversation(
    turns: list[Turn],
    template: Template,
    loss_roles: Collection[str],
    context_turns: int,
) -> dict:
    formatted = template(turns)
    spans = _find_append_only_spans(turns, template, formatted, context_turns)
    spans = spans or _find_append_only_spans(turns, template, formatted, len(turns))
    turns_with_spans = zip(
        turns, spans or _find_rewritten_spans(turns, template, formatted), strict=True
    )
    return {
        "formatted": formatted,
        "turn_spans": [
            span._asdict() | {"role": role, "loss": role in loss_roles}
            for (role, _), span in turns_with_spans
        ],
        "rewrites_history": spans is None,
    }


def _find_append_only_spans(
    turns: list[Turn], template: Template, formatted: str, context_turns: int
) -> list[_Span] | None:
    """Return the turn spans if every turn only appends to the output, otherwise None."""
    spans, offset, prev_output, n_skipped = [], 0, "", 0
    for turn_idx in range(len(turns)):
        if turn_idx - n_skipped > 3 * context_turns:
            # Keep the first turn, as it may be a system prompt. Skip an even number, as roles may have to alternate.
            n_skipped += 2 * context_turns
            prev_output = template(turns[:1] + turns[n_skipped + 1 : turn_idx])
        prefix = turns[:1] + turns[n_skipped + 1 : turn_idx + 1]
        output = template(prefix)
        if not (
            output.startswith(prev_output)
            and formatted.startswith(output[len(prev_output) :], offset)
        ):
            return None
        text_range = _find_text_range(prefix, len(prefix) - 1, template, output) or (
            len(output),
            len(output),
        )
        spans.append(
            _Span(
                *(
                    pos - len(prev_output) + offset
                    for pos in (len(prev_output), len(output), *text_range)
                )
            )
        )
        offset, prev_output = spans[-1].end, output
    return spans if offset == len(formatted) else None


def _find_rewritten_spans(
    turns: list[Turn], template: Template, formatted: str
) -> list[_Span]:
    """Return the turn spans in the final output. Delimiters between two texts are assigned to the later turn."""
    spans, offset = [], 0
    for turn_idx in range(len(turns)):
        text_start, text_end = _find_text_range(
            turns, turn_idx, template, formatted
        ) or (offset, offset)
        end = len(formatted) if turn_idx == len(turns) - 1 else text_end
        spans.append(_Span(min(offset, text_start), end, text_start, text_end))
        offset = end
    return spans


def _find_text_range(
    turns: list[Turn], turn_idx: int, template: Template, output: str
) -> tuple[int, int] | None:
    """Locate a turn's text in the output by diffing two probe renderings. Return None if the template omits it."""
    output_a, output_b = (
        template(
            [*turns[:turn_idx], (turns[turn_idx][0], probe), *turns[turn_idx + 1 :]]
        )
        for probe in _PROBES
    )
    if output_a == output_b:
        return None
    start = min(
        _common_prefix_length(output_a, output_b),
        _common_prefix_length(output_a, output),
    )
    return start, max(
        start, len(output) - _common_prefix_length(output_a[::-1], output_b[::-1])
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )
