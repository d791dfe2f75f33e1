"""Detect benchmark contamination by finding test questions and answers in documents with an Aho-Corasick scan."""

import math
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from loanloom.llm.documents import with_struct_fields
from loanloom.llm.expressions import lower_ascii
from loanloom.llm.texts import (
    Spans,
    TextBlock,
    make_batch_udf,
    merge_spans,
    lengths_to_offsets,
    make_struct_array,
    sanitize_text,
)
from loanloom.sources.storage import materialize

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_bytes: int = 2**22,
) -> DataFrame:
    """Flag the words in each document that are covered by a benchmark n-gram of ``ngram_size`` words.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer. A field with fewer
    words is a single n-gram. Matching ignores ASCII case, punctuation and whitespace. These columns are added:

    - ``n_words``, ``n_hit`` and ``contaminated``;
    - ``item_ids``: the ids of items with a matching n-gram, as sorted strings;
    - ``hit_spans``: each maximal run of matched words, as half-open word and character offsets in the original text.

    The n-grams are broadcast as one automaton if they total at most ``automaton_bytes``; it needs about 40 times
    that in worker memory. A larger benchmark is split into shards of roughly that size, with one scan per shard.

    Null or empty text yields no words or n-grams. An item with a null id still flags words but is not listed, and
    item ids are deduplicated. Documents are scanned independently, so duplicate rows are preserved.
    Existing columns with the names above are overwritten, and all others pass through.
    """
    ngrams = _build_benchmark_ngrams(benchmark, fields, ngram_size)
    total_bytes = (
        ngrams.agg(F.sum(octet_length(concat_ws(" ", "words", "item_id")))).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)
    scanned = documents.withColumns(
        {
            "item_ids": array().cast("array<string>"),
            "hit_spans": array().cast(_SPANS_SCHEMA),
        }
    )
    for shard in range(n_shards):
        shard_ngrams = ngrams.filter(pmod(xxhash64("words"), lit(n_shards)) == shard)
        scanned = _scan(materialize(scanned) if shard else scanned, shard_ngrams)
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": size("hit_spans") > 0})


def _build_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    items = texts.select(
        "item_id",
        regexp_extract_all(lower_ascii(sanitize_text()), lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, ngram_size), " ")
    )
    return (
        items.filter(size("words") > 0)
        .select(explode(ngrams).alias("words"), "item_id")
        .distinct()
    )


def _scan(documents: DataFrame, ngrams: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    broadcast_ngrams = spark.sparkContext.broadcast(
        [tuple(row) for row in ngrams.collect()]
    )
    result_schema = (
        f"struct<n_words: bigint, item_ids: array<string>, hit_spans: {_SPANS_SCHEMA}>"
    )
    scan_udf = make_batch_udf(
        spark, result_schema, lambda: _Scanner(broadcast_ngrams.value)
    )
    scan_result = scan_udf(
        struct(sanitize_text().alias("text"), "item_ids", "hit_spans")
    )
    return with_struct_fields(
        documents, scan_result, "n_words", "item_ids", "hit_spans"
    )


class _Scanner:
    """Scans a batch for one shard of n-grams and merges the matches with those from earlier scans."""

    def __init__(self, ngrams: list[tuple[str, str | None]]):
        self.automaton = ahocorasick.Automaton()
        for words, item_id in ngrams:
            # Latin-1 has one character per byte, so match positions are byte offsets. Spaces force whole-word matches.
            pattern = f" {words} ".encode().decode("latin-1")
            if pattern not in self.automaton:
                self.automaton.add_word(pattern, (words.count(" ") + 1, set()))
            self.automaton.get(pattern)[1].update({item_id} - {None})
        self.automaton.make_automaton()

    def __call__(self, batch: pa.StructArray) -> pa.Array:
        block = TextBlock(pc.ascii_lower(batch.field("text")))
        in_word = block.between("a", "z") | block.between("0", "9") | (block.data > 127)
        words = block.runs(in_word)
        normalized, space_offsets = _normalize_word_spacing(block, in_word, words)
        item_ids = batch.field("item_ids").to_pylist()
        spans = batch.field("hit_spans").to_pylist()
        for row in range(len(block) if len(self.automaton) else 0):
            row_spaces = space_offsets[words.offsets[row] : words.offsets[row + 1] + 1]
            if matches := list(
                self.automaton.iter(normalized[row_spaces[0] : row_spaces[-1] + 1])
            ):
                ends = np.searchsorted(
                    row_spaces - row_spaces[0], [match_end for match_end, _ in matches]
                )
                word_spans = [
                    (end - n_words, end)
                    for end, (_, (n_words, _)) in zip(ends, matches, strict=True)
                ]
                word_spans += [
                    (span["first_word"], span["end_word"]) for span in spans[row]
                ]
                spans[row] = _resolve_span_offsets(
                    block, words, row, *merge_spans(*np.array(word_spans).T)
                )
                item_ids[row] = sorted(
                    set(item_ids[row]).union(
                        *(matched_ids for _, (_, matched_ids) in matches)
                    )
                )
        return make_struct_array(
            n_words=words.counts,
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            hit_spans=pa.array(
                spans, pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
            ),
        )


def _normalize_word_spacing(
    block: TextBlock, in_word: np.ndarray, words: Spans
) -> tuple[str, np.ndarray]:
    """Return all words separated and surrounded by single spaces, along with the offsets of those spaces."""
    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = np.full(space_offsets[-1] + 1, ord(" "), np.uint8)
    is_word = np.ones(space_offsets[-1] + 1, bool)
    is_word[space_offsets] = False
    normalized[is_word] = block.data[in_word]
    return normalized.tobytes().decode("latin-1"), space_offsets


def _resolve_span_offsets(
    block: TextBlock, words: Spans, row: int, starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    """Return one row's word spans together with their character offsets in the original text."""
    byte_offset = block.offsets[row]
    word_offset = words.offsets[row]
    char_starts = (
        np.flatnonzero(block.data[byte_offset : block.offsets[row + 1]] >> 6 != 2)
        + byte_offset
    )
    char_offsets = np.searchsorted(
        char_starts,
        [words.starts[word_offset + starts], words.ends[word_offset + ends - 1]],
    )
    return [
        dict(zip(_SPAN_FIELDS, span, strict=True))
        for span in np.vstack([starts, ends, char_offsets]).T.tolist()
    ]
