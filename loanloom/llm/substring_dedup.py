"""Deduplicate long byte strings by suffix sorting in bounded shards, keeping the first occurrence.

Each window of the corpus is anchored at its minimizer, the substring with the smallest hash (Roberts et al. 2004), so
equal windows have equal anchors. Adjacent windows that share an anchor form a short segment (the ``piece`` column).
Segments are sharded by anchor. Each task streams them from the sorted shuffle files and suffix-sorts one small
collection at a time. Hashes are only used for partitioning: duplicates are determined from common byte prefixes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from loanloom.frames import union_all
from loanloom.llm.collection_bwt import find_repeated_window_starts
from loanloom.llm.documents import (
    left_join_results,
    deduplicate_by_doc_id,
    task_count,
    with_struct_fields,
)
from loanloom.llm.texts import (
    TextBlock,
    make_batch_udf,
    make_binary_array,
    limit_arrow_batch_size,
    make_list_array,
    merge_spans,
    splitmix64,
    lengths_to_offsets,
    run_starts,
    make_struct_array,
    rebatch_by_key,
    sanitize_text,
)
from loanloom.operators.lookup import prefilter_by_key_hash
from loanloom.sources.storage import Stage, materialize, workspace

ANCHOR_BYTES = 32

_SLAB_BITS = 16
_COLLECTION_BYTES = 2**17
_WINDOWS_PER_BATCH = 2**15
_MATCHES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "piece": pa.binary()}
)


def remove_repeated_substrings(
    documents: DataFrame, window: int = 100, segments_per_shard: int = 8192
) -> DataFrame:
    """Remove each UTF-8 byte of ``text`` covered by a ``window``-byte substring that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by offset within the document. Adds ``n_bytes``, ``n_removed``, the
    maximal half-open ``removed_spans``, and the remaining content as ``kept_bytes`` and ``kept_text``. In
    ``kept_text``, a partially removed character becomes U+FFFD.

    An anchor with more than ``segments_per_shard`` segments is salted into shards of about that size. Windows that
    occur first in their shard are then resharded by their own hash until all copies of each are in one shard.

    Null text is treated as empty, and text shorter than the window is left intact. Rows are deduplicated by id,
    keeping the greatest text. Rows with a null id are left intact and excluded from matching. Existing columns with
    the names above are replaced, and all others pass through.
    """
    if not ANCHOR_BYTES <= window <= 2 ** (_SLAB_BITS - 1):
        raise ValueError(
            f"the window must have from {ANCHOR_BYTES} to {2 ** (_SLAB_BITS - 1)} bytes"
        )
    spark = documents.sparkSession
    documents = deduplicate_by_doc_id(documents)
    limit_arrow_batch_size(spark)
    text = sanitize_text().cast("binary").alias("text")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text
    )
    with workspace(spark) as stage:
        results = [
            stage(
                _find_repeated_spans(
                    _find_candidate_segments(stage, texts, window, segments_per_shard),
                    window,
                )
            )
        ]
        while not (
            unresolved_windows := results[-1].filter(col("piece").isNotNull())
        ).isEmpty():
            anchored = unresolved_windows.withColumn("anchor", xxhash64("piece"))
            results.append(
                stage(
                    _find_repeated_spans(
                        _assign_shards(stage, anchored, segments_per_shard), window
                    )
                )
            )
        duplicates = union_all(results).filter(col("piece").isNull())
        span_list = collect_list(struct("start", "end")).alias("removed_spans")
        spans = materialize(duplicates.groupBy("doc_id").agg(span_list))

    return_type = "struct<removed_spans: array<struct<start: bigint, end: bigint>>, kept_bytes: binary>"
    deduplicated = make_batch_udf(spark, return_type, lambda: _remove_spans)(
        struct(text, coalesce("removed_spans", array()))
    )
    n_bytes = octet_length(sanitize_text()).cast("long")
    return with_struct_fields(
        left_join_results(documents, spans), deduplicated, "removed_spans", "kept_bytes"
    ).withColumns(
        {
            "n_bytes": n_bytes,
            "n_removed": n_bytes - octet_length("kept_bytes"),
            "kept_text": make_valid_utf8(col("kept_bytes").cast("string")),
        }
    )


def _find_candidate_segments(
    outer_stage: Stage, texts: DataFrame, window: int, segments_per_shard: int
) -> DataFrame:
    """The pieces whose anchor occurs more than once. Until that is known, only their places are shuffled."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = TextBlock(batch["text"])
            anchors, starts, ends = _find_anchor_runs(block, window)
            rows = block.owners_of(starts)
            bounds = [
                (position - block.offsets[rows]).astype(np.int32)
                for position in (starts, ends + window - 1)
            ]
            yield pa.record_batch(
                [anchors, batch["doc_id"].take(rows), *bounds],
                ["anchor", "doc_id", "start", "end"],
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, doc_texts = (
                pc.list_parent_indices(batch["wanted"]),
                batch["text"].to_pylist(),
            )
            shard, is_split, start, end = batch["wanted"].flatten().flatten()
            locations = zip(
                *(column.to_numpy().tolist() for column in (rows, start, end)),
                strict=True,
            )
            segments = pa.array(
                [doc_texts[row][lo:hi] for row, lo, hi in locations], pa.binary()
            )
            columns = [shard, is_split, batch["doc_id"].take(rows), start, segments]
            yield pa.record_batch(
                columns, ["shard", "is_split", "doc_id", "start", "piece"]
            )

    with workspace(texts.sparkSession) as stage:
        segment_spans = stage(
            texts.mapInArrow(
                locate_segments, "anchor bigint, doc_id bigint, start int, end int"
            )
        )
        by_document = _assign_shards(stage, segment_spans, segments_per_shard).groupBy(
            "doc_id"
        )
        candidates = outer_stage(
            by_document.agg(
                collect_list(struct("shard", "is_split", "start", "end")).alias(
                    "wanted"
                )
            )
        )
    joined = prefilter_by_key_hash(texts, candidates, "doc_id").join(
        candidates, "doc_id"
    )
    return joined.mapInArrow(
        extract_segments,
        "shard bigint, is_split boolean, doc_id bigint, start int, piece binary",
    )


def _assign_shards(
    stage: Stage, segments: DataFrame, segments_per_shard: int
) -> DataFrame:
    counts = stage(segments.groupBy("anchor").count().filter("count > 1"))
    n_shards = ceil(col("count") / segments_per_shard)
    shard = xxhash64("anchor", pmod(xxhash64("doc_id", "start", "count"), n_shards))
    return segments.join(counts, "anchor").withColumns(
        {"shard": shard, "is_split": n_shards > 1}
    )


def _find_anchor_runs(block: TextBlock, window: int) -> np.ndarray:
    """Return a 3-row array: each run's anchor, its first window's start, and one past its last window's start."""
    is_window_start = np.ones(len(block.data), bool)
    for start, end in zip(block.offsets[:-1], block.offsets[1:], strict=True):
        is_window_start[max(start, end - window + 1) : end] = False
    runs = [np.empty((3, 0), np.int64)]
    step = 2**_SLAB_BITS - window
    for offset in range(0, len(block.data) - window + 1, step):
        hashes, minimizers = _compute_minimizers(
            block.data[offset : offset + step + window - 1], window
        )
        valid = is_window_start[offset : offset + len(minimizers)]
        starts = run_starts(minimizers, valid)
        # In periodic text the anchor position advances every period. Merge such runs after the first advance.
        anchors = hashes[minimizers[starts]].view(np.int64)
        same_anchor = np.ones(len(starts), bool)
        same_anchor[run_starts(anchors, valid[starts], starts // window)] = False
        keep_mask = ~(same_anchor & np.roll(same_anchor, 1))
        anchors = anchors[keep_mask]
        starts = starts[keep_mask]
        runs.append(
            np.array(
                [
                    anchors,
                    offset + starts,
                    offset + np.append(starts[1:], len(minimizers)),
                ]
            )[:, valid[starts]]
        )
    return np.concatenate(runs, axis=1)


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every candidate anchor and the position of each window's leftmost minimum hash."""
    hashes = splitmix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy())
    width = 8
    while width < ANCHOR_BYTES:
        hashes = (
            hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        )
        width *= 2
    minima = hashes >> _SLAB_BITS << _SLAB_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window - ANCHOR_BYTES + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes, minima.astype(np.uint16)


def _find_repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    """Return duplicate spans, with a null ``piece``, and the still unresolved windows of split anchors."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in rebatch_by_key(batches, "shard"):
            yield from _iter_match_batches(
                shards.sort_by([("doc_id", "ascending"), ("start", "ascending")]),
                window,
            )

    sharded = segments.select("shard", "is_split", "doc_id", "start", "piece")
    sharded = sharded.repartition(
        task_count(segments.sparkSession), "shard"
    ).sortWithinPartitions("shard")
    return sharded.mapInArrow(
        find_matches, "doc_id bigint, start int, end int, piece binary"
    )


def _iter_match_batches(
    segments: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    block = TextBlock(segments["piece"])
    n_windows = np.diff(block.offsets) - window + 1

    def mark_window_starts(segment_mask: np.ndarray) -> np.ndarray:
        lengths = np.column_stack([n_windows, np.full(len(block), window - 1)])
        return np.repeat(
            np.column_stack([segment_mask, np.zeros(len(block), bool)]), lengths.ravel()
        )

    def make_match_batch(
        starts: np.ndarray, ends: np.ndarray, content: pa.Array
    ) -> pa.RecordBatch:
        rows = block.owners_of(starts)
        shift = segments["start"].to_numpy()[rows] - block.offsets[rows]
        return pa.record_batch(
            [segments["doc_id"].take(rows), starts + shift, ends + shift, content],
            schema=_MATCHES_SCHEMA,
        )

    # Identical segments have identical suffixes, so only the first goes through the Burrows-Wheeler transform.
    _, first_rows = np.unique(
        segments["piece"].dictionary_encode().indices.to_numpy(), return_index=True
    )
    is_duplicate = mark_window_starts(
        np.bincount(first_rows, minlength=len(block)) == 0
    )
    for rows in _pack_shards(
        first_rows,
        segments["shard"].to_numpy()[first_rows],
        np.diff(block.offsets)[first_rows],
    ):
        collection = TextBlock(segments["piece"].take(rows))
        shift = np.repeat(
            block.offsets[rows] - collection.offsets[:-1], np.diff(collection.offsets)
        )
        duplicate_starts = find_repeated_window_starts(collection, window)
        is_duplicate[duplicate_starts + shift[duplicate_starts]] = True

    runs = block.runs(is_duplicate)
    yield make_match_batch(
        runs.starts, runs.ends + window - 1, pa.nulls(len(runs.starts), pa.binary())
    )
    unresolved = np.flatnonzero(
        mark_window_starts(segments["is_split"].to_numpy(zero_copy_only=False))
        & ~is_duplicate
    )
    for offset in range(0, len(unresolved), _WINDOWS_PER_BATCH):
        starts = unresolved[offset : offset + _WINDOWS_PER_BATCH]
        content = np.lib.stride_tricks.sliding_window_view(block.data, window)[
            starts
        ].ravel()
        yield make_match_batch(
            starts,
            starts + window,
            make_binary_array(np.arange(len(starts) + 1) * window, content),
        )


def _pack_shards(
    rows: np.ndarray, shards: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Pack whole shards into CPU-cache-sized collections, grouping similar segment lengths so they finish together.

    Shards with only one distinct segment are skipped because there is nothing to compare.
    """
    _, shard_indices, n_segments = np.unique(
        shards, return_inverse=True, return_counts=True
    )
    sizes = np.bincount(shard_indices, lengths) * (n_segments > 1)
    max_lengths = np.zeros(len(n_segments), np.int64)
    np.maximum.at(max_lengths, shard_indices, lengths)
    order = np.argsort(max_lengths)
    needs_comparison = n_segments[shard_indices] > 1
    rows, collection_ids = (
        rows[needs_comparison],
        np.cumsum(sizes[order]) // _COLLECTION_BYTES,
    )
    collection_ids = collection_ids[np.argsort(order)][shard_indices[needs_comparison]]
    return [
        rows[collection_ids == collection_id]
        for collection_id in np.unique(collection_ids)
    ]


def _remove_spans(batch: pa.StructArray) -> pa.Array:
    texts, span_lists = batch.flatten()
    block, rows = TextBlock(texts), pc.list_parent_indices(span_lists).to_numpy()
    # Leave a one-byte gap between texts so that spans from different texts are never merged.
    padded_offsets = block.offsets + np.arange(len(block) + 1)
    starts, ends = merge_spans(
        *(
            bound.to_numpy() + padded_offsets[rows]
            for bound in span_lists.flatten().flatten()
        )
    )
    offsets, rows = (
        np.searchsorted(starts, padded_offsets),
        np.searchsorted(padded_offsets, starts, "right") - 1,
    )
    run_lengths = np.diff(
        np.column_stack([starts - rows, ends - rows]).ravel(),
        prepend=0,
        append=len(block.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return make_struct_array(
        removed_spans=make_list_array(
            offsets,
            make_struct_array(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
        ),
        kept_bytes=make_binary_array(
            block.offsets - lengths_to_offsets(ends - starts)[offsets],
            block.data[keep_mask],
        ),
    )
