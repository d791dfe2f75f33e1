"""Serialize count tables as compressed blocks, so each n-gram is shuffled as a few bytes instead of a full row."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from loanloom.llm.texts import run_starts

_MERGE_THRESHOLD_ENTRIES = 2**21


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns of non-negative integers, compressing each column's byte planes separately."""
    fields = [
        column.astype(np.min_scalar_type(column.max(initial=0))) for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [bytes([len(fields), *(field.itemsize for field in fields)])]
    for field in fields:
        for plane in field.view(np.uint8).reshape(-1, field.itemsize).T:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(block: bytes) -> list[np.ndarray]:
    widths = list(block[1 : 1 + block[0]])
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block[1 + block[0] :]),
        np.uint8,
    )
    fields = np.split(planes.reshape(sum(widths), -1), np.cumsum(widths)[:-1])
    return [
        field.T.copy().view(f"<u{len(field)}").ravel().astype(np.int64)
        for field in fields
    ]


def _sort_keys(columns: list[np.ndarray]) -> np.ndarray:
    """Pack each row into an integer key that preserves order and ties, using ranks if the values would overflow."""

    def max_bit_length(values: np.ndarray) -> int:
        return int(values.max(initial=0)).bit_length()

    keys = columns[0]
    for column in columns[1:]:
        if max_bit_length(keys) + max_bit_length(column) > 63:
            keys, column = (
                pd.factorize(values, sort=True)[0] for values in (keys, column)
            )
        keys = keys << max_bit_length(column) | column
    return keys


def count_distinct_rows(
    ids: list[np.ndarray], *presorted_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index and a count for each distinct row, in sorted order. ``presorted_columns`` are trailing keys."""
    keys = _sort_keys(ids)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(*(column[order] for column in (keys, *presorted_columns)))
    return order[starts], np.diff(starts, append=len(order))


def merge_count_blocks(blocks: Iterable[bytes]) -> list[np.ndarray]:
    """Merge one or more blocks of ids and counts into sorted distinct n-grams with their total counts."""

    def sum_counts(tables: list) -> list[np.ndarray]:
        *ids, counts = map(np.concatenate, zip(*tables, strict=True))
        keys = _sort_keys(ids)
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        return [
            *(column[order[starts]] for column in ids),
            np.add.reduceat(counts[order], starts),
        ]

    tables, n_buffered = [], 0
    for block in blocks:
        tables.append(unpack(block))
        n_buffered += len(tables[-1][0])
        if n_buffered > _MERGE_THRESHOLD_ENTRIES:
            tables, n_buffered = [sum_counts(tables)], 0
    return sum_counts(tables)


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard with its row indices in ascending order."""
    order = np.argsort(shards, kind="stable")
    for indices in np.split(order, run_starts(shards[order]))[1:]:
        yield int(shards[indices[0]]), indices


def iter_row_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple]:
    """Stream the rows of a sorted partition as dictionaries, grouped by ``keys``."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
    )
