"""Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of a string collection.

They are built column by column, following Bauer, Cox and Rosone (2013) and Cox, Garofalo, Rosone and Sciortino (2016).
"""

from typing import NamedTuple

import numpy as np

from loanloom.llm.texts import TextBlock

# Sentinel that precedes each full string in the BWT. This byte never occurs in valid UTF-8.
END_MARKER = 0xFF


class SuffixIndex(NamedTuple):
    """For each suffix in sorted order: its preceding byte, its LCP with the previous suffix, and its start offset."""

    transform: np.ndarray
    common: np.ndarray
    starts: np.ndarray


def build_suffix_index(strings: TextBlock, max_lcp: int) -> SuffixIndex:
    """Sort all suffixes, empty ones first. Ties preserve string order, and LCP values are capped at ``max_lcp``.

    Each iteration prepends one symbol to the current suffix of every unfinished string. The partial BWT gives the
    insertion positions of the new suffixes, and one sequential merge inserts them into the three arrays.
    """
    n_strings, data = len(strings), strings.data
    prev_bytes = np.roll(data, 1)
    prev_bytes[strings.offsets[:-1][strings.offsets[:-1] < len(data)]] = END_MARKER
    ends = strings.offsets[1:].astype(np.int32)
    is_empty = np.diff(strings.offsets) == 0
    last_bytes = np.full(n_strings, END_MARKER, np.uint8)
    last_bytes[~is_empty] = data[ends[~is_empty] - 1]
    index = SuffixIndex(
        last_bytes, np.zeros(n_strings, np.min_scalar_type(max_lcp + 1)), ends
    )

    active_rows = np.flatnonzero(~is_empty)
    while len(active_rows):
        # LF mapping: the k-th row in this order, with its symbol prepended, is the k-th non-empty suffix.
        symbol_order = np.argsort(index.transform, kind="stable")
        is_active = np.zeros(len(symbol_order), bool)
        is_active[active_rows] = True
        ranks = np.flatnonzero(is_active.take(symbol_order))
        starts = index.starts[symbol_order[ranks]] - 1

        successor_ranks = ranks[np.diff(ranks, append=len(symbol_order)) > 1] + 1
        changed_ranks = np.concatenate([ranks[ranks > 0], successor_ranks])
        lcp = _lcp_after_extension(
            index, symbol_order[changed_ranks - 1], symbol_order[changed_ranks]
        )

        rows = n_strings + ranks
        index = _insert_rows(index, rows, (prev_bytes[starts], 0, starts))
        in_bounds = n_strings + changed_ranks < len(index.common)
        index.common[n_strings + changed_ranks[in_bounds]] = np.minimum(
            lcp[in_bounds], max_lcp
        )
        active_rows = rows[prev_bytes[starts] != END_MARKER]
    return index


def _lcp_after_extension(
    index: SuffixIndex, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return each row pair's LCP after prepending their symbols: the range minimum plus one, or 0 if they differ."""
    same_symbol = index.transform[start_rows] == index.transform[end_rows]
    min_lcp = index.common[end_rows]
    non_adjacent = np.flatnonzero(same_symbol & (end_rows - start_rows > 1))
    if len(non_adjacent):
        # Sort the ranges in descending order so the reduceat slices between them are empty and cost nothing.
        non_adjacent = non_adjacent[np.argsort(-start_rows[non_adjacent])]
        bounds = np.column_stack(
            [start_rows[non_adjacent] + 1, end_rows[non_adjacent]]
        ).ravel()
        min_lcp[non_adjacent] = np.minimum(
            min_lcp[non_adjacent], np.minimum.reduceat(index.common, bounds)[::2]
        )
    return (min_lcp + 1) * same_symbol


def _insert_rows(index: SuffixIndex, rows: np.ndarray, values: tuple) -> SuffixIndex:
    is_old = np.ones(len(index.starts) + len(rows), bool)
    is_old[rows] = False
    merged = SuffixIndex(*(np.empty(len(is_old), column.dtype) for column in index))
    for column, old, new in zip(merged, index, values, strict=True):
        column[is_old], column[rows] = old, new
    return merged


def find_repeated_window_starts(strings: TextBlock, window: int) -> np.ndarray:
    """Return the start offsets of repeated ``window``-byte substrings, excluding each one's first occurrence."""
    index = build_suffix_index(strings, window)
    group_starts = np.flatnonzero(index.common < window)
    first_occurrences = np.repeat(
        np.minimum.reduceat(index.starts, group_starts),
        np.diff(group_starts, append=len(index.starts)),
    )
    return index.starts[index.starts != first_occurrences]
