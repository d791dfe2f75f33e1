"""Bounded-size Bloom filters that avoid shuffling rows whose join outcome is already known.

A 64-bit hash selects one slot and sets four of its 64 bits. A saturated filter lets more false positives through to
the join, but does not change the result.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loanloom.frames import unused_column_name
from loanloom.sources.storage import materialize

_MAX_SLOTS = 2**20
_BIT_SHIFTS = (40, 46, 52, 58)


def _slot_and_bits(hashes: Column, n_slots: int) -> tuple[Column, Column]:
    positions = (
        shiftright(hashes, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return pmod(hashes, lit(n_slots)), reduce(Column.bitwiseOR, bits)


def build_bloom_filter(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter of at most 8 MB from a column of hashes, for use with ``might_contain``."""
    bloom_filter = np.zeros(min(_MAX_SLOTS, max(1, df.count())), np.int64)
    slot, bits = _slot_and_bits(col(hash_col), len(bloom_filter))
    slot_bits = df.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("bits")).toArrow()
    bloom_filter[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test signed hashes for membership in the filter, with few false positives and no false negatives."""
    bits = reduce(np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS))
    return bloom_filter[hashes % len(bloom_filter)] & bits == bits


def bloom_semi_join(
    documents: DataFrame, lookup: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the documents whose key occurs in ``lookup``, as an exact semi-join that shuffles few texts.

    A key-only join finds the Bloom filter's false positives. Only the documents that match a second filter, built
    from those false positives, are joined as full rows.
    """
    candidates = _apply_bloom_filter(documents, lookup, key, "left_semi")
    false_positives = materialize(
        candidates.select(key).distinct().join(lookup, key, "left_anti")
    )
    confirmed, ambiguous = (
        _apply_bloom_filter(candidates, false_positives, key, how)
        for how in ("left_anti", "left_semi")
    )
    return confirmed.unionByName(ambiguous.join(lookup, key, "left_semi"))


def _apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    slot, bits = _slot_and_bits(
        xxhash64(col(key).cast(df.schema[key].dataType)), _MAX_SLOTS
    )
    slot_col, bits_col = (
        unused_column_name(df) + suffix for suffix in ("slot", "bits")
    )
    bloom_filter = lookup.groupBy(slot.alias(slot_col)).agg(
        bit_or(bits).alias(bits_col)
    )
    return df.join(
        broadcast(bloom_filter),
        (slot == col(slot_col)) & (bits.bitwiseAND(col(bits_col)) == bits),
        how,
    )
