"""HyperMinHash sketches (Yu and Weber 2020) of word shingles.

Each shingle is hashed into one of 128 buckets. A 16-bit register encodes each bucket's minimum hash as its number
of leading zeros plus one, and the ten bits after the first set bit. An empty bucket's register is 0.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.texts import TextBlock, splitmix64, run_starts, window_hashes

BUCKET_BITS = 7
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# With 32 LSH bands, the false negative rate for sets with 75% similarity is about five in a million.
BAND_WIDTH = 4

_DOUBLE_BITS = 53


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``shingle_size`` words is a single shingle."""
    block = TextBlock(pc.ascii_lower(texts))
    words = block.words()
    word_hashes = block.hashes(words.starts, words.ends)
    shingle_hashes = splitmix64(window_hashes(word_hashes, shingle_size))
    hash_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            shingles = np.sort(shingle_hashes[start : end - shingle_size + 1])
            hash_sets.append(shingles[run_starts(shingles)])
        else:
            hash_sets.append(
                splitmix64(window_hashes(word_hashes[start:end], end - start))
            )
    return hash_sets


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of HyperMinHash registers for each sorted set of hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    buckets = hashes >> (64 - BUCKET_BITS)
    min_indices = run_starts(rows, buckets)
    remaining_bits = hashes[min_indices] << BUCKET_BITS >> (64 - _DOUBLE_BITS) | 1
    fraction, bit_length = np.frexp(remaining_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    registers = np.zeros((len(hash_sets), BUCKETS), np.uint16)
    registers[rows[min_indices], buckets[min_indices]] = (
        _DOUBLE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Compute each row's LSH band keys. Densification fills empty buckets from non-empty ones (Shrivastava 2017)."""
    probe_order = (
        splitmix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    densified = registers.astype(np.uint64)
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in probe_order:
        source_values = registers[rows, source_buckets[buckets]]
        densified[rows, buckets] = source_buckets[buckets] << 16 | source_values
        rows = rows[source_values == 0]
        buckets = buckets[source_values == 0]
    keys = np.arange(BUCKETS // BAND_WIDTH, dtype=np.uint64)
    for offset in range(BAND_WIDTH):
        keys = splitmix64(keys) + densified[:, offset::BAND_WIDTH]
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray, other: np.ndarray, size: np.ndarray, other_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of non-empty buckets for each sketch pair, given their set sizes.

    Different shingles can produce equal registers, so the expected number of such collisions is subtracted.
    """
    n_non_empty = np.count_nonzero(registers | other, axis=1)
    n_matches = np.count_nonzero((registers == other) & (registers != 0), axis=1)
    expected_collisions = (
        (
            _leading_zero_probabilities(size) * _leading_zero_probabilities(other_size)
        ).sum(axis=1)
        * BUCKETS
        / 2**MANTISSA_BITS
    )
    return np.maximum(n_matches - expected_collisions, 0) / n_non_empty, n_non_empty


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a bucket's leading-zero count for each set size."""
    bin_edges = 0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + _DOUBLE_BITS)
    return np.diff(np.exp(sizes[:, None] * np.log1p(-bin_edges)), axis=1)
