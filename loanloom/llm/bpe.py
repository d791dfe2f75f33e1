"""Byte-level BPE encoding and decoding using a vocabulary file in the Hugging Face tokenizers format."""

import heapq
import json
import re
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce
from tokenizers import Regex, pre_tokenizers

from loanloom.llm.texts import (
    TextBlock,
    make_batch_udf,
    make_binary_array,
    make_list_array,
    lengths_to_offsets,
    sanitize_text,
)

MAX_FILE_BYTES = 2**26

# Scanning for the lowest merge rank is quadratic in a word's byte length. Longer words use an equivalent heap merge.
SHORT_WORD_LENGTH = 64

# Size limit of the per-task cache of words and token ids. Once it is full, uncached words are re-encoded in each batch.
REMEMBERED_BYTES = 2**24

_NO_MERGE = np.iinfo(np.int32).max
_MERGED_SENTINEL = -1
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that byte-level tokenizers split off together with the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class BytePairCodec:
    """Encodes text columns to token ids and decodes them without a shuffle. The vocabulary file is limited to 64 MB."""

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        self._spark = spark
        self._tables = spark.sparkContext.broadcast(
            _load_vocabulary_tables(Path(vocabulary_file))
        )

    def encode(
        self, df: DataFrame, text: str = "text", output_col: str = "token_ids"
    ) -> DataFrame:
        """Add a column with the token ids of each full text. Special tokens map to their ids but are never inserted.

        Null or empty text yields an empty array. Rows are encoded independently, so duplicates are preserved.
        An existing ``output_col`` is overwritten, and all other columns pass through.
        """
        tables = self._tables
        encode_udf = make_batch_udf(
            self._spark, "array<int>", lambda: _Encoder(tables.value)
        )
        return df.withColumn(output_col, encode_udf(sanitize_text(text)))

    def decode(
        self, df: DataFrame, token_ids: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add a column with the text decoded from each row's token ids, including special tokens.

        Null or unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
        """
        tables = self._tables
        decode_udf = make_batch_udf(
            self._spark,
            "string",
            lambda: lambda ids: _decode_token_ids(ids, tables.value["spellings"]),
        )
        return df.withColumn(
            output_col, decode_udf(coalesce(F.col(token_ids), array()))
        )


def _load_vocabulary_tables(path: Path) -> dict:
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    config = json.loads(path.read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config, path)
    vocab = config["model"]["vocab"]
    unicode_to_byte = _build_unicode_to_byte_map()
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in special_tokens.items()}
    return {
        "byte_ids": np.array(
            [
                vocab[chr(code_point)]
                for code_point in sorted(unicode_to_byte, key=unicode_to_byte.get)
            ],
            np.int64,
        ),
        "pairs": np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        ),
        "merged_ids": np.array(
            [vocab[left + right] for left, right in merges], np.int64
        ),
        "special": special_tokens,
        "classes": _character_classes(),
        # The last entry is the fallback for unknown ids.
        "spellings": pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        ),
    }


def _validate_byte_level_bpe(config: dict, path: Path) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible bytes represent themselves; the rest use code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256) if byte not in remapped_bytes} | dict(
        enumerate(remapped_bytes, 256)
    )


@cache
def _character_classes() -> np.ndarray:
    """Classify each code point using the tokenizers library's Unicode version, which may differ from Python's."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane_start in range(0, len(classes), 2**16):
        plane = "".join(
            chr(code_point)
            for code_point in range(plane_start, plane_start + 2**16)
            if not 0xD800 <= code_point < 0xE000
        )
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            for run, _ in pre_tokenizers.Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(plane):
                classes[ord(run[0]) : ord(run[-1]) + 1] = char_class
    return classes


class _Encoder:
    """Per-task batch encoder: pre-tokenizes text, encodes each distinct uncached word, and reassembles the ids."""

    def __init__(self, tables: dict):
        self.byte_ids = tables["byte_ids"]
        self.merged_ids = tables["merged_ids"]
        self.special = tables["special"]
        self.classes = tables["classes"]
        self.pairs = pd.Index(tables["pairs"])
        self.rank_of = dict(
            zip(tables["pairs"].tolist(), range(len(self.pairs)), strict=True)
        )
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        block = TextBlock(texts)
        word_offsets = self._word_cuts(block)
        words = make_binary_array(word_offsets, block.data).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return make_list_array(
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, block.offsets)],
            encoded.values,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, reusing cached results from earlier batches."""
        # Build the hash table on the batch's words, the smaller side, and probe it with the cached words.
        batch_indices = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], new_words = len(batch_indices) + np.arange(
            len(misses)
        ), words.take(misses)
        ids = pa.concat_arrays([self.known_ids, self._encode_words(new_words)])
        if self.known_words.nbytes + self.known_ids.nbytes < REMEMBERED_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _word_cuts(self, block: TextBlock) -> np.ndarray:
        """Return the starting byte offset of each word, followed by the block's byte length.

        A word is a special token, a contraction, or a run of one character class. A run includes one
        leading space, and a whitespace run excludes its last character when followed by non-whitespace.
        """
        code_points, byte_offsets = block.characters()
        raw = block.data.tobytes()
        bounds = zip(block.offsets[:-1], block.offsets[1:], strict=True)
        match_spans = [
            match.span()
            for start, end in bounds
            for match in self.special_pattern.finditer(raw, start, end)
        ]
        special_spans = np.searchsorted(
            byte_offsets, np.array(match_spans, np.int64).reshape(-1, 2)
        )
        is_hard_boundary = np.zeros(len(byte_offsets), bool)
        is_hard_boundary[np.searchsorted(byte_offsets, block.offsets)] = (
            is_hard_boundary[special_spans]
        ) = True

        classes = self.classes[code_points]
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_hard_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_word_start[starts + 1], is_word_start[starts + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return byte_offsets[is_word_start]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Each id is stored at its token's first byte, so all words share one array."""
        block = TextBlock(words)
        starts = block.offsets[:-1]
        lengths = np.diff(block.offsets)
        ids = self.byte_ids[block.data]
        is_short = lengths <= SHORT_WORD_LENGTH
        self._merge_short_words(ids, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            ids[start : start + length] = self._merge_long_word(
                ids[start : start + length].tolist()
            )
        for token, token_id in self.special.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                ids[starts[word_idx] : starts[word_idx] + len(token)] = [token_id] + [
                    _MERGED_SENTINEL
                ] * (len(token) - 1)
        token_starts = np.flatnonzero(ids != _MERGED_SENTINEL)
        return make_list_array(
            np.searchsorted(token_starts, block.offsets),
            ids[token_starts].astype(np.int32),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer((left << 32 | right).ravel()).astype(np.int32)
        return np.where(ranks < 0, _NO_MERGE, ranks).reshape(left.shape)

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges in place, with one row of token boundaries and one row of pair ranks per word.

        Each merge shortens a word by one token, so the next iteration batches it with words that are one byte shorter.
        """
        max_width = lengths.max(initial=1)
        boundaries = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_boundaries = starts[lengths == width, None] + np.arange(width)
            boundaries = np.concatenate([boundaries, new_boundaries])
            ranks = np.concatenate(
                [
                    ranks,
                    self._ranks(
                        ids[new_boundaries[:, :-1]], ids[new_boundaries[:, 1:]]
                    ),
                ]
            )
            best_pairs = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(ranks)), best_pairs] != _NO_MERGE
            boundaries = boundaries[can_merge]
            ranks = ranks[can_merge]
            best_pairs = best_pairs[can_merge]

            rows = np.arange(len(ranks))
            ids[boundaries[rows, best_pairs]] = self.merged_ids[ranks[rows, best_pairs]]
            ids[boundaries[rows, best_pairs + 1]] = _MERGED_SENTINEL
            keep_mask = np.arange(width) != best_pairs[:, None] + 1
            boundaries = boundaries[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, 1:]].reshape(len(rows), width - 2)
            for neighbour in (best_pairs - 1, best_pairs):
                row = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                col = neighbour[row]
                ranks[row, col] = self._ranks(
                    ids[boundaries[row, col]], ids[boundaries[row, col + 1]]
                )

    def _merge_long_word(self, ids: list[int]) -> list[int]:
        size = len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and next_pos[pos] < size
            return (
                self.rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])
                if has_pair
                else None
            )

        heap = [
            rank * size + pos
            for pos in range(size)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if get_pair_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = int(self.merged_ids[rank]), _MERGED_SENTINEL
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, rank * size + neighbour)
        return ids


def _decode_token_ids(id_lists: pa.ListArray, spellings: pa.Array) -> pa.Array:
    unknown_id = len(spellings) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = TextBlock(
        spellings.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    texts = make_binary_array(
        tokens.offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())],
        tokens.data,
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
