"""Language identification by word frequencies, backing off to character n-grams (Jauhiainen et al. 2016)."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, sha2, unhex

from loanloom.frames import unused_column_name
from loanloom.llm.count_shards import pack, unpack
from loanloom.llm.documents import (
    left_join_results,
    top_by_weight,
    look_up,
    with_struct_fields,
)
from loanloom.llm.texts import (
    Spans,
    TextBlock,
    make_batch_udf,
    make_binary_array,
    limit_arrow_batch_size,
    make_list_array,
    map_batches,
    lengths_to_offsets,
    expand_spans,
    make_struct_array,
    sanitize_text,
)
from loanloom.sources.storage import materialize, workspace

UNDETERMINED = "und"

# Sentinel n-gram length that marks whole-word features.
_WHOLE_WORD = 0

_PREDICTION_SCHEMA = "lang_pred string, score double"
_PARTIAL_SCORES_SCHEMA = """
    digests array<binary>, totals array<double>, n_words array<long>, wanted array<long>, words string, uses binary
"""


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language feature frequencies.

    Each entry has a ``lang``, an n-gram ``length``, a ``feature`` hash and its ``log_frequency`` in that language.
    ``entries`` holds the common features and ``rare_entries`` holds the rest, if any.
    """

    entries: pa.Table
    rare_entries: DataFrame | None
    languages: pa.Array
    longest_gram: int


def fit_language_profiles(
    labelled_df: DataFrame, longest_gram: int = 4, max_entries: int = 500_000
) -> LanguageProfiles:
    """Count the words and character n-grams in ``text`` per ``lang``. Rows missing either value are ignored.

    Counts cover all rows, including duplicates, and no entry is pruned. The features with the highest relative
    frequency in any language are broadcast, up to ``max_entries`` entries, and the rest are joined. This limit
    affects performance only, not results.
    """
    spark = labelled_df.sparkSession
    limit_arrow_batch_size(spark)
    texts = labelled_df.where(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = map_batches(
        texts, _count_words, "lang string, word string, n bigint"
    )
    words = partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    features = map_batches(
        words,
        partial(_count_features, longest_gram=longest_gram),
        "lang string, length int, feature bigint, n bigint",
    )
    with workspace(spark) as stage:
        counts = stage(
            features.groupBy("lang", "length", "feature").agg(F.sum("n").alias("n"))
        )
        totals = stage(counts.groupBy("lang", "length").agg(F.sum("n").alias("total")))
        relative_frequency = col("n") / col("total")
        entry_columns = (
            "lang",
            "length",
            "feature",
            log(relative_frequency).alias("log_frequency"),
        )
        weight = (
            F.max(relative_frequency)
            .over(Window.partitionBy("feature"))
            .alias("weight")
        )
        entries = stage(
            counts.join(broadcast(totals), ["lang", "length"]).select(
                *entry_columns, weight
            )
        )
        common = top_by_weight(entries, col("weight"), max_entries).toArrow()
        rare = (
            entries.where(col("weight") < pc.min(common["weight"]).as_py())
            if len(common)
            else entries
        )
        return LanguageProfiles(
            entries=common.drop_columns("weight"),
            rare_entries=None if rare.isEmpty() else materialize(rare.drop("weight")),
            languages=pc.unique(totals.toArrow()["lang"]).sort(),
            longest_gram=longest_gram,
        )


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, unseen_frequency: float = 1e-7
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from the full ``text`` and no other column.

    A word found in any profile is scored by its log frequency in each language, with ``unseen_frequency`` as the
    floor. Other words back off to the mean score of their known n-grams, at the longest length with a match. The
    prediction is the language with the highest mean word score, with ties broken by name. ``score`` is its per-word
    likelihood, normalized across languages.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the profiles are empty.
    Rows are scored independently, so duplicates are preserved. Existing columns with either name are overwritten.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    broadcast_profiles = spark.sparkContext.broadcast(
        (profiles.entries, profiles.languages, profiles.longest_gram)
    )

    def make_scorer() -> _LanguageScorer:
        return _LanguageScorer(*broadcast_profiles.value, unseen_frequency)

    if profiles.rare_entries is None:
        predict_udf = make_batch_udf(
            spark, f"struct<{_PREDICTION_SCHEMA}>", make_scorer
        )
        return with_struct_fields(
            documents, predict_udf(sanitize_text()), "lang_pred", "score"
        )

    # Rows might not have an id, so use a digest of the text as the join key for predictions.
    join_key = unused_column_name(documents)
    digest = unhex(sha2(sanitize_text(), 256))
    texts = documents.select(digest.alias("digest"), sanitize_text().alias("text"))
    with workspace(spark) as stage:
        partial_scores = map_batches(
            texts,
            lambda batches: map(make_scorer().begin, batches),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_scores = look_up(
            stage,
            partial_scores,
            profiles.rare_entries.withColumn("key", col("feature")),
            "key",
        )
        predictions = map_batches(
            partial_scores,
            lambda batches: make_scorer().finish(batches),
            f"digest binary, {_PREDICTION_SCHEMA}",
        )
        predictions = materialize(predictions.dropDuplicates(["digest"]))
    return left_join_results(
        documents.withColumn(join_key, digest),
        predictions.withColumnRenamed("digest", join_key),
        join_key,
    ).drop(join_key)


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, Spans]:
    """Split texts into lowercased runs of letters and combining marks."""
    block = TextBlock(pc.utf8_lower(texts))
    in_word = block.between("a", "z")
    is_non_ascii = block.data > 127
    code_points, byte_offsets = TextBlock(
        pa.array([block.data[is_non_ascii].tobytes()])
    ).characters()
    indices, unique_code_points = pd.factorize(code_points)
    is_letter = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in unique_code_points
        ],
        bool,
    )
    in_word[is_non_ascii] = np.repeat(is_letter[indices], np.diff(byte_offsets))
    spans = block.runs(in_word)
    words = make_binary_array(
        lengths_to_offsets(spans.ends - spans.starts), block.data[in_word]
    )
    return words.view(pa.string()).dictionary_encode(), spans


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each word or n-gram. If ``length`` > 1, words are space-padded at both ends."""
    padding = pa.scalar(" " if length > 1 else "", words.type)
    separator = pa.scalar("", words.type)
    block = TextBlock(pc.binary_join_element_wise(padding, words, padding, separator))
    if length == _WHOLE_WORD:
        return np.arange(len(block)), block.hashes(
            block.offsets[:-1], block.offsets[1:]
        ).view(np.int64)
    _, byte_offsets = block.characters()
    word_offsets = np.searchsorted(byte_offsets, block.offsets)
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    starts = expand_spans(word_offsets[:-1], counts)
    hashes = block.hashes(byte_offsets[starts], byte_offsets[starts + length])
    return np.repeat(np.arange(len(block)), counts), hashes.view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (words, spans), languages = (
            _tokenize(batch["text"]),
            batch["lang"].dictionary_encode(),
        )
        pairs = (
            np.repeat(languages.indices.to_numpy().astype(np.int64) << 32, spans.counts)
            | words.indices.to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        columns = [
            languages.dictionary.take(pairs >> 32),
            words.dictionary.take(pairs & 0xFFFFFFFF),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "word", "n"])


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in range(longest_gram + 1):
            rows, features = _extract_features(batch["word"], length)
            lengths = np.full(len(rows), length, np.int32)
            keys = {
                "lang": batch["lang"].take(rows),
                "length": lengths,
                "feature": features,
            }
            groups = pa.table(keys | {"n": batch["n"].take(rows)}).group_by(
                list(keys), use_threads=False
            )
            yield from groups.aggregate([("n", "sum")]).rename_columns(
                {"n_sum": "n"}
            ).to_batches()


class _LanguageScorer:
    """Scores batches of texts. Entries are stored sparsely, as log frequency gains over an unseen feature.

    If there are rare entries, ``begin`` scores the common words and ``finish`` scores the rest after the join.
    """

    def __init__(
        self,
        entries: pa.Table,
        languages: pa.Array,
        longest_gram: int,
        unseen_frequency: float,
    ):
        self.languages = languages
        self.unseen_frequency = unseen_frequency
        self.lengths = (_WHOLE_WORD, *range(longest_gram, 0, -1))
        self.common = self._indexed(entries)

    def _indexed(self, entries: pa.Table) -> dict[int, tuple]:
        entries = entries.sort_by("feature")
        by_length = {}
        for length in self.lengths:
            subset = entries.filter(pc.equal(entries["length"], length))
            features, counts = np.unique(
                subset["feature"].to_numpy(), return_counts=True
            )
            languages = pc.index_in(subset["lang"], self.languages).to_numpy()
            gains = np.maximum(
                subset["log_frequency"].to_numpy() - np.log(self.unseen_frequency), 0
            )
            by_length[length] = (
                pd.Index(features),
                lengths_to_offsets(counts),
                languages,
                gains,
            )
        return by_length

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not len(self.languages):
            return make_struct_array(
                lang_pred=pa.array([UNDETERMINED] * len(texts)),
                score=np.zeros(len(texts)),
            )
        words, spans = _tokenize(texts)
        scores = self._word_scores(words.dictionary, self.common)
        totals = _totals(scores, spans.owners, words.indices.to_numpy(), len(texts))
        return self._verdicts(totals, spans.counts * _has_letter(texts))

    def begin(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row with the partial totals, the deferred words and their occurrences, and features to look up."""
        words, spans = _tokenize(batch["text"])
        text_indices = spans.owners
        codes = words.indices.to_numpy()
        needs_lookup = (
            self.common[_WHOLE_WORD][0].get_indexer(
                _extract_features(words.dictionary, _WHOLE_WORD)[1]
            )
            < 0
        )
        scores = np.zeros((len(self.languages), len(needs_lookup)))
        deferred_words = words.dictionary.filter(needs_lookup)
        scores[:, ~needs_lookup] = self._word_scores(
            words.dictionary.filter(~needs_lookup), self.common
        )
        positions = np.flatnonzero(needs_lookup[codes])
        partial_scores = {
            "digests": _to_single_list_array(batch["digest"]),
            "totals": _to_single_list_array(
                _totals(scores, text_indices, codes, len(batch)).ravel()
            ),
            "n_words": _to_single_list_array(spans.counts * _has_letter(batch["text"])),
            "wanted": _to_single_list_array(self._wanted(deferred_words)),
            "words": pc.binary_join(_to_single_list_array(deferred_words), " "),
            "uses": [
                (
                    pack(
                        text_indices[positions],
                        np.cumsum(needs_lookup)[codes[positions]] - 1,
                    )
                    if len(positions)
                    else b""
                )
            ],
        }
        return pa.record_batch(partial_scores)

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            n_words = row["n_words"].values.to_numpy()
            totals = (
                row["totals"]
                .values.to_numpy()
                .reshape(len(self.languages), len(n_words))
            )
            if words := row["words"].as_py():
                rare = self._indexed(pa.Table.from_struct_array(row["found"].values))
                scores = self._word_scores(
                    pa.array(words.split(" ")), self.common, rare
                )
                totals = totals + _totals(
                    scores, *unpack(row["uses"].as_py()), len(n_words)
                )
            columns = [
                row["digests"].values,
                *self._verdicts(totals, n_words).flatten(),
            ]
            yield pa.record_batch(columns, ["digest", "lang_pred", "score"])

    def _verdicts(self, totals: np.ndarray, n_words: np.ndarray) -> pa.StructArray:
        means = totals / np.maximum(n_words, 1)
        return make_struct_array(
            lang_pred=pc.if_else(
                n_words > 0, self.languages.take(means.argmax(axis=0)), UNDETERMINED
            ),
            score=(n_words > 0) / np.exp(means - means.max(axis=0)).sum(axis=0),
        )

    def _wanted(self, words: pa.Array) -> np.ndarray:
        """Return the non-common features to look up, backing off for each word until a common feature matches."""
        lookup_hashes = []
        for length in self.lengths:
            rows, features = _extract_features(words, length)
            is_common = self.common[length][0].get_indexer(features) >= 0
            lookup_hashes.append(features[~is_common])
            words = words.filter(
                np.bincount(rows[is_common], minlength=len(words)) == 0
            )
        return pd.unique(np.concatenate(lookup_hashes))

    def _word_scores(self, words: pa.Array, *tables: dict[int, tuple]) -> np.ndarray:
        """Return a score matrix of shape (n_languages, n_words). The tables must have disjoint features."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for length in self.lengths:
            word_indices, features = _extract_features(words.take(unscored), length)
            n_known = np.zeros(len(unscored), np.int64)
            for feature_index, offsets, languages, gains in (
                table[length] for table in tables
            ):
                positions = feature_index.get_indexer(features)
                rows = word_indices[positions >= 0]
                positions = positions[positions >= 0]
                n_known += np.bincount(rows, minlength=len(unscored))
                n_entries = offsets[positions + 1] - offsets[positions]
                entries = expand_spans(offsets[positions], n_entries)
                rows = np.repeat(rows, n_entries)
                np.add.at(scores, (languages[entries], unscored[rows]), gains[entries])
            scores[:, unscored] /= np.maximum(n_known, 1)
            unscored = unscored[n_known == 0]
        return scores


def _totals(
    word_scores: np.ndarray,
    text_indices: np.ndarray,
    word_indices: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Sum word scores by text into a matrix of shape (n_languages, n_texts)."""
    return np.array(
        [
            np.bincount(text_indices, scores[word_indices], n_texts)
            for scores in word_scores
        ],
        float,
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()], bool)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return make_list_array(np.array([0, len(values)]), values)
