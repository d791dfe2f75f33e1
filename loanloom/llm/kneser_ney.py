"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman 1999) with sharded counts.

Apart from unigrams, every count needed for P(w | u, v) belongs to an n-gram whose last context word is v. Sharding by
v therefore lets each trigram be scored within a single shard. Each word is assigned a shard range proportional to its
frequency. To handle skew, a frequent v is sub-sharded by u, and its bigrams (at most one per vocabulary word) are
replicated to each sub-shard.

Only the common words and a Bloom filter of the rare words are broadcast. Trigrams containing a possibly rare word are
deferred: they are packed into one row per batch, and their ids are resolved by a join with the rare word table. All
rare words share one shard range.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)

from loanloom.frames import union_all
from loanloom.llm.count_shards import (
    iter_row_groups,
    pack,
    group_indices_by_shard,
    merge_count_blocks,
    count_distinct_rows,
    unpack,
)
from loanloom.llm.documents import top_by_weight, look_up, task_count
from loanloom.llm.membership import build_bloom_filter, might_contain
from loanloom.llm.texts import (
    Spans,
    TextBlock,
    limit_arrow_batch_size,
    make_list_array,
    splitmix64,
    lengths_to_offsets,
    run_starts,
    sanitize_text,
)
from loanloom.sources.storage import Stage, materialize, workspace

Batches = Iterator[pa.RecordBatch]

# Reserved ids for out-of-vocabulary words and the start/end-of-text token.
_UNKNOWN, _BORDER = 0, 1

# Number of interleaved sequences used to assign rare word ids in parallel.
_ID_SERIES = 2**12

_MIN_SHARDS = 48
_MAX_SHARD_WORDS = 2**20
_BLOCK_SCHEMA = "shard long, block binary"
_BIGRAMS, _TRIGRAMS, _QUESTIONS = range(3)
_SHARD_KEY_COLUMNS = ("shard", "lane", "kind")

# Discounts for counts of 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``counts`` holds every shard's count blocks; the broadcasts have one entry per common word.

    ``rare_words`` holds the rest of the vocabulary, if any: the ``word`` hash, its ``id`` and its ``unigram`` count.
    """

    counts: DataFrame
    n_shards: int
    vocabulary: Broadcast
    unigrams: Broadcast
    rare_words: DataFrame | None
    discounts: dict[int, np.ndarray]
    n_unknown_words: int


def fit_kneser_ney(
    reference_df: DataFrame, broadcast_words: int = 500_000
) -> KneserNeyModel:
    """Fit a trigram model on the ``text`` column of a trusted reference corpus, without pruning.

    Text is split on ASCII whitespace, with A to Z lowercased. The vocabulary holds every word that occurs at least
    twice; singletons are used to train the unknown token. Up to ``broadcast_words`` of the most frequent words are
    broadcast and the rest are joined. This limit affects performance only, not results.
    """
    spark = reference_df.sparkSession
    limit_arrow_batch_size(spark)
    with workspace(spark) as stage:
        texts = stage(
            reference_df.select(
                lit(0).cast("long").alias("key"), sanitize_text().alias("text")
            )
        )
        vocab_args, rare_words, n_known_words, n_unknown_words = _fit_vocabulary(
            stage, texts, broadcast_words
        )
        vocabulary = spark.sparkContext.broadcast(vocab_args)
        local_vocab = _Vocabulary(*vocab_args)

        def map_to_blocks(df: DataFrame, func: Callable) -> DataFrame:
            return df.mapInArrow(
                lambda batches: func(batches, _Vocabulary(*vocabulary.value)),
                _BLOCK_SCHEMA,
            )

        def sum_by_shard(df: DataFrame) -> DataFrame:
            partitioned = df.repartition(
                local_vocab.n_shards, "shard"
            ).sortWithinPartitions("shard")
            return partitioned.mapInArrow(
                _sum_shards, f"{_BLOCK_SCHEMA}, seen array<long>"
            )

        sources = _trigram_sources(stage, texts, vocabulary, rare_words)
        trigrams = materialize(
            sum_by_shard(
                union_all(map_to_blocks(df, _count_trigrams) for df in sources)
            )
        )
        bigrams = stage(sum_by_shard(map_to_blocks(trigrams, _count_continuations)))
        unigrams = stage(_count_unigrams(bigrams))
        counts_by_kind = {
            _BIGRAMS: materialize(map_to_blocks(bigrams, _replicate_to_subshards)),
            _TRIGRAMS: trigrams,
        }
        return KneserNeyModel(
            counts=union_all(
                df.select("shard", "block", lit(kind).alias("kind"))
                for kind, df in counts_by_kind.items()
            ),
            n_shards=local_vocab.n_shards,
            vocabulary=vocabulary,
            unigrams=spark.sparkContext.broadcast(
                _Unigrams(unigrams, local_vocab.first_rare, n_known_words + 2)
            ),
            rare_words=(
                None
                if rare_words is None
                else materialize(rare_words.drop("unigram").join(unigrams, "id"))
            ),
            discounts={
                _BIGRAMS: _estimate_discounts_from_shards(bigrams),
                _TRIGRAMS: _estimate_discounts_from_shards(trigrams),
            },
            n_unknown_words=n_unknown_words,
        )


def compute_perplexities(
    texts: DataFrame, model: KneserNeyModel, waves: int = 3
) -> DataFrame:
    """Return the ``perplexity`` of each ``text`` that has at least one word, identified by its ``key`` (a long).

    Perplexity is per token, including the end-of-text token. Each out-of-vocabulary word gets an equal share of the
    unknown token's probability. Each batch's trigrams are counted, shuffled to their shards and joined to the model
    counts. Shards are processed in ``waves`` passes, each of which rereads the texts, so only one pass's shuffle data
    is on disk at a time. If the model has fewer shards than the session has tasks, the texts are salted with a
    ``lane`` column and the model is replicated for each salt value.
    """
    spark = texts.sparkSession
    vocabulary = model.vocabulary
    limit_arrow_batch_size(spark)
    texts = texts.select("key", sanitize_text().alias("text"))
    score = partial(
        _score_shards,
        unigrams=model.unigrams,
        discounts=model.discounts,
        n_unknown=model.n_unknown_words,
    )
    n_salts = max(1, task_count(spark) // model.n_shards)
    counts = model.counts.withColumn(
        "lane", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    with workspace(spark) as stage:
        sources = _trigram_sources(stage, texts, vocabulary, model.rare_words)
        sums = []
        for wave in range(waves):
            build_requests = partial(
                _build_lookup_requests, vocabulary=vocabulary, wave=wave, waves=waves
            )
            requests = union_all(
                df.mapInArrow(build_requests, f"{_BLOCK_SCHEMA}, keys binary")
                for df in sources
            )
            requests = requests.withColumns(
                {"kind": lit(_QUESTIONS), "lane": spark_partition_id() % n_salts}
            )
            combined = union_all([requests, counts.where(col("shard") % waves == wave)])
            partitioned = combined.repartition(
                model.n_shards * n_salts, "shard", "lane"
            ).sortWithinPartitions(*_SHARD_KEY_COLUMNS)
            scores = partitioned.mapInArrow(score, "key long, log double, n double")
            sums.append(
                stage(
                    scores.groupBy("key").agg(
                        F.sum("log").alias("log"), F.sum("n").alias("n")
                    )
                )
            )
        return materialize(
            union_all(sums)
            .groupBy("key")
            .agg(exp(-F.sum("log") / F.sum("n")).alias("perplexity"))
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, Spans]:
    block = TextBlock(pc.ascii_lower(texts))
    words = block.words()
    return block.hashes(words.starts, words.ends).view(np.int64), words


def _fit_vocabulary(
    stage: Stage, texts: DataFrame, broadcast_words: int
) -> tuple[tuple, DataFrame | None, int, int]:
    """The arguments of ``_Vocabulary``, the rare words, and how many words occur more than once and just once."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique(_hash_words(batch["text"])[0], return_counts=True)),
                ["word", "n"],
            )

    word_counts = stage(
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_distinct, n_singletons, n_words = word_counts.agg(
        count("*"), count_if(col("n") == 1), coalesce(F.sum("n"), lit(0))
    ).first()
    known = word_counts.where("n > 1")
    common = top_by_weight(known, col("n"), broadcast_words).toArrow()
    common = common.sort_by([("n", "descending"), ("word", "ascending")])
    words = common["word"].to_numpy()
    counts = common["n"].to_numpy()
    n_rare = int(n_words - n_singletons - counts.sum())
    rare_words = None
    rare_filter = np.zeros(1, np.int64)
    if n_rare:
        # Words with equal counts are either all common or all rare.
        rare = known.where(col("n") < int(counts[-1])) if len(counts) else known
        bucket = pmod("word", lit(_ID_SERIES))
        index_in_bucket = (
            row_number().over(Window.partitionBy(bucket).orderBy("word")).cast("long")
            - 1
        )
        ids = len(words) + 2 + index_in_bucket * _ID_SERIES + bucket
        rare_words = stage(
            rare.select("word", ids.alias("id"), lit(0).alias("unigram"))
        )
        rare_filter = build_bloom_filter(rare_words, "word")
    counts = np.append(
        np.maximum(np.concatenate([[n_singletons, texts.count()], counts]), 1), n_rare
    )
    shard_words = min(_MAX_SHARD_WORDS, math.ceil(counts.sum() / _MIN_SHARDS))
    return (
        (words, counts, shard_words, rare_filter),
        rare_words,
        n_distinct - n_singletons,
        n_singletons,
    )


class _Trigrams(NamedTuple):
    """A batch of trigrams (u, v, w) in columnar form.

    ``ids`` holds the columns v, u and w, ``rare_unigrams`` the unigram count of w if it is rare, and ``owners`` the
    index in ``keys`` of each trigram's text.
    """

    ids: list[np.ndarray]
    rare_unigrams: np.ndarray
    owners: np.ndarray
    keys: np.ndarray


class _Vocabulary:
    """Maps words to ids and shards. ``counts`` has one entry per id below ``first_rare``, then one for all rare words."""

    def __init__(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        shard_words: int,
        rare_filter: np.ndarray,
    ):
        self.words = pd.Index(words)
        self.counts = counts
        self.shard_words = shard_words
        self.rare_filter = rare_filter
        self.first_rare = len(words) + 2
        self.stretches = lengths_to_offsets(counts)
        self.n_shards = math.ceil(self.stretches[-1] / shard_words)

    def _read(
        self, texts: pa.Array, waiting: bool
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Extract trigrams and return their word ids, their text indices and the word hashes to look up.

        If ``waiting`` is true, select the trigrams that need the rare word join; otherwise select the rest. One
        trigram ends at each word or end of text. Possibly rare words get temporary ids starting at ``first_rare``.
        """
        hashes, words = _hash_words(texts)
        word_ids = self.words.get_indexer(hashes) + 2
        unmatched = np.flatnonzero(word_ids < 2)
        maybe_rare = unmatched[might_contain(self.rare_filter, hashes[unmatched])]
        codes, lookup_hashes = pd.factorize(hashes[maybe_rare])
        word_ids[unmatched] = _UNKNOWN
        word_ids[maybe_rare] = self.first_rare + codes
        ids = np.full(len(word_ids) + len(texts) + 2, _BORDER)
        ids[np.arange(len(word_ids)) + words.owners + 2] = word_ids
        last, word = ids[1:-1], ids[2:]
        first = np.where(last == _BORDER, _BORDER, ids[:-2])
        needs_lookup = np.maximum(np.maximum(first, last), word) >= self.first_rare
        selected = np.flatnonzero(
            ((last != _BORDER) | (word != _BORDER)) & (needs_lookup == waiting)
        )
        text_indices = np.repeat(np.arange(len(texts)), words.counts + 1)
        return (
            [last[selected], first[selected], word[selected]],
            text_indices[selected],
            lookup_hashes,
        )

    def parcels(self, batches: Batches) -> Batches:
        for batch in batches:
            ids, text_indices, hashes = self._read(batch["text"], waiting=True)
            if len(hashes):
                keys = batch["key"].to_numpy().tobytes()
                hashes = make_list_array(lengths_to_offsets([len(hashes)]), hashes)
                yield pa.record_batch(
                    {
                        "block": [pack(*ids, text_indices)],
                        "keys": [keys],
                        "wanted": hashes,
                    }
                )

    def trigrams(self, batches: Batches) -> Iterator[_Trigrams]:
        """Yield the trigrams that need no lookup from text batches, or the deferred trigrams from joined batches."""
        for batch in batches:
            if "text" in batch.schema.names:
                ids, text_indices, _ = self._read(batch["text"], waiting=False)
                yield _Trigrams(
                    ids,
                    np.zeros(len(text_indices), np.uint8),
                    text_indices,
                    batch["key"].to_numpy(),
                )
            else:
                yield from map(
                    self._opened, batch["block"], batch["keys"], batch["found"]
                )

    def _opened(
        self, block: pa.Scalar, keys: pa.Scalar, matches: pa.ListScalar
    ) -> _Trigrams:
        *ids, text_indices = unpack(block.as_py())
        temp_ids = self.first_rare + matches.values.field("place").to_numpy()
        id_map = np.arange(ids[-1].max() + 1)
        id_map[self.first_rare :], unigrams = _UNKNOWN, np.zeros_like(id_map)
        id_map[temp_ids], unigrams[temp_ids] = (
            matches.values.field(name).to_numpy() for name in ("id", "unigram")
        )
        keys = np.frombuffer(keys.as_py(), np.int64)
        return _Trigrams(
            [id_map[column] for column in ids], unigrams[ids[-1]], text_indices, keys
        )

    def shards_of(self, last: np.ndarray, first: np.ndarray) -> np.ndarray:
        range_ids = np.minimum(last, self.first_rare)
        shard_keys = np.where(last < self.first_rare, last << 32 ^ first, last)
        hashes = (splitmix64(shard_keys.view(np.uint64)) >> 1).view(np.int64)
        return (
            self.stretches[range_ids] + hashes % self.counts[range_ids]
        ) // self.shard_words

    def parts_of(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards that need each context word's bigrams."""
        range_ids = np.minimum(last, self.first_rare)
        is_rare = last >= self.first_rare
        start = np.where(
            is_rare,
            self.shards_of(last, last),
            self.stretches[range_ids] // self.shard_words,
        )
        return start, np.where(
            is_rare,
            1,
            (self.stretches[range_ids + 1] - 1) // self.shard_words - start + 1,
        )


def _trigram_sources(
    stage: Stage, texts: DataFrame, vocabulary: Broadcast, rare_words: DataFrame | None
) -> list[DataFrame]:
    """Return the input DataFrames for ``_Vocabulary.trigrams``, which together yield each trigram exactly once."""
    if rare_words is None:
        return [texts]
    deferred = texts.mapInArrow(
        lambda batches: _Vocabulary(*vocabulary.value).parcels(batches),
        "block binary, keys binary, wanted array<long>",
    )
    return [texts, look_up(stage, deferred, rare_words, "word")]


def _pack_shard_blocks(shards: np.ndarray, *columns: np.ndarray) -> Batches:
    rows = [
        {"shard": shard, "block": pack(*(column[indices] for column in columns))}
        for shard, indices in group_indices_by_shard(shards)
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _tables(batches: Batches) -> Iterator[list[np.ndarray]]:
    return (unpack(block) for batch in batches for block in batch["block"].to_pylist())


def _count_trigrams(batches: Batches, vocabulary: _Vocabulary) -> Batches:
    for trigrams in vocabulary.trigrams(batches):
        indices, counts = count_distinct_rows(trigrams.ids)
        last, first, word = (column[indices] for column in trigrams.ids)
        yield from _pack_shard_blocks(
            vocabulary.shards_of(last, first), last, first, word, counts
        )


def _count_continuations(batches: Batches, vocabulary: _Vocabulary) -> Batches:
    """Compute each bigram's continuation count: the number of distinct words that precede it."""
    for last, _, word, _ in _tables(batches):
        indices, counts = count_distinct_rows([last, word])
        yield from _pack_shard_blocks(
            vocabulary.parts_of(last[indices])[0], last[indices], word[indices], counts
        )


def _replicate_to_subshards(batches: Batches, vocabulary: _Vocabulary) -> Batches:
    for last, word, counts in _tables(batches):
        first_shard, n_subshards = vocabulary.parts_of(last)
        for subshard in range(n_subshards.max()):
            mask = n_subshards > subshard
            yield from _pack_shard_blocks(
                first_shard[mask] + subshard, last[mask], word[mask], counts[mask]
            )


def _sum_shards(batches: Batches) -> Batches:
    for shard, rows in iter_row_groups(batches, "shard"):
        table = merge_count_blocks(row["block"] for row in rows)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "block": pack(*table),
                    "seen": _count_of_counts(table[-1]),
                }
            ]
        )


def _count_of_counts(counts: np.ndarray) -> list[int]:
    """Return the number of n-grams that occur exactly 1, 2, 3 and 4 times."""
    return [int(np.count_nonzero(counts == k)) for k in range(1, 5)]


def _estimate_discounts(seen: list[int]) -> np.ndarray:
    if all(seen):
        base = seen[0] / (seen[0] + 2 * seen[1])
        estimated = [k - (k + 1) * base * seen[k] / seen[k - 1] for k in (1, 2, 3)]
        if min(estimated) > 0:
            return np.array([0, *estimated])
    return np.array(_FALLBACK_DISCOUNTS)


def _estimate_discounts_from_shards(shards: DataFrame) -> np.ndarray:
    return _estimate_discounts(
        list(shards.agg(*(F.sum(col("seen")[i]) for i in range(4))).first())
    )


def _count_unigrams(bigrams: DataFrame) -> DataFrame:
    """Compute the ``unigram`` continuation count of each ``id``: the number of distinct words that precede it."""

    def count_ids(batches: Batches) -> Batches:
        for _, word, _ in _tables(batches):
            yield pa.record_batch(
                list(np.unique(word, return_counts=True)), ["id", "n"]
            )

    return (
        bigrams.mapInArrow(count_ids, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("unigram"))
    )


class _Unigrams:
    """The unigram distribution, interpolated with the uniform distribution. Stores counts for common words only."""

    def __init__(self, unigrams: DataFrame, first_rare: int, vocab_size: int):
        common = unigrams.where(col("id") < first_rare).toArrow()
        self.counts = np.zeros(first_rare + 1, np.int64)
        self.counts[common["id"].to_numpy()] = common["unigram"].to_numpy()
        count_exprs = (count_if(col("unigram") == k) for k in range(1, 5))
        total, n_seen, *seen = unigrams.agg(
            F.sum("unigram"), count("*"), *count_exprs
        ).first()
        self.discounts = _estimate_discounts(seen)
        self.total = total or 1
        discounted_mass = (
            self.discounts[1:] @ [seen[0], seen[1], n_seen - seen[0] - seen[1]]
            if total
            else 1
        )
        self.uniform = discounted_mass / vocab_size

    def probabilities(self, words: np.ndarray, rare_unigrams: np.ndarray) -> np.ndarray:
        counts = self.counts.take(words, mode="clip") + rare_unigrams
        return (
            counts - self.discounts[np.minimum(counts, 3)] + self.uniform
        ) / self.total


def _build_lookup_requests(
    batches: Batches, vocabulary: Broadcast, wave: int, waves: int
) -> Batches:
    """Yield one lookup request per batch and shard in the current pass.

    Each request holds the text keys and a block of trigram ids, rare unigram counts, key indices and trigram counts.
    """
    local_vocab = _Vocabulary(*vocabulary.value)
    for ids, rare_unigrams, text_indices, keys in local_vocab.trigrams(batches):
        shards, rows = local_vocab.shards_of(*ids[:2]), []
        selected = np.flatnonzero(shards % waves == wave)
        distinct, counts = count_distinct_rows(
            [column[selected] for column in ids], text_indices[selected]
        )
        selected = selected[distinct]
        for shard, indices in group_indices_by_shard(shards[selected]):
            requested = selected[indices]
            key_indices, unique_texts = pd.factorize(text_indices[requested], sort=True)
            block = pack(
                *(column[requested] for column in ids),
                rare_unigrams[requested],
                key_indices,
                counts[indices],
            )
            rows.append(
                {"shard": shard, "block": block, "keys": keys[unique_texts].tobytes()}
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


class _NgramTrie:
    """A trie over one shard's sorted counts for one n-gram order. One level per word allows ids of any bit width."""

    def __init__(self, table: list[np.ndarray], discounts: np.ndarray):
        *ids, counts = table
        ngram_discounts = discounts[np.minimum(counts, 3)]
        starts = run_starts(*ids[:-1])
        totals = np.add.reduceat(counts, starts)
        # The appended entries are the defaults for an unseen n-gram and an unseen context.
        self.own = np.append(
            (counts - ngram_discounts)
            / np.repeat(totals, np.diff(starts, append=len(counts))),
            0,
        )
        self.passed_down = np.append(
            np.add.reduceat(ngram_discounts, starts) / totals, 1
        )
        nodes, roots = pd.factorize(ids[0])
        self.roots, self.levels = pd.Index(roots), []
        for column in ids[1:]:
            codes, words = pd.factorize(column)
            nodes, edges = pd.factorize(nodes * len(words) + codes)
            self.levels.append((pd.Index(words), pd.Index(edges)))

    def interpolate(
        self, ids: list[np.ndarray], lower_order_probs: np.ndarray
    ) -> np.ndarray:
        nodes = self.roots.get_indexer(ids[0])
        for column, (words, edges) in zip(ids[1:], self.levels, strict=True):
            codes = words.get_indexer(column)
            contexts = nodes
            nodes = edges.get_indexer(
                np.where(codes < 0, -1, nodes * len(words) + codes)
            )
        return self.own[nodes] + self.passed_down[contexts] * lower_order_probs


def _score_shards(
    batches: Batches, unigrams: Broadcast, discounts: dict, n_unknown: int
) -> Batches:
    """Load each shard's counts, then stream and score its lookup requests. Counts must sort before requests."""
    tries, current_shard = {}, None
    for (shard, _, kind), rows in iter_row_groups(batches, *_SHARD_KEY_COLUMNS):
        if shard != current_shard:
            tries, current_shard = {}, shard
        if kind != _QUESTIONS:
            tries[kind] = _NgramTrie(
                merge_count_blocks(row["block"] for row in rows), discounts[kind]
            )
            continue
        for row in rows:
            last, first, words, rare_unigrams, key_indices, counts = unpack(
                row["block"]
            )
            ids = {_BIGRAMS: [last, words], _TRIGRAMS: [last, first, words]}
            probs = unigrams.value.probabilities(words, rare_unigrams)
            for order, trie in tries.items():
                probs = trie.interpolate(ids[order], probs)
            log_probs = np.log(probs) - (words == _UNKNOWN) * math.log(1 + n_unknown)
            sums = [
                np.bincount(key_indices, log_probs * counts),
                np.bincount(key_indices, counts),
            ]
            yield pa.record_batch(
                [np.frombuffer(row["keys"], np.int64), *sums], ["key", "log", "n"]
            )
