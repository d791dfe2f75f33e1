"""Cluster near-duplicate documents: HyperMinHash LSH, Jaccard estimation, verification, and connected components."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.llm.components import connected_components
from loanloom.llm.documents import deduplicate_by_doc_id
from loanloom.llm.expressions import prefix_length, max_candidate_size
from loanloom.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    shingle_sets,
    sketch,
)
from loanloom.llm.texts import (
    TextBlock,
    make_batch_udf,
    make_list_array,
    map_batches,
    lengths_to_offsets,
    run_starts,
    make_struct_array,
    rebatch_by_key,
    sanitize_text,
)
from loanloom.operators.lookup import prefilter_by_key_hash
from loanloom.sources.storage import Stage, materialize, workspace

# A pair is verified exactly unless its Jaccard estimate is this many standard errors below the threshold.
_MARGIN_STANDARD_ERRORS = 5

# When sizing tiles, a document takes one slot, plus one more for every this many shingles.
_SHINGLES_PER_SLOT = 256

_SKETCH_SCHEMA = "struct<size: bigint, digest: binary, registers: binary>"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their word shingle sets is at least ``percent``.
    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit hashes.

    ``crowd`` and ``tile`` only control how the work is divided. An LSH bucket with more than ``crowd`` documents is
    mostly boilerplate, so those documents are paired by prefix filtering on their rarest shingles instead, which
    misses no pair. A task compares about ``tile`` short documents at a time, or fewer long ones.
    """

    shingle_words: int = 5
    percent: int = 75
    crowd: int = 32
    tile: int = 2048


def near_duplicate_groups(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id), and ``kept``.

    Documents with identical shingle sets are reduced to one representative. Those that share an LSH band become
    candidates. A pair is skipped if it is already connected or its Jaccard estimate is far below the threshold;
    otherwise it is verified on the full sets.

    A null or empty text has no shingles and no edges. Rows are deduplicated by id, keeping the greatest text.
    A row with a null id is kept, with no edges and a null component. Other columns are ignored.
    """
    return _compute_duplicate_groups(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), config
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns."""
    documents = deduplicate_by_doc_id(documents)
    return documents.join(
        _compute_duplicate_groups(documents, config).filter(~col("kept")),
        "doc_id",
        "left_anti",
    )


def _compute_duplicate_groups(
    documents: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, config.shingle_words)
        return make_struct_array(
            size=pa.array([len(shingles) for shingles in sets], pa.int64()),
            digest=pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            registers=pa.array([row.tobytes() for row in sketch(sets)]),
        )

    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketch_udf = make_batch_udf(spark, _SKETCH_SCHEMA, lambda: sketch_batch)
    with workspace(spark) as stage:
        sketches = stage(
            texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        is_comparable = col("doc_id").isNotNull() & (col("size") > 0)
        exact_groups = sketches.filter(is_comparable).groupBy(
            "digest", "size", "registers"
        )
        representatives = stage(exact_groups.agg(F.min("doc_id").alias("doc_id")))

        lsh_entries = stage(
            _find_shared_buckets(stage, _explode_lsh_bands(representatives), config)
        )
        candidates = stage(
            prefilter_by_key_hash(texts, lsh_entries, "doc_id").join(
                lsh_entries, "doc_id", "left_semi"
            )
        )
        is_hot_bucket = col("n_members") > config.crowd
        prefix_index = _build_shingle_prefix_index(
            stage,
            candidates.join(lsh_entries.filter(is_hot_bucket), "doc_id", "left_semi"),
            config,
        )
        prefix_entries = _find_shared_buckets(stage, prefix_index, config).filter(
            "in_reach"
        )
        components = _cluster_candidates(
            stage,
            lsh_entries.filter(~is_hot_bucket).unionByName(prefix_entries),
            candidates,
            config,
        )

        digest_components = representatives.select(
            "digest", col("doc_id").alias("node")
        ).join(components, "node", "left")
        component_id = when(is_comparable, coalesce("component", "node")).otherwise(
            col("doc_id")
        )
        return materialize(
            sketches.join(digest_components, "digest", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def _explode_lsh_bands(sketches: DataFrame) -> DataFrame:
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        keys = band_keys(TextBlock(registers).data.view(np.uint16).reshape(-1, BUCKETS))
        return make_list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    keys = make_batch_udf(
        sketches.sparkSession, "array<bigint>", lambda: compute_band_keys
    )("registers")
    banded = sketches.select("doc_id", "size", keys.alias("keys"))
    return banded.select(
        explode("keys").alias("bucket"), "doc_id", "size", lit(0).alias("position")
    )


def _build_shingle_prefix_index(
    stage: Stage, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Index the prefix of each shingle set, rarest first, omitting shingles that occur in only one of ``texts``."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, config.shingle_words)
        return make_list_array(
            lengths_to_offsets([len(hashes) for hashes in sets]),
            np.concatenate(sets).view(np.int64),
        )

    shingles = make_batch_udf(
        texts.sparkSession, "array<bigint>", lambda: compute_shingles
    )("text")
    shingled = stage(
        texts.select("doc_id", shingles.alias("set")).withColumn(
            "size", size("set").cast("long")
        )
    )
    entries = shingled.select(explode("set").alias("bucket"), "doc_id", "size")
    shared_shingles = stage(entries.groupBy("bucket").count().filter("count > 1"))
    reverse_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    )
    ranked = entries.join(shared_shingles, "bucket").withColumn(
        "position", col("size") - reverse_rank
    )
    return stage(
        ranked.filter(
            col("position") < prefix_length(col("size"), config.percent)
        ).drop("count")
    )


def _find_shared_buckets(
    stage: Stage, entries: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the entries of buckets with multiple members, with the id of the bucket's smallest set as ``leader``."""
    smallest = F.min(struct("size", "doc_id")).alias("smallest")
    bucket_stats = stage(
        entries.groupBy("bucket")
        .agg(count("*").alias("n_members"), smallest)
        .filter("n_members > 1")
    )
    passes_positional_filter = col("smallest.size") <= max_candidate_size(
        col("size"), col("position"), config.percent
    )
    leader = col("smallest.doc_id").alias("leader")
    return entries.join(bucket_stats, "bucket").select(
        leader,
        "doc_id",
        "size",
        "n_members",
        passes_positional_filter.alias("in_reach"),
    )


def _cluster_candidates(
    stage: Stage, entries: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compute the connected components of all near-duplicate edges within candidate groups.

    Buckets with the same leader form one group, so fewer copies of each text are shuffled. A large group is split
    into tiles that each contain the leader, which connects almost all of a group of near duplicates. A second pass
    compares only the documents outside the group's largest component with the other tiles.
    """
    weight = (
        least(1 + col("size") / _SHINGLES_PER_SLOT, lit(config.tile / 4)) / config.tile
    )
    members = stage(
        entries.select("leader", "doc_id", weight.alias("weight")).distinct()
    )
    groups = stage(
        members.groupBy("leader").agg(ceil(F.sum("weight")).alias("n_tiles"))
    )
    tiles = when(col("doc_id") == col("leader"), _all_indices("n_tiles")).otherwise(
        array(_hashed_index("n_tiles"))
    )
    assignments = members.join(groups, "leader").withColumns(
        {"tiles": tiles, "component": col("doc_id")}
    )
    components = connected_components(
        stage(_find_edges_in_tiles(assignments, texts, config)), stage
    )

    large_groups = groups.filter("n_tiles > 1")
    if large_groups.count() == 0:
        return components
    labeled = members.join(large_groups, "leader").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    labeled = stage(labeled.withColumn("component", coalesce("component", "doc_id")))
    component_weights = (
        labeled.groupBy("leader", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
    )
    n_residual_tiles = ceil(F.sum("weight") - F.max("weight")).alias("n_loose")
    unresolved_groups = stage(
        component_weights.agg(
            max_by("component", "weight").alias("largest"), n_residual_tiles
        ).filter("n_loose > 0")
    )
    if unresolved_groups.count() == 0:
        return components
    reference_tiles = transform(
        _all_indices("n_loose"), lambda i: i * col("n_tiles") + _hashed_index("n_tiles")
    )
    probe_tiles = transform(
        _all_indices("n_tiles"),
        lambda tile: _hashed_index("n_loose") * col("n_tiles") + tile,
    )
    tiles = when(col("component") == col("largest"), reference_tiles).otherwise(
        array_union(reference_tiles, probe_tiles)
    )
    edges = stage(
        _find_edges_in_tiles(
            labeled.join(unresolved_groups, "leader").withColumn("tiles", tiles),
            texts,
            config,
        )
    )
    return connected_components(components.union(edges), stage)


def _all_indices(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _hashed_index(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col))


def _find_edges_in_tiles(
    assignments: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Shuffle each document to its ``tiles`` and return at most one edge between components per document and tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            sets = shingle_sets(batch["text"], config.shingle_words)
            old_labels = batch["component"].to_numpy()
            registers = sketch(sets)
            new_labels = old_labels.copy()
            for start, end in pairwise(
                [*run_starts(batch["tile"].to_numpy()), len(batch)]
            ):
                _merge_components(
                    new_labels[start:end],
                    sets[start:end],
                    registers[start:end],
                    config.percent,
                )
            yield pa.record_batch(
                [
                    old_labels[old_labels != new_labels],
                    new_labels[old_labels != new_labels],
                ],
                ["node", "component"],
            )

    tile_rows = assignments.withColumn("tile", explode("tiles")).join(texts, "doc_id")
    tile_rows = tile_rows.select(
        xxhash64("leader", "tile").alias("tile"), "component", "text"
    )
    return map_batches(
        tile_rows.repartition("tile").sortWithinPartitions("tile"),
        find_edges,
        "node long, component long",
    )


def _merge_components(
    components: np.ndarray,
    sets: list[np.ndarray],
    registers: np.ndarray,
    threshold_percent: int,
) -> None:
    """Merge the components of similar sets in place, keeping the smaller label.

    Each set is compared with earlier sets in exponentially growing batches.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    threshold = threshold_percent / 100
    for row, shingles in enumerate(sets):
        pending, batch_size = np.arange(row), 8
        while len(pending := pending[components[pending] != components[row]]):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            estimates, n_used_buckets = estimate_jaccard(
                registers[[row]], registers[candidates], sizes[[row]], sizes[candidates]
            )
            margin = (
                _MARGIN_STANDARD_ERRORS
                * np.sqrt(threshold * (1 - threshold) / n_used_buckets)
                + 1 / n_used_buckets
            )
            for candidate in candidates[estimates >= threshold - margin]:
                low, high = sorted((components[row], components[candidate]))
                if low != high and _are_similar(
                    shingles, sets[candidate], threshold_percent
                ):
                    components[components == high] = low


def _are_similar(left: np.ndarray, right: np.ndarray, threshold_percent: int) -> bool:
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
