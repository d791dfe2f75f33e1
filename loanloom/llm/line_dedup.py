"""Remove near-duplicate lines with an exact set-similarity join (Xiao et al. 2008) that runs in the JVM."""

from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.frames import cached, unused_column_name
from loanloom.llm.documents import left_join_results, deduplicate_by_doc_id
from loanloom.llm.expressions import prefix_length, max_candidate_size
from loanloom.operators.lookup import prefilter_by_key_hash
from loanloom.session import preferring
from loanloom.sources.storage import Stage, materialize, workspace

_LINE_KEY = ["doc_id", "line_no"]
_WORD_SET_KEY = ["digest", "check"]

# Word frequencies are counted in 2^20 hash slots, so the rank lookup table has a fixed size of 4 MB.
_SLOT_BITS = 20
_NON_SLOT_BITS = 32 - _SLOT_BITS
_FAST_MAP_CAPACITY_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_PARQUET_LEGACY_FORMAT_CONF = "spark.sql.parquet.writeLegacyFormat"

# Bitmap filter (Sandes et al. 2020): each word flips one of 256 bits. The Hamming distance between two bitmaps is
# a lower bound on the number of words in which the lines differ.
_PARITY_COLUMNS = [f"parity_{quarter}" for quarter in range(4)]
_QUARTER_BOUNDARIES = [-(2**62), 0, 2**62]

# Growth factor of the word set size between consecutive size classes.
_SIZE_CLASS_GROWTH = 1.5

# Growth factor of the number of reference lines per token between consecutive rounds.
_ROUND_GROWTH = 64


def deduplicate_lines(documents: DataFrame, threshold_percent: int = 80) -> DataFrame:
    """Remove each line of ``text`` whose word set is at least ``threshold_percent`` similar to an earlier line's.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and line number. Words are lowercased and split on ASCII
    whitespace. Each line is compared by Jaccard similarity with all earlier input lines, including removed ones.
    Adds ``n_lines`` (the input line count), ``n_removed``, and ``removed_lines`` (zero-based line numbers).

    Lines without words are kept, and a null text stays null with zero lines. Rows are deduplicated by id, keeping
    the greatest text. Rows with a null id pass through unchanged and are never compared. Existing columns with the
    output names are overwritten, and all other columns are preserved.
    """
    documents = deduplicate_by_doc_id(documents)
    texts = documents.select("doc_id", "text").dropna()
    with workspace(documents.sparkSession) as stage:
        signatures, exact_duplicates = _split_exact_duplicates(
            stage, _explode_lines(texts), threshold_percent
        )
        duplicates = exact_duplicates.union(
            _find_near_duplicate_lines(
                stage,
                _find_candidate_entries(stage, signatures, threshold_percent),
                texts,
                threshold_percent,
            )
        )
        removed_lines = sort_array(collect_list("line_no")).alias("removed_lines")
        removed_by_doc = materialize(duplicates.groupBy("doc_id").agg(removed_lines))

    # Force a sort-merge join: this side grows with the corpus and must not be broadcast, however well it compresses.
    return _drop_removed_lines(
        left_join_results(documents, removed_by_doc.hint("merge"))
    )


def _drop_removed_lines(documents: DataFrame) -> DataFrame:
    lines_col = unused_column_name(documents)
    lines = col(lines_col)
    removed_lines = col("removed_lines")
    remaining_lines = transform(
        array_except(sequence(lit(0), F.size(lines) - 1), removed_lines),
        lambda i: lines[i],
    )
    output_columns = {
        "text": when(removed_lines.isNull(), col("text")).otherwise(
            array_join(remaining_lines, "\n")
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_lines), lit(0)).cast("long"),
        "removed_lines": coalesce(removed_lines, array()),
    }
    return (
        documents.withColumn(lines_col, split("text", "\n"))
        .withColumns(output_columns)
        .drop(lines_col)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )


def _split_words(line_col: str) -> Column:
    """Split a line into words, keeping duplicates and empty strings. Splitting on a single space avoids a regex."""
    normalized = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        "\t\x0b\x0c\r",
        lower(line_col),
    )
    return split(normalized, " ")


def _build_token_sets(lines: DataFrame) -> DataFrame:
    """Compute the ``size``, 128-bit digest, parity bitmap and 32-bit word tokens of each line's word set.

    Token collisions only let more candidate pairs through to exact verification.
    """

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), token))

    hashes = array_except(
        transform(_split_words("line"), lambda word: xxhash64(word)),
        array(xxhash64(lit(""))),
    )
    hashed = lines.select(
        *_LINE_KEY, sort_array(concat(hashes, lit(_QUARTER_BOUNDARIES))).alias("hashes")
    )
    # The boundaries are sentinels that split the sorted hashes into quarters, so each hash is visited only once.
    boundaries = [
        lit(0),
        *(array_position("hashes", boundary) for boundary in _QUARTER_BOUNDARIES),
        F.size("hashes") + 1,
    ]
    tokenized = hashed.withColumns(
        {
            "tokens": transform(
                "hashes", lambda word_hash: shiftright(word_hash, 32).cast("int")
            ),
            "borders": array(*boundaries).cast("array<int>"),
        }
    )
    positions = (col("borders")[i] for i in range(len(boundaries)))
    quarters = (
        F.slice("tokens", low + 1, high - low - 1) for low, high in pairwise(positions)
    )
    return tokenized.withColumns(
        dict(zip(_PARITY_COLUMNS, quarters, strict=True))
    ).select(
        *_LINE_KEY,
        xxhash64("hashes").alias("digest"),
        xxhash64(lit(1), "hashes").alias("check"),
        (F.size("hashes") - len(_QUARTER_BOUNDARIES)).alias("size"),
        *(
            aggregate(name, lit(0).cast("long"), flip_bit).alias(name)
            for name in _PARITY_COLUMNS
        ),
        concat(*_PARITY_COLUMNS).alias("tokens"),
    )


def _hash_slot(token: Column) -> Column:
    return shiftrightunsigned(token, _NON_SLOT_BITS)


def _collect_slot_log_counts(stage: Stage, token_sets: DataFrame) -> np.ndarray:
    """Collect each hash slot's log-scaled token count as one byte, packed eight per long for the transfer."""
    slot_counts = (
        token_sets.select(explode("tokens").alias("token"))
        .groupBy(_hash_slot(col("token")).alias("slot"))
        .count()
    )
    shifted_log_count = expr("shiftleft(floor(2 * log2(count)), 8 * (slot & 7))")
    packed_counts = slot_counts.groupBy(shiftright("slot", 3).alias("cell")).agg(
        bit_or(shifted_log_count).alias("bytes")
    )
    with preferring(token_sets.sparkSession, _FAST_MAP_CAPACITY_CONF, str(_SLOT_BITS)):
        collected = stage(packed_counts).toArrow()
    log_counts = np.zeros(2**_SLOT_BITS // 8, "<i8")
    log_counts[collected["cell"].to_numpy()] = collected["bytes"].to_numpy()
    return log_counts.view(np.uint8)


def _build_rank_masks(stage: Stage, token_sets: DataFrame) -> Column:
    """Build an array with one XOR mask per hash slot, which replaces a token's slot bits with the slot's rank.

    Returns a scalar subquery, because Spark would inline a literal in every plan description it retains.
    """
    sorted_slots = np.argsort(
        _collect_slot_log_counts(stage, token_sets), kind="stable"
    ).astype(np.int32)
    masks = np.empty_like(sorted_slots)
    masks[sorted_slots] = (
        sorted_slots
        ^ np.arange(-len(sorted_slots) // 2, len(sorted_slots) // 2, dtype=np.int32)
    ) << _NON_SLOT_BITS
    masks_table = pa.table({"masks": pa.ListArray.from_arrays([0, len(masks)], masks)})
    return token_sets.sparkSession.createDataFrame(masks_table).scalar()


def _with_prefix(
    stage: Stage, token_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Add ``prefix``: each line's rarest tokens, remapped one-to-one so that rarer words sort first.

    Any fixed token order gives the same matches, so slot collisions only affect performance.
    """
    # The coalesce makes the elements non-nullable, so Spark sorts them without boxing.
    ranks = transform(
        "tokens",
        lambda token: coalesce(
            token.bitwiseXOR(col("masks")[_hash_slot(token)]), lit(0)
        ),
    )
    prefix = F.slice(
        sort_array(ranks), 1, prefix_length(col("size"), threshold_percent)
    )
    # Reference the masks only once, so Spark reads them in place instead of copying them into each row.
    return token_sets.withColumn("masks", _build_rank_masks(stage, token_sets)).select(
        *token_sets.columns, prefix.alias("prefix")
    )


def _split_exact_duplicates(
    output_stage: Stage, lines: DataFrame, threshold_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the signature (size, bitmap, prefix) of the first line per word set, and the keys of its duplicates."""
    # Caching copies arrays in bulk, whereas Parquet encodes each element. Partitions of a lost executor are recomputed.
    with workspace(lines.sparkSession) as stage, cached(
        _build_token_sets(lines), StorageLevel.DISK_ONLY
    ) as token_sets:
        token_sets = token_sets.filter("size > 0")
        duplicates = output_stage(_find_exact_duplicates(stage, token_sets))
        signatures = _with_prefix(stage, token_sets, threshold_percent).select(
            *_LINE_KEY, "size", *_PARITY_COLUMNS, "prefix"
        )
        # An anti-join would be pushed below the projection and shuffle every token.
        flagged = signatures.join(
            duplicates.withColumn("is_copy", lit(True)), _LINE_KEY, "left"
        )
        with preferring(lines.sparkSession, _PARQUET_LEGACY_FORMAT_CONF, "true"):
            return (
                output_stage(flagged.filter(col("is_copy").isNull()).drop("is_copy")),
                duplicates,
            )


def _find_exact_duplicates(stage: Stage, token_sets: DataFrame) -> DataFrame:
    """Return the keys of lines whose word set occurs in an earlier document or earlier in the same document."""
    groups = token_sets.groupBy(*_WORD_SET_KEY).agg(
        F.min("doc_id").alias("first_doc"), count("*").alias("n")
    )
    duplicate_groups = stage(groups.filter("n > 1").drop("n"))
    members = prefilter_by_key_hash(token_sets, duplicate_groups, "digest").join(
        duplicate_groups, _WORD_SET_KEY
    )
    with_first_line = members.withColumn(
        "first_line",
        F.min("line_no").over(Window.partitionBy("doc_id", *_WORD_SET_KEY)),
    )
    return with_first_line.filter("doc_id > first_doc or line_no > first_line").select(
        *_LINE_KEY
    )


def _line_key(alias: str) -> Column:
    return struct(*(col(f"{alias}.{name}") for name in _LINE_KEY))


def _is_candidate_pair(threshold_percent: int) -> Column:
    """Check that entries ``one`` and ``other`` share a prefix token and pass the length, positional and bitmap filters."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"one.{name}"), col(f"other.{name}")

    (token, other_token), (size, other_size), (max_size, other_max_size) = map(
        column_pair, ("token", "size", "reach")
    )
    hamming_distance = reduce(
        add,
        (
            bit_count(bits.bitwiseXOR(other_bits))
            for bits, other_bits in map(column_pair, _PARITY_COLUMNS)
        ),
    )
    passes_bitmap_filter = hamming_distance * (100 + threshold_percent) <= (
        size.cast("long") + other_size
    ) * (100 - threshold_percent)
    return (
        (token == other_token)
        & (size <= other_max_size)
        & (other_size <= max_size)
        & passes_bitmap_filter
    )


def _build_prefix_index(
    signatures: DataFrame, threshold_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Build the inverted prefix index, split into head entries (``reach >= size``) and tail entries (the rest).

    ``reach`` is the largest set size an entry can match. Each posting list is split by size class, and two lines are
    compared in the class of the larger one. An entry is therefore indexed in its own class and in any higher ones up
    to its ``reach``, and lines of very different sizes are never compared.
    """
    entries = signatures.select(
        *_LINE_KEY,
        "size",
        *_PARITY_COLUMNS,
        posexplode("prefix").alias("position", "token"),
    )
    entries = entries.withColumn(
        "reach", max_candidate_size(col("size"), col("position"), threshold_percent)
    ).drop("position")
    min_class, max_class = (
        floor(log(_SIZE_CLASS_GROWTH, size_col)) for size_col in ("size", "reach")
    )

    def key_by_size_class(df: DataFrame, size_class: Column) -> DataFrame:
        return (
            df.withColumn("class", size_class)
            .withColumn("token", F.hash("token", "class"))
            .drop("class")
        )

    head_entries = entries.filter("reach >= size")
    tail_entries = entries.filter("reach < size")
    return key_by_size_class(
        head_entries, explode(sequence(min_class, max_class))
    ), key_by_size_class(tail_entries, min_class)


def _find_candidate_entries(
    stage: Stage, signatures: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the prefix index entries that form a candidate pair with another line, each at most twice.

    Semi-joins stop at the first match, so large groups of similar lines are not expanded into pairs here. The
    smaller line of a pair is always a head entry. Tail entries, such as those of templated lines that fall just
    below the similarity threshold, are therefore never joined with each other.
    """
    head_entries, tail_entries = _build_prefix_index(signatures, threshold_percent)
    join_condition = _is_candidate_pair(threshold_percent) & (
        _line_key("one") != _line_key("other")
    )

    def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.alias("one").join(right.alias("other"), join_condition, "left_semi")

    candidates = stage(
        semi_join(head_entries, head_entries).union(
            semi_join(tail_entries, head_entries)
        )
    )
    tail_entries = candidates.filter("reach < size")
    return candidates.union(
        stage(
            semi_join(
                prefilter_by_key_hash(head_entries, tail_entries, "token"), tail_entries
            )
        )
    )


def _find_near_duplicate_lines(
    stage: Stage, entries: DataFrame, texts: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the keys of lines that match an earlier line.

    Runs in rounds, starting with each token's first line as the reference. Matched lines leave the probe side.
    """
    token_stats = stage(
        entries.groupBy("token").agg(
            F.min(struct(*_LINE_KEY)).alias("first"), count("*").alias("n")
        )
    )
    assigned_round = when(col("first") == struct(*_LINE_KEY), 0).otherwise(
        _assign_round(col("n"))
    )
    scheduled = stage(
        entries.join(token_stats, "token")
        .withColumn("turn", assigned_round)
        .drop("n", "first")
    )
    line_keys = stage(entries.select(*_LINE_KEY).distinct())
    lines = stage(
        prefilter_by_key_hash(
            _explode_lines(prefilter_by_key_hash(texts, line_keys, "doc_id")),
            line_keys,
            *_LINE_KEY,
        ).join(line_keys, _LINE_KEY, "left_semi")
    )

    matched = line_keys.filter(lit(False))
    probes = scheduled.filter("turn > 0")
    for round_no in range(1 + (scheduled.agg(F.max("turn")).first()[0] or 0)):
        references = scheduled.filter(col("turn") == round_no)
        if round_no > 0:
            probes = stage(probes.join(matched, _LINE_KEY, "left_anti"))
            references = prefilter_by_key_hash(references, probes, "token")
        is_earlier_candidate = _is_candidate_pair(threshold_percent) & (
            _line_key("other") < _line_key("one")
        )
        pairs = probes.alias("one").join(
            references.alias("other"), is_earlier_candidate
        )
        matched = matched.union(
            stage(_verify_candidates(pairs, lines, threshold_percent))
        )
    return matched


def _assign_round(group_size: Column) -> Column:
    """Assign each line of a group to a round by hash: about 64 lines to round 1, 4,096 to round 2, and so on.

    Comparing a group with its members round by round, skipping lines that have already matched, is still exact.
    In a large group of near duplicates almost every line matches early, so the work stays linear.
    """
    position = (
        floor(shiftrightunsigned(xxhash64(*_LINE_KEY), 11) / 2**53 * group_size) + 1
    )
    return greatest(ceil(log(float(_ROUND_GROWTH), position)), lit(1)).cast("int")


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the keys of ``one`` lines that meet the Jaccard threshold with an ``other`` line, using unhashed words."""
    earlier_key = [f"earlier_{name}" for name in _LINE_KEY]
    total_size = col("one.size").cast("long") + col("other.size")
    pair_keys = pairs.select(
        *(f"{alias}.{name}" for alias in ("one", "other") for name in _LINE_KEY),
        total_size,
    )
    pair_keys = pair_keys.toDF(*_LINE_KEY, *earlier_key, "both_sizes").distinct()
    joined = pair_keys.join(lines.toDF(*earlier_key, "earlier"), earlier_key).join(
        lines, _LINE_KEY
    )
    overlap = F.size(
        array_remove(array_intersect(_split_words("line"), _split_words("earlier")), "")
    ).cast("long")
    return (
        joined.filter(
            (100 + threshold_percent) * overlap >= threshold_percent * col("both_sizes")
        )
        .select(*_LINE_KEY)
        .distinct()
    )
