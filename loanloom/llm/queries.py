"""Predefined reports that run the corpus operators on the tables in a data directory.

Texts and token ids are reported as digests, so that two runs can be compared cheaply.
"""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.llm.bpe import BytePairCodec
from loanloom.llm.chat import (
    format_chatml_blocks,
    format_conversations,
    extract_loss_texts,
    parse_chatml,
    unescape_chatml,
)
from loanloom.llm.count_shards import iter_row_groups
from loanloom.llm.decontamination import find_benchmark_passages
from loanloom.llm.kneser_ney import fit_kneser_ney
from loanloom.llm.language_id import fit_language_profiles, identify_language
from loanloom.llm.line_dedup import deduplicate_lines
from loanloom.llm.membership import bloom_semi_join
from loanloom.llm.near_duplicates import near_duplicate_groups
from loanloom.llm.perplexity_filter import filter_by_perplexity
from loanloom.llm.quality_rules import apply_quality_rules
from loanloom.llm.substring_dedup import remove_repeated_substrings
from loanloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from loanloom.sources.storage import repartition_if_needed

VOCABULARY_FILE = "byte_bpe_50k.json"

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read(spark, data_dir, "documents"))


def default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Return the codec for the vocabulary in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    return BytePairCodec(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity under a model fitted on all documents labeled high-quality and non-toxic."""
    documents = read_documents(spark, data_dir)
    trusted_labels = read(spark, data_dir, "labels").where(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    model = fit_kneser_ney(bloom_semi_join(documents, trusted_labels))
    return filter_by_perplexity(documents, model).select(
        "doc_id", "lang", "perplexity", "perplexity_limit", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark passages: the matched word count, benchmark items, and spans."""
    matches = find_benchmark_passages(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
        to_json("hit_spans").alias("hit_spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    codec = default_codec(spark, tokenizer_dir)
    return codec.decode(codec.encode(read_documents(spark, data_dir))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids"), ",").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, with a digest of the remainder."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted without the 25% of documents marked ``held_out``."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    profiles = fit_language_profiles(documents.where(~col("held_out")))
    return identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate lines removed, along with the removed line numbers."""
    deduplicated = deduplicate_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", "removed_lines", "text"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, by a rule that matches the page or one of its aliases."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    verdicts = apply_url_rules(read(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML, then parse the output and report the turns and the text included in the loss."""
    formatted = format_chatml_blocks(turns).withColumn(
        "turns", parse_chatml(col("formatted"))
    )
    loss_texts = transform(
        extract_loss_texts(col("formatted"), col("turn_spans"), col("offset")),
        unescape_chatml,
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    blocks = formatted.withColumns(
        {"said": array_join(turn_texts, ""), "trained": array_join(loss_texts, "")}
    )
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": length("trained"),
        "formatted_chars": length("formatted"),
    }
    blocks = blocks.withColumns(
        {name: size.cast("long") for name, size in sizes.items()}
    )
    unsplit_report = blocks.where(~col("split")).select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "rewrites_history",
    )
    split_blocks = blocks.where("split").select(
        "conv_id", "offset", "said", "trained", *sizes, "rewrites_history"
    )
    sorted_blocks = split_blocks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "offset"
    )
    schema = to_arrow_schema(unsplit_report.schema)
    return unsplit_report.union(
        sorted_blocks.mapInArrow(
            lambda batches: _digest_blocks(batches, schema), unsplit_report.schema
        )
    )


def _digest_blocks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's blocks sequentially, because partial SHA-256 digests cannot be merged."""
    for conv_id, blocks in iter_row_groups(batches, "conv_id"):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        rewrites_history = False
        sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for block in blocks:
            turns_hasher.update(block["said"].encode())
            loss_hasher.update(block["trained"].encode())
            sizes = {name: size + block[name] for name, size in sizes.items()}
            rewrites_history |= block["rewrites_history"]
        digests = {
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_sha256": loss_hasher.hexdigest(),
        }
        report = (
            {"conv_id": conv_id, "rewrites_history": rewrites_history} | sizes | digests
        )
        yield pa.RecordBatch.from_pylist([report], schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the base rules and its group's outlier check."""
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = apply_quality_rules(read_documents(spark, data_dir))
    return verdicts.select("doc_id", *statistics, "base_failed", "kept", "distance")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with the span and loss mask of each turn."""
    return format_conversations(read(spark, data_dir, "conversations"))


REPORTS = (
    near_duplicate_classes,
    deduplicated_lines,
    repeated_substrings,
    benchmark_contamination,
    predicted_languages,
    perplexity_verdicts,
    quality_verdicts,
    page_verdicts,
    formatted_conversations,
    token_round_trip,
)
