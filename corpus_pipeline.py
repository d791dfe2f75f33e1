"""Corpus pipeline from raw documents to token ids: language filter, line and document dedup, decontamination, BPE.

Each stage consumes the output of the previous one. All but the last preserve their input columns, including any
extra ones. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from loanloom.llm.decontamination import find_benchmark_passages
from loanloom.llm.language_id import (
    UNDETERMINED,
    fit_language_profiles,
    identify_language,
)
from loanloom.llm.line_dedup import deduplicate_lines
from loanloom.llm.near_duplicates import drop_near_duplicates
from loanloom.llm.queries import default_codec, read, read_documents
from loanloom.sources.storage import materialize, workspace

MIN_LANGUAGE_SCORE = 0.5


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language is less likely than all others combined.

    Language profiles are fitted on rows with a ``lang`` label; if there are none, all documents are dropped. Null
    and empty texts are dropped. Rows are classified independently, so duplicates are preserved.
    """
    identified = identify_language(
        _wrap_original_row(docs), fit_language_profiles(docs)
    )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified.filter(is_known_language).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    Null and empty texts, and rows with a null id, pass through unchanged. Other rows are deduplicated by id.
    """
    cleaned = deduplicate_lines(_wrap_original_row(docs)).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts, and rows with a null id, are kept. Rows that share an id are deduplicated.
    """
    return drop_near_duplicates(_wrap_original_row(docs)).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage from ``sf_dir``. Keep null or empty texts and duplicates."""
    scanned = find_benchmark_passages(
        _wrap_original_row(docs), read(spark, sf_dir, "benchmark")
    )
    return scanned.filter(~col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Null or empty texts produce no tokens."""
    codec = default_codec(spark)
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
