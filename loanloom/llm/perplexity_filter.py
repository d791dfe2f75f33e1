"""Keep each language's lowest-perplexity documents, as scored by a language model fitted on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, exp, lit, log, xxhash64

from loanloom.frames import unused_column_name
from loanloom.llm.documents import left_join_results, deduplicate_by_doc_id
from loanloom.llm.kneser_ney import KneserNeyModel, compute_perplexities
from loanloom.sources.storage import materialize

# Thresholds come from a histogram of log perplexity, whose size per language is bounded regardless of document count.
_STEPS_PER_NAT = 1000


def filter_by_perplexity(
    documents: DataFrame, model: KneserNeyModel, keep_percent: int = 90
) -> DataFrame:
    """Add the ``perplexity`` of each ``text``, the ``perplexity_limit`` of its ``lang``, and a ``kept`` flag.

    The limit is the ``keep_percent`` percentile over all documents in the language, rounded up by at most 0.1%.
    Documents at or below the limit are kept, so ties get the same result. Texts in the model's training data score
    lower than comparable unseen texts.

    A text that is null or has no words has no perplexity, is excluded from the percentile, and is not kept. A null
    language forms its own group. Rows are deduplicated by ``doc_id``, keeping the greatest text; rows with a null id
    are scored like any other. Existing columns with the output names are overwritten.
    """
    documents = deduplicate_by_doc_id(documents)
    join_key = unused_column_name(documents)
    keyed = documents.withColumn(
        join_key, coalesce(col("doc_id").cast("long"), xxhash64("text"))
    )
    scores = compute_perplexities(
        keyed.select(col(join_key).alias("key"), "text"), model
    )
    scored = left_join_results(
        keyed, scores.withColumnRenamed("key", join_key), join_key
    ).withColumn(join_key, array("lang"))

    bin_index = ceil(log("perplexity") * _STEPS_PER_NAT)
    histogram = (
        scored.filter(col("perplexity").isNotNull())
        .groupBy(join_key, bin_index.alias("step"))
        .count()
    )
    lang_window = Window.partitionBy(join_key)
    reaches_percentile = 100 * F.sum("count").over(
        lang_window.orderBy("step")
    ) >= keep_percent * F.sum("count").over(lang_window)
    limit = exp(F.min("step") / _STEPS_PER_NAT).alias("perplexity_limit")
    limits = materialize(
        histogram.withColumn("enough", reaches_percentile)
        .filter("enough")
        .groupBy(join_key)
        .agg(limit)
    )

    is_within_limit = bin_index <= F.round(log("perplexity_limit") * _STEPS_PER_NAT)
    return (
        left_join_results(scored, limits, join_key)
        .withColumn("kept", coalesce(is_within_limit, lit(False)))
        .drop(join_key)
    )
