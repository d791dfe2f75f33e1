"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    posexplode,
)

from loanloom.frames import unused_column_name
from loanloom.sources.storage import Stage, materialize, workspace

_BANDS_PER_DOUBLING = 16


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its shuffle size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the lexicographically greatest text. All rows with a null id are kept.

    If there are no duplicate ids, only the id column is shuffled.
    """
    docs_with_id = documents.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return documents
    max_text_row = max_by(F.struct("*"), coalesce("text", lit("")))
    deduplicated = (
        docs_with_id.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")
    )
    return materialize(deduplicated.union(documents.filter(col("doc_id").isNull())))


def top_by_weight(df: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest weights, which must be counts or relative frequencies.

    Such weights fall into at most 1,024 logarithmic bands. Only the bands are sorted, so rows with similar
    weights are kept or dropped together.
    """
    band = floor(-log2(weight) * _BANDS_PER_DOUBLING)
    band_counts = df.groupBy(band.alias("band")).count()
    top_bands = band_counts.withColumn(
        "so_far", F.sum("count").over(Window.orderBy("band"))
    ).filter(col("so_far") <= limit)
    return df.filter(band <= lit(top_bands.agg(F.max("band")).first()[0]))


def left_join_results(
    documents: DataFrame, results: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Left-join ``results``, which must have unique keys, overwriting columns of the same name (case-insensitive)."""
    return documents.drop(*(name for name in results.columns if name != join_key)).join(
        results, join_key, "left"
    )


def look_up(
    stage: Stage, batches: DataFrame, lookup_table: DataFrame, join_key: str
) -> DataFrame:
    """Replace each batch's ``wanted`` array of keys with a ``found`` array of matching ``lookup_table`` rows.

    Instead of the join key, each matched row has a ``place`` field with that key's index in ``wanted``. Each input
    row represents a batch of texts and lists distinct keys, so a hot key costs only one row per batch.
    """
    with workspace(batches.sparkSession) as temp_stage:
        batches_with_id = temp_stage(
            batches.withColumn("parcel", monotonically_increasing_id())
        )
        lookup_keys = batches_with_id.select(
            "parcel", posexplode("wanted").alias("place", join_key)
        )
        # Arrays are far larger in memory than on disk, so force sort-merge for both joins to prevent a broadcast.
        matches = lookup_keys.join(lookup_table.hint("merge"), join_key)
        row_struct = F.struct("place", *lookup_table.drop(join_key).columns)
        matches_by_batch = temp_stage(
            matches.groupBy("parcel").agg(collect_list(row_struct).alias("found"))
        )
        joined = batches_with_id.drop("wanted").join(
            matches_by_batch.hint("merge"), "parcel", "left"
        )
        return stage(
            joined.withColumn("found", coalesce("found", array())).drop("parcel")
        )


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any of the same name. The struct is evaluated only once."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )
