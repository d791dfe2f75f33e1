"""Shared streaming utilities: file source, checkpointing and idempotent sinks.

Spark replays the last micro-batch on restart. Each sink writes a given batch ID at most once,
which gives exactly-once results. No stream uses a watermark, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.schema import Table
from loanloom.session import preferring
from loanloom.sources.keyed_table import KeyedTable

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    ``every`` is the processing-time interval, such as ``"30 seconds"``. If unset, the query processes
    the available files and stops. ``max_files`` limits the number of files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None


def read_file_stream(
    spark: SparkSession, input_dir: str, table: Table, pace: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using the table's schema."""
    # Raise maxFileAge: by default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if pace.max_files:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    return reader.parquet(input_dir)


class MicroBatch(NamedTuple):
    """A micro-batch's zero-based ID and a name that is unique across streams. Both are stable on replay."""

    number: int
    name: str


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], None],
    output_dir: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start an append-mode query that calls ``batch_handler`` for each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, MicroBatch(batch_id, f"{query_id}-{batch_id:09d}"))

    return _start_query(stream_df, process_batch, "append", output_dir, pace)


def start_upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, output_dir: str, pace: TriggerConfig
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation in each micro-batch.

    State holds one row per group and never expires, so it is stored on disk in RocksDB unless the
    session already configures a state store provider.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates_df, batch_id):
            # Force evaluation with a noop write, since state only advances when the batch is computed.
            updates_df.write.format("noop").mode("overwrite").save()

    with preferring(
        aggregated_df.sparkSession, _STATE_STORE_CONF, _ROCKSDB_STATE_STORE
    ):
        return _start_query(aggregated_df, upsert_batch, "update", output_dir, pace)


def _start_query(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str,
    output_dir: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(batch_handler).start()
