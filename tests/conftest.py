import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanloom.operators import ordering
from loanloom.queries.inputs import build_temp_training_table
from loanloom.session import start_session
from loanloom.streaming.runner import TriggerConfig
from tests.odd_tables import write_edge_case_copy
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root: str) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_copy(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def table_dir(spark: SparkSession, medium_dir: str) -> str:
    return build_temp_training_table(spark, medium_dir)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table query plans: disable auto-broadcast joins and partition coalescing, and use many slices."""
    monkeypatch.setattr(ordering, "SLICE_BITS", 4)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def run_stream(tmp_path, monkeypatch):
    """Stream a table in three micro-batches. The second fails after its write and is replayed on restart."""
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, batch_handler):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, process_then_fail)

    def write_input_batch(table_file: str, batch_index: int) -> Path:
        table = pq.read_table(table_file)
        pq.write_table(
            table.take(list(range(batch_index, table.num_rows, 3))),
            input_dir / f"{batch_index}.parquet",
        )
        return input_dir / f"{batch_index}.parquet"

    def run(table_file: str, start_query) -> str:
        start_query = partial(
            start_query,
            str(input_dir),
            output_dir=output_dir,
            pace=TriggerConfig(max_files=1),
        )
        write_input_batch(table_file, 0)
        start_query().awaitTermination()
        write_input_batch(table_file, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query().awaitTermination()
        os.utime(write_input_batch(table_file, 2), (1e9, 1e9))
        start_query().awaitTermination()
        return output_dir

    return run
