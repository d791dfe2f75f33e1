import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import texts

ALLOCATED_MB = 256
REPORT_SCHEMA = "pid long, resident_mb long"


@pytest.mark.parametrize("whole_rows", [False, True])
def test_idle_worker_returns_freed_memory_to_os(spark, whole_rows):
    retained_blocks = spark.sparkContext.broadcast([])

    def read_resident_mb(pid: int) -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            // 1024
        )

    def make_reporter():
        blocks = [np.ones(2**16, np.uint8) for _ in range(16 * ALLOCATED_MB)]

        def report_memory(_) -> pa.StructArray:
            # Keep a few blocks alive after the task so memory can't be released just by trimming the top of the heap.
            retained_blocks.value.extend(blocks[::-64])
            return pa.array(
                [{"pid": os.getpid(), "resident_mb": read_resident_mb(os.getpid())}]
            )

        return report_memory

    df = spark.range(1, numPartitions=1)
    if whole_rows:
        to_record_batch = pa.RecordBatch.from_struct_array
        reports = texts.map_batches(
            df,
            lambda batches: map(to_record_batch, map(make_reporter(), batches)),
            REPORT_SCHEMA,
        )
    else:
        report_udf = texts.make_batch_udf(
            spark, f"struct<{REPORT_SCHEMA}>", make_reporter
        )
        reports = df.select(report_udf("id").alias("report")).select("report.*")
    (task_usage,) = reports.collect()
    assert (
        task_usage.resident_mb - read_resident_mb(task_usage.pid) > 0.8 * ALLOCATED_MB
    )
