"""Spark session setup, shared scratch directories and concurrent job submission."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next three settings reduce the fixed overhead of each query and micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_SHARED_DIR_LOCK = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one configured by spark-submit."""
    builder = SparkSession.builder.appName("loanloom").config(
        map=_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's scratch folder, inside the one that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if root is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="loanloom-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/loanloom-{sc.applicationId}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], T], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently to use idle cores, up to ``max_workers`` at a time (default: all)."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=max_workers or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
