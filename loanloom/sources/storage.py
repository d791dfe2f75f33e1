"""Directory and Parquet table utilities for any file system that Spark is configured to use."""

import hashlib
import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import preferring, new_scratch_dir, get_shared_dir

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Range of input sizes per task in which ``repartition_if_needed`` is worth the cost of a shuffle.
_MIN_TASK_BYTES = 2**18
_MAX_TASK_BYTES = 2**23


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, location):
    return location.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    location = _hadoop_path(spark, path)
    return _file_system(spark, location).exists(location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    location = _hadoop_path(spark, folder)
    fs = _file_system(spark, location)
    if not fs.exists(location):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(location))


def fingerprint_dir(spark: SparkSession, folder: str) -> str:
    """Return a short hash that changes when a directory entry is added, removed or rewritten."""
    location = _hadoop_path(spark, folder)
    statuses = _file_system(spark, location).listStatus(location)
    listing = sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    return hashlib.sha256(repr(listing).encode()).hexdigest()[:16]


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame evenly if it has too few input files to use all cores.

    Spark cannot split a Parquet row group, and parsing or scoring a row costs far more than shuffling it.
    A DataFrame with many or large input files is returned unchanged.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if len(files) >= num_cores:
        return rows
    locations = [_hadoop_path(spark, unquote(file)) for file in files]
    total_bytes = sum(
        _file_system(spark, location).getFileStatus(location).getLen()
        for location in locations
    )
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    should_repartition = (
        len(files) < num_partitions and total_bytes < num_cores * _MAX_TASK_BYTES
    )
    return rows.repartition(num_partitions) if files and should_repartition else rows


@contextmanager
def _temp_dir(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique temporary directory path and recursively delete it on exit."""
    temp_path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    try:
        yield temp_path
    finally:
        location = _hadoop_path(spark, temp_path)
        _file_system(spark, location).delete(location, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    location = _hadoop_path(spark, target)
    fs = _file_system(spark, location)
    if not (
        fs.mkdirs(location.getParent())
        and fs.rename(_hadoop_path(spark, source), location)
    ):
        raise OSError(f"could not rename {source} to {target}")


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the saved table.

    The new table is written to a staging directory and swapped in only once complete. The previous table is
    backed up in the sibling directory ``_replaced``. To guard against an incorrect path, this fails if ``path``
    contains anything other than output from a previous write, or any input files of ``rows``.
    """
    spark = rows.sparkSession
    existing_names = list_names(spark, path)
    if not existing_names:
        return _write_and_reload(rows, path)
    input_names = {file.rpartition("/")[2] for file in rows.inputFiles()}
    for name in existing_names:
        if name in input_names or not name.startswith(("part-", "_", ".")):
            raise FileExistsError(
                f"{path} is not overwritten, because {name} is an input or no earlier output"
            )
    location = _hadoop_path(spark, path)
    parent = (
        _file_system(spark, location).makeQualified(location).getParent().toString()
    )
    backup_dir = f"{parent}/_replaced/{location.getName()}-{uuid.uuid4().hex}"
    with _temp_dir(spark, parent, "_draft") as staging_dir:
        rows.write.parquet(staging_dir)
        _rename(spark, path, backup_dir)
        try:
            _rename(spark, staging_dir, path)
        except BaseException:
            _rename(spark, backup_dir, path)
            raise
    return spark.read.schema(rows.schema).parquet(path)


def _write_and_reload(rows: DataFrame, unused_path: str) -> DataFrame:
    rows.write.mode("append").parquet(unused_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(unused_path)


def _write_intermediate(rows: DataFrame, unused_path: str) -> DataFrame:
    spark = rows.sparkSession
    with preferring(spark, _SHUFFLE_CLEANUP_CONF, "true"), preferring(
        spark, _FORCE_SKEW_JOIN_CONF, "true"
    ):
        return _write_and_reload(rows, unused_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory so it survives executor loss, and free its shuffle files.

    Spark splits skewed join keys only if neither side is an aggregate, so it is worth materializing an aggregate
    before joining it back to its source rows.
    """
    return _write_intermediate(rows, new_scratch_dir(rows.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    counter = itertools.count()
    with _temp_dir(spark, get_shared_dir(spark), "work") as work_dir:
        yield lambda rows: _write_intermediate(rows, f"{work_dir}/{next(counter)}")


@contextmanager
def publishing(spark: SparkSession, folder: str, part: str) -> Iterator[str]:
    """Yield a staging directory that is hidden from readers, and rename it to ``part`` on success."""
    with _temp_dir(spark, folder, "_draft") as staging_dir:
        yield staging_dir
        _rename(spark, staging_dir, f"{folder}/{part}")


def publish_part(rows: DataFrame, table: str, part: str) -> bool:
    """Publish ``rows`` to the table's ``part`` subdirectory. Return False if it already exists.

    The write is atomic and idempotent: a failed job exposes no partial output, and a rerun changes nothing.
    """
    if exists(rows.sparkSession, f"{table}/{part}"):
        return False
    with publishing(rows.sparkSession, table, part) as staging_dir:
        rows.write.parquet(staging_dir)
    return True


def read_parts(spark: SparkSession, table: str, ddl: str | None = None) -> DataFrame:
    """Read all rows of a table, from both its top-level files and its published parts."""
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(ddl) if ddl else reader).parquet(table)
