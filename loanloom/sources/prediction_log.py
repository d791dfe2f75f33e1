"""The append-only log of scored requests.

Rows are keyed by ``origin`` and ``log_id``. Rows appended by this library have the origin
``request`` and use their request ID as ``log_id``. Pre-existing rows have the origin ``log``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from loanloom.schema import PREDICTION_LOG
from loanloom.sources.storage import list_names, publish_part, read_parts


def append_to_log(entries: DataFrame, log_dir: str, run_id: str | None = None) -> bool:
    """Append one run's entries, creating the log if needed. Each ``run_id`` is appended at most once."""
    return publish_part(
        _to_log_rows(entries), log_dir, f"run-{run_id or uuid.uuid4().hex}"
    )


def append_once(entries: DataFrame, log_dir: str, run_id: str | None = None) -> None:
    """Append a run idempotently. Raise ``ValueError`` if ``run_id`` was already used for different entries.

    Each run is stored under a fingerprint of its entries, which also serves as the default run ID.
    """
    row_hash = xxhash64(*PREDICTION_LOG.columns).cast("decimal(38, 0)")
    fingerprint = "rows-{}-sum-{}".format(
        *entries.agg(count("*"), F.sum(row_hash)).first()
    )
    run_dir = f"{log_dir}/run-{run_id or fingerprint}"
    if any(
        name != fingerprint and not name.startswith("_")
        for name in list_names(entries.sparkSession, run_dir)
    ):
        raise ValueError(
            f"run {run_id} is already logged with other requests or probabilities"
        )
    publish_part(_to_log_rows(entries), run_dir, fingerprint)


def _to_log_rows(entries: DataFrame) -> DataFrame:
    return entries.select(*PREDICTION_LOG.columns, lit("request").alias("origin"))


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the full prediction log."""
    return read_parts(spark, log_dir, f"{PREDICTION_LOG.ddl}, origin string").fillna(
        {"origin": "log"}
    )
