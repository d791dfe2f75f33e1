"""Build the feature store from the history extracts in an input directory."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanloom.model import FeatureManifest, ModelError
from loanloom.operators.enrichment import enrich_applicants
from loanloom.operators.history import feature_store
from loanloom.plans.store_refresh import IncrementalFeatureStore
from loanloom.schema import BUREAU, HISTORY_TABLES, Table
from loanloom.sources.extracts import SourceError, read_available_tables
from loanloom.sources.storage import list_names, overwrite_table

logger = logging.getLogger(__name__)


class StoreReport(NamedTuple):
    applicants: int
    features: int
    absent_sources: list[str]


def build_feature_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    sources: Sequence[Table] = HISTORY_TABLES,
) -> StoreReport:
    """Aggregate the history tables and overwrite the feature store. Missing sources are reported and skipped."""
    histories = read_available_tables(spark, input_dir, sources, reused=[BUREAU])
    missing_sources = [
        source.name for source in sources if source.name not in histories
    ]
    if missing_sources:
        logger.warning(
            "not delivered to %s, and skipped: %s",
            input_dir,
            ", ".join(missing_sources),
        )
    store_df = overwrite_table(feature_store(histories), store_dir)
    report = StoreReport(store_df.count(), len(store_df.columns) - 1, missing_sources)
    logger.info(
        "%s holds %d features of %d applicants",
        store_dir,
        report.features,
        report.applicants,
    )
    return report


def read_feature_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the feature store, whether it was built in full or incrementally."""
    if not list_names(spark, store_dir):
        raise SourceError(f"{store_dir} holds no feature store; build one first")
    incremental_store = IncrementalFeatureStore(spark, store_dir)
    return (
        incremental_store.read().drop("refresh_action")
        if incremental_store.exists()
        else spark.read.parquet(store_dir)
    )


def join_history_if_needed(
    manifest: FeatureManifest, applicants_df: DataFrame, store_dir: str | None
) -> DataFrame:
    """Join stored history features to the applicants if the model uses them; otherwise return the input unchanged."""
    if not manifest.reads_history:
        return applicants_df
    if store_dir is None:
        raise ModelError(
            f"model {manifest.version} reads credit history, so it needs a store_dir"
        )
    return enrich_applicants(
        applicants_df, read_feature_store(applicants_df.sparkSession, store_dir)
    )
