"""Upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from loanloom.frames import union_all
from loanloom.operators.lookup import prefilter_by_key_hash
from loanloom.sources.storage import list_names, publish_part

SNAPSHOT_INTERVAL = 16
_VERSION_COL = "version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by versioned upserts from a single writer.

    An upsert writes only the changed rows to the partition ``version=<n>``, and a read returns the latest
    row per key. Every 16th version is a full snapshot, so a read never merges more than 16
    partitions. Nothing is rewritten or deleted; partitions older than the latest snapshot may be archived.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]

    def versions(self) -> list[int]:
        parts = (name.partition("=") for name in list_names(self.spark, self.folder))
        return sorted(
            int(number) for prefix, _, number in parts if prefix == _VERSION_COL
        )

    def upsert(self, changes_df: DataFrame, version: int) -> bool:
        """Insert or replace rows, whose keys must be unique. Return False if this version already exists."""
        if _is_snapshot(version) and (paths := self._parts(version - 1)):
            changes_df = self._merged(
                paths, changes_df.withColumn(_VERSION_COL, lit(version))
            )
        return publish_part(changes_df, self.folder, f"{_VERSION_COL}={version}")

    def add(self, counts_df: DataFrame, version: int) -> bool:
        """Add ``counts_df`` to the previous version's counts for the same keys and upsert the totals."""
        if self._parts(version - 1):
            counts_df = counts_df.unionByName(self.read(version - 1, around=counts_df))
        sums = (
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in self.keys
        )
        return self.upsert(counts_df.groupBy(*self.keys).agg(*sums), version)

    def read(
        self, version: int | None = None, *, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest).

        If ``around`` is given, prefilter to its keys before any shuffle. The result may include a few false positives.
        """
        paths = self._parts(version)
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        if around is None:
            return self._merged(paths)
        df = prefilter_by_key_hash(self._read_parts(paths), around, *self.keys)
        return self._latest(df) if len(paths) > 1 else df.drop(_VERSION_COL)

    def written_by(self, version: int) -> DataFrame:
        """Read the rows written by one upsert: its changes, or the full table for a snapshot version."""
        return self.spark.read.parquet(f"{self.folder}/{_VERSION_COL}={version}")

    def _merged(self, paths: Sequence[str], *pending_dfs: DataFrame) -> DataFrame:
        """Merge later changes into the snapshot at the first path, shuffling only the changed keys."""
        snapshot_df = self._read_parts(paths[:1])
        delta_dfs = (
            [*pending_dfs, self._read_parts(paths[1:])] if paths[1:] else pending_dfs
        )
        if not delta_dfs:
            return snapshot_df.drop(_VERSION_COL)
        changes_df = union_all(delta_dfs)
        matched_df, unmatched_df = (
            prefilter_by_key_hash(snapshot_df, changes_df, *self.keys, how=how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.drop(_VERSION_COL).unionByName(
            self._latest(matched_df.unionByName(changes_df))
        )

    def _parts(self, max_version: int | None) -> list[str]:
        versions = [
            version
            for version in self.versions()
            if max_version is None or version <= max_version
        ]
        snapshot_version = max(filter(_is_snapshot, versions), default=0)
        return [
            f"{self.folder}/{_VERSION_COL}={version}"
            for version in versions
            if version >= snapshot_version
        ]

    def _read_parts(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.folder).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COL))
        )
        return (
            df.withColumn("_age", row_num)
            .filter(col("_age") == 1)
            .drop("_age", _VERSION_COL)
        )


def _is_snapshot(version: int) -> bool:
    return version % SNAPSHOT_INTERVAL == 0
