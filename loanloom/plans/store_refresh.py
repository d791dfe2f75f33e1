"""Refresh a feature store incrementally by merging deliveries, without rereading earlier history."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loanloom.frames import create_small_dataframe, union_all
from loanloom.operators.history import count_credit_months, delinquency_rates
from loanloom.operators.history_totals import (
    add_credit_months,
    add_totals,
    delivery_totals,
    features_from_totals,
    rate_corrections,
)
from loanloom.operators.lookup import prefilter_by_key_hash
from loanloom.schema import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_ID,
    HISTORY_TABLES,
)
from loanloom.session import preferring
from loanloom.sources.extracts import SourceError, read_available_tables
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.storage import exists, list_names, publish_part, read_parts


class IncrementalFeatureStore:
    """A feature store backed by running totals. The first delivery initializes it, and later ones are upserted.

    Its directory contains four tables, which a merge writes in this order, each at most once:

    - ``deliveries``: the version number assigned to each delivery id;
    - ``credit_owners``: the applicant for each bureau credit, since monthly balances have no applicant id;
    - ``credit_months``: the month counts per credit;
    - ``applicants``: the totals per applicant. This is the only table exposed to readers.

    An interrupted merge is therefore invisible to readers, and a retry writes only the missing steps. Stored rows
    are prefiltered by the delivery's keys at scan time, so shuffle volume is roughly the size of the delivery.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark = spark
        self._store_dir = store_dir
        self._deliveries_dir = f"{store_dir}/deliveries"
        self._owners_dir = f"{store_dir}/credit_owners"
        self._credit_months = KeyedTable(
            spark, f"{store_dir}/credit_months", [CREDIT_ID]
        )
        self._applicants = KeyedTable(spark, f"{store_dir}/applicants", [APPLICANT_ID])

    def exists(self) -> bool:
        return exists(self._spark, self._deliveries_dir)

    def read(self) -> DataFrame:
        """Return the features with the latest delivery's ``refresh_action``: inserted, updated or kept."""
        latest_version = max(self._applicants.versions(), default=0)
        action = (
            when(col("delivery") < latest_version, "kept")
            .when(col("is_new"), "inserted")
            .otherwise("updated")
        )
        totals_df = self._applicants.read(latest_version).withColumn(
            "refresh_action", action
        )
        return features_from_totals(totals_df, "refresh_action")

    def merge(self, histories: Mapping[str, DataFrame], delivery_id: str) -> bool:
        """Merge a delivery's DataFrames, keyed by table name. Returns False if the delivery was already merged."""
        version = self._number_for(delivery_id)
        if version in self._applicants.versions():
            return False
        missing_table_schemas = {
            table.name: table.ddl
            for table in HISTORY_TABLES
            if table.name not in histories
        }
        delivery = {
            **histories,
            **{
                name: create_small_dataframe(self._spark, [], ddl)
                for name, ddl in missing_table_schemas.items()
            },
        }

        owners_df = (
            delivery[BUREAU.name]
            .select(APPLICANT_ID, CREDIT_ID, lit(version).alias("delivery"))
            .dropna()
        )
        publish_part(owners_df, self._owners_dir, f"delivery-{version}")
        balances_df = delivery[BUREAU_BALANCE.name]
        _upsert_totals(
            self._credit_months,
            count_credit_months(balances_df),
            balances_df,
            add_credit_months,
            version,
        )

        totals_df = delivery_totals(
            delivery,
            delinquency_rates(self._credit_months.read(version, around=owners_df)),
        )
        affected_keys_df = union_all(
            delivery[table.name].select(APPLICANT_ID)
            for table in APPLICANT_HISTORY_TABLES
        )
        if version:
            previous_owners_df = read_parts(
                self._spark, self._owners_dir, owners_df.schema.toDDL()
            ).filter(col("delivery") < version)
            existing_credits_df = prefilter_by_key_hash(
                previous_owners_df, balances_df, CREDIT_ID
            )
            changed_counts_df = self._credit_months.written_by(version).filter(
                col("delivery") == version
            )
            totals_df = union_all(
                [totals_df, rate_corrections(existing_credits_df, changed_counts_df)]
            )
            affected_keys_df = affected_keys_df.union(
                existing_credits_df.select(APPLICANT_ID)
            )
        # Whole-stage codegen is much slower than per-operator codegen for rows this wide.
        with preferring(
            self._spark, "spark.sql.codegen.maxFields", str(len(totals_df.columns) - 1)
        ):
            return _upsert_totals(
                self._applicants, totals_df, affected_keys_df, add_totals, version
            )

    def _number_for(self, delivery_id: str) -> int:
        if not self.exists() and list_names(self._spark, self._store_dir):
            raise ValueError(
                f"{self._store_dir} holds no totals; merge all history into an empty folder first"
            )
        next_version = max(self._applicants.versions(), default=-1) + 1
        schema = "delivery_id string, number int"
        if self.exists():
            deliveries_df = read_parts(self._spark, self._deliveries_dir, schema)
            matches_id_or_version = (col("delivery_id") == delivery_id) | (
                col("number") == next_version
            )
            versions_by_id = dict(deliveries_df.filter(matches_id_or_version).take(2))
            if delivery_id in versions_by_id:
                return versions_by_id[delivery_id]
            if versions_by_id:
                raise RuntimeError(
                    f"the merge of delivery {min(versions_by_id)} was stopped; run it again first"
                )
        entry_df = create_small_dataframe(
            self._spark, [(delivery_id, next_version)], schema
        )
        publish_part(entry_df, self._deliveries_dir, f"delivery-{next_version}")
        return next_version


def _upsert_totals(
    table: KeyedTable,
    incoming_df: DataFrame,
    affected_keys_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    version: int,
) -> bool:
    """Add the incoming totals to the previous version's totals for the affected keys, and upsert the result."""
    empty_df = create_small_dataframe(
        table.spark, [], incoming_df.schema.simpleString()
    )
    existing_df = (
        table.read(version - 1, around=affected_keys_df) if version else empty_df
    )
    return table.upsert(
        merge_fn(incoming_df, existing_df).withColumn("delivery", lit(version)), version
    )


def refresh_feature_store(
    spark: SparkSession, delivery_dir: str, store_dir: str, delivery_id: str
) -> bool:
    """Merge the history extracts in ``delivery_dir`` into the store. Returns False if they were already merged."""
    histories = read_available_tables(
        spark, delivery_dir, HISTORY_TABLES, reused=HISTORY_TABLES
    )
    if not histories:
        raise SourceError(f"{delivery_dir} holds no history extract")
    return IncrementalFeatureStore(spark, store_dir).merge(histories, delivery_id)
