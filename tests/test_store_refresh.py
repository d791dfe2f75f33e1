from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error

from loanloom.frames import create_small_dataframe
from loanloom.plans.feature_store import read_feature_store
from loanloom.plans.store_refresh import IncrementalFeatureStore, refresh_feature_store
from loanloom.queries.sql import load_sql
from loanloom.schema import BUREAU, BUREAU_BALANCE, HISTORY_TABLES
from loanloom.sources.extracts import read_available_tables
from loanloom.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, run_sql, count_shuffled_rows, make_table

EXPECTED_AFTER_BOTH_BATCHES = [
    (1, 0.25, "updated"),
    (2, 0.0, "kept"),
    (3, 1.0, "updated"),
    (4, 1.0, "inserted"),
]


def make_batch(spark, applicant_credit_pairs, balance_rows):
    bureau_rows = [
        {"sk_id_curr": applicant_id, "sk_id_bureau": credit_id}
        for applicant_id, credit_id in applicant_credit_pairs
    ]
    return {
        BUREAU.name: make_table(spark, BUREAU, bureau_rows),
        BUREAU_BALANCE.name: create_small_dataframe(
            spark, balance_rows, BUREAU_BALANCE.ddl
        ),
    }


def first(spark):
    """Build the first batch, in which credit 30 has no monthly balances and credit 40 has no bureau record yet."""
    return make_batch(
        spark,
        [(1, 10), (1, 10), (2, 20), (3, 30)],
        [(10, "1"), (10, "0"), (20, "0"), (40, "5")],
    )


def make_second_batch(spark):
    return make_batch(spark, [(4, 40)], [(10, "C"), (10, "C"), (30, "2"), (None, "1")])


def collect_dpd_rates(store):
    return sorted(
        store.read()
        .select("sk_id_curr", "bureau_balance_dpd_rate_mean", "refresh_action")
        .collect()
    )


def test_merge_joins_late_arriving_records_and_is_idempotent(spark, tmp_path):
    for name, df in make_second_batch(spark).items():
        df.write.parquet(f"{tmp_path}/delivery/{name}.parquet")
    store = IncrementalFeatureStore(spark, f"{tmp_path}/store")
    assert store.merge(first(spark), "january")
    assert refresh_feature_store(
        spark, f"{tmp_path}/delivery", f"{tmp_path}/store", "february"
    )
    assert not store.merge(make_second_batch(spark), "february") and not store.merge(
        first(spark), "january"
    )
    assert collect_dpd_rates(store) == EXPECTED_AFTER_BOTH_BATCHES


def test_failed_merge_is_not_visible_to_readers_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    store = IncrementalFeatureStore(spark, str(tmp_path))
    store.merge(first(spark), "january")
    rates_before = collect_dpd_rates(store)
    original_upsert = KeyedTable.upsert

    def fail_on_applicants_upsert(table, changes, version):
        if table.folder.endswith("applicants"):
            changes = changes.withColumn(
                "bureau_count", raise_error("stopped").cast("bigint")
            )
        return original_upsert(table, changes, version)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail_on_applicants_upsert)
        store.merge(make_second_batch(spark), "february")
    assert collect_dpd_rates(store) == rates_before
    with pytest.raises(RuntimeError, match="february"):
        store.merge({}, "march")
    assert store.merge(make_second_batch(spark), "february")
    assert collect_dpd_rates(store) == EXPECTED_AFTER_BOTH_BATCHES


@pytest.mark.usefixtures("as_if_large")
def test_incremental_merges_match_full_build(spark, odd_dir, tmp_path):
    history_tables = read_available_tables(spark, odd_dir, HISTORY_TABLES)
    for batch_index in range(3):
        batch = {
            name: df.filter(pmod(F.hash("*"), lit(3)) == batch_index)
            for name, df in history_tables.items()
        }
        IncrementalFeatureStore(spark, str(tmp_path)).merge(
            batch, f"part {batch_index}"
        )
    assert_same_rows(
        read_feature_store(spark, str(tmp_path)),
        run_sql(load_sql("feature_store"), odd_dir),
    )


@pytest.mark.usefixtures("as_if_large")
def test_merge_does_not_shuffle_unchanged_applicants_or_credits(spark, tmp_path):
    store = IncrementalFeatureStore(spark, str(tmp_path))
    unchanged_ids = range(100, 5_100)
    store.merge(
        make_batch(
            spark, [(n, n) for n in unchanged_ids], [(n, "1") for n in unchanged_ids]
        ),
        "older",
    )
    store.merge(first(spark), "january")
    assert (
        0
        < count_shuffled_rows(
            spark, partial(store.merge, make_second_batch(spark), "february")
        )
        < 50
    )
    assert collect_dpd_rates(store)[:4] == EXPECTED_AFTER_BOTH_BATCHES


def test_merge_rejects_store_without_totals(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/store")
    with pytest.raises(ValueError, match="no totals"):
        IncrementalFeatureStore(spark, f"{tmp_path}/store").merge(
            first(spark), "january"
        )
