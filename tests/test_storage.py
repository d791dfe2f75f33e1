from pathlib import Path
from types import SimpleNamespace

import pytest

from loanloom.frames import create_small_dataframe
from loanloom.session import preferring, new_scratch_dir, get_shared_dir
from loanloom.sources import storage
from loanloom.sources.keyed_table import SNAPSHOT_INTERVAL, KeyedTable
from loanloom.sources.storage import (
    overwrite_table,
    publish_part,
    read_parts,
    repartition_if_needed,
    workspace,
)
from tests.support import session_settings


def test_publish_part_is_atomic_and_idempotent(spark, tmp_path):
    assert publish_part(spark.range(3), str(tmp_path), "first")
    assert not publish_part(spark.range(9), str(tmp_path), "first")
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        publish_part(failing_df, str(tmp_path), "second")
    assert read_parts(spark, str(tmp_path)).count() == 3
    assert publish_part(spark.range(100), str(tmp_path), "second")
    assert read_parts(spark, str(tmp_path)).count() == 103


def test_overwrite_only_replaces_previous_output(spark, tmp_path):
    for size in (5, 2):
        assert overwrite_table(spark.range(size), f"{tmp_path}/table").count() == size
    with pytest.raises(FileExistsError, match="input"):
        overwrite_table(spark.read.parquet(f"{tmp_path}/table"), f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2
    (tmp_path / "bureau.csv").write_text("precious")
    for invalid_target in (tmp_path, tmp_path / "bureau.csv"):
        with pytest.raises(FileExistsError, match="bureau.csv"):
            overwrite_table(spark.range(1), str(invalid_target))
    assert (tmp_path / "bureau.csv").read_text() == "precious"


def test_failed_write_or_rename_preserves_existing_table(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    original_rename = storage._rename
    overwrite_table(spark.range(3), path)
    with pytest.raises(Exception, match="bad cell"):
        overwrite_table(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('bad cell')) AS id"
            ),
            path,
        )

    def fail_staging_rename(session, source, target):
        if "_draft" in source:
            raise OSError("power cut")
        original_rename(session, source, target)

    monkeypatch.setattr(storage, "_rename", fail_staging_rename)
    with pytest.raises(OSError, match="power cut"):
        overwrite_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3 and not list(tmp_path.glob("_draft*"))


def test_workspace_removes_only_its_own_tables(spark):
    external_df = storage.materialize(spark.range(2))
    paths_before = set(Path(get_shared_dir(spark).removeprefix("file:")).iterdir())
    with workspace(spark) as stage:
        assert stage(external_df.union(external_df)).count() == 4
    assert (
        set(Path(get_shared_dir(spark).removeprefix("file:")).iterdir()) == paths_before
        and external_df.count() == 2
    )


def test_repartitions_only_tables_with_too_few_files(spark, small_dir, tmp_path):
    df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS noise")
    single_file_df = overwrite_table(df.coalesce(1), f"{tmp_path}/single file")
    multi_file_df = overwrite_table(df, f"{tmp_path}/many")
    small_df = spark.read.parquet(f"{small_dir}/scoring_requests.parquet")
    assert (
        repartition_if_needed(multi_file_df) is multi_file_df
        and repartition_if_needed(small_df) is small_df
        and repartition_if_needed(df) is df
    )
    n_nonempty_partitions = (
        repartition_if_needed(single_file_df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert n_nonempty_partitions >= min(4, spark.sparkContext.defaultParallelism)
    assert (
        repartition_if_needed(single_file_df).exceptAll(df).isEmpty()
        and repartition_if_needed(single_file_df).count() == df.count()
    )


def test_upserts_keep_latest_row_per_key_across_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for version in range(SNAPSHOT_INTERVAL + 2):
        changes = {version: version, version // 3: version, None: version}
        assert table.upsert(
            create_small_dataframe(spark, list(changes.items()), "key int, value int"),
            version,
        )
        expected |= changes
    assert not table.upsert(
        create_small_dataframe(spark, [(0, -1)], "key int, value int"),
        SNAPSHOT_INTERVAL,
    )
    rows = table.read().collect()
    assert len(rows) == len(expected) and dict(rows) == expected
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert dict(table.read(1).collect()) == {0: 1, 1: 1, None: 1}


def test_preferred_setting_is_temporary_and_does_not_override_session_config(spark):
    config_key = "spark.sql.codegen.maxFields"
    with preferring(spark, config_key, "7"), preferring(spark, config_key, "8"):
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


def test_scratch_dirs_are_under_shared_dir(spark, tmp_path):
    get_shared_dir(spark)
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, settings):
        scratch_dirs = {new_scratch_dir(spark, "work") for _ in range(2)}
    assert len(scratch_dirs) == 2 and all(
        path.startswith(f"{tmp_path}/") for path in scratch_dirs
    )


def test_cluster_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
