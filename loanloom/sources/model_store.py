"""Save and load models as the Parquet tables ``model_manifest``, ``model_trees`` and ``model_metrics``.

Scoring needs only the first two, so trees exported from another trainer can be served as well.
Each save is published atomically to a numbered directory under ``saves``, and the highest number is served.
Each of these is a valid model directory itself, so earlier models can still be loaded.
Every table includes a save ID, which is used to detect tables mixed from different saves.
"""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from loanloom.frames import create_small_dataframe
from loanloom.model import (
    FeatureManifest,
    TrainingMetrics,
    Model,
    ModelError,
    collect_trees,
)
from loanloom.schema import Table
from loanloom.sources.storage import exists, list_names, publishing

_SAVES_DIR = "saves"

MANIFEST = Table(
    "model_manifest",
    {
        "model_version": "string",
        "numeric_features": "array<struct<name: string, saved_median: double>>",
        "categorical_features": "array<struct<name: string, levels: array<string>>>",
    },
)
TREES = Table(
    "model_trees",
    {
        "tree_id": "bigint",
        "nodes": "array<struct<feature: string, threshold: double, left_child: int, right_child: int,"
        " leaf_value: double, cover: double>>",
    },
)
METRICS = Table(
    "model_metrics",
    {
        "auc": "double",
        "ks_statistic": "double",
        "n_train": "bigint",
        "n_val": "bigint",
        "default_rate": "double",
        "trained_on": "date",
        "feature_names": "array<string>",
        "split_seed": "bigint",
    },
)


def save_model(
    spark: SparkSession, model: Model, metrics: TrainingMetrics | None, model_dir: str
) -> None:
    """Save ``model`` as the current model in ``model_dir``, along with its training metrics if provided."""
    manifest = model.manifest
    save_id = uuid.uuid4().hex
    numeric_features = [
        (column.upper(), median) for column, median in manifest.medians.items()
    ]
    categorical_features = [
        (column.upper(), list(levels)) for column, levels in manifest.levels.items()
    ]
    table_rows = [
        (TREES, [(tree_id, list(tree)) for tree_id, tree in enumerate(model.trees)]),
        (MANIFEST, [(manifest.version, numeric_features, categorical_features)]),
        *([(METRICS, [metrics])] if metrics else []),
    ]
    with publishing(
        spark,
        f"{model_dir}/{_SAVES_DIR}",
        str(_get_latest_save_number(spark, model_dir) + 1),
    ) as staging_dir:
        for table, rows in table_rows:
            df = create_small_dataframe(spark, rows, table.ddl).withColumn(
                "save_id", lit(save_id)
            )
            df.coalesce(1).write.parquet(_table_path(staging_dir, table))


def has_trained_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the current model in ``model_dir`` was produced by a training run."""
    return exists(
        spark, _table_path(_resolve_current_model_dir(spark, model_dir), METRICS)
    )


def load_manifest(spark: SparkSession, model_dir: str) -> FeatureManifest:
    return _to_manifest(
        _read_single_row(spark, _resolve_current_model_dir(spark, model_dir), MANIFEST)
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    return _load_model(spark, _resolve_current_model_dir(spark, model_dir))[0]


def load_training_run(
    spark: SparkSession, model_dir: str
) -> tuple[Model, TrainingMetrics]:
    """Load the current model and the metrics from its training run."""
    model_dir = _resolve_current_model_dir(spark, model_dir)
    model, save_id = _load_model(spark, model_dir)
    metrics_row = _read_single_row(spark, model_dir, METRICS)
    if metrics_row.save_id != save_id:
        raise ModelError(f"the metrics in {model_dir} belong to another model")
    return model, TrainingMetrics(
        *(metrics_row[name] for name in TrainingMetrics._fields)
    )


def read_metrics(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return a snapshot of the current metrics that stays readable after the model is replaced."""
    metrics_row = _read_single_row(
        spark, _resolve_current_model_dir(spark, model_dir), METRICS
    )
    return create_small_dataframe(
        spark, [[metrics_row[name] for name in METRICS.columns]], METRICS.ddl
    )


def _get_latest_save_number(spark: SparkSession, model_dir: str) -> int:
    return max(
        (
            int(name)
            for name in list_names(spark, f"{model_dir}/{_SAVES_DIR}")
            if name.isdigit()
        ),
        default=0,
    )


def _resolve_current_model_dir(spark: SparkSession, model_dir: str) -> str:
    save_number = _get_latest_save_number(spark, model_dir)
    return f"{model_dir}/{_SAVES_DIR}/{save_number}" if save_number else model_dir


def _load_model(spark: SparkSession, model_dir: str) -> tuple[Model, str | None]:
    manifest_row = _read_single_row(spark, model_dir, MANIFEST)
    manifest = _to_manifest(manifest_row)
    trees_df = _read(spark, model_dir, TREES).filter(
        col("save_id").eqNullSafe(manifest_row.save_id)
    )
    nodes_df = trees_df.select("tree_id", posexplode("nodes").alias("place", "node"))
    trees = collect_trees(nodes_df.select("tree_id", "place", "node.*"))
    if not trees:
        raise ModelError(f"{model_dir} holds no trees that belong to its manifest")
    unknown_features = {node.feature for tree in trees for node in tree} - {
        None,
        *manifest.feature_names,
    }
    if unknown_features:
        raise ModelError(
            f"the trees in {model_dir} use features that the manifest lacks: {sorted(unknown_features)}"
        )
    return Model(manifest, trees), manifest_row.save_id


def _to_manifest(manifest_row: Row) -> FeatureManifest:
    return FeatureManifest(
        version=manifest_row.model_version,
        medians={
            name.lower(): median for name, median in manifest_row.numeric_features
        },
        levels={
            name.lower(): tuple(levels)
            for name, levels in manifest_row.categorical_features
        },
    )


def _read_single_row(spark: SparkSession, model_dir: str, table: Table) -> Row:
    rows = _read(spark, model_dir, table).take(2)
    if len(rows) != 1:
        raise ModelError(f"{table.name} in {model_dir} must hold exactly one row")
    return rows[0]


def _read(spark: SparkSession, model_dir: str, table: Table) -> DataFrame:
    if not exists(spark, _table_path(model_dir, table)):
        raise ModelError(
            f"{model_dir} holds no complete model: {table.name} is missing"
        )
    return spark.read.schema(f"{table.ddl}, save_id string").parquet(
        _table_path(model_dir, table)
    )


def _table_path(model_dir: str, table: Table) -> str:
    return f"{model_dir}/{table.name}.parquet"
