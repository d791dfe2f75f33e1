"""Copy a data directory and inject synthetic edge cases that still satisfy the table constraints."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.schema import HISTORY_TABLES

_NON_NULL_COLUMNS = {
    "application_train": ("sk_id_curr", "target"),
    "application_test": ("sk_id_curr",),
    "scoring_requests": ("request_id", "received_at"),
    "prediction_log": ("log_id", "logged_at", "probability_of_default"),
    "log_outcomes": (),
}


def write_edge_case_copy(data_dir: str, output_dir: Path) -> str:
    """Write a copy of the dataset with duplicated and missing values.

    About a third of each table's rows duplicate one row's nullable columns. The other rows
    get random missing values, and one numeric column is entirely null or NaN.
    """
    rng = random.Random(7)
    for name in (*_NON_NULL_COLUMNS, *(table.name for table in HISTORY_TABLES)):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = table.to_pylist()
        nullable_fields = [
            field
            for field in table.schema
            if field.name not in _NON_NULL_COLUMNS.get(name, ())
        ]
        duplicate_values = {
            field.name: rows[1][field.name] for field in nullable_fields
        }
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(duplicate_values)
                continue
            for field in nullable_fields:
                if rng.random() < 0.05:
                    row[field.name] = _random_missing_value(field, rng)
        if name == "application_train":
            rows = [
                row | {"ext_source_1": rng.choice([None, math.nan])} for row in rows
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{data_dir}/model_manifest.parquet"),
        output_dir / "model_manifest.parquet",
    )
    trees = pq.read_table(f"{data_dir}/model_trees.parquet")
    pq.write_table(
        trees.take(rng.sample(range(trees.num_rows), 60)),
        output_dir / "model_trees.parquet",
    )
    return str(output_dir)


def _random_missing_value(field: pa.Field, rng: random.Random):
    if field.name == "features_json":
        return rng.choice(
            ["", "{}", '{"AMT_CREDIT": "5", "CODE_GENDER": 1}', '{"AMT_CREDIT": 1']
        )
    return rng.choice([None, math.nan]) if field.type == pa.float64() else None
