import shutil
import threading
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import avg

from loanloom.model import FeatureManifest, Model, Node
from loanloom.operators.evaluation import separation
from loanloom.plans.calibration import calibrate_model
from loanloom.queries.evaluation import probability_calibration
from loanloom.queries.history import request_history_lookup
from loanloom.queries.preparation import category_vocabulary, design_matrix
from loanloom.schema import LABELLED_APPLICATIONS
from loanloom.sources.model_store import load_model, save_model
from tests.support import run_sql, make_table

TRAINING_DATE = date(2026, 2, 3)


def write_applications_dir(spark, output_dir, rows) -> str:
    make_table(spark, LABELLED_APPLICATIONS, rows).write.parquet(
        f"{output_dir}/application_train.parquet"
    )
    return str(output_dir)


def make_stump_model(version: str, feature: str, threshold: float) -> Model:
    leaves = Node(None, None, None, None, 1.0, 1.0), Node(
        None, None, None, None, -1.0, 1.0
    )
    manifest = FeatureManifest(version, {"ext_source_1": 0.5, "ext_source_2": 0.5}, {})
    return Model(manifest, ((Node(feature, threshold, 1, 2, None, 2.0), *leaves),))


def test_calibration_matches_default_rate_and_skips_single_class_data(
    spark, medium_dir, tmp_path
):
    mean_probability = (
        probability_calibration(spark, medium_dir)
        .agg(avg("calibrated_probability"))
        .first()[0]
    )
    assert mean_probability == pytest.approx(
        run_sql("SELECT avg(target) FROM application_train", medium_dir)[0][0].as_py()
    )
    save_model(
        spark,
        make_stump_model("stale", "EXT_SOURCE_1", 0.1),
        None,
        f"{tmp_path}/calibrated",
    )
    single_class_dir = write_applications_dir(
        spark, tmp_path, [{"sk_id_curr": n, "target": 0} for n in range(5)]
    )
    calibrate_model(spark, single_class_dir, medium_dir, f"{tmp_path}/calibrated")
    assert load_model(spark, f"{tmp_path}/calibrated") == load_model(spark, medium_dir)
