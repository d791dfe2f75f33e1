import math

import pytest
from pyspark.sql.functions import col, repeat

from loanloom import model
from loanloom.frames import create_small_dataframe
from loanloom.model import FeatureManifest, ModelError
from loanloom.operators.cleaning import clean_applications
from loanloom.operators.encoding import fit_levels, vocabulary, with_features
from loanloom.plans.training_table import build_training_table
from loanloom.queries.preparation import approx_training_medians, stratified_split
from loanloom.queries.sql import load_sql
from loanloom.schema import CATEGORICAL_FIELDS, LABELLED_APPLICATIONS, NUMERIC_FIELDS
from loanloom.sources.training_folder import load_feature_list
from tests.support import collect_column, run_sql, make_table


def make_applications(spark, column, values):
    rows = [
        {"sk_id_curr": applicant_id, "target": 0, column: value}
        for applicant_id, value in enumerate(values)
    ]
    return make_table(spark, LABELLED_APPLICATIONS, rows)


def make_labelled_applicants(spark, n_repaid: int, n_defaulted: int):
    label = (col("id") < n_defaulted).cast("int").alias("target")
    return spark.range(n_repaid + n_defaulted).select(
        col("id").alias("sk_id_curr"), label
    )


def collect_validation_ids(split_df) -> set[int]:
    return {
        row.sk_id_curr for row in split_df.where("split_name = 'validation'").collect()
    }


def test_not_employed_sentinel_is_flagged_and_excluded_from_median(spark):
    days = [-1.0, -2.0, -3.0, -10.0, 365243.0, None, math.nan]
    cleaned_df = clean_applications(make_applications(spark, "days_employed", days))
    assert collect_column(cleaned_df, "days_employed") == [
        -1,
        -2,
        -3,
        -10,
        -2.5,
        -2.5,
        -2.5,
    ]
    assert collect_column(cleaned_df, "days_employed_anom") == [0, 0, 0, 0, 1, 0, 0]
    assert set(collect_column(cleaned_df, "amt_credit")) == {None}


def test_only_exact_missing_value_markers_become_unknown(spark):
    cleaned_df = clean_applications(
        make_applications(spark, "code_gender", [None, "", "N/A", "XNA", "na", " NA"])
    )
    assert collect_column(cleaned_df, "code_gender") == ["Unknown"] * 3 + [
        "XNA",
        "na",
        " NA",
    ]


def test_build_writes_manifest_and_returns_summary(spark, small_dir, tmp_path):
    expected = tuple(
        run_sql(load_sql("build_summary"), small_dir).to_pylist()[0].values()
    )
    assert build_training_table(spark, small_dir, str(tmp_path)) == expected[:2]
    medians, categories, label = load_feature_list(spark, str(tmp_path))
    assert (tuple(medians), categories, label) == (
        (*NUMERIC_FIELDS, "days_employed_anom"),
        CATEGORICAL_FIELDS,
        "target",
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_approximate_medians_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    observed = run_sql(load_sql("observed_numbers"), data_dir).to_pandas().dropna()
    estimates = approx_training_medians(spark, data_dir).collect()
    assert len(estimates) == len(NUMERIC_FIELDS)
    for feature, count, estimate in estimates:
        values = observed.value[observed.segment == feature]
        assert count == len(values) and (estimate is None) == values.empty
        assert (
            values.empty
            or max((values < estimate).mean(), (values > estimate).mean()) <= 0.501
        )


@pytest.mark.usefixtures("as_if_large")
def test_levels_are_ordered_by_code_point(spark):
    levels = ["B", "a", "a ", "é", "é", "Ａ", "\U0001f600"]
    df = create_small_dataframe(
        spark, [(level,) for level in levels[::-1] * 2], "kind string"
    )
    assert fit_levels(df, ["kind"]) == {"kind": tuple(levels)}
    actual = vocabulary(df, ["kind"]).orderBy("feature_position").collect()
    assert actual == [
        ("KIND", level, f"KIND_{level}", 12 + index)
        for index, level in enumerate(levels)
    ]


def test_vocabulary_over_byte_limit_is_rejected_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(model, "MAX_FEATURE_BYTES", 200_000)
    df = spark.range(5_000).select(col("id").cast("string").alias("kind"))
    assert (
        vocabulary(df, ["kind"]).count()
        == len(fit_levels(df, ["kind"])["kind"])
        == 5_000
    )
    with pytest.raises(ModelError, match="free text"):
        fit_levels(df.limit(3).withColumn("kind", repeat("kind", 100_000)), ["kind"])


def test_scoring_imputes_zeros_or_medians_and_ignores_unseen_levels(spark):
    medians = {"days_employed": -50.0, "absent_number": 7.0, "days_employed_anom": 0.0}
    manifest = FeatureManifest(
        "v",
        medians,
        {"code_gender": ("F", "M", "XNA"), "absent_text": ("Unknown", "Y")},
    )
    schema = "id int, days_employed double, code_gender string"
    df = create_small_dataframe(
        spark, [(1, 365243.0, "Unknown"), (2, None, "M")], schema
    )
    zero_filled_df, median_filled_df = (
        with_features(df, manifest, fill_with_medians=use_medians)
        for use_medians in (False, True)
    )
    assert collect_column(zero_filled_df, "features") == [
        [0, 0, 1, 0, 0, 0, 1, 0],
        [0, 0, 0, 0, 1, 0, 1, 0],
    ]
    assert collect_column(median_filled_df, "features") == [
        [-50, 7, 1, 0, 0, 0, 1, 0],
        [-50, 7, 0, 0, 1, 0, 1, 0],
    ]


def test_stratified_split_matches_expected_class_counts(spark, medium_dir):
    counts_df = (
        stratified_split(spark, medium_dir)
        .groupBy("target")
        .pivot("split_name", ["train", "validation"])
        .count()
    )
    expected = run_sql(load_sql("class_weight"), medium_dir).to_pylist()
    assert sorted(counts_df.collect()) == sorted(
        tuple(row.values())[:3] for row in expected
    )
