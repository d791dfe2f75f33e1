from loanloom.llm.__main__ import main
from loanloom.llm.sql import NEAR_DUPLICATE_CLASSES
from tests.support import assert_same_rows, run_sql


def test_cli_output_matches_reference_sql(spark, medium_dir, tmp_path):
    main(["near_duplicate_classes", medium_dir, f"{tmp_path}/classes"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/classes"),
        run_sql(NEAR_DUPLICATE_CLASSES, medium_dir),
    )
