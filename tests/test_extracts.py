"""CSV extract tests. All extracts are synthetic, and some are deliberately malformed."""

import csv
import gzip
import io
import math

import pytest

from loanloom.frames import create_small_dataframe
from loanloom.plans import feature_store
from loanloom.plans.extract_load import load_extract, load_extracts
from loanloom.queries.history import feature_store_build
from loanloom.queries.preparation import training_table_build
from loanloom.queries.sql import load_sql
from loanloom.schema import (
    HISTORY_TABLES,
    LABELLED_APPLICATIONS,
    MISSING_MARKERS,
    Table,
)
from loanloom.sources.csv_text import write_csv
from loanloom.sources.extracts import SourceError, read_table
from tests.support import assert_same_rows, get_physical_plan, run_sql, session_settings

LOANS = Table("loans", {"id": "bigint", "amount": "double", "status": "string"})


def read_text(spark, data_dir, content: str):
    (data_dir / "Loans.csv").write_bytes(content.encode())
    return read_table(spark, str(data_dir), LOANS).collect()


def test_columns_are_matched_by_name_ignoring_case_and_order(spark, tmp_path):
    assert read_text(spark, tmp_path, "﻿STATUS,other,Amount,ID\r\n1,x,2.5,7.0\r\n") == [
        (7, 2.5, "1")
    ]


def test_only_exact_missing_markers_become_null(spark, tmp_path):
    lines = [f"{marker},{marker},{marker}" for marker in MISSING_MARKERS] + [
        "1,1,XNA",
        "1,1, NA",
        "1,1,none",
    ]
    rows = read_text(spark, tmp_path, "\n".join(["id,amount,status", *lines]))
    assert rows == [(None, None, None)] * len(MISSING_MARKERS) + [
        (1, 1, "XNA"),
        (1, 1, " NA"),
        (1, 1, "none"),
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(SourceError, match="amount"):
        read_text(spark, tmp_path, "id,status\n1,x\n")


@pytest.mark.parametrize(
    "line, column", [("1,much,x", "loans.amount"), ("1.5,1,x", "loans.id")]
)
def test_invalid_number_raises_instead_of_becoming_null(spark, tmp_path, line, column):
    with pytest.raises(Exception, match=column):
        read_text(spark, tmp_path, f"id,amount,status\n{line}\n")


def test_column_order_can_differ_between_extract_files(spark, tmp_path):
    extract_dir = tmp_path / "loans.csv"
    extract_dir.mkdir()
    (extract_dir / "a.csv").write_text("\nid,amount,status\n1,10,x\n")
    (extract_dir / "b c.csv").write_text("\namount,note,id,status\n20,,2,y\n")
    (extract_dir / "d.csv").write_text("id,amount,status\n3,30,z\n")
    (extract_dir / "empty.csv").write_text("")
    assert sorted(read_table(spark, str(tmp_path), LOANS).collect()) == [
        (1, 10, "x"),
        (2, 20, "y"),
        (3, 30, "z"),
    ]


def test_reads_gzip_extract_and_rejects_ambiguous_sources(spark, tmp_path):
    (tmp_path / "loans.csv.gz").write_bytes(gzip.compress(b"id,amount,status\n1,2,x\n"))
    assert read_table(spark, str(tmp_path), LOANS).collect() == [(1, 2, "x")]
    with pytest.raises(SourceError, match="more than once"):
        read_text(spark, tmp_path, "id,amount,status\n")


def test_file_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "loans.csv").write_text(
        "id,amount,status\n" + "".join(f'{n},1,"a,""b"""\n' for n in range(5_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_table(spark, str(tmp_path), LOANS)
        assert df.rdd.getNumPartitions() > 4
        assert sorted(df.collect()) == [(n, 1, 'a,"b"') for n in range(5_000)]


@pytest.fixture(params=["1000", "128m"])
def any_block_size(spark, request):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.usefixtures("any_block_size")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_preserved(spark, tmp_path, line_end):
    texts = ["plain", '"\n"', "a,b\r\n\n1,2,c", ' é "\\', "\n"] * 60 + [
        "longer than a block\n" * 200
    ]
    rows = [(loan_id, 1.5, text) for loan_id, text in enumerate(texts * 2)]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerows(
        [("a note", "id", "amount", "status"), *((row[2], *row) for row in rows), ()]
    )
    expected = [
        (loan_id, amount, text.replace(line_end, "\n"))
        for loan_id, amount, text in rows
    ]
    assert sorted(read_text(spark, tmp_path, buffer.getvalue())) == expected


def make_csv_with_notes(
    notes: dict[int, str], name: str = "note", line_end: str = "\n"
) -> str:
    return line_end.join(
        [
            f"id,amount,status,{name}",
            *(f"{n},1,x,{notes.get(n, 'plain')}" for n in range(400)),
            "",
        ]
    )


@pytest.mark.usefixtures("any_block_size")
@pytest.mark.parametrize(
    "content",
    [
        make_csv_with_notes(dict.fromkeys(range(400), 'a 5" screen')),
        make_csv_with_notes({10: 'a 5" screen', 200: '"two\nlines"'}),
        make_csv_with_notes({10: 'a 5" screen', 200: '"two\nlines"'}, name='size in "'),
        make_csv_with_notes({200: '"two\rlines"'}, line_end="\r"),
        "\ufeff" + make_csv_with_notes({200: '"two\n"'}),
        "\n\n" + make_csv_with_notes({200: '"\n\n"'}),
    ],
    ids=[
        "stray quotes",
        "stray quote and two lines",
        "quote in header",
        "CR",
        "byte order mark",
        "blank start",
    ],
)
def test_edge_case_text_in_unused_column_does_not_drop_rows(spark, tmp_path, content):
    assert sorted(read_text(spark, tmp_path, content)) == [
        (n, 1, "x") for n in range(400)
    ]


@pytest.mark.usefixtures("any_block_size")
@pytest.mark.parametrize(
    "content",
    [
        make_csv_with_notes({10: '"cut off'}),
        make_csv_with_notes({10: '"two\nlines"', 399: '"'}),
        make_csv_with_notes({10: '"cut off', 200: '"whole"'}),
        make_csv_with_notes({10: "one,too many"}),
        make_csv_with_notes({10: "one,too many", 200: '"two\nlines"'}),
        "id,amount,status\n1,1,000,x\n",
    ],
    ids=[
        "never closed",
        "open at the end",
        "closed by another field",
        "long row",
        "long row and two lines",
        "1,000",
    ],
)
def test_malformed_file_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(Exception, match="Loans.csv"):
        read_text(spark, tmp_path, content)


def test_edge_case_values_round_trip_through_csv(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        "back\\",
        '\\"',
        "#1",
        "確認 é",
        " ",
    ]
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 365243.0, 1e21] * 2
    rows = [
        (text * 3_000, text, amount, loan_id)
        for loan_id, (text, amount) in enumerate(zip(texts, amounts))
    ]
    missing_value_rows = [("", "", math.nan, 98), (None, None, None, 99)]
    df = create_small_dataframe(
        spark,
        rows + missing_value_rows,
        "note string, status string, amount double, id bigint",
    )
    write_csv(df, f"{tmp_path}/extract")
    loaded_df = load_extract(spark, f"{tmp_path}/extract", LOANS, f"{tmp_path}/table")
    assert sorted(loaded_df.collect()) == [row[:0:-1] for row in rows] + [
        (98, None, None),
        (99, None, None),
    ]


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("csv")
    for name, _ in (LABELLED_APPLICATIONS, *HISTORY_TABLES):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        write_csv(
            df.select([column.upper() for column in reversed(df.columns)]),
            f"{output_dir}/{name.upper()}.csv",
        )
    return str(output_dir)


def test_feature_store_and_training_table_from_csv_match_reference_sql(
    spark, odd_dir, csv_dir
):
    assert_same_rows(
        feature_store_build(spark, csv_dir), run_sql(load_sql("feature_store"), odd_dir)
    )
    assert_same_rows(
        training_table_build(spark, csv_dir),
        run_sql(load_sql("training_table"), odd_dir),
    )


def test_feature_store_build_scans_each_extract_once(
    spark, csv_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        feature_store,
        "overwrite_table",
        lambda df, _: plans.append(get_physical_plan(df)) or df,
    )
    feature_store.build_feature_store(spark, csv_dir, str(tmp_path))
    csv_scans = [line for line in plans[0].splitlines() if "FileScan csv" in line]
    assert len(csv_scans) == len(HISTORY_TABLES) - 1 and not any(
        "CREDIT_ACTIVE" in line for line in csv_scans
    )


def test_feature_store_from_loaded_extracts_matches_reference_sql(
    spark, odd_dir, csv_dir, tmp_path
):
    counts = load_extracts(spark, csv_dir, str(tmp_path))
    assert len(counts) == 7 and counts["application_train"] == 200
    assert_same_rows(
        feature_store_build(spark, str(tmp_path)),
        run_sql(load_sql("feature_store"), odd_dir),
    )
