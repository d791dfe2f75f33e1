"""Tests for request validation and log parsing. All request bodies, including malformed ones, are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import lit

from loanloom.operators.requests import (
    check_requests,
    parse_log,
    log_columns,
    get_valid_requests,
)
from loanloom.schema import APPLICATION_FIELDS
from tests.support import (
    SAMPLE_APPLICATION,
    make_body,
    collect_column,
    make_prediction_log,
    make_requests,
)


def make_body_without(field: str, **overrides) -> str:
    return json.dumps(
        {key: value for key, value in SAMPLE_APPLICATION.items() if key != field}
        | overrides
    )


def make_body_with_extra_members(members: str, **overrides) -> str:
    return f"{make_body(**overrides)[:-1]}, {members}}}"


VALIDATION_CASES = {
    "plain": (make_body(), []),
    "spaced and reordered": (
        " \n" + json.dumps(SAMPLE_APPLICATION, indent=2, sort_keys=True) + "\t\r\n",
        [],
    ),
    "numbers as strings": (
        make_body(AMT_CREDIT="1.5e3", DAYS_BIRTH="-9000", CNT_CHILDREN="0"),
        [],
    ),
    "booleans as numbers": (make_body(CNT_CHILDREN=True, EXT_SOURCE_1=False), []),
    "whole floats": (make_body(CNT_CHILDREN=5.0, DAYS_EMPLOYED=1e30), []),
    "ends of the range": (make_body(EXT_SOURCE_1=0, EXT_SOURCE_2=1), []),
    "any education": (make_body(NAME_EDUCATION_TYPE="", CODE_GENDER="Unknown"), []),
    "escaped text": (
        make_body_with_extra_members('"\\u0043ODE_GENDER": "\\u0046"', CODE_GENDER="?"),
        [],
    ),
    "unknown keys": (
        make_body(extra={"AMT_CREDIT": -1}, checksum="x", unreadable=1, items=[]),
        [],
    ),
    "repeats in an unknown key": (
        make_body_with_extra_members('"extra": {"a": 1, "a": 2}'),
        [],
    ),
    "last repeat is good": (
        make_body_with_extra_members('"AMT_CREDIT": 5', AMT_CREDIT="x"),
        [],
    ),
    "last repeat is bad": (
        make_body_with_extra_members('"AMT_CREDIT": "x"'),
        ["AMT_CREDIT"],
    ),
    "last repeat is null": (
        make_body_with_extra_members('"AMT_CREDIT": null'),
        ["AMT_CREDIT"],
    ),
    "repeats inside a field": (
        make_body_with_extra_members('"AMT_CREDIT": {"a": 1, "a": 2}'),
        ["AMT_CREDIT"],
    ),
    "no income": (make_body_without("AMT_INCOME_TOTAL"), ["AMT_INCOME_TOTAL"]),
    "negative income": (make_body(AMT_INCOME_TOTAL=-1000), ["AMT_INCOME_TOTAL"]),
    "unknown gender": (make_body(CODE_GENDER="X"), ["CODE_GENDER"]),
    "key in the wrong case": (
        make_body_without("AMT_CREDIT", amt_credit=5),
        ["AMT_CREDIT"],
    ),
    "key only nested": (
        make_body_without("AMT_CREDIT", other={"AMT_CREDIT": 5}),
        ["AMT_CREDIT"],
    ),
    "open ends": (
        make_body(DAYS_BIRTH=0, AMT_ANNUITY=0),
        ["AMT_ANNUITY", "DAYS_BIRTH"],
    ),
    "fractions": (
        make_body(CNT_CHILDREN=0.5, DAYS_EMPLOYED="-1.5"),
        ["DAYS_EMPLOYED", "CNT_CHILDREN"],
    ),
    "not a number": (
        make_body(AMT_CREDIT="NaN", AMT_ANNUITY=math.nan),
        ["AMT_CREDIT", "AMT_ANNUITY"],
    ),
    "infinite": (
        make_body(AMT_CREDIT="Infinity", DAYS_EMPLOYED=math.inf),
        ["AMT_CREDIT", "DAYS_EMPLOYED"],
    ),
    "padded numbers": (
        make_body(AMT_CREDIT=" 5", AMT_ANNUITY="5\n"),
        ["AMT_CREDIT", "AMT_ANNUITY"],
    ),
    "foreign numbers": (
        make_body(AMT_CREDIT="5d", AMT_ANNUITY="1,5"),
        ["AMT_CREDIT", "AMT_ANNUITY"],
    ),
    "words as numbers": (
        make_body(AMT_CREDIT="true", AMT_ANNUITY=""),
        ["AMT_CREDIT", "AMT_ANNUITY"],
    ),
    "wrapped values": (
        make_body(AMT_CREDIT=[5], FLAG_OWN_CAR=["Y"]),
        ["AMT_CREDIT", "FLAG_OWN_CAR"],
    ),
    "inexact codes": (
        make_body(CODE_GENDER="M ", FLAG_OWN_CAR="y"),
        ["CODE_GENDER", "FLAG_OWN_CAR"],
    ),
    "number as education": (make_body(NAME_EDUCATION_TYPE=5), ["NAME_EDUCATION_TYPE"]),
    "empty object": ("{}", list(SAMPLE_APPLICATION)),
    "no body": (None, ["body"]),
    "empty body": ("", ["body"]),
    "json null": ("null", ["body"]),
    "json text": (json.dumps(make_body()), ["body"]),
    "list": (f"[{make_body()}]", ["body"]),
    "cut off": (make_body()[:-1], ["body"]),
    "cut off in a text": (make_body()[:-4], ["body"]),
    "single quotes": (make_body().replace('"', "'"), ["body"]),
    "trailing comma": (make_body()[:-1] + ",}", ["body"]),
    "bad escape": (
        make_body_with_extra_members('"NAME_EDUCATION_TYPE": "a\\qb"'),
        ["body"],
    ),
    "raw line break": (make_body_with_extra_members('"remark": "a\nb"'), ["body"]),
    "trailing text": (make_body() + " x", ["body"]),
    "trailing brackets": (make_body() + "]}", ["body"]),
    "two objects": (f"{make_body()},{make_body()}", ["body"]),
    "forged ending": (make_body() + ',{"checksum":1}]}', ["body"]),
}


@pytest.fixture(scope="module")
def checked(spark):
    df = check_requests(
        make_requests(spark, [body for body, _ in VALIDATION_CASES.values()])
    ).orderBy("request_id")
    return dict(zip(VALIDATION_CASES, df.collect(), strict=True))


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_validation_reports_all_invalid_fields(checked, case):
    expected = VALIDATION_CASES[case][1]
    assert (checked[case].bad_fields, checked[case].is_valid) == (
        expected,
        not expected,
    )


def as_number(value) -> float:
    """Convert a request value to a float using Python's JSON parser, returning NaN if it is not numeric."""
    if (
        isinstance(value, str)
        and value == value.strip()
        and value not in ("true", "false")
    ):
        try:
            value = json.loads(value)
        except ValueError:
            return math.nan
    return float(value) if isinstance(value, int | float) else math.nan


def expected_bad_fields(body: str) -> list[str]:
    try:
        payload = json.loads(body)
    except ValueError:
        return ["body"]
    if not isinstance(payload, dict):
        return ["body"]

    def is_valid_field(name: str) -> bool:
        value = payload.get(name)
        if name == "NAME_EDUCATION_TYPE":
            return isinstance(value, str)
        if name.startswith(("CODE", "FLAG")):
            return value in (
                ("M", "F", "Unknown") if name == "CODE_GENDER" else ("Y", "N")
            )
        number = as_number(value)
        if name.startswith(("AMT", "EXT")):
            return 0 < number < math.inf if name.startswith("AMT") else 0 <= number <= 1
        return number.is_integer() and {
            "DAYS_BIRTH": number < 0,
            "CNT_CHILDREN": number >= 0,
        }.get(name, True)

    return [name for name in SAMPLE_APPLICATION if not is_valid_field(name)]


def test_validation_matches_reference_parser_on_fuzzed_bodies(spark):
    rng = random.Random(9)
    tokens = [
        *"{}[]\",:\\ \t\n\f\0-+.0eE/#'xé",
        "null",
        "true",
        "1e999",
        '"5"',
        "\\u00",
        '{"a":[]}',
    ]
    seed_bodies = [
        make_body(),
        make_body(
            AMT_CREDIT="12.5",
            CNT_CHILDREN=True,
            note=["a", {"b": 1}],
            credit_history={"X": 1},
        ),
    ]
    bodies = []
    for _ in range(20_000):
        body = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(body))
            body = (
                body[:offset]
                + rng.choice(["", rng.choice(tokens)])
                + body[offset + rng.randrange(4) :]
            )
        bodies.append(body)
    actual = collect_column(check_requests(make_requests(spark, bodies)), "bad_fields")
    assert [
        (body, bad_fields)
        for body, bad_fields in zip(bodies, actual, strict=True)
        if bad_fields != expected_bad_fields(body)
    ] == []


def test_numeric_strings_and_booleans_are_coerced_to_numbers(checked):
    assert (
        checked["numbers as strings"].amt_credit,
        checked["numbers as strings"].days_birth,
    ) == (1500, -9000)
    assert (
        checked["booleans as numbers"].cnt_children,
        checked["booleans as numbers"].ext_source_1,
    ) == (1, 0)


def test_log_stores_only_application_fields_cast_but_not_cleaned(spark):
    preserved_fields = {
        "DAYS_EMPLOYED": 365243,
        "NAME_EDUCATION_TYPE": ' N/A "夜間"\\\n',
        "DAYS_ID_PUBLISH": 1e30,
    }
    body = make_body(
        **preserved_fields, CNT_CHILDREN="2.0", credit_history={}, remark="dropped"
    )
    valid_df = get_valid_requests(check_requests(make_requests(spark, [body])))
    log_df = valid_df.withColumn("probability_of_default", lit(0.123456789)).select(
        *log_columns()
    )
    logged_features = json.loads(log_df.first().features_json)
    assert list(logged_features.items()) == list(
        (SAMPLE_APPLICATION | preserved_fields).items()
    )
    assert [
        type(logged_features[name])
        for name in ("DAYS_BIRTH", "DAYS_EMPLOYED", "CNT_CHILDREN")
    ] == [int] * 3
    assert parse_log(log_df).first()[2:] == (*logged_features.values(), 0.123456789)


def test_parse_log_enforces_json_types(spark):
    values = [5, 2.5e-3, "5", "NaN", "Infinity", True, None, [5], math.nan]
    parsed_df = parse_log(
        make_prediction_log(
            spark, [make_body(AMT_CREDIT=value, CODE_GENDER=value) for value in values]
        )
    )
    assert collect_column(parsed_df, "amt_credit") == [5, 2.5e-3] + [None] * 7
    assert collect_column(parsed_df, "code_gender") == [
        None,
        None,
        "5",
        "NaN",
        "Infinity",
        None,
        None,
        None,
        None,
    ]
    assert collect_column(parsed_df, "amt_annuity") == [
        SAMPLE_APPLICATION["AMT_ANNUITY"]
    ] * len(values)


def test_parse_log_uses_last_value_of_duplicate_key(spark):
    log_df = make_prediction_log(
        spark,
        ['{"AMT_CREDIT": 1, "AMT_CREDIT": 2}', '{"AMT_CREDIT": 1, "AMT_CREDIT": "2"}'],
    )
    assert collect_column(parse_log(log_df), "amt_credit") == [2, None]


def test_parse_log_retains_malformed_rows_with_null_fields(spark):
    bodies = [
        body
        for body, bad_fields in VALIDATION_CASES.values()
        if bad_fields == ["body"] and body is not None
    ]
    assert parse_log(make_prediction_log(spark, bodies)).select(
        *APPLICATION_FIELDS
    ).collect() == [(None,) * 15] * len(bodies)
