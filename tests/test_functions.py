"""Test column expressions on boundary values and edge cases."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loantide.functions import documents, numbers, times
from loantide.schemas import DOUBLE, LONG, TEXT, TIME, struct
from tests.compare import strip_timezones
from tests.rows import EPOCH, make_timestamp, make_df


@pytest.fixture
def x(spark):
    return F.col("x")


def evaluate(spark, data_type, inputs, expression) -> list:
    df = make_df(spark, struct(x=data_type), *({"x": value} for value in inputs))
    return strip_timezones(df.select(expression.alias("y")))["y"].to_pylist()


def assert_expression_results(spark, data_type, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, data_type, cases, expression))) == cases


def test_rounds_half_to_even(spark, x):
    assert_expression_results(
        spark,
        DOUBLE,
        numbers.round_half_even(x, 2),
        {0.125: 0.12, 0.375: 0.38, -0.125: -0.12, None: None},
    )


def test_amount_sum_is_exact_beyond_long_range(spark, x):
    max_amounts_df = spark.range(20_000).select(F.lit(9_999_999_999_999.99).alias("x"))
    assert (
        max_amounts_df.agg(F.sum(numbers.to_hundredths(x))).first()[0]
        == 20_000 * 999_999_999_999_999
    )
    assert_expression_results(
        spark, DOUBLE, numbers.to_hundredths(x), {0.29: 29, -1.1: -110, 1e17: 10**19}
    )


def test_to_hundredths_raises_on_overflow_instead_of_returning_null(spark, x):
    assert evaluate(spark, DOUBLE, [None], numbers.to_hundredths(x)) == [None]
    with pytest.raises(Exception, match="Cannot add up exactly: 1.0E27"):
        evaluate(spark, DOUBLE, [1e27], numbers.to_hundredths(x))


def test_is_finite_rejects_nan_and_infinity(spark, x):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, DOUBLE, values, numbers.is_finite(x)) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_floor_division_matches_python(spark, x):
    assert_expression_results(
        spark,
        LONG,
        numbers.floor_div(x, 7),
        {n: n // 7 for n in (0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63))},
    )


def test_trailing_window_excludes_start_and_includes_end(spark, x):
    microsecond = timedelta(microseconds=1)
    cases = {
        EPOCH: [0, 1],
        EPOCH - microsecond: [0, 1],
        EPOCH + microsecond: [1, 2],
        EPOCH - timedelta(minutes=1): [-1, 0],
    }
    assert_expression_results(spark, TIME, times.trailing_window_steps(x, 120), cases)
    assert_expression_results(
        spark,
        TIME,
        times.trailing_window_steps(x, 300, times.HOUR),
        {EPOCH: [0], EPOCH + microsecond: None},
    )


def test_staleness_is_null_without_data_and_never_negative(spark, x):
    assert_expression_results(
        spark,
        TIME,
        times.staleness_seconds(x, times.timestamp_literal(make_timestamp(0))),
        {make_timestamp(-90): 90, make_timestamp(5): 0, EPOCH: None, None: None},
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2026, 6, 1, 12, tzinfo=timezone(timedelta(hours=3)))
    assert evaluate(spark, LONG, [0], times.timestamp_literal(aware_datetime)) == [
        datetime(2026, 6, 1, 9)
    ]


def test_parse_iso_time_ignores_utc_offset(spark, x):
    expected = datetime(2026, 8, 10, 10)
    valid_cases = {
        "2026-08-10T10:00:00Z": expected,
        "2026-08-10T10:00:00-07:00": expected,
        "2026-08-10T10:00+0530": expected,
        "2026-08-10 10:00:00": expected,
        "20260810T100000Z": expected,
        "2026-08-10T10:00:00,5": expected.replace(microsecond=500_000),
        "2026-08-10T10:00:00.1234569Z": expected.replace(microsecond=123_456),
        "2024-02-29": datetime(2024, 2, 29),
        "20240229": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "2026-02-29",
        "20260229",
        "2026-08-10T25:00",
        "2026-8-1",
        "2026",
        "2026-08-10Z",
        "2026-08-10\n",
        "now",
    ]
    assert_expression_results(
        spark,
        TEXT,
        times.parse_iso_time(x),
        {**valid_cases, **dict.fromkeys([*invalid_inputs, "", None])},
    )


def test_parse_json_object_requires_a_single_valid_object(spark, x):
    # These invalid documents are synthetic test data.
    invalid_inputs = [
        '{"a":"1"} x',
        '{"a":"1"},{"a":"2"}',
        '{"a":"1"}]',
        '[{"a":"1"}]',
        "{'a':'1'}",
        '{"a":NaN}',
        "null",
    ]
    cases = {
        ' {"a":"1","b":[{}]}\n': {"a": "1"},
        '{"A":"1"}': {"a": None},
        **dict.fromkeys([*invalid_inputs, "", None]),
    }
    assert_expression_results(
        spark, TEXT, documents.parse_json_object(x, "struct<a string>"), cases
    )


def test_json_type_is_inferred_from_literal_syntax(spark, x):
    type_cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    type_cases |= {"{}": "object", "[1]": "array", None: None}
    assert_expression_results(
        spark, TEXT, documents.json_type(F.parse_json(x)), type_cases
    )
    integer_cases = {
        "-1": True,
        str(2**63 - 1): True,
        str(2**63): False,
        "1.0": False,
        '"1"': False,
    }
    assert_expression_results(
        spark, TEXT, documents.is_integer(F.parse_json(x)), integer_cases
    )
