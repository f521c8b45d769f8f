import math
import re
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.functions import identifiers, times, values
from loadcast.storage.workspace import create_small_dataframe

fast_settings = settings(max_examples=5, deadline=None, database=None)


def evaluate_expression(
    spark, expression: str, inputs, data_type: str = "string"
) -> list:
    df = create_small_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def assert_expression_results(
    spark, expression: str, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_extracts_same_application_id_with_or_without_epoch(spark):
    app_id = "application_1501758105000_0001"
    cases = {
        "ContainerResource_container_e01_1501758105000_0001_01_000001": app_id,
        "container_1501758105000_0001_01_000001": app_id,
        "container_e01_1501758105000": None,
        "JvmMetrics": None,
        None: None,
    }
    assert_expression_results(spark, identifiers.extract_application_id("x"), cases)


def test_host_prefix_is_removed_in_one_pass(spark):
    cases = {
        "Hostname=Hostname=a": "a",
        "HostHostname=name=a": "Hostname=a",
        "a ": "a ",
    }
    assert_expression_results(
        spark, identifiers.extract_host("x"), cases | {None: None}
    )


def test_ids_that_collide_as_doubles_have_distinct_encodings(spark):
    cases = {
        "application_1501758105000_0003": Decimal(15017581050000003),
        "application_1501758105000_0004": Decimal(15017581050000004),
        "9" * 38: Decimal("9" * 38),
        **dict.fromkeys(
            ["0" * 39, "application_1_2\n", "local-17", "application_", "-1"]
        ),
    }
    assert_expression_results(spark, identifiers.encode_application_id("x"), cases)


def test_container_number_requires_prefix_and_epoch(spark):
    cases = {
        "ContainerResource_container_e01_1501758105000_0001_01_000001": 11501758105000000101000001,
        "ContainerResource_container_1501758105000_0001_01_000001": None,
    }
    assert_expression_results(spark, identifiers.container_number("x"), cases)


@fast_settings
@given(st.lists(st.tuples(st.integers(1, 10**14), st.integers(0, 9999)), min_size=20))
def test_ids_with_four_digit_sequences_round_trip(spark, parts):
    ids = [f"application_{start}_{sequence:04d}" for start, sequence in parts]
    round_trip_expr = identifiers.decode_application_id(
        identifiers.encode_application_id("x")
    )
    assert evaluate_expression(spark, round_trip_expr, ids) == ids


def test_longer_sequences_round_trip_with_explicit_width(spark):
    encoded_id = identifiers.encode_application_id("x")
    app_id = "application_15_10007"
    assert_expression_results(
        spark,
        identifiers.decode_application_id(encoded_id),
        {app_id: "application_151_0007"},
    )
    assert_expression_results(
        spark, identifiers.decode_application_id(encoded_id, 5), {app_id: app_id}
    )


def test_only_null_is_filled(spark):
    null_result, nan_result, zero_result = evaluate_expression(
        spark, values.filled("x"), [None, math.nan, 0.0], "double"
    )
    assert (null_result, zero_result) == (-1, 0) and math.isnan(nan_result)


def test_labels_are_truncated_toward_zero(spark):
    assert_expression_results(
        spark, values.truncate_to_integer("x"), {2.75: 2, -2.75: -2, -0.5: 0}, "double"
    )


def test_load_class_lower_bounds_are_inclusive(spark):
    assert_expression_results(
        spark, values.load_class("x"), {24.99: 0, 25.0: 1, 99.99: 1, 100.0: 2}, "double"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_accepts_only_finite_decimals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {" 7.5 ": 7.5, "+7": 7.0, "7.": 7.0, ".5": 0.5, "-75E-1": -7.5}
    invalid_cases = dict.fromkeys(
        ["", ".", "nan", "inf", "1e999", "7f", "0x1p3", "7\n", "\t7", None]
    )
    assert_expression_results(
        spark, values.parse_number("x"), valid_cases | invalid_cases
    )
    assert_expression_results(
        spark, values.parse_integer("x"), {" -7": -7, "7.0": None, "9" * 19: None}
    )


def test_parse_number_matches_decimal_grammar_on_short_strings(spark):
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    strings = (
        "".join(chars)
        for length in range(6)
        for chars in product("1.+-e ", repeat=length)
    )
    cases = {
        text: float(text) if decimal_pattern.fullmatch(text) else None
        for text in strings
    }
    assert_expression_results(spark, values.parse_number("x"), cases)


@fast_settings
@given(
    st.lists(st.floats(allow_nan=False), min_size=20), st.lists(st.text(), min_size=20)
)
def test_sql_literals_preserve_exact_values(spark, numbers, strings):
    strings = [*strings, "it's", "a\\b", "${spark.app.name}", "%\\_"]
    literals = [
        *map(values.double_literal, numbers),
        *map(values.text_literal, strings),
    ]
    assert list(spark.range(1).selectExpr(*literals).first()) == numbers + strings


def test_periods_round_down_including_before_epoch(spark):
    assert_expression_results(
        spark, times.period_start("x", 300), {299: 0, 300: 300, -1: -300}, "bigint"
    )
    assert_expression_results(
        spark, times.epoch_day("x"), {86399: 0, 86400: 1, -1: -1}, "bigint"
    )
