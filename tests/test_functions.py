"""Tests for column expressions. All email addresses and national IDs are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stockwright.functions.money import rounded_mean
from stockwright.functions.parsing import parse_decimal, parse_integer
from stockwright.functions.periods import truncate_to_hour
from stockwright.functions.text import is_email, is_national_id, build_product_code


def evaluate_expression(spark, expression, inputs):
    df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("text"))
    return dict(df.select("text", expression).collect())


def test_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        "4.99999": "0.00",
        "5": "0.01",
        "-5": "-0.01",
        "-4.99999": "0.00",
        "123456789012345": "123456789012.35",
    }
    means = evaluate_expression(
        spark, rounded_mean(F.col("text").cast("decimal(38,5)"), F.lit(1000)), cases
    )
    assert means == {total: Decimal(mean) for total, mean in cases.items()}


def test_numeric_parsing_is_strict(spark):
    valid = {
        " 1.005 ": "1.01",
        ".5": "0.5",
        "1e2": "100",
        "0e99": "0",
        "1e-99999999": "0",
        "-0.001": "0",
    }
    invalid = ["", "12,50", "nan", "1f", "1\n", "0x10", "1e99999999999", "99999999.995"]
    actual = evaluate_expression(
        spark, parse_decimal(F.col("text"), "decimal(10,2)"), [*valid, *invalid]
    )
    assert actual == {
        text: Decimal(value) for text, value in valid.items()
    } | dict.fromkeys(invalid)

    integers = {
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.0": None,
        "1e2": None,
    }
    assert (
        evaluate_expression(spark, parse_integer(F.col("text")), integers) == integers
    )


def test_email_allows_single_trailing_newline(spark):
    valid = ["a.b+c@x-y.example", "A@B.EXAMPLE\n"]
    invalid = [
        "",
        "a@b",
        "a@b.c",
        "a@b.example\r",
        "a@b.example\n\n",
        " a@b.example",
        "é@b.example",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    assert evaluate_expression(spark, is_email(F.col("text")), cases) == cases


def test_national_id_requires_eleven_digits_and_valid_check_digit(spark):
    cases = dict.fromkeys(["12345678903", "00000000000", "99999999994"], True)
    cases |= dict.fromkeys(
        ["12345678901", "123", "1234567890x", "12345678903\n", " "], False
    ) | {"": None, None: None}
    assert evaluate_expression(spark, is_national_id("text"), cases) == cases


def test_product_code_number_is_padded_or_truncated(spark):
    code = build_product_code(F.lit("IT"), F.lit("żuraw"), F.col("text").cast("bigint"))
    assert evaluate_expression(spark, code, ["1", "12345"]) == {
        "1": "ITŻUR0001",
        "12345": "ITŻUR1234",
    }


def test_truncate_to_hour_preserves_hour_in_session_dst_gap(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:59:59.5' AS at")
    assert dst_gap_df.select(truncate_to_hour("at")).first()[0] == datetime(
        2025, 3, 9, 2
    )
