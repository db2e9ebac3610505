"""Tests for column expressions against hand-computed values and pure Python equivalents."""

from fractions import Fraction
from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, explode

from earlyrisk.functions import csv_text, days, encoding, numbers
from earlyrisk.session import create_small_df
from earlyrisk.settings import AGE_LEVELS, GENDER_LEVELS


@pytest.fixture
def evaluate(spark):
    def apply_and_collect(function, inputs, data_type="string"):
        df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply_and_collect


def test_ordinal_encoding_requires_exact_match(evaluate):
    age_bands = ["0-35", "35-55", "55<= ", "55<=", "", None]
    assert evaluate(lambda x: encoding.encode_ordinal(x, AGE_LEVELS), age_bands) == [
        0,
        1,
        2,
        -1,
        -1,
        -1,
    ]


def test_binary_encoding_maps_unknown_values_to_null(evaluate):
    assert evaluate(
        lambda x: encoding.encode_binary(x, GENDER_LEVELS), ["M", "F", "m", None]
    ) == [1, 0, None, None]


def test_null_result_gives_null_label(evaluate):
    results = ["Pass", "Distinction", "Fail", "Withdrawn", "pass", None]
    assert evaluate(
        lambda x: encoding.encode_outcome(x, ["Pass", "Distinction"]), results
    ) == [1, 1, 0, 0, 0, None]


def test_outcome_captions(evaluate):
    assert evaluate(encoding.outcome_caption, [1, 0, None], "int") == [
        "Pass (%)",
        "Fail (%)",
        None,
    ]


def test_composite_id_uses_placeholder_for_null_part(spark):
    df = create_small_df(spark, [(2**40, None, "B")], "a bigint, b string, c string")
    assert (
        df.select(encoding.composite_id(["a", "b", "c"])).first()[0]
        == "1099511627776_nan_B"
    )


def test_nan_becomes_null(evaluate):
    assert evaluate(numbers.nan_as_null, [1.5, nan, None], "double") == [
        1.5,
        None,
        None,
    ]


def test_rounding_uses_double_precision(evaluate):
    rounded = evaluate(
        lambda x: numbers.round_half_even(x, 2), [0.125, 0.575, 0.025, 0.545], "double"
    )
    assert rounded == [0.12, 0.57, 0.02, 0.55]


def test_integer_ratios_are_rounded_exactly(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(120)
        for denominator in (7, 8, 40, 200)
    ]
    pairs += [(23 * 10**17 + 1, 4 * 10**18), (1, 0)]
    df = create_small_df(spark, pairs, "a bigint, b bigint").select(
        numbers.rounded_ratio(col("a"), col("b"), 2)
    )
    expected = [
        float(round(Fraction(numerator, denominator), 2)) if denominator else None
        for numerator, denominator in pairs
    ]
    assert [row[0] for row in df.collect()] == expected


def test_equal_width_bin_assigns_maximum_to_last_bin(evaluate):
    assert evaluate(
        lambda x: numbers.equal_width_bin(x, 0.0, 10.0, 20), [0, 5, 10, None], "int"
    ) == [0, 10, 19, None]
    assert evaluate(
        lambda x: numbers.equal_width_bin(x, 3.0, 3.0, 20), [3, None], "int"
    ) == [0, None]


def test_course_week_rounds_down(evaluate):
    assert evaluate(lambda _: days.course_week("x"), [-8, -7, -1, 0, 6, 7], "int") == [
        -2,
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_day_bitmasks_round_trip(spark):
    input_days = [-(2**31), -65, -64, -1, 0, 1, 62, 63, 64, 2**31 - 1]
    df = create_small_df(spark, [(day,) for day in input_days * 2], "day int")
    masks = df.groupBy(days.day_block("day").alias("block")).agg(
        bit_or(days.bit_mask("day")).alias("mask")
    )
    assert masks.agg(F.sum(bit_count("mask"))).first()[0] == len(input_days)
    assert (
        sorted(
            row[0]
            for row in masks.select(
                explode(days.decode_day_mask("block", "mask"))
            ).collect()
        )
        == input_days
    )


def test_integer_parsing_is_strict(evaluate):
    texts = [
        "60",
        "+060.0",
        "-2147483648",
        "2147483648",
        "60.00",
        "6e1",
        " 6",
        "6\n",
        "٣",
        "",
        None,
    ]
    assert (
        evaluate(lambda x: csv_text.parse_value(x, "int"), texts)
        == [60, 60, -(2**31)] + [None] * 8
    )


def test_type_inference_picks_narrowest_type(evaluate):
    expected = {
        None: "unknown",
        "-7": "bigint",
        "9223372036854775807": "bigint",
        "9223372036854775808": "double",
        "1.": "double",
        ".5e-3": "double",
        ".": "string",
        "1e": "string",
        "1d": "string",
        "Infinity": "string",
        "1 ": "string",
    }
    ranks = evaluate(csv_text.type_rank, list(expected))
    assert [csv_text.INFERRED_TYPES[rank] for rank in ranks] == list(expected.values())
