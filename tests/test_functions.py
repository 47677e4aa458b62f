from __future__ import annotations

import csv
import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, paths, text

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_to_number_accepts_only_decimal_literals(spark):
    valid = {"1": 1, " -1.5E2 ": -150, "+.5": 0.5, "5.": 5}
    invalid = dict.fromkeys(
        ["", " ", ".", "1e", "NaN", "Infinity", "1d", "0x10", "1\n", "\t1", "１", None]
    )
    assert_maps(spark, numbers.to_number, valid | invalid)


def test_to_number_matches_reference_regex_for_all_short_strings(spark):
    pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.-+e d", repeat=length)
    ]
    assert_maps(
        spark,
        numbers.to_number,
        {text: float(text) if pattern.fullmatch(text) else None for text in inputs},
    )


def test_to_whole_number_accepts_only_integers_in_range(spark):
    cases = {
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "12.0": None,
        " 1": None,
    }
    assert_maps(spark, numbers.to_whole_number, cases)


def test_multiply_to_cents_is_exact_to_two_decimal_places(spark):
    cases = {"1.005": "1.01", "-1.005": "-1.01", "0.004999999": "0.00", " 1.5E2": "150"}
    cases["12345678901.125"] = "12345678901.13"
    expected = {factor: Decimal(product) for factor, product in cases.items()} | {
        "1e40": None
    }
    assert_maps(
        spark, lambda factor: numbers.multiply_to_cents(F.lit("1"), factor), expected
    )


def test_multiply_to_cents_rounds_once_regardless_of_input_precision(spark):
    factors = [
        "3",
        "1",
        "0.33499999999999996",
        "1.00499999999999",
        "-.5",
        "+25e-3 ",
        "4E+9",
        "0e99",
        "1e-40",
    ]
    factors += ["0.00" + "9" * 60, "-1234567890.125", "999999999"]
    df = spark.createDataFrame(list(product(factors, factors)), "a string, b string")
    with localcontext(prec=200, rounding=ROUND_HALF_UP):
        for a, b, actual in df.select(
            "*", numbers.multiply_to_cents(F.col("a"), F.col("b"))
        ).collect():
            assert actual == (Decimal(a) * Decimal(b)).quantize(Decimal("0.01")), (a, b)


def test_parse_month_uses_fixed_pivot_for_two_digit_years(spark):
    valid = {
        "Sep16": date(2016, 9, 1),
        "DEC36": date(2036, 12, 1),
        "jan37": date(1937, 1, 1),
        "Feb00": date(2000, 2, 1),
    }
    assert_maps(
        spark,
        dates.parse_month,
        valid | dict.fromkeys(["Sept16", "Sep2016", "Sep16 ", "Foo16", "Sep-1", ""]),
    )


def test_to_day_accepts_only_valid_iso_dates(spark):
    invalid = dict.fromkeys(
        [
            "2015-02-29",
            "0000-01-01",
            "2016-1-5",
            "2016/01/05",
            "2016-01-05 ",
            "2016-01-05T00",
        ]
    )
    assert_maps(spark, dates.to_day, {"2016-02-29": date(2016, 2, 29)} | invalid)


@few_large_examples
@given(st.lists(st.text('",a ', min_size=1, max_size=9), min_size=100))
def test_quoted_fields_match_a_strict_csv_reader(spark, lines):
    def parse_csv_line(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    actual = evaluate(
        spark,
        lambda line: F.when(
            text.has_valid_csv_quoting(line), text.split_quoted_fields(line)
        ),
        lines,
    )
    assert actual == list(map(parse_csv_line, lines))


def test_parse_partition_path_extracts_partition_values(spark):
    cases = {
        "d=2016/01/05/w=01": ["2016/01/05", "01"],
        "d=/w=": [None, None],
        "other": [",other", None],
    }
    assert_maps(
        spark,
        lambda path: F.array(*paths.parse_partition_path(path, ["d", "w"]).values()),
        cases,
    )


def test_escaped_paths_are_not_hidden_and_round_trip(spark):
    names = ["a/_b/.c", "_", "a_b.csv", "x:y", "100%", "%5F", "%255F"]
    assert not any(
        name.startswith(("_", ".")) or "/_" in name
        for name in evaluate(spark, paths.escape_path, names)
    )
    assert (
        evaluate(
            spark, lambda path: paths.unescape_path(paths.escape_path(path)), names
        )
        == names
    )
