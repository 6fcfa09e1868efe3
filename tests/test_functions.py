"""Edge-case tests for column expressions."""

from __future__ import annotations

import re
import sys
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sheetmart.functions import labels, months, numbers
from tests.brute_force import to_number
from tests.datasets import number


def evaluate(spark, expression, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parse_value_accepts_only_decimal_numbers(spark):
    cases = {
        **{"+5": 5, ".5": 0.5, "7.": 7, "1e2": 100, "1.E+2": 100, " 3 ": 3, "-0": 0},
        **{
            "0.0000000000005": "1e-12",
            "-0.0000000000005": "-1e-12",
            "0.00000000000049": 0,
        },
        **{"9999999999999999.999999999999": "9999999999999999.999999999999"},
        **dict.fromkeys(["0e50", "1e-400", "1e-999999999", "1e-99999999999"], 0),
        **dict.fromkeys(
            ["1e16", "9999999999999999.9999999999995", "1e2147483647", "1e30"]
        ),
        **dict.fromkeys(
            ["85,5", "85%", "-", "", " ", ".", "inf", "NaN", "1d", "0x1p3", "1_0"]
        ),
        **dict.fromkeys(["4\u00a0", "1 0", "٣", "1e", "0d", None]),
    }
    parsed = evaluate(spark, numbers.parse_value(col("text")), text=list(cases))
    assert dict(zip(cases, parsed)) == {
        text: number(value) for text, value in cases.items()
    }


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789..eE+- ,", max_size=9), min_size=60, max_size=120))
def test_parse_value_matches_decimal_reference(spark, texts):
    parsed = evaluate(spark, numbers.parse_value(col("text")), text=texts)
    assert parsed == list(map(to_number, texts))


def test_parse_brazilian_number_handles_locale_formats(spark):
    cases = {
        "85,5": 85.5,
        "-1.234.567,8": -1234567.8,
        "1 234": 1234,
        "85,5 %": 85.5,
        "4\u00a0": 4,
    }
    cases |= {"1.234": 1.234, "1,234.5": None, "12 34": None, "1.23,4": None, "%": None}
    cases |= {"1.234.567": 1234567, "-12.345.678.901": -12345678901, "1.234.56": None}
    parsed = evaluate(
        spark, numbers.parse_brazilian_number(col("text")), text=list(cases)
    )
    assert parsed == list(map(number, cases.values()))


def test_strip_label_matches_python_strip(spark):
    texts = [f"{char}{char}a{char}b{char}" for char in map(chr, range(0x3100))] + [
        "",
        " \t",
        "a\n",
    ]
    assert evaluate(spark, labels.strip_label("text"), text=texts) == [
        t.strip() for t in texts
    ]


def test_normalize_name_matches_canonical_decomposition_for_every_character(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = "".join(c for c in characters if unicodedata.category(c)[0] != "C")
    texts = [assigned[start : start + 16] for start in range(0, len(assigned), 16)]
    expected = [
        re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFD", t).upper()) for t in texts
    ]
    assert evaluate(spark, labels.normalize_name("text"), text=texts) == expected


def test_is_month_header_requires_exact_format(spark):
    texts = ["2019-01", "2019/12"]
    texts += ["2019-13", "2019-00", "2019-3", " 2019-03", "2019-03\n", "٢٠١٩-01"]
    is_month = months.is_month_header(col("text"), lit(False))
    assert evaluate(spark, is_month, text=texts) == [True, True] + [False] * 6


def test_month_index_is_consecutive_across_years_and_round_trips(spark):
    texts = ["0000-01", "2018-12", "2019-01", "9999-12"]
    month_index = months.to_month_index("text")
    assert evaluate(spark, month_index, text=texts) == [0, 24227, 24228, 119999]
    assert evaluate(spark, months.from_month_index(month_index), text=texts) == texts


def test_report_is_overdue_from_second_month_after_period(spark):
    timestamps = [datetime(2020, 1, 31, 23, 59, 59, 999999), datetime(2020, 2, 1)]
    assert evaluate(spark, months.is_overdue("at", lit("2019-12")), at=timestamps) == [
        False,
        True,
    ]


def test_percent_change_is_zero_when_undefined_and_uses_signed_base(spark):
    change = numbers.percent_change(col("now"), col("then"))
    changes = evaluate(
        spark,
        change,
        now=[110.0, 5.0, 5.0, None, -1.0, -2.0],
        then=[100.0, 0, None, 5, -2, -2],
    )
    assert list(map(repr, changes)) == ["10.0", "0.0", "0.0", "0.0", "-50.0", "0.0"]


def test_round_half_up_rounds_ties_away_from_zero_despite_float_error(spark):
    values = [1.005, -19.624999999999996, 2.675, 0.125, 1.00499, -0.001, 1e18]
    rounded = evaluate(spark, numbers.round_half_up(col("figure")), figure=values)
    assert list(map(repr, rounded)) == [
        "1.01",
        "-19.63",
        "2.68",
        "0.13",
        "1.0",
        "0.0",
        "1e+18",
    ]


def test_percent_change_just_below_midpoint_is_not_rounded_up(spark):
    rounded = numbers.round_half_up(numbers.percent_change(col("now"), lit(100.0)))
    values = [100.0049999999, 100.004999999999, 100.005, 99.995, 99.9950000001]
    assert evaluate(spark, rounded, now=values) == [0.0, 0.0, 0.01, -0.01, 0.0]


def test_mean_of_means_is_exactly_zero_when_values_cancel(spark):
    assert evaluate(spark, numbers.mean_of_means("mean"), mean=[0.1, 0.2, -0.3]) == [
        0.0
    ]
    assert evaluate(spark, numbers.mean_of_means("mean"), mean=[0.0, 1e-12]) == [5e-13]


def test_mean_in_hundredths_rounds_only_once(spark):
    totals = list(
        map(number, ["0.015", "-0.015", "0.014999999999", "-0.014999999999", 0, 1e15])
    )
    expected = [
        int((total * 100 / 3).quantize(Decimal(1), ROUND_HALF_UP)) for total in totals
    ]
    hundredths = numbers.mean_in_hundredths(col("total"), lit(3).cast("long"))
    assert (
        evaluate(spark, hundredths, total=pa.array(totals, pa.decimal128(38, 12)))
        == expected
    )


def test_array_median(spark):
    arrays = [[3.0], [4.0, 1.0], [9.0, 1.0, 2.0], []]
    assert evaluate(spark, numbers.array_median(col("a")), a=arrays) == [
        3.0,
        2.5,
        2.0,
        None,
    ]
