"""Tests for parsing strings into typed values and formatting them back to strings."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS
from feedwarden.functions import parsing
from feedwarden.functions.text import number_text
from feedwarden.operators.conform import (
    clean_column_names,
    conform,
    count_fixes,
    union_by_name,
)
from feedwarden.sources.tables import create_string_table
from tests.samples import loan, make_raw_df, collect_tuples, typed


def assert_parses(spark, parse, expected):
    df = create_string_table(spark, text=list(expected))
    assert dict(df.select("text", parse(F.col("text"))).collect()) == expected


def test_only_spaces_are_trimmed(spark):
    assert_parses(
        spark,
        parsing.clean_string,
        {" a b ": "a b", "\ta\xa0": "\ta\xa0", "  ": None, "": None, None: None},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 5000.0 ": 5000.0, "1.5e+06": 1.5e6, "+.5": 0.5, "5.": 5.0, "-7": -7.0}
    invalid = [
        "1,000",
        "$5",
        "5d",
        "5f",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1e",
        ".",
        "\t5",
        "5\n",
        "５",
    ]
    assert_parses(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


def test_parse_number_normalizes_negative_zero(spark):
    assert_parses(
        spark,
        lambda text: parsing.parse_number(text).cast("string"),
        {"-0": "0.0", "-1e-999": "0.0"},
    )


def test_integers_round_half_to_even_and_fit_32_bits(spark):
    in_range = {
        "2020.0": 2020,
        "0.5": 0,
        "1.5": 2,
        "-2.5": -2,
        "2147483647.4": 2**31 - 1,
        "-2147483648.5": -(2**31),
    }
    assert_parses(
        spark,
        parsing.parse_integer,
        in_range | dict.fromkeys(["2147483647.5", "1e30", "FY18"]),
    )


def test_parse_boolean_is_case_insensitive(spark):
    expected = {" y ": True, "Ja": True, "0": False, "yes": None, "Y\t": None}
    assert_parses(
        spark, lambda text: parsing.parse_boolean(text, ["Y", "ja"], ["N", 0]), expected
    )


def test_zip_codes_are_padded_or_truncated(spark):
    expected = {
        "501": "00501",
        " 2134 ": "02134",
        "02134-1000": "02134",
        "12": "12",
        "A1B": "A1B",
        "": None,
    }
    assert_parses(spark, parsing.repair_zip, expected)


def test_normalize_spelling_requires_exact_match(spark):
    expected = {" P I F ": "PIF", "p i f": "p i f", "P  I  F": "P  I  F", " ": None}
    assert_parses(
        spark, lambda text: parsing.normalize_spelling(text, {"P I F": "PIF"}), expected
    )
    assert_parses(
        spark, lambda text: parsing.normalize_spelling(text, {}), {" P I F": "P I F"}
    )


def test_float_suffix_is_stripped_once(spark):
    expected = {
        "50123.0": "50123",
        "50123.00": "50123.00",
        "50100": "50100",
        "1.0.0": "1.0",
        "1.0\n": "1.0\n",
    }
    assert_parses(spark, parsing.strip_float_suffix, expected)


@pytest.mark.parametrize(
    "formats, expected",
    [
        (
            ["%Y-%m-%d"],
            {
                " 2019-7-4 ": date(2019, 7, 4),
                "2019-02-29": None,
                "2019": None,
                "0000-01-01": None,
            },
        ),
        (
            ["%Y-%m-%d"],
            {"2019-07-04 00:00:00": None, "19-07-04": None, "2019-07-04\t": None},
        ),
        (
            ["%m/%d/%Y", "%d/%m/%Y"],
            {
                "7/4/2019": date(2019, 7, 4),
                "13/4/2019": date(2019, 4, 13),
                "7/4/19": None,
            },
        ),
        (
            ["%Y-%m-%d %H:%M:%S"],
            {"2024-12-1 7:5:0": date(2024, 12, 1), "2024-12-01 24:00:00": None},
        ),
        (
            ["%d.%m.%y"],
            {"4.7.68": date(2068, 7, 4), "4.7.69": date(1969, 7, 4), "4x7x69": None},
        ),
        (
            ["%d %b %Y", "%B %d, %Y"],
            {"4 JUL 2019": date(2019, 7, 4), "July 5, 2019": date(2019, 7, 5)},
        ),
        (
            ["%Y%m%d %I:%M %p"],
            {"20190704 11:30 pm": date(2019, 7, 4), "20190704 13:30 pm": None},
        ),
    ],
)
def test_parse_date_uses_first_format_yielding_valid_date(spark, formats, expected):
    assert_parses(spark, lambda text: parsing.parse_date(text, formats), expected)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.decimals(allow_nan=False, allow_infinity=False).map(
            lambda d: float(f"{d:.14e}")
        ),
        min_size=40,
    )
)
def test_number_text_uses_shortest_form_without_exponent(spark, samples):
    numbers = [x for x in samples if abs(x) < 1e300] + [
        56.0,
        1.75,
        12500000.0,
        1e-5,
        2e23,
        -1.5e300,
        0.1 + 0.2,
        2.0**60,
    ]
    df = spark.createDataFrame(pa.table({"x": numbers}))
    for number, text in df.select("x", number_text(F.col("x"))).collect():
        fixed_point = format(Decimal(repr(number)), "f")
        assert text == (fixed_point if "." in fixed_point else f"{fixed_point}.0")


def test_loan_formats_parse_to_same_values_with_different_fixes(spark):
    new_format = loan(loan_status="P I F")
    old_format = loan(
        loan_status="PIF",
        approval_date="5/9/2018",
        revolver="FALSE",
        borrower_zip="5401",
        gross_approval="8e4",
    )
    assert typed(spark, [old_format]).collect() == typed(spark, [new_format]).collect()
    assert collect_tuples(
        count_fixes(
            make_raw_df(
                spark, [old_format, new_format, loan(approval_date="2/30/2018")]
            ),
            LOANS,
        )
    ) == [
        ("approval_date", "unparseable", 1),
        ("approval_date", "us_date_format", 2),
        ("borrower_zip", "lost_leading_zero", 1),
        ("loan_status", "respelled", 1),
        ("revolver", "true_false_coding", 1),
    ]


def test_conform_adds_missing_columns_as_typed_nulls_and_drops_extras(spark):
    df = conform(
        create_string_table(spark, **{"Gross.Approval": ["1"], "GrossApproval": ["2"]}),
        LOANS,
        keep=[],
    )
    assert df.dtypes == [(field.name, field.spark_type) for field in LOANS.fields]
    assert collect_tuples(df, "gross_approval", "approval_date") == [(2.0, None)]


def test_union_aligns_raw_tables_by_cleaned_column_name(spark):
    first_df = create_string_table(
        spark,
        **{
            "Customer ID": ["1"],
            "customer.id": ["ignored"],
            "#": ["nameless"],
            "Price": ["2"],
        },
    )
    second_df = create_string_table(spark, PRICE=["3"], Country=["X"])
    assert clean_column_names(first_df).columns == ["customer_id", "price"]
    assert collect_tuples(union_by_name([first_df, second_df])) == [
        ("1", "2", None),
        (None, "3", "X"),
    ]
