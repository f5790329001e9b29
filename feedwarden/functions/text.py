"""Format typed values and label lists as strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from feedwarden.functions.measures import string_array_literal, evaluate_once

DOUBLE_DIGITS = 17


def join_labels_or_null(conditions: Mapping[str, Column]) -> Column:
    """Comma-join the labels whose condition is true, in the given order. Return null if there are none."""
    return F.nullif(join_labels(conditions), F.lit(""))


def join_labels(conditions: Mapping[str, Column]) -> Column:
    """Like `join_labels_or_null`, but return an empty string if no condition is true."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def split_labels(labels: Column) -> Column:
    """Split a comma-separated list of labels into an array."""
    return F.array_remove(F.split(F.coalesce(labels, F.lit("")), ","), "")


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a typed value as a human-readable string: `2019-07-04`, `true`, `84`, `12500000.0`."""
    return (
        number_text(value)
        if isinstance(data_type, DoubleType)
        else value.cast("string")
    )


def number_text(number: Column) -> Column:
    """Format a double using the fewest digits that round-trip, with a decimal point and no exponent."""
    default_text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    decimal_text = F.concat(
        sign,
        evaluate_once(
            _format_shortest_scientific(F.abs(number)), _scientific_to_decimal
        ),
    )
    return F.when(default_text.contains("E"), decimal_text).otherwise(default_text)


def _format_shortest_scientific(number: Column) -> Column:
    """Return the shortest scientific notation (`1e+07`, `1.2e+07`, `1.25e+07`, ...) that round-trips to `number`."""
    formats = string_array_literal(
        f"%.{precision}e" for precision in range(DOUBLE_DIGITS)
    )
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, number))
    return F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == number), 0
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    num_integer_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            num_integer_digits <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -num_integer_digits), digits),
        )
        .when(
            num_integer_digits >= F.length(digits),
            F.concat(F.rpad(digits, num_integer_digits, "0"), F.lit(".0")),
        )
        .otherwise(F.overlay(digits, F.lit("."), num_integer_digits + 1, 0))
    )
