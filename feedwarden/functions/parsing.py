"""Parse raw strings into typed values. Surrounding spaces are ignored, and blank or invalid input returns null.

Spark's casts accept more than a contract should (`5d`, `NaN`, `2019`, text wrapped in tabs), so each parser validates
the format first. This also keeps invalid values off the casts' slow failure path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
SHORT_ZIP_PATTERN = r"^ *+\d{3,4} *\z"

# Regex for each `strptime` directive. Date components are captured; time components are validated and discarded.
DATE_DIRECTIVE_PATTERNS = {
    "%Y": r"((?!0000)\d{4})",
    "%y": r"(\d\d)",
    "%m": r"(\d\d?)",
    "%b": r"([A-Za-z]{3})",
    "%B": r"([A-Za-z]{3,9})",
    "%d": r"(\d\d?)",
}
TIME_DIRECTIVE_PATTERNS = {
    "%H": r"(?:2[0-3]|[01]?\d)",
    "%I": r"(?:1[0-2]|0?[1-9])",
    "%M": r"[0-5]?\d",
    "%S": r"[0-5]?\d",
    "%f": r"\d{1,6}",
    "%p": r"[AaPp][Mm]",
}
MONTH_NAME_PATTERNS = {"%b": "yyyy-MMM-d", "%B": "yyyy-MMMM-d"}


def clean_string(text: Column) -> Column:
    """Trim surrounding spaces (but not tabs), returning null if the result is empty."""
    # `nullif` would add an extra projection that copies every column of the row.
    return F.when(F.trim(text) != "", F.trim(text))


def date_format_to_regex(date_format: str) -> tuple[str, str]:
    """Convert a `strptime` format to a regex and a replacement string that rewrites matches as year-month-day."""
    tokens = re.findall(r"%.?|[^%]+", date_format)
    directive_patterns = DATE_DIRECTIVE_PATTERNS | TIME_DIRECTIVE_PATTERNS
    unsupported = [
        token
        for token in tokens
        if token.startswith("%") and token not in directive_patterns
    ]
    if unsupported:
        raise ValueError(
            f"date format {date_format!r} uses unsupported code {unsupported[0]}"
        )
    captured_codes = [token[1] for token in tokens if token in DATE_DIRECTIVE_PATTERNS]
    group_indices = [
        [i for i, code in enumerate(captured_codes, 1) if code in component_codes]
        for component_codes in ("Yy", "mbB", "d")
    ]
    if any(len(indices) != 1 for indices in group_indices):
        raise ValueError(
            f"date format {date_format!r} must hold year, month and day once each"
        )
    pattern = "".join(
        directive_patterns.get(token) or re.escape(token) for token in tokens
    )
    return rf"^ *+{pattern} *\z", "-".join(
        f"${indices[0]}" for indices in group_indices
    )


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first `strptime` format that yields a valid date."""
    return F.coalesce(
        *(_parse_date_with_format(text, date_format) for date_format in formats),
        F.lit(None).cast("date"),
    )


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    pattern, replacement = date_format_to_regex(date_format)
    matches_format = text.rlike(pattern)
    if re.match(r"%Y-%m-%d(?:[ T]|$)", date_format):
        matches_format = text.contains("-") & matches_format
        ymd_text = text
    elif date_format == "%m/%d/%Y":
        # Fast path for a common format: reorder the components without a second regex pass.
        year, month_day = (
            F.substring_index(F.trim(text), "/", count) for count in (-1, 2)
        )
        matches_format = text.contains("/") & matches_format
        ymd_text = F.concat_ws("-", year, F.replace(month_day, F.lit("/"), F.lit("-")))
    else:
        ymd_text = F.regexp_replace(text, pattern, replacement)
    if "%y" in date_format:
        # As in POSIX, two-digit years run from 1969 to 2068.
        ymd_text = F.concat(F.when(ymd_text >= "69", "19").otherwise("20"), ymd_text)
    month_name_formats = [
        spark_pattern
        for directive, spark_pattern in MONTH_NAME_PATTERNS.items()
        if directive in date_format
    ]
    return F.when(
        matches_format,
        (
            F.try_to_date(ymd_text, month_name_formats[0])
            if month_name_formats
            else ymd_text.try_cast("date")
        ),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent. Negative zero is normalized to zero."""
    # Modulo infinity preserves finite values and turns an overflow into NaN, so the string is cast only once.
    number = text.try_cast("double") % math.inf + 0.0
    return F.when(
        text.rlike(NUMBER_PATTERN), F.nanvl(number, F.lit(None).cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse a number and round half to even, so `2020.0` becomes 2020. Return null on 32-bit overflow."""
    return F.rint(parse_number(text)).try_cast("int")


def parse_boolean(
    text: Column, true_values: Sequence[str], false_values: Sequence[str]
) -> Column:
    """Parse a boolean by case-insensitive match against `true_values` and `false_values`."""
    normalized = F.upper(F.trim(text))
    is_true, is_false = (
        normalized.isin([str(value).upper() for value in values])
        for values in (true_values, false_values)
    )
    return F.when(is_true, True).when(is_false, False)


def lost_leading_zero(text: Column) -> Column:
    """Check whether a ZIP code has only three or four digits, as happens when it is stored as a number."""
    return (F.octet_length(F.trim(text)) < 5) & text.rlike(SHORT_ZIP_PATTERN)


def repair_zip(text: Column) -> Column:
    """Restore a ZIP code's leading zeros. Other values, such as ZIP+4, are truncated to five characters."""
    zip_code = clean_string(text)
    return F.when(lost_leading_zero(text), F.lpad(zip_code, 5, "0")).otherwise(
        F.substring(zip_code, 1, 5)
    )


def normalize_spelling(text: Column, replacements: Mapping[str, str]) -> Column:
    """Trim the text and map it to its canonical spelling if it exactly matches a known variant."""
    trimmed = clean_string(text)
    return F.coalesce(
        *(F.when(F.trim(text) == old, new) for old, new in replacements.items()),
        trimmed,
    )


def strip_float_suffix(text: Column) -> Column:
    """Remove the trailing `.0` from an ID that a spreadsheet stored as a float."""
    return F.regexp_replace(text, r"\.0\z", "")
