"""Column expressions for parsing single lines of CSV text with RFC 4180 quoting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATORS = "[^A-Za-z0-9]+"

# Headers that are SQL keywords, and get a leading underscore when used as column names.
KEYWORD_HEADERS = ("program", "order", "select", "from", "group")

MAX_PARSER_FIELDS = 4096

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"{_QUOTED_FIELD_PATTERN}|[^,]*+"
_RFC_4180_OPTIONS = {"escape": '"', "lineSep": "\n", "mode": "PERMISSIVE"}


def clean_name(header: str) -> str:
    """Normalize a header to a lowercase column name: `Customer ID` becomes `customer_id`."""
    return re.sub(NAME_SEPARATORS, "_", header).strip("_").lower()


def clean_header(header: Column) -> Column:
    """Apply the same normalization as `clean_name` to a column of headers."""
    return F.lower(F.btrim(F.regexp_replace(header, NAME_SEPARATORS, "_"), F.lit("_")))


def sql_safe_name(name: Column) -> Column:
    return F.when(name.isin(*KEYWORD_HEADERS), F.concat(F.lit("_"), name)).otherwise(
        name
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(r'(?s)^".*"\z'), unquoted).otherwise(field)


def parse_header_fields(header_line: Column) -> Column:
    """Split a header line into unquoted fields. An empty line returns an empty array."""
    terminated = F.when(header_line == "", "").otherwise(
        F.concat(header_line, F.lit(","))
    )
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )


def field_pattern(position: Column) -> Column:
    """Build a regex whose first group captures the field at 1-based `position`, quotes included. Null for position 0."""
    return F.when(
        position > 0,
        F.concat(
            F.lit(f"^(?:(?:{_FIELD_PATTERN}),){{"),
            position - 1,
            F.lit(f"}}+({_FIELD_PATTERN})"),
        ),
    )


def parse_header_names(header_line: Column) -> Column:
    """Return the normalized column names of a header line, in file order."""
    return F.transform(parse_header_fields(header_line), clean_header)


def header_is_quoted(header_line: Column) -> Column:
    return header_line.startswith('"')


def detect_header_casing(header_line: Column) -> Column:
    """Classify a header line as `lowercase` or `CamelCase`, based on the text before the first comma."""
    first_field = F.substring_index(header_line, ",", 1)
    return F.when(F.lower(first_field) == first_field, "lowercase").otherwise(
        "CamelCase"
    )


def header_style(header_line: Column) -> Column:
    """Describe a header line's quoting and casing, e.g. `quoted, CamelCase`."""
    quoting = F.when(header_is_quoted(header_line), "quoted").otherwise("unquoted")
    return F.concat_ws(", ", quoting, detect_header_casing(header_line))


def field_count(line: Column) -> Column:
    """Count the fields on a line as the number of commas outside quotes plus one."""
    outside_quotes = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return F.size(F.split(outside_quotes, ","))


def is_malformed(record: Column, separator: str = ",") -> Column:
    """Check whether a record has a quote in an unquoted field, text after a closing quote, or an unclosed quote."""
    field_regex = f'(?:{_QUOTED_FIELD_PATTERN}|[^"{separator}]*+)'
    return record.contains('"') & ~record.rlike(
        rf"^{field_regex}(?:[{separator}]{field_regex})*+\z"
    )


def record_count(text: Column) -> Column:
    """Count the non-empty records in LF-separated text. A line break inside quotes does not end a record."""
    field_regex = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
    return F.size(
        F.regexp_extract_all(
            text, F.lit(rf"()(?=[^\n]){field_regex}(?:,{field_regex})*+"), 1
        )
    )


def split_fields(line: Column, num_fields: int, separator: str = ",") -> Column:
    """Parse a line into a struct of exactly `num_fields` strings.

    Empty and missing fields are null, and extra fields are ignored. The CSV parser fails on more than `maxColumns`
    fields, so a line long enough to exceed that limit is truncated first.
    """
    schema = ", ".join(f"field_{i} string" for i in range(num_fields))
    max_columns = max(MAX_PARSER_FIELDS, num_fields + 1)
    truncated_line = F.regexp_extract(
        line,
        f"^(?:(?:{_QUOTED_FIELD_PATTERN}|[^{separator}]*+)[{separator}]?+){{0,{num_fields}}}+",
        0,
    )
    safe_line = F.when(F.octet_length(line) < max_columns, line).otherwise(
        truncated_line
    )
    return F.from_csv(
        safe_line,
        schema,
        _RFC_4180_OPTIONS | {"sep": separator, "maxColumns": str(max_columns)},
    )


def normalize_header_separator(header_line: Column, separator: str) -> Column:
    """Convert a header line to comma-separated form without changing its normalized column names."""
    return (
        header_line
        if separator == ","
        else F.translate(header_line, f"{separator},", ", ")
    )
