"""File layout checks: validate headers against the contract and find lines with the wrong number of fields.

The operators take a DataFrame with one row per file and a `header_line` column, from `CsvRelease.headers` or
`with_header_line`. Those that inspect data lines also require the `content` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions import csv_text
from feedwarden.functions.measures import (
    nested_literal,
    lookup,
    string_array_literal,
    total,
)
from feedwarden.operators.conform import conform
from feedwarden.operators.matching import SIDES, union_releases, is_side
from feedwarden.sources.archive import explode_data_lines


def detect_header_styles(
    files_df: DataFrame, keep: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Detect the quoting and casing of each file's header."""
    header_line = F.col("header_line")
    quoted = csv_text.header_is_quoted(header_line)
    casing = csv_text.detect_header_casing(header_line)
    return files_df.select(*keep, quoted.alias("quoted"), casing.alias("casing"))


def normalize_headers(files_df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per header field with its text, normalized name and mapped contract column, if any."""
    header_line = F.col("header_line")
    parsed_df = files_df.select(
        "file_name",
        "header_line",
        csv_text.parse_header_names(header_line).alias("names"),
    )
    fields_df = parsed_df.select(
        "file_name",
        "names",
        F.posexplode(csv_text.parse_header_fields(header_line)).alias(
            "place", "header"
        ),
    )
    field_no = F.col("place") + 1
    name = F.get("names", "place")
    target_column = lookup(
        name, {field.header: field.name for field in contract.fields}
    )
    return fields_df.select(
        "file_name",
        field_no.alias("field_no"),
        "header",
        csv_text.sql_safe_name(name).alias("normalized"),
        F.when(F.array_position("names", name) == field_no, target_column).alias(
            "column_name"
        ),
    )


def check_schema(
    files_df: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Return the `status` and file counts of every contract column and extra header, per release.

    A column is `present` if any file has it, and otherwise `missing_required` or `missing_optional`. Headers not
    declared in the contract are `unexpected`.
    """
    header_names = F.col("names")
    declared_statuses = F.transform(
        _declared_columns(contract),
        lambda field: _column_status_struct(
            field["name"],
            field["if_absent"],
            F.array_contains(header_names, field["header"]),
        ),
    )
    unexpected_statuses = F.transform(
        _unexpected_headers(header_names, contract),
        lambda name: _column_status_struct(name, F.lit("unexpected"), F.lit(True)),
    )
    statuses_df = _get_distinct_layouts(files_df, within).select(
        *within, "files", F.inline(F.concat(declared_statuses, unexpected_statuses))
    )
    counts_df = statuses_df.groupBy(*within, "column_name", "status").agg(
        total("files", where=F.col("found")).alias("files_with"),
        F.sum("files").alias("files"),
    )
    # Each contract column is checked in every file, so the maximum equals the release's file count.
    total_files = F.max("files").over(Window.partitionBy(*within))
    is_present = (F.col("status") != "unexpected") & (F.col("files_with") > 0)
    return counts_df.select(
        *within,
        "column_name",
        F.when(is_present, "present").otherwise(F.col("status")).alias("status"),
        "files_with",
        (total_files - F.col("files_with")).alias("files_without"),
    )


def missing_required(files_df: DataFrame, contract: Contract) -> list[str]:
    """Return the sorted names of required columns that are missing from every file."""
    required_headers = {
        field.name: field.header for field in contract.fields if field.required
    }
    headers = F.explode(csv_text.parse_header_names(F.col("header_line"))).alias(
        "header"
    )
    required_df = files_df.select(headers).filter(
        F.col("header").isin(*required_headers.values())
    )
    found_headers = required_df.agg(F.collect_set("header")).first()[0]
    return sorted(
        name for name, header in required_headers.items() if header not in found_headers
    )


def layout_findings(
    files_df: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Count files per `header_style`, `unexpected` header and `missing` column, as `(item, detail, files)`."""
    header_names = F.col("names")
    missing_fields = F.filter(
        _declared_columns(contract),
        lambda field: ~F.array_contains(header_names, field["header"]),
    )
    details_by_item = F.create_map(
        *(F.lit("header_style"), F.array(csv_text.header_style(F.col("header_line")))),
        *(F.lit("unexpected"), _unexpected_headers(header_names, contract)),
        *(F.lit("missing"), missing_fields["name"]),
    )
    items_df = _get_distinct_layouts(files_df, within).select(
        *within, "files", F.explode(details_by_item).alias("item", "details")
    )
    findings_df = items_df.select(
        *within, "files", "item", F.explode("details").alias("detail")
    )
    return findings_df.groupBy(*within, "item", "detail").agg(
        F.sum("files").alias("files")
    )


def schema_drift(
    previous_files_df: DataFrame, current_files_df: DataFrame, contract: Contract
) -> DataFrame:
    """Compare the `layout_findings` of two releases, with one file count column per release."""
    files_df = union_releases(previous_files_df, current_files_df, ["header_line"])
    grouped_findings = layout_findings(files_df, contract, ["release_name"]).groupBy(
        "item", "detail"
    )
    return grouped_findings.agg(
        *(total("files", where=is_side(side)).alias(f"files_{side}") for side in SIDES)
    )


def ragged_lines(files_df: DataFrame) -> DataFrame:
    """Find data lines whose field count differs from the header's. Line text is omitted because it may contain PII."""
    expected_fields = csv_text.field_count(F.col("header_line")).alias(
        "expected_fields"
    )
    lines_df = explode_data_lines(
        files_df.select("file_name", expected_fields, "content")
    )
    found_fields = csv_text.field_count(F.col("line")).alias("found_fields")
    field_counts_df = lines_df.select(
        "file_name", "line_no", "expected_fields", found_fields
    )
    return field_counts_df.filter(F.col("found_fields") != F.col("expected_fields"))


def summarize_releases(
    typed_df: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` and `as_of` date of each release."""
    as_of = F.max(contract.as_of) if contract.as_of else F.lit(None).cast("date")
    return typed_df.groupBy(*within).agg(
        F.count("*").alias("row_count"), as_of.alias("as_of")
    )


def summarize_deliveries(
    files_df: DataFrame, contract: Contract, within: Sequence[str]
) -> DataFrame:
    """Compute `summarize_releases` and `file_count` directly from archived files, parsing only the as-of field."""
    (as_of_header,) = (
        field.header for field in contract.fields if field.name == contract.as_of
    )
    as_of_position = F.array_position(
        csv_text.parse_header_names(F.col("header_line")), as_of_header
    )
    lines_df = explode_data_lines(
        files_df.select(
            *within, csv_text.field_pattern(as_of_position).alias("pattern"), "content"
        )
    )
    extracted_df = lines_df.select(
        *within, F.expr("regexp_extract(line, pattern, 1)").alias("_field")
    )
    typed_df = conform(
        extracted_df.select(
            *within, csv_text.unquote(F.col("_field")).alias(as_of_header)
        ),
        contract,
        keep=within,
    )
    file_counts_df = files_df.groupBy(*within).agg(F.count("*").alias("file_count"))
    return file_counts_df.join(
        summarize_releases(typed_df, contract, within), list(within), "left"
    ).fillna({"row_count": 0})


def _get_distinct_layouts(files_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the distinct header lines with their `files` counts, so that each header is parsed only once."""
    headers_df = files_df.groupBy(*within, "header_line").agg(
        F.count("*").alias("files")
    )
    return headers_df.withColumn(
        "names", csv_text.parse_header_names(F.col("header_line"))
    )


def _declared_columns(contract: Contract) -> Column:
    missing_status = {True: "missing_required", False: "missing_optional"}
    fields = [
        {"name": f.name, "header": f.header, "if_absent": missing_status[f.required]}
        for f in contract.fields
    ]
    return nested_literal(
        fields, "array<struct<name string, header string, if_absent string>>"
    )


def _unexpected_headers(header_names: Column, contract: Contract) -> Column:
    return F.array_except(
        header_names,
        string_array_literal(["", *(field.header for field in contract.fields)]),
    )


def _column_status_struct(column_name: Column, status: Column, found: Column) -> Column:
    return F.struct(
        column_name.alias("column_name"), status.alias("status"), found.alias("found")
    )
