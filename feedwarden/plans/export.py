"""Convert a spreadsheet export to a CSV release."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.parsing import strip_float_suffix
from feedwarden.operators.conform import clean_column_names
from feedwarden.sources.csv_release import write_release
from feedwarden.sources.storage import Storage, to_strict_json

log = logging.getLogger(__name__)

SUMMARY_FILE = "_RELEASE.json"


def prepare_release(
    export_df: DataFrame,
    contract: Contract,
    output_dir: str,
    decimal_ids: Sequence[str] = (),
) -> int:
    """Write the contract's public columns under their source headers, plus a summary file, and return the row count.

    Values are not trimmed or cast. The only fix is stripping the `.0` suffix from the `decimal_ids` columns. If any
    value contains a line break, the summary sets `multiline`, and the contract that reads the release must enable it.
    """
    raw_columns = {field: F.col(field.header) for field in contract.public_fields}
    fixed_ids = {
        field: strip_float_suffix(col)
        for field, col in raw_columns.items()
        if field.name in decimal_ids
    }
    release_df = clean_column_names(export_df).select(
        *(col.alias(f.source) for f, col in (raw_columns | fixed_ids).items())
    )
    write_release(release_df, output_dir)
    has_newline = F.concat_ws("", *raw_columns.values()).contains("\n")
    row_count, multiline = (
        clean_column_names(export_df).agg(F.count("*"), F.bool_or(has_newline)).first()
    )
    if multiline and not contract.spellings.multiline:
        log.warning(
            "values in %s hold line breaks: set `multiline` in the contract that reads it",
            output_dir,
        )
    summary = {"rows": row_count} | ({"multiline": True} if multiline else {})
    Storage(export_df.sparkSession, output_dir).write_text(
        f"{output_dir}/{SUMMARY_FILE}", to_strict_json(summary)
    )
    return row_count
