"""Read CSV releases as text, align columns by header name, and assign a stable ID to every row.

Spark's CSV reader applies one header to all files by position and silently drops blank lines. The files are therefore
read as splittable text and parsed with Spark's CSV parser, and each file's own header maps its fields to columns. Lines
end in LF or CRLF. In multiline mode, where fields may contain line breaks, files are not splittable and each is
streamed by a single task; "line" then means a whole record.

Lines with malformed quoting yield only nulls, because shifted fields could leak PII into other columns.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.functions.csv_text import (
    parse_header_names,
    is_malformed,
    split_fields,
    normalize_header_separator,
    strip_carriage_return,
)
from feedwarden.functions.measures import (
    nested_literal,
    string_array_literal,
    evaluate_once,
)
from feedwarden.operators.ordering import add_running_totals
from feedwarden.operators.skew import broadcast_if_small
from feedwarden.sources.file_tasks import first_record, multiline_records
from feedwarden.sources.files import (
    UnreadableFiles,
    inspect_files,
    scan_files,
    with_original_names,
)
from feedwarden.sources.workspace import stage

log = logging.getLogger(__name__)

# Source position of a line: its file path, the split's start offset, a compact split ID, and two counters that are
# consecutive within a split, the first over all lines and the second over non-empty lines.
SPLIT_ID_COLUMNS = ["_task", "_split_hash"]
POSITION_COLUMNS = ("_path", "_split", *SPLIT_ID_COLUMNS, "_line", "_filled_line")

# Lines are joined to their file's layout in chunks of this many bytes, so that a huge file cannot skew the join.
STRETCH_BYTES = 128 * 1024 * 1024
LAYOUT_TYPE = "struct<fields int, places array<int>>"

# Flag columns: whether a line's field count differs from its header's, and whether malformed quoting is the cause.
RAGGED, BROKEN = "_ragged", "_broken"
END_MARKER = "\x03"


class CsvRelease:
    """The CSV files matching a glob pattern. Raises `UnreadableFiles` if none match or any are hidden.

    `headers` has one row per file, including empty files, with `file_name`, `folder`, `size_bytes` and `header_line`.
    A malformed header is treated as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        separator: str = ",",
        multiline: bool = False,
    ):
        self._separator = separator
        text_df, paths_df = scan_files(spark, pattern, "text", lineSep="\n")
        self._lines = (
            _read_multiline_records(paths_df, separator)
            if multiline
            else _split_lines(text_df)
        )
        self._keep_headers(
            inspect_files(
                paths_df,
                partial(first_record, separator=separator, multiline=multiline),
            )
        )
        if error := self.headers.agg(F.min("error")).first()[0]:
            if multiline:
                raise UnreadableFiles(error)
            log.warning(
                "scanning all of %s for its headers, as tasks cannot open it themselves: %s",
                pattern,
                error,
            )
            self._keep_headers(_scan_first_lines(self._lines, paths_df))

    def _keep_headers(self, files_df: DataFrame) -> None:
        header = F.when(is_malformed(F.col("found"), self._separator), "").otherwise(
            F.col("found")
        )
        files_df = files_df.withColumn(
            "header_line", normalize_header_separator(header, self._separator)
        )
        self.headers = stage(files_df.drop("found"), "headers")

    def column_names(self) -> list[str]:
        """Return the normalized column names across all files, in order of first appearance."""
        names_df = self.headers.select(
            "file_name", F.posexplode(parse_header_names(F.col("header_line")))
        )
        first_seen_df = (
            names_df.filter(F.col("col") != "")
            .groupBy("col")
            .agg(F.min(F.struct("file_name", "pos")).alias("at"))
        )
        return [
            row["col"]
            for row in sorted(
                first_seen_df.collect(), key=lambda row: (row["at"], row["col"])
            )
        ]

    def scan(self, columns: Sequence[str]) -> DataFrame:
        """Parse all lines, including headers and empty lines, into `POSITION_COLUMNS`, `RAGGED`, `BROKEN` and `columns`.

        Positions are not stable across reads. Materialize the result, after any row-level transformations, and pass
        the materialized table to `assign_row_ids`.
        """
        columns = list(dict.fromkeys(columns))
        lines_df, max_fields = self._with_layout(columns)
        lines_df = lines_df.withColumn(
            BROKEN, is_malformed(F.col("_text"), self._separator)
        )
        lines_df = lines_df.withColumn("_text", F.when(~F.col(BROKEN), F.col("_text")))

        def parse_line(text: Column) -> Column:
            return split_fields(text, max_fields + 1, self._separator)

        # Append a sentinel field to each line. If it is not parsed directly after the last expected field, the line
        # is ragged. Only ragged lines are parsed a second time, without the sentinel.
        parsed_df = lines_df.withColumn(
            "cut", parse_line(F.concat("_text", F.lit(self._separator + END_MARKER)))
        )
        flagged_df = parsed_df.withColumn(
            RAGGED, ~F.array("cut.*")[F.col("_layout.fields")].eqNullSafe(END_MARKER)
        )
        reparsed_df = flagged_df.withColumn(
            "cut",
            F.when(F.col(RAGGED), parse_line(F.col("_text"))).otherwise(F.col("cut")),
        )
        select_exprs = (
            f"get(_fields, _layout.places[{index}]) AS `{name}`"
            for index, name in enumerate(columns)
        )
        return reparsed_df.withColumn("_fields", F.array("cut.*")).selectExpr(
            *POSITION_COLUMNS, RAGGED, BROKEN, *select_exprs
        )

    def _with_layout(self, columns: Sequence[str]) -> tuple[DataFrame, int]:
        """Return the lines with their file's `_layout`, and the maximum field count of any header.

        A layout holds the header's field count (`fields`) and each requested column's index (`places`), -1 if absent.
        """

        def build_layout(header_names: Column) -> Column:
            field_indices = F.transform(
                string_array_literal(columns),
                lambda name: F.array_position(header_names, name) - 1,
            )
            return F.struct(F.size(header_names), field_indices).cast(LAYOUT_TYPE)

        layouts_df = self.headers.withColumn(
            "_layout",
            evaluate_once(parse_header_names(F.col("header_line")), build_layout),
        )
        (default_file_count, default_layout), file_count, total_bytes, max_fields = (
            layouts_df.groupBy("_layout")
            .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size"))
            .agg(
                F.max(F.struct("files", "_layout")),
                F.sum("files"),
                F.sum("size"),
                F.max("_layout.fields"),
            )
            .first()
        )
        default_layout = nested_literal(default_layout.asDict(), LAYOUT_TYPE)
        if default_file_count == file_count:
            return self._lines.withColumn("_layout", default_layout), max_fields

        # The most common layout is the default, so the lookup table only needs the files that differ from it.
        chunk_index = F.explode(
            F.sequence(F.lit(0), F.floor(F.col("size_bytes") / STRETCH_BYTES))
        ).alias("_stretch")
        overrides_df = layouts_df.filter(F.col("_layout") != default_layout).select(
            "_path", chunk_index, "_layout"
        )
        overrides_df = broadcast_if_small(
            overrides_df,
            file_count - default_file_count + total_bytes // STRETCH_BYTES,
            256 + 4 * len(columns),
        )
        lines_df = self._lines.withColumn(
            "_stretch", F.floor(F.col("_split") / STRETCH_BYTES)
        )
        joined_df = lines_df.join(overrides_df, ["_path", "_stretch"], "left")
        return (
            joined_df.withColumn("_layout", F.coalesce("_layout", default_layout)),
            max_fields,
        )


def _split_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        strip_carriage_return(F.col("value")).alias("_text"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.spark_partition_id().alias("_task"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
            "_split_hash"
        ),
        F.monotonically_increasing_id().alias("_line"),
        F.when(~F.col("value").isin("", "\r"), F.monotonically_increasing_id()).alias(
            "_filled_line"
        ),
    )


def _read_multiline_records(paths_df: DataFrame, separator: str) -> DataFrame:
    schema = "_path string, _text binary, _line bigint, _filled_line bigint"
    records_df = paths_df.mapInArrow(
        partial(multiline_records, separator=separator), schema
    )
    single_split_columns = {
        "_split": F.lit(0).cast("bigint"),
        "_task": F.hash("_path"),
        "_split_hash": F.xxhash64("_path"),
    }
    return records_df.withColumns(
        single_split_columns | {"_text": F.col("_text").cast("string")}
    )


def _scan_first_lines(lines_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Find each file's first line and size, replacing `inspect_files` for storage and codecs only Spark can read."""
    first_splits_df = lines_df.filter(F.col("_split") == 0).unionByName(
        paths_df, allowMissingColumns=True
    )
    # `_size` is constant per file. Using `collect_set` makes Spark choose a hash aggregate over a sort aggregate.
    files_df = first_splits_df.groupBy("_path").agg(
        F.coalesce(F.min_by("_text", "_line"), F.lit("")).alias("found"),
        F.coalesce(F.array_max(F.collect_set("_size")), F.lit(0)).alias("size_bytes"),
    )
    return with_original_names(files_df)


def assign_row_ids(
    staged_lines_df: DataFrame, headers_df: DataFrame, per_folder: bool = False
) -> DataFrame:
    """Convert a release's materialized `scan` output into data rows with `_row_id`, `_file_name` and `_line_no`.

    IDs are consecutive from 1, ordered by file name and then line, regardless of how the files were split across tasks.
    To avoid sorting the rows, lines are counted per split and each split's starting offset is joined back. With
    `per_folder`, each `_folder` is a separate release with its own ID sequence.
    """
    partition_columns = ["_folder"] if per_folder else []
    first_non_empty_line = F.min(F.when(F.isnotnull("_filled_line"), F.col("_line")))
    header_row_count = (
        (F.col("_split") == 0) & first_non_empty_line.eqNullSafe(F.min("_line"))
    ).cast("int")
    splits_df = staged_lines_df.groupBy("_path", "_split", *SPLIT_ID_COLUMNS).agg(
        F.count("*").alias("lines"),
        F.min("_line").alias("first_line"),
        (F.count("_filled_line") - header_row_count).alias("rows"),
        (F.min("_filled_line") + header_row_count).alias("first_row"),
    )
    file_names_df = headers_df.select("_path", "folder", "file_name").toDF(
        "_path", "_folder", "_file_name"
    )
    splits_df = stage(splits_df.join(file_names_df, "_path"), "splits")
    split_count = splits_df.count()
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("_path").orderBy("_split")
    )
    offsets_df = add_running_totals(
        splits_df,
        ["_file_name", "_path", "_split"],
        ["rows"],
        partition_columns,
        split_count,
    ).select(
        *SPLIT_ID_COLUMNS,
        *partition_columns,
        "_file_name",
        (cumulative_lines - F.col("lines") - F.col("first_line") + 1).alias(
            "_line_shift"
        ),
        (F.col("rows_so_far") - F.col("rows") - F.col("first_row") + 1).alias(
            "_row_shift"
        ),
    )
    offsets_df = broadcast_if_small(
        stage(offsets_df, "split-starts"), split_count, row_bytes=128
    )
    numbered_df = staged_lines_df.join(offsets_df, SPLIT_ID_COLUMNS).select(
        *partition_columns,
        (F.col("_filled_line") + F.col("_row_shift")).alias("_row_id"),
        "_file_name",
        (F.col("_line") + F.col("_line_shift")).alias("_line_no"),
        *(name for name in staged_lines_df.columns if name not in POSITION_COLUMNS),
    )
    return numbered_df.filter(F.isnotnull("_row_id") & (F.col("_line_no") > 1))


def read_release(
    spark: SparkSession,
    pattern: str,
    columns: Sequence[str] | None = None,
    folder_as: str | None = None,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read the matching files into one row per data line: `row_id`, `file_name`, `line_no` and `columns` as strings.

    `columns` are normalized header names and default to all those found. A source column that collides with a metadata
    column is prefixed with `source_`. With `folder_as`, each folder is read as a separate release, and the folder name
    is returned in a leading column of that name.
    """
    release = CsvRelease(spark, pattern, separator, multiline)
    lines_df = stage(
        release.scan(release.column_names() if columns is None else columns).drop(
            RAGGED, BROKEN
        ),
        "lines",
    )
    numbered_df = assign_row_ids(
        lines_df, release.headers, per_folder=folder_as is not None
    )
    metadata_renames = {
        "_folder": folder_as,
        "_row_id": "row_id",
        "_file_name": "file_name",
        "_line_no": "line_no",
    }
    collision_renames = {name: f"source_{name}" for name in metadata_renames.values()}
    return numbered_df.toDF(
        *(
            (metadata_renames | collision_renames).get(name, name)
            for name in numbered_df.columns
        )
    )


def write_release(raw_df: DataFrame, folder: str) -> None:
    """Write string columns to a new folder of UTF-8 CSV files with headers, keeping leading and trailing whitespace."""
    raw_df.write.csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
