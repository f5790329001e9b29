"""Archive table of delivered files, one row per file: `file_name`, `feed`, `release_tag` and the `content` as text."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.csv_text import strip_carriage_return
from feedwarden.sources.file_tasks import (
    HASH_PREFIX,
    NAME_SIDECAR_TEMPLATE,
    resolve_arrow_location,
)
from feedwarden.sources.files import encode_name, stored_names
from feedwarden.sources.storage import Storage, escape_glob

BYTE_ORDER_MARK = "\ufeff"


def with_header_line(files_df: DataFrame) -> DataFrame:
    """Add each file's first line as `header_line`, stripping the byte-order mark and line ending."""
    header_line = F.regexp_replace(
        F.substring_index("content", "\n", 1), rf"^{BYTE_ORDER_MARK}|\r\z", ""
    )
    return files_df.withColumn("header_line", header_line)


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode `content` into one row per non-empty `line` after the header, with its `line_no` in the file."""
    other_columns = [name for name in files_df.columns if name != "content"]
    exploded_df = files_df.select(
        *other_columns, F.posexplode(F.split("content", "\n")).alias("_place", "_piece")
    )
    line_no = (F.col("_place") + 1).cast("bigint")
    line = strip_carriage_return(F.col("_piece"))
    data_lines_df = exploded_df.filter(
        (F.col("_place") > 0) & ~F.col("_piece").isin("", "\r")
    )
    return data_lines_df.select(
        *other_columns, line_no.alias("line_no"), line.alias("line")
    )


@dataclass(frozen=True)
class LandingFolder:
    """A landing zone for delivered files, laid out as `<root>/<feed>/<release_tag>/<file_name>`."""

    root: str

    def pattern(self, feed: str | None = None, release_tag: str | None = None) -> str:
        """Return the glob pattern matching the files of one delivery, one feed, or all feeds."""
        folders = (
            "*" if name is None else encode_name(name) for name in (feed, release_tag)
        )
        return "/".join([escape_glob(self.root), *folders, "*"])


def land_files(files_df: DataFrame, folder: str) -> LandingFolder:
    """Write the archived files into a shared folder, byte for byte, from the tasks that read them.

    Spark's writers generate file names and append line endings, so this uses Arrow file systems. Each file is written
    to a hidden temporary path and then renamed, which makes task retries and speculative execution safe.
    """
    root = Storage(files_df.sparkSession, folder).qualified(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_location(quote(root, safe=":/@"))

        def write_file(path_parts: list[str], content: bytes | pa.Buffer) -> None:
            temp_path = "/".join(
                [base_path, *path_parts[:-1], f".{uuid.uuid4().hex}.draft"]
            )
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            filesystem.move(temp_path, "/".join([base_path, *path_parts]))

        for batch in batches:
            for original_names, path_parts, content in zip(
                batch["names"].to_pylist(), batch["parts"].to_pylist(), batch["content"]
            ):
                filesystem.create_dir("/".join([base_path, *path_parts[:-1]]))
                for depth, part in enumerate(path_parts):
                    if part.startswith(HASH_PREFIX):
                        write_file(
                            [*path_parts[:depth], NAME_SIDECAR_TEMPLATE.format(part)],
                            original_names[depth].encode(),
                        )
                write_file(path_parts, content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    original_names = F.array("feed", "release_tag", "file_name")
    path_parts = F.transform(original_names, stored_names)
    output_df = files_df.select(
        original_names.alias("names"),
        path_parts.alias("parts"),
        F.col("content").cast("binary"),
    )
    output_df.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()
    return LandingFolder(root)
