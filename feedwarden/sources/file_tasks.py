"""Executor-side file I/O for the few operations that Spark's readers do not support.

Spark cannot read only the first line of a file, hash a file without loading it into memory, or detect malformed
multi-line records. These functions stream through Arrow file systems instead, in constant memory.
"""

from __future__ import annotations

import hashlib
import io
import re
import sys
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A name that is too long for the file system is stored as its hash, with the original in a hidden sidecar file.
HASH_PREFIX = "hashed~"
NAME_SIDECAR_TEMPLATE = ".{}.name"

BATCH_BYTES = 8 * 1024 * 1024
HADOOP_ONLY_CODECS = (".deflate", ".lz4", ".lzo", ".snappy")

Batches = Iterator[pa.RecordBatch]


def describe_files(batches: Batches, read: Callable[[FileSystem, str], str]) -> Batches:
    """Yield the size, the original file and folder names (if hashed) and the result of `read` for each `_path`.

    If a file cannot be opened, the exception message is returned in the `error` column.
    """
    string_columns = ("_path", "long_name", "long_folder", "found", "error")
    schema = pa.schema(
        dict.fromkeys(string_columns, pa.string()) | {"size_bytes": pa.int64()}
    )
    resolve_location = _CachedLocationResolver()

    def describe_file(uri: str) -> dict:
        try:
            storage, path = resolve_location(uri)
            return {
                "long_name": _read_name_sidecar(storage, path),
                "long_folder": _read_name_sidecar(storage, path.rpartition("/")[0]),
                "found": read(storage, path),
                "size_bytes": storage.get_file_info(path).size,
            }
        except (OSError, pa.ArrowException) as error:
            return {"error": str(error)}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [describe_file(uri) | {"_path": uri} for uri in batch["_path"].to_pylist()],
            schema,
        )


def sha256(storage: FileSystem, path: str) -> str:
    with storage.open_input_stream(path, compression=None) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def first_record(
    storage: FileSystem, path: str, separator: str, multiline: bool
) -> str:
    with _open_text(storage, path) as stream:
        return next(records(stream, separator, multiline), b"").decode(errors="replace")


def multiline_records(batches: Batches, separator: str) -> Batches:
    """Yield `(_path, _text, _line, _filled_line)` for each record; `_filled_line` numbers only non-empty records."""
    schema = pa.schema(
        {
            "_path": pa.string(),
            "_text": pa.binary(),
            "_line": pa.int64(),
            "_filled_line": pa.int64(),
        }
    )
    resolve_location = _CachedLocationResolver()
    for uri in (uri for batch in batches for uri in batch["_path"].to_pylist()):
        rows, buffered_bytes, non_empty_count = [], 0, 0
        with _open_text(*resolve_location(uri)) as stream:
            for record_index, record in enumerate(
                records(stream, separator, multiline=True)
            ):
                non_empty_count += bool(record)
                rows.append(
                    (uri, record, record_index, non_empty_count if record else None)
                )
                buffered_bytes += len(uri) + len(record)
                if buffered_bytes > BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)


def records(stream: BinaryIO, separator: str, multiline: bool) -> Iterator[bytes]:
    """Yield CSV records without their line terminators. With `multiline`, quoted fields may contain newlines.

    A quote only opens a quoted field at the start of a field, so a stray quote cannot consume the following lines.
    """
    escaped_sep = re.escape(separator)
    quoted_prefix = '"(?:[^"]++|"")*+'
    ends_in_quotes = re.compile(
        rf'(?:(?:{quoted_prefix}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{quoted_prefix}'.encode()
    ).fullmatch
    pending_lines: list[bytes] = []
    for line_index, line in enumerate(stream):
        line = line if line_index else line.removeprefix("\ufeff".encode())
        if multiline and ends_in_quotes(b'"' + line if pending_lines else line):
            pending_lines.append(line)
            continue
        yield b"".join(
            [
                *pending_lines,
                line[:-2] if line.endswith(b"\r\n") else line.removesuffix(b"\n"),
            ]
        )
        pending_lines = []
    if pending_lines:
        yield b"".join(pending_lines)


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe=":/@%")))


class _CachedLocationResolver:
    """Caches `resolve_arrow_location` for the last folder used, to avoid reconnecting for every file."""

    def __init__(self) -> None:
        self._folder, self._location = None, None

    def __call__(self, uri: str) -> tuple[FileSystem, str]:
        folder, _, name = uri.rpartition("/")
        if folder != self._folder:
            self._location, self._folder = resolve_arrow_location(f"{folder}/"), folder
        storage, base_path = self._location
        return storage, f"{base_path.rstrip('/')}/{unquote(name)}"


def _open_text(storage: FileSystem, path: str) -> BinaryIO:
    if path.endswith(HADOOP_ONLY_CODECS):
        raise OSError(f"only Spark's own reader can unpack {path}")
    return io.BufferedReader(storage.open_input_stream(path), 64 * 1024)


def _read_name_sidecar(storage: FileSystem, path: str) -> str | None:
    folder, _, name = path.rpartition("/")
    if not re.fullmatch(f"{HASH_PREFIX}[0-9a-f]{{64}}", name):
        return None
    with storage.open_input_stream(
        f"{folder}/{NAME_SIDECAR_TEMPLATE.format(name)}"
    ) as stream:
        return stream.read().decode()
