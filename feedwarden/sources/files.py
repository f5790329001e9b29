"""Glob-based discovery of delivered files, and file name encoding and decoding."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote_plus

from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.sources.file_tasks import HASH_PREFIX, describe_files
from feedwarden.sources.storage import Storage

# Publisher-supplied names are stored unchanged only if they match this pattern. Others could allow path traversal, act
# as globs, or be treated by Spark as hidden or compressed files, so they are percent-encoded and prefixed.
SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_-]*(?:\.csv)?"
ESCAPE_PREFIX = "escaped~"
MAX_STORED_NAME_LENGTH = 120

# Hidden metadata files and folders that Spark, this library and file browsers write alongside the data.
METADATA_FILE_PATTERN = r"_SUCCESS|_RELEASE\.json|_temporary|_spark_metadata|\.DS_Store|\..*\.(?:crc|draft|name)"
MAX_REPORTED_HIDDEN_FILES = 20


class UnreadableFiles(OSError):
    """The files that a name pattern matches cannot be read as a release."""


class NoFilesError(UnreadableFiles, FileNotFoundError):
    """A glob pattern matches no files."""


class HiddenFilesError(UnreadableFiles):
    """A glob pattern matches files that Spark would silently skip because their names start with `_` or `.`."""


def scan_files(
    spark: SparkSession, pattern: str, file_format: str, **options: str
) -> tuple[DataFrame, DataFrame]:
    """Return a scan of the matching files and a DataFrame of their `_path`s. Matching folders are read recursively.

    The paths include empty files, which a scan omits. They come from Spark's own file listing and stay in the JVM.
    """
    if hidden_names := list(
        islice(_find_hidden_files(spark, pattern), MAX_REPORTED_HIDDEN_FILES)
    ):
        raise HiddenFilesError(
            f"Spark cannot read names that start with _ or . so please rename: {', '.join(hidden_names)}"
        )
    reader = spark.read.format(file_format).options(recursiveFileLookup=True, **options)
    try:
        scan_df = reader.load(pattern.removesuffix("/*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise NoFilesError(f"no file matches {pattern}") from error
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    if uris.isEmpty():
        raise NoFilesError(f"no file matches {pattern}")
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    normalized_path = F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("_path")
    return scan_df, DataFrame(uri_dataset.toDF(), spark).select(normalized_path)


def inspect_files(
    paths_df: DataFrame, read: Callable[[FileSystem, str], str]
) -> DataFrame:
    """Run `read` on each file in a task. Return `file_name`, `folder`, `size_bytes` and `found` (its result) or `error`."""
    schema = "_path string, long_name string, long_folder string, found string, error string, size_bytes bigint"
    file_info_df = with_original_names(
        paths_df.mapInArrow(partial(describe_files, read=read), schema)
    )
    original_names = {
        "file_name": F.coalesce("long_name", "file_name"),
        "folder": F.coalesce("long_folder", "folder"),
    }
    return file_info_df.withColumns(original_names).drop("long_name", "long_folder")


def with_original_names(files_df: DataFrame) -> DataFrame:
    """Add the publisher's original `file_name` and parent `folder` name, decoded from `_path`."""
    folder_and_file = F.substring_index("_path", "/", -2)
    segments = {
        "file_name": F.substring_index(folder_and_file, "/", -1),
        "folder": F.substring_index(folder_and_file, "/", 1),
    }
    return files_df.withColumns(
        {name: _decode_name(segment) for name, segment in segments.items()}
    )


def encode_name(name: str) -> str:
    """Encode a publisher's file, feed or release name as a safe path segment, hashing it if it is too long."""
    escaped = ESCAPE_PREFIX + quote_plus(name).replace(".", "%2E").replace("~", "%7E")
    safe_name = name if re.fullmatch(SAFE_NAME_PATTERN, name) else escaped
    return (
        safe_name
        if len(safe_name) <= MAX_STORED_NAME_LENGTH
        else HASH_PREFIX + hashlib.sha256(name.encode()).hexdigest()
    )


def stored_names(name: Column) -> Column:
    """Encode a column of names in the same way as `encode_name`."""
    encoded = F.replace(
        F.replace(F.url_encode(name), F.lit("."), F.lit("%2E")),
        F.lit("*"),
        F.lit("%2A"),
    )
    safe_name = F.when(name.rlike(rf"^{SAFE_NAME_PATTERN}\z"), name).otherwise(
        F.concat(F.lit(ESCAPE_PREFIX), encoded)
    )
    hashed = F.concat(F.lit(HASH_PREFIX), F.sha2(name, 256))
    return F.when(F.length(safe_name) <= MAX_STORED_NAME_LENGTH, safe_name).otherwise(
        hashed
    )


def _find_hidden_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names of hidden files and folders at or below the matching paths, excluding known metadata files."""
    storage = Storage(spark, pattern)
    while storage.any_match(pattern):
        names = storage.names_matching(pattern, "[_.]*")
        yield from (
            name for name in names if not re.fullmatch(METADATA_FILE_PATTERN, name)
        )
        pattern = f"{pattern}/*"


def _decode_name(uri_segment: Column) -> Column:
    name = F.url_decode(F.replace(uri_segment, F.lit("+"), F.lit("%2B")))
    unescaped = F.try_url_decode(F.substr(name, F.lit(len(ESCAPE_PREFIX) + 1)))
    decoded = F.coalesce(F.when(name.startswith(ESCAPE_PREFIX), unescaped), name)
    return F.when(
        uri_segment.contains("%") | uri_segment.startswith(ESCAPE_PREFIX), decoded
    ).otherwise(uri_segment)
