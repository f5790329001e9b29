"""Small-file and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_strict_json(document: Any) -> str:
    """Serialize a document to deterministic, standards-compliant JSON. NaN is rejected."""
    return (
        json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False, default=str)
        + "\n"
    )


class Storage:
    """Wraps the Hadoop file system for `location`, using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def any_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._path(pattern)))

    def names_matching(self, pattern: str, name_pattern: str) -> Iterator[str]:
        """Return the names of the paths matching `pattern`, filtered by `name_pattern` inside the JVM."""
        name_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            name_pattern
        )
        return (
            entry.getPath().getName()
            for entry in self._files.globStatus(self._path(pattern), name_filter) or ()
        )

    def files_and_bytes(self, path: str) -> tuple[int, int]:
        summary = self._files.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str | Iterable[str]) -> None:
        """Atomically create a file from a string or an iterable of strings. Never overwrites an existing file."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._files.rename(self._draft(path, text), self._path(path)):
            raise OSError(f"could not create {path}")

    def point(self, path: str, text: str) -> None:
        """Atomically create or overwrite a pointer file, so that readers see either the old or the new content."""
        temp_path = self._draft(path, text)
        if not self._files.rename(temp_path, self._path(path)):
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            rename_options = SparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            file_context = file_context_class.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            file_context.rename(temp_path, self._path(path), rename_options)

    def _draft(self, path: str, text: str | Iterable[str]) -> Any:
        temp_path = self._path(
            self._path(path).getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_path, False)
        try:
            for chunks in batched([text] if isinstance(text, str) else text, 10_000):
                stream.write(bytearray("".join(chunks).encode("utf-8")))
        finally:
            stream.close()
        return temp_path


class ManagedFolder(Storage):
    """A folder that this process creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self.path = self.qualified(path)

    def remove(self) -> None:
        self._files.delete(self._path(self.path), True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
