"""Versioned outputs with atomic commits."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedwarden.sources.storage import (
    ManagedFolder,
    Storage,
    escape_glob,
    to_strict_json,
)
from feedwarden.sources.tables import write_table

COMMIT_MARKER = "_COMMITTED.json"


@dataclass
class Version:
    """A numbered output folder and its commit metadata."""

    name: str
    path: str
    note: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A folder of versions `v000001`, `v000002`, ..., of which only the committed ones are visible to readers.

    A writer populates a new version, then commits it by writing a marker file. Readers see the previous version until
    then, and a failed write leaves an uncommitted folder that is ignored. Versions from earlier runs are never
    deleted, so retention is up to the owner of the folder. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.storage = Storage(spark, self.root)
        self._made_here: dict[str, ManagedFolder] = {}

    def committed(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._names()):
            marker_path = f"{self.root}/{name}/{COMMIT_MARKER}"
            if self.storage.exists(marker_path):
                yield Version(
                    name,
                    f"{self.root}/{name}",
                    json.loads(self.storage.read_text(marker_path)),
                )

    def latest(self) -> Version | None:
        return next(self.committed(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.root} holds no committed version")
        return version

    def read(self, table_name: str) -> DataFrame:
        """Read a Parquet table from the latest committed version."""
        return self.spark.read.parquet(
            escape_glob(f"{self.current().path}/{table_name}")
        )

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Commit a new version containing only this table, and return a DataFrame that reads from it."""
        with self.new_version() as version:
            return write_table(df, f"{version.path}/{table_name}")

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        """Create an empty version and commit it if the `with` block exits without an error."""
        name = f"v{max((int(name[1:]) for name in self._names()), default=0) + 1:06d}"
        version = Version(name, f"{self.root}/{name}", metadata)
        self._made_here[name] = ManagedFolder(self.spark, version.path)
        yield version
        self.storage.write_text(
            f"{version.path}/{COMMIT_MARKER}", to_strict_json(version.note)
        )

    def remove_own_versions(self, but: Collection[str]) -> None:
        """Delete the versions created by this instance, except those named in `but`."""
        for name in set(self._made_here) - set(but):
            self._made_here.pop(name).remove()

    def _names(self) -> list[str]:
        names = (
            name
            for name in self.storage.names_in(self.root)
            if re.fullmatch(r"v\d+", name)
        )
        return sorted(names, key=lambda name: int(name[1:]))
