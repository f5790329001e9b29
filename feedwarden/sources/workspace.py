"""Staging of intermediate results in the cluster's shared folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedwarden.sources.storage import ManagedFolder
from feedwarden.sources.tables import write_table

_workspaces: dict[str, ManagedFolder] = {}
_workspaces_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedwarden-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's workspace under the shared folder."""
    app_id = spark.sparkContext.applicationId
    with _workspaces_lock:
        if app_id not in _workspaces:
            _workspaces[app_id] = ManagedFolder(
                spark, f"{get_shared_folder(spark)}/feedwarden-{uuid.uuid4().hex}"
            )
        return f"{_workspaces[app_id].path}/{label}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a temporary folder that is deleted when its `with` block exits."""
    return ManagedFolder(spark, new_workspace_path(spark, label))


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a table in the shared folder and return a DataFrame that reads from it.

    This truncates the lineage, enables column pruning in later steps, and gives Spark accurate size statistics for
    deciding whether to broadcast the table.
    """
    return write_table(rows, new_workspace_path(rows.sparkSession, label))


class StagingArea:
    """Stages temporary tables for a single computation and deletes them when its `with` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def stage(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(self._spark, self._label)
        try:
            staged_df = write_table(rows, f"{folder.path}/rows")
        except BaseException:
            folder.remove()
            raise
        self._folders[staged_df] = folder
        return staged_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Stage the next iteration's rows and delete the previous iteration's table."""
        staged_df = self.stage(rows)
        self.release(previous_df)
        return staged_df

    def release(self, staged_df: DataFrame) -> None:
        """Delete a table early if it belongs to this staging area."""
        if staged_df in self._folders:
            self._folders.pop(staged_df).remove()

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for staged_df in list(self._folders):
            self.release(staged_df)


def clear_workspace(spark: SparkSession) -> None:
    """Remove what this application put in the shared folder. DataFrames built on it cannot be read afterwards."""
    with _workspaces_lock:
        folder = _workspaces.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()
