"""A keyed Parquet table for streaming upserts, applied exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.sources.storage import escape_glob
from feedwarden.sources.versions import VersionedFolder

BATCH_COLUMN = "_batch"

# Merges rows into one per key, preserving the schema. Merging a subset of the rows first must not change the result.
MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(*key_columns: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(BATCH_COLUMN, *df.drop(BATCH_COLUMN, *key_columns).columns)
        return (
            df.groupBy(*key_columns)
            .agg(F.max(values).alias("_latest"))
            .select(*key_columns, "_latest.*")
            .select(*df.columns)
        )

    return merge


class UpsertTable(VersionedFolder):
    """A merge-on-read table. Each batch writes only its changed rows, so cost scales with batch size, not table size.

    Reads merge the stored parts into one row per key. Once there are `max_parts` parts, the next batch compacts them
    into one. Upserts are idempotent: a batch replayed after a restart is recognized by its ID and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge_fn: MergeFunction,
        max_parts: int = 16,
    ):
        super().__init__(spark, root)
        self.fold = merge_fn
        self.max_parts = max_parts

    def rows(self) -> DataFrame:
        return self.fold(self._read(self.current().note["parts"], self.spark)).drop(
            BATCH_COLUMN
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        latest = self.latest()
        if latest and latest.note["batch"] >= batch_id:
            return
        parts = latest.note["parts"] if latest else []
        updates_df = updates_df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        if len(parts) >= self.max_parts:
            # Delete the parts replaced by the previous compaction. Those being compacted now may still have readers.
            self.remove_own_versions(but=parts)
            parts, updates_df = [], self.fold(
                updates_df.unionByName(self._read(parts, updates_df.sparkSession))
            )
        with self.new_version(batch=batch_id) as version:
            version.note["parts"] = [*parts, version.name]
            updates_df.write.parquet(f"{version.path}/rows")

    def _read(self, parts: list[str], spark: SparkSession) -> DataFrame:
        return spark.read.parquet(
            *(escape_glob(f"{self.root}/{name}/rows") for name in parts)
        )
