"""Streaming jobs. Each stores its checkpoint and tables under one `root` and resumes from there after a restart.

No job uses a watermark: late rows are never dropped, so results do not depend on arrival order, batch sizes or
restarts. State is partially aggregated in each task before the shuffle, so duplicate keys do not cause skew.
It is stored on disk in RocksDB, unless the session configures another state store provider.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwarden.contracts import Contract
from feedwarden.functions.measures import total
from feedwarden.functions.text import join_labels_or_null
from feedwarden.operators.changes import has_changes, is_reopened
from feedwarden.operators.conform import conform
from feedwarden.operators.history import RELEASE_COLUMN, build_key_timeline
from feedwarden.operators.keys import add_snapshot_key
from feedwarden.operators.matching import is_matched, match_records
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.operators.routing import (
    QualityThresholds,
    route_rows,
    verdict_count_aggs,
)
from feedwarden.operators.rules import apply_rules
from feedwarden.sources.storage import escape_glob
from feedwarden.sources.tables import empty_table
from feedwarden.sources.versions import VersionedFolder
from feedwarden.sources.workspace import stage
from feedwarden.streaming.arrivals import read_file_stream
from feedwarden.streaming.upserts import (
    BATCH_COLUMN,
    MergeFunction,
    UpsertTable,
    keep_latest_by_key,
)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies the session config when it starts."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the raw input stream and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`; without one, process available data and stop."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with _use_state_store_settings(self.spark):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A streaming job that maintains an `UpsertTable`."""

    def __init__(self, spark: SparkSession, root: str, merge_fn: MergeFunction):
        super().__init__(spark, root)
        self.table = UpsertTable(spark, f"{root}/table", merge_fn)

    @abstractmethod
    def updates(self, raw_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation. An aggregation emits only the groups updated by each batch."""

    def to_store(self, updates_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one batch of updates."""
        return updates_df

    def starting_rows(self, empty_df: DataFrame) -> DataFrame:
        """Return the initial contents of the table, before any data has arrived."""
        return self.to_store(self.updates(empty_df))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if self.table.latest() is None:
            self.table.upsert(
                self.starting_rows(empty_table(self.spark, stream_df.schema)),
                batch_id=-1,
            )

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            # Fully materializing the batch advances the streaming state even if the batch is already committed. It also
            # gives Spark accurate size statistics, so a static table is not shuffled to join a small batch.
            try:
                if updates_df.persist().count():
                    self.table.upsert(self.to_store(updates_df), batch_id)
            finally:
                updates_df.unpersist()

        return (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        return self.table.rows()


def route_stateless(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Cast, validate and route each row independently, skipping rules that require the whole release."""
    contract = contract.row_by_row()
    return route_rows(
        apply_rules(
            add_snapshot_key(conform(raw_df, contract), contract.key), contract
        ),
        contract,
    )


class Router(StreamJob):
    """Appends each row to the clean or quarantine table, the two `destination` partitions under `<root>/rows`.

    Spark's file sink commits both together. Read them through `<root>/rows`, where the sink logs its committed files.
    """

    def __init__(self, spark: SparkSession, root: str, contract: Contract):
        super().__init__(spark, root)
        self.contract = contract

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        routed_df = route_stateless(stream_df, self.contract)
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy("destination")
            .option("path", f"{self.root}/rows")
        )

    def result(self) -> DataFrame:
        schema = route_stateless(
            empty_table(self.spark, "row_id bigint"), self.contract
        ).schema
        return self.spark.read.schema(schema).parquet(escape_glob(f"{self.root}/rows"))


class DailyGate(UpsertJob):
    """Maintains running verdict counts per `day` (the contract's as-of column) and flags days that breach a threshold."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        contract: Contract,
        thresholds: QualityThresholds,
        extra_conditions: Mapping[str, Column],
    ):
        super().__init__(spark, root, keep_latest_by_key("day"))
        self.contract = contract
        self.limits = thresholds
        self.also_count = extra_conditions

    def updates(self, raw_df: DataFrame) -> DataFrame:
        grouped_by_day = route_stateless(raw_df, self.contract).groupBy(
            F.col(self.contract.as_of).alias("day")
        )
        extra_aggs = (
            F.count_if(condition).alias(name)
            for name, condition in self.also_count.items()
        )
        return grouped_by_day.agg(*verdict_count_aggs(), *extra_aggs).filter(
            F.isnotnull("day")
        )

    def to_store(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.withColumn(
            "breached",
            self.limits.breached("quarantined") | self.limits.breached("flagged"),
        )


class RepeatedKeys(UpsertJob):
    """The keys that have arrived more than once, however far apart, with their first and last row."""

    def __init__(self, spark: SparkSession, root: str, contract: Contract):
        super().__init__(spark, root, keep_latest_by_key(*contract.key))
        self.contract = contract

    def updates(self, raw_df: DataFrame) -> DataFrame:
        return (
            conform(raw_df, self.contract)
            .groupBy(*self.contract.key)
            .agg(
                F.min("row_id").alias("first_row_id"),
                F.max("row_id").alias("last_row_id"),
                F.count("*").alias("key_count"),
            )
        )

    def to_store(self, updates_df: DataFrame) -> DataFrame:
        duplicates_df = updates_df.filter(F.col("key_count") > 1)
        return duplicates_df.select(
            "first_row_id", "last_row_id", "key_count", *self.contract.key
        )


class ChangeAlerts(UpsertJob):
    """Emits an alert for each incoming record whose tracked fields differ from the conformed `previous` release.

    An alert is retracted when a second row with the same key arrives, because the match becomes ambiguous.

    The previous release is saved on the job's first start and streamed into the state store like the incoming one.
    Each batch therefore looks up only its own keys and never rereads or reshuffles the previous release.
    """

    def __init__(
        self, spark: SparkSession, root: str, contract: Contract, previous: DataFrame
    ):
        super().__init__(spark, root, keep_latest_by_key(*contract.key))
        self.contract = contract
        snapshot_folder = VersionedFolder(spark, f"{root}/previous")
        previous = previous.select(
            *dict.fromkeys(["row_id", *contract.key, *contract.compare.columns])
        )
        if snapshot_folder.latest() is None:
            with snapshot_folder.new_version() as version:
                previous.write.parquet(f"{version.path}/rows")
        self.previous = read_file_stream(
            spark, f"{snapshot_folder.current().path}/rows", previous.schema
        )

    def updates(self, raw_df: DataFrame) -> DataFrame:
        key_columns = self.contract.key
        comparison = self.contract.compare
        previous_df = (
            self.previous
            if raw_df.isStreaming
            else empty_table(self.spark, self.previous.schema)
        )
        matches_df = match_records(
            previous_df, conform(raw_df, self.contract), key_columns, comparison.columns
        )
        changed_fields = join_labels_or_null(
            {name: has_changes(name) for name in sorted(comparison.tracked_fields)}
        )
        is_ambiguous = (
            F.least("previous_key_count", "current_key_count") > 0
        ) & ~is_matched()
        return filter_without_pushdown(
            matches_df, changed_fields.isNotNull() | is_ambiguous
        ).select(
            *key_columns,
            "previous_row_id",
            "current_row_id",
            changed_fields.alias("changed"),
            is_reopened(comparison).alias("reopened"),
        )

    def result(self) -> DataFrame:
        """Return the active alerts. Retracted alerts remain in the table with a null `changed` column."""
        return self.table.rows().filter(F.isnotnull("changed")).drop(*self.contract.key)


class LatestState(UpsertJob):
    """Tracks each key's state in the latest release containing it. Releases may arrive interleaved and out of order.

    The tracked fields are null if the key is duplicated in that release. The table is the job's only state.
    """

    def __init__(self, spark: SparkSession, root: str, contract: Contract):
        super().__init__(spark, root, self._fold)
        self.contract = contract
        self.tracked = [
            name for name in contract.compare.tracked_fields if name not in contract.key
        ]

    def updates(self, raw_df: DataFrame) -> DataFrame:
        conformed_df = conform(raw_df, self.contract, keep=["row_id", RELEASE_COLUMN])
        return conformed_df.select(
            "row_id", RELEASE_COLUMN, *self.contract.key, *self.tracked
        )

    def to_store(self, updates_df: DataFrame) -> DataFrame:
        timeline_df = build_key_timeline(updates_df, self.contract.key, self.tracked)
        return timeline_df.withColumn(
            "first_release", F.col(RELEASE_COLUMN)
        ).withColumnRenamed(RELEASE_COLUMN, "last_release")

    def _fold(self, timeline_df: DataFrame) -> DataFrame:
        # Each key has at most one row per release and stored part, so window partitions stay small.
        in_latest_release = F.col("last_release") == F.max("last_release").over(
            Window.partitionBy(*self.contract.key)
        )
        is_latest = F.col("_newest")
        key_count = total("key_count", where=is_latest)
        return (
            timeline_df.withColumn("_newest", in_latest_release)
            .groupBy(*self.contract.key)
            .agg(
                F.min(F.when(is_latest, F.col("row_id"))).alias("row_id"),
                F.min("first_release").alias("first_release"),
                F.max("last_release").alias("last_release"),
                key_count.alias("key_count"),
                *(
                    F.when(key_count == 1, F.max(F.when(is_latest, F.col(name)))).alias(
                        name
                    )
                    for name in self.tracked
                ),
                F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
            )
        )


class DeliveryIntake(UpsertJob):
    """Tracks how many files of each release in the manifest have a verified checksum, and whether it is `ready`.

    The stream has one row per landed file, with its `file_name`, `content` and `landed_at`. Files that are not in the
    manifest are ignored, and redeliveries are deduplicated by file name.
    """

    DELIVERY = ["feed", "release_tag"]

    def __init__(self, spark: SparkSession, root: str, manifest_df: DataFrame):
        super().__init__(spark, root, keep_latest_by_key(*self.DELIVERY))
        self.manifest = manifest_df
        self.announced = stage(
            manifest_df.groupBy(*self.DELIVERY).agg(F.count("*").alias("listed")),
            "announced",
        )

    def updates(self, raw_df: DataFrame) -> DataFrame:
        digests_df = raw_df.select(
            "file_name",
            "landed_at",
            F.sha2(F.col("content").cast("binary"), 256).alias("actual"),
        )
        checksum_matches = F.col("actual") == F.col("sha256")
        listed_files_df = digests_df.dropDuplicates(["file_name"]).join(
            self.manifest, "file_name"
        )
        return listed_files_df.groupBy(*self.DELIVERY).agg(
            F.count_if(checksum_matches).alias("verified"),
            F.count_if(~checksum_matches).alias("changed"),
            F.max("landed_at").alias("last_landed_at"),
        )

    def to_store(self, updates_df: DataFrame) -> DataFrame:
        return self._status(updates_df.join(self.announced, self.DELIVERY))

    def starting_rows(self, empty_df: DataFrame) -> DataFrame:
        return self._status(
            self.announced.join(self.updates(empty_df), self.DELIVERY, "left").fillna(0)
        )

    def _status(self, counts_df: DataFrame) -> DataFrame:
        listed = F.col("listed")
        verified = F.col("verified")
        changed = F.col("changed")
        missing = (listed - verified - changed).alias("missing")
        ready = (verified == listed).alias("ready")
        return counts_df.select(
            *self.DELIVERY, listed, verified, changed, missing, ready, "last_landed_at"
        )
