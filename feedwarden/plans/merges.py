"""Persistent tables that are updated incrementally by merging in each new release.

Merges are atomic and idempotent. Each writes a new version, so an interrupted merge leaves the table unchanged, and
each version records the releases it contains, so merging one of them again is a no-op.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.operators.changes import has_changes
from feedwarden.operators.history import (
    RELEASE_COLUMN,
    collect_release_numbers,
    build_version_history,
)
from feedwarden.operators.keys import find_duplicate_key_records
from feedwarden.operators.matching import (
    union_releases,
    is_matched,
    is_new,
    is_removed,
    match_records,
    is_side,
)
from feedwarden.operators.skew import attach_facts, aggregate_groups
from feedwarden.session import run_concurrently
from feedwarden.sources.versions import VersionedFolder
from feedwarden.sources.workspace import stage


class MergedTable(VersionedFolder):
    def releases(self) -> list:
        """Return the releases merged so far, in merge order."""
        latest_version = self.latest()
        return latest_version.note["releases"] if latest_version else []

    def rows(self) -> DataFrame:
        return self.read("rows")


class MasterTable(MergedTable):
    """An upserted table with the latest key and tracked values for each key that was ever unique in a release.

    `action` records the result of the last merge: `inserted`, `updated`, `unchanged`, or `retired` if the key is
    missing or duplicated in that release. `release_name` and `row_id` identify the source row of the values, and
    `previous_row_id` identifies the source row before the merge.
    """

    def ambiguous(self) -> DataFrame:
        """Return the rows of the last merged release that were excluded because of duplicate keys."""
        return self.read("ambiguous")

    def merge(self, typed_df: DataFrame, contract: Contract, release_name: str) -> None:
        merged_releases = self.releases()
        if release_name in merged_releases:
            return
        tracked_columns = [
            name for name in contract.compare.tracked_fields if name not in contract.key
        ]
        incoming_df = typed_df.select(
            F.lit(release_name).alias("release_name"),
            "row_id",
            *contract.key,
            *tracked_columns,
        )
        existing_df = self.rows() if merged_releases else incoming_df.limit(0)
        sides = (
            df.withColumnRenamed("release_name", "_source")
            for df in (existing_df, incoming_df)
        )
        matches_df = match_records(*sides, contract.key, ["_source", *tracked_columns])

        def get_latest_value(name: str) -> Column:
            return F.when(is_removed(), F.col(f"previous_{name}")).otherwise(
                F.col(f"current_{name}")
            )

        action = (
            F.when(is_removed(), "retired")
            .when(is_new(), "inserted")
            .when(has_changes(*tracked_columns), "updated")
        )
        master_df = matches_df.filter(is_matched() | is_new() | is_removed()).select(
            get_latest_value("_source").alias("release_name"),
            get_latest_value("row_id").alias("row_id"),
            action.otherwise("unchanged").alias("action"),
            "previous_row_id",
            *contract.key,
            *(get_latest_value(name).alias(name) for name in tracked_columns),
        )
        with self.new_version(releases=[*merged_releases, release_name]) as version:
            jobs = {
                "rows": partial(master_df.write.parquet, f"{version.path}/rows"),
                "aside": lambda: find_duplicate_key_records(
                    incoming_df, contract.key
                ).write.parquet(f"{version.path}/ambiguous"),
            }
            run_concurrently(self.spark, jobs)


class LineTable(MergedTable):
    """Rows merged from overlapping releases. For a shared key, the later release's rows replace all existing rows."""

    def merge(self, typed_df: DataFrame, contract: Contract, release_name: str) -> None:
        merged_releases = self.releases()
        if release_name in merged_releases:
            return
        lines_df = typed_df.select(
            F.lit(release_name).alias("release_name"),
            "row_id",
            *contract.public_columns,
        )
        if merged_releases:
            existing_df = self.rows()
            combined_df = union_releases(
                existing_df, lines_df, ["row_id", *contract.key]
            )
            in_both = (
                F.bool_or(is_side("previous")) & F.bool_or(is_side("current"))
            ).alias("_shared")
            shared_keys_df = stage(
                aggregate_groups(
                    combined_df, contract.key, [in_both], F.col("_shared")
                ),
                "shared-keys",
            )
            lines_df = lines_df.unionByName(
                attach_facts(existing_df, shared_keys_df, contract.key, "left_anti")
            )
        with self.new_version(releases=[*merged_releases, release_name]) as version:
            lines_df.write.parquet(f"{version.path}/rows")


class HistoryTable(MergedTable):
    """The output of `build_version_history`, extended incrementally without rereading earlier releases."""

    def merge(self, typed_df: DataFrame, contract: Contract) -> None:
        """Merge the releases in `typed_df` that are not yet in the table. They must be newer than all merged releases."""
        merged_releases = self.releases()
        new_releases = [
            number
            for number in collect_release_numbers(typed_df)
            if number not in merged_releases
        ]
        if self.latest() and not new_releases:
            return
        if merged_releases and new_releases[0] < merged_releases[-1]:
            raise ValueError(
                f"release {new_releases[0]} is older than release {merged_releases[-1]}, which the history already holds"
            )
        existing_df = self.rows() if merged_releases else None
        history_df = build_version_history(
            typed_df.filter(F.col(RELEASE_COLUMN).isin(*new_releases)),
            contract,
            merged_releases + new_releases,
            existing_df,
        )
        with self.new_version(releases=merged_releases + new_releases) as version:
            history_df.write.parquet(f"{version.path}/rows")
