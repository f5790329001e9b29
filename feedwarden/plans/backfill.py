"""Validate and compare a series of releases in resumable batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.operators.changes import is_reopened
from feedwarden.operators.history import (
    RELEASE_COLUMN,
    build_consecutive_ledger,
    collect_release_numbers,
)
from feedwarden.operators.matching import is_matched, is_new, is_removed
from feedwarden.operators.revisions import count_revisions
from feedwarden.operators.routing import route_rows, verdict_count_aggs
from feedwarden.operators.rules import check_release
from feedwarden.plans.split import write_split
from feedwarden.session import run_concurrently
from feedwarden.sources.storage import escape_glob
from feedwarden.sources.versions import VersionedFolder
from feedwarden.sources.workspace import stage

VALIDATION_COUNT_COLUMNS = ("row_count", "quarantined", "flagged", "ambiguous")
COMPARISON_COUNT_COLUMNS = (
    "matched",
    "only_previous",
    "only_current",
    "reopened",
    "probable_revisions",
)
LOG_SCHEMA = f"{RELEASE_COLUMN} int, as_of date, " + ", ".join(
    f"{name} bigint" for name in VALIDATION_COUNT_COLUMNS + COMPARISON_COUNT_COLUMNS
)


class Backfill(VersionedFolder):
    """The output tables and run log for a series of releases.

    Each version holds one batch: its rows under `rows/release_no=<n>/destination=<table>` and their log entries.
    Both are committed together, so a logged release is complete and a partially written batch is reprocessed.
    """

    def finished(self) -> set[int]:
        return {
            release_no
            for version in self.committed()
            for release_no in version.note["releases"]
        }

    def log(self) -> DataFrame:
        """Return one row per completed release. Comparison counts are null for the first release in the series."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(*self._paths("log"))

    def rows(self) -> DataFrame:
        """Return the clean and quarantined rows of all completed releases."""
        return reduce(
            DataFrame.unionByName, map(self.spark.read.parquet, self._paths("rows"))
        )

    def run(
        self,
        typed_df: DataFrame,
        contract: Contract,
        step_size: int = 4,
        stop_after: int | None = None,
    ) -> list[int]:
        """Process pending releases in batches of `step_size`, oldest first, and return their release numbers.

        If `stop_after` is set, stop after that many releases. The next run resumes from there.
        """
        releases = collect_release_numbers(typed_df)
        completed = self.finished()
        pending = [
            release_no for release_no in releases if release_no not in completed
        ][:stop_after]
        for start in range(0, len(pending), step_size):
            self._step(typed_df, contract, releases, pending[start : start + step_size])
        return pending

    def _step(
        self,
        typed_df: DataFrame,
        contract: Contract,
        releases: Sequence[int],
        batch: Sequence[int],
    ) -> None:
        routed_df = route_rows(
            check_release(
                typed_df.filter(F.col(RELEASE_COLUMN).isin(*batch)),
                contract,
                [RELEASE_COLUMN],
            ),
            contract,
        )
        batch_with_previous = releases[
            max(releases.index(batch[0]) - 1, 0) : releases.index(batch[-1]) + 1
        ]
        ledger_df = build_consecutive_ledger(typed_df, contract, batch_with_previous)
        with self.new_version(releases=list(batch)) as version:
            jobs = {
                "rows": partial(
                    write_split,
                    routed_df,
                    f"{version.path}/rows",
                    within=[RELEASE_COLUMN],
                ),
                "differences": partial(
                    stage,
                    ledger_df.filter(~is_matched() | is_reopened(contract.compare)),
                    "ledger",
                ),
            }
            log_df = _build_log_entries(
                **run_concurrently(self.spark, jobs),
                contract=contract,
                first_release=releases[0],
            )
            log_df.write.parquet(f"{version.path}/log")

    def _paths(self, table: str) -> list[str]:
        return [escape_glob(f"{version.path}/{table}") for version in self.committed()]


def _build_log_entries(
    rows: DataFrame, differences: DataFrame, contract: Contract, first_release: int
) -> DataFrame:
    as_of = F.max(contract.as_of) if contract.as_of else F.lit(None)
    ambiguous_count = F.count_if(F.col("key_count") > 1).alias("ambiguous")
    validation_counts_df = rows.groupBy(RELEASE_COLUMN).agg(
        as_of.cast("date").alias("as_of"), *verdict_count_aggs(), ambiguous_count
    )
    comparison_counts_df = differences.groupBy(RELEASE_COLUMN).agg(
        F.count_if(is_removed()).alias("only_previous"),
        F.count_if(is_new()).alias("only_current"),
        F.count_if(is_reopened(contract.compare)).alias("reopened"),
    )
    revision_counts_df = count_revisions(differences, contract, [RELEASE_COLUMN])
    log_df = (
        validation_counts_df.join(comparison_counts_df, RELEASE_COLUMN, "left")
        .join(revision_counts_df, RELEASE_COLUMN, "left")
        .fillna(0)
    )
    log_df = log_df.withColumn(
        "matched", F.col("row_count") - F.col("only_current") - F.col("ambiguous")
    )
    comparison_exprs = (
        F.when(F.col(RELEASE_COLUMN) != first_release, F.col(name)).alias(name)
        for name in COMPARISON_COUNT_COLUMNS
    )
    return log_df.select(
        F.col(RELEASE_COLUMN).cast("int"),
        "as_of",
        *VALIDATION_COUNT_COLUMNS,
        *comparison_exprs,
    )
