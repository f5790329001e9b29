"""Readers for the raw and typed tables of a data folder. See the README for table descriptions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import FEEDS, LOANS, Contract
from feedwarden.operators.conform import conform
from feedwarden.operators.history import RELEASE_COLUMN
from feedwarden.operators.matching import SIDES, match_records, union_with_label
from feedwarden.operators.routing import QualityThresholds
from feedwarden.operators.rules import check_release, count_release_failures
from feedwarden.session import run_concurrently
from feedwarden.sources.archive import LandingFolder, land_files
from feedwarden.sources.tables import read_table
from feedwarden.sources.workspace import create_scratch_folder

# Maximum rates of quarantined and flagged rows for a release of either feed to be accepted.
LIMITS = QualityThresholds(max_quarantine_rate=0.001, max_flagged_rate=0.05)

# Release tags of each feed's previous and current full delivery.
FULL_DELIVERIES = {"loans": ("2026q1", "2026q2"), "retail": ("2024", "2025")}

# The typed columns to select; None selects all columns.
Columns = Collection[str] | None


def table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    return read_table(spark, folder, name, schema)


def _read_raw_table(
    spark: SparkSession, folder: str, name: str, contract: Contract, ids: str
) -> DataFrame:
    """Read a raw table with an explicit schema built from its contract, avoiding a schema inference job."""
    fields_ddl = ", ".join(f"{field.header} string" for field in contract.fields)
    return table(spark, folder, name, f"{ids}, {fields_ddl}")


def read_raw(
    spark: SparkSession, folder: str, feed: str, side: str = "current"
) -> DataFrame:
    return _read_raw_table(
        spark, folder, f"{feed}_{side}", FEEDS[feed], "row_id bigint"
    )


def read_raw_pair(spark: SparkSession, folder: str, feed: str) -> list[DataFrame]:
    return [read_raw(spark, folder, feed, side) for side in SIDES]


def read_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    return _read_raw_table(
        spark, folder, "loan_history", LOANS, f"row_id bigint, {RELEASE_COLUMN} int"
    )


def typed(
    spark: SparkSession,
    folder: str,
    feed: str,
    side: str = "current",
    only: Columns = None,
) -> DataFrame:
    return conform(read_raw(spark, folder, feed, side), FEEDS[feed], only=only)


def read_typed_pair(
    spark: SparkSession, folder: str, feed: str, only: Columns = None
) -> list[DataFrame]:
    return [typed(spark, folder, feed, side, only) for side in SIDES]


def read_typed_history(
    spark: SparkSession, folder: str, only: Columns = None
) -> DataFrame:
    return conform(
        read_raw_history(spark, folder), LOANS, ["row_id", RELEASE_COLUMN], only
    )


def checked(
    spark: SparkSession, folder: str, feed: str, also: Sequence[str] = ()
) -> DataFrame:
    """Apply the validation rules to the current release, reading only the required columns and those in `also`."""
    contract = FEEDS[feed]
    return check_release(
        typed(spark, folder, feed, only=[*contract.checked_columns, *also]), contract
    )


def count_current_failures(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Count the rows of the current release for each combination of failed rules."""
    contract = FEEDS[feed]
    return count_release_failures(
        typed(spark, folder, feed, only=contract.checked_columns), contract
    )


def ledger(
    spark: SparkSession, folder: str, feed: str, carry: Sequence[str] = ()
) -> DataFrame:
    key = FEEDS[feed].key
    return match_records(
        *read_typed_pair(spark, folder, feed, [*key, *carry]), key, carry
    )


def read_archive(
    spark: SparkSession, folder: str, feed: str | None = None, tags: Sequence[str] = ()
) -> DataFrame:
    """Read the archived files, optionally filtered by feed and release tags."""
    files = table(spark, folder, "feed_files")
    if feed is not None:
        files = files.filter(F.col("feed") == feed)
    return files.filter(F.col("release_tag").isin(*tags)) if tags else files


@contextmanager
def landed(files: DataFrame) -> Iterator[LandingFolder]:
    """Extract archived files to a shared landing folder. They contain PII and are deleted when the context exits."""
    with create_scratch_folder(files.sparkSession, "landing") as folder:
        yield land_files(files, folder)


def union_feeds(
    spark: SparkSession, build: Callable[[str, Contract], DataFrame]
) -> DataFrame:
    """Run `build` concurrently for all feeds and union the results, adding a leading `feed` column."""
    tasks = {feed: partial(build, feed, contract) for feed, contract in FEEDS.items()}
    return union_with_label("feed", run_concurrently(spark, tasks))
