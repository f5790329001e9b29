"""The main job: validate a release's CSV files and publish a clean table, a quarantine table, metrics and a report.

Each release is parsed and cast once into a staging table. Publishing the rows, comparing the releases and counting
fixes then run concurrently, each reading only the columns it needs. The number of Spark jobs does not grow with the
number of rules, columns or files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.csv_text import clean_name
from feedwarden.operators.conform import FIXES_COLUMN, conform_with_fix_labels
from feedwarden.operators.drift import NULL_LABELS_COLUMN, add_null_labels
from feedwarden.operators.layout import missing_required
from feedwarden.operators.routing import (
    count_routed_failures,
    route_rows,
    summarize_split,
)
from feedwarden.operators.rules import (
    check_release,
    validate_rule_conditions,
    count_failures,
)
from feedwarden.plans import metrics
from feedwarden.plans.page import render_report_page
from feedwarden.plans.report import (
    Document,
    ReportMetrics,
    iter_json_chunks,
    quality_report,
)
from feedwarden.plans.split import PAGE_FILE, REPORT_FILE, SplitTables, write_split
from feedwarden.session import run_concurrently, wide_row_settings
from feedwarden.sources.csv_release import (
    BROKEN,
    POSITION_COLUMNS,
    RAGGED,
    CsvRelease,
    assign_row_ids,
)
from feedwarden.sources.files import UnreadableFiles
from feedwarden.sources.storage import Storage, escape_glob
from feedwarden.sources.tables import create_string_table, write_table
from feedwarden.sources.workspace import create_scratch_folder

# Diagnostic columns added to each row during ingestion and later aggregated into metrics.
NOTES = (RAGGED, BROKEN, FIXES_COLUMN, NULL_LABELS_COLUMN)

# A release source is either a glob pattern for CSV files or a raw DataFrame with a unique `row_id`.
Source = str | DataFrame


class ReleaseRejectedError(Exception):
    """Raised before any write if a release has no readable files or a required column is missing from all of them."""

    def __init__(self, reason: str, missing_columns: list[str] | None = None):
        super().__init__(reason)
        self.missing_required = missing_columns or []


@dataclass(frozen=True)
class ValidationResult:
    """The outputs that a validation run published to `folder`.

    `rows` reads back the clean and quarantine tables, distinguished by `destination`. `split` holds the total `rows`
    count and the `quarantined`, `flagged` and `clean` counts.
    """

    folder: str
    rows: DataFrame
    metrics: DataFrame
    split: Document

    @cached_property
    def report(self) -> Document:
        """The published report, loaded fully into driver memory. If its lists are too large, query `metrics` instead."""
        return json.loads(
            Storage(self.rows.sparkSession, self.folder).read_text(
                f"{self.folder}/{REPORT_FILE}"
            )
        )


def validate_release(
    spark: SparkSession,
    contract: Contract,
    current: Source,
    out: str,
    previous: Source | None = None,
) -> ValidationResult:
    """Validate the `current` release, compare it with the `previous` one, and publish under `out`.

    Outputs are committed atomically as the next version of `SplitTables(spark, out)`. An invalid contract raises
    `ContractError` before any data is read, and an unusable release raises `ReleaseRejectedError` before any write.
    """
    validate_rule_conditions(spark, contract)
    sources = {"current": current} | (
        {} if previous is None else {"previous": previous}
    )
    releases = run_concurrently(
        spark,
        {
            side: partial(_load_and_check_release, spark, contract, side, sources[side])
            for side in sources
        },
    )

    tables = SplitTables(spark, out)
    with create_scratch_folder(spark, "release") as scratch_dir, tables.new_version(
        contract_version=contract.version
    ) as version:
        run = _ValidationRun(spark, contract, scratch_dir, version.path)
        with wide_row_settings(spark):
            published_df = run.publish(releases)
            metrics_df = run.read_metrics()
        report_metrics = ReportMetrics(metrics_df)
        report = quality_report(report_metrics, contract)
        page = render_report_page(report, report_metrics)
        tables.storage.write_text(
            f"{version.path}/{REPORT_FILE}", chain(iter_json_chunks(report), "\n")
        )
        tables.storage.write_text(f"{version.path}/{PAGE_FILE}", page)
    return ValidationResult(
        version.path, published_df, metrics_df, report["current"]["split"]
    )


class DeliveredFiles:
    """A release backed by CSV files."""

    def __init__(self, spark: SparkSession, contract: Contract, pattern: str):
        self._contract = contract
        self._files = CsvRelease(
            spark, pattern, contract.spellings.separator, contract.spellings.multiline
        )
        self.headers = self._files.headers

    def ingest(
        self, side: str, path: str, per_folder: bool = False, compared: bool = False
    ) -> DataFrame:
        """Stage the typed rows at `path` and return them with `row_id` and the diagnostic columns in `NOTES`.

        `NULL_LABELS_COLUMN` is included only if `compared` is true.
        """
        raw_df = self._files.scan([field.header for field in self._contract.fields])
        staged_df = write_table(
            _conform_for_staging(
                raw_df, self._contract, side, POSITION_COLUMNS, compared
            ),
            path,
        )
        indexed_df = assign_row_ids(staged_df, self.headers, per_folder)
        return indexed_df.withColumnRenamed("_row_id", "row_id").drop(
            "_file_name", "_line_no"
        )


class _TableRelease:
    """A release backed by a raw DataFrame, reported as a single file."""

    def __init__(self, contract: Contract, raw_df: DataFrame):
        self._contract, self._raw = contract, raw_df
        header_line = ",".join(map(clean_name, raw_df.drop("row_id").columns))
        headers_df = create_string_table(
            raw_df.sparkSession, file_name=["table"], header_line=[header_line]
        )
        self.headers = headers_df.withColumn("size_bytes", F.lit(None))

    def ingest(self, side: str, path: str, compared: bool = False) -> DataFrame:
        raw_df = self._raw.withColumns(dict.fromkeys((RAGGED, BROKEN), F.lit(False)))
        return write_table(
            _conform_for_staging(raw_df, self._contract, side, ("row_id",), compared),
            path,
        )


def _conform_for_staging(
    raw_df: DataFrame,
    contract: Contract,
    side: str,
    ids: tuple[str, ...],
    compared: bool,
) -> DataFrame:
    typed_df = conform_with_fix_labels(raw_df, contract, keep=[*ids, RAGGED, BROKEN])
    labeled_df = add_null_labels(typed_df, contract) if compared else typed_df
    diagnostic_columns = [name for name in NOTES if name in labeled_df.columns]
    return labeled_df.select(
        *ids, *metrics.get_columns_to_store(contract, side), *diagnostic_columns
    )


def _load_and_check_release(
    spark: SparkSession, contract: Contract, side: str, source: Source
) -> DeliveredFiles | _TableRelease:
    try:
        release = (
            DeliveredFiles(spark, contract, source)
            if isinstance(source, str)
            else _TableRelease(contract, source)
        )
    except UnreadableFiles as error:
        raise ReleaseRejectedError(str(error)) from error
    missing_columns = missing_required(release.headers, contract)
    if missing_columns:
        raise ReleaseRejectedError(
            f"the {side} release lacks required columns: {', '.join(missing_columns)}",
            missing_columns,
        )
    return release


@dataclass(frozen=True)
class _ValidationRun:
    """A single validation run, which stages intermediate tables in `scratch` and writes its outputs to `folder`."""

    spark: SparkSession
    contract: Contract
    scratch: str
    folder: str

    def publish(
        self, releases: Mapping[str, DeliveredFiles | _TableRelease]
    ) -> DataFrame:
        """Write the clean and quarantine tables and all metrics, and return the published rows."""
        ingest_jobs = {
            side: partial(
                release.ingest,
                side,
                f"{self.scratch}/{side}",
                compared="previous" in releases,
            )
            for side, release in releases.items()
        }
        typed_dfs = run_concurrently(self.spark, ingest_jobs)
        jobs = {"rows": partial(self.publish_rows, typed_dfs["current"])}
        if "previous" in typed_dfs:
            jobs["comparison"] = partial(
                self.compare, typed_dfs["previous"], typed_dfs["current"]
            )
        jobs |= {
            side: partial(self.describe, side, releases[side].headers, typed_dfs[side])
            for side in typed_dfs
        }
        return run_concurrently(self.spark, jobs)["rows"]

    def publish_rows(self, current: DataFrame) -> DataFrame:
        contract = self.contract
        checked_df = check_release(
            metrics.add_missing_columns(current.drop(*NOTES), contract), contract
        )
        published_df = write_split(
            route_rows(checked_df, contract), f"{self.folder}/rows"
        )
        # Counting failures from the published rows avoids rejoining the key counts and re-evaluating most rules.
        pii_rules = contract.rules_reading(*contract.personal_columns)
        evaluated_df, count_fn = (
            (checked_df, count_failures)
            if pii_rules
            else (published_df, count_routed_failures)
        )
        self._write(
            rules=lambda: metrics.compute_rule_metrics(
                count_fn(evaluated_df, contract), evaluated_df, contract
            ),
            split=lambda: metrics.compute_split_metrics(summarize_split(published_df)),
        )
        return published_df

    def compare(self, previous: DataFrame, current: DataFrame) -> None:
        contract = self.contract
        differences = write_table(
            metrics.diff_releases(previous, current, contract),
            f"{self.scratch}/differing",
        )
        self._write(
            changes=lambda: metrics.compute_change_metrics(
                differences, contract, current.count()
            ),
            revisions=partial(metrics.revision_metrics, differences, contract),
            null_rates=partial(metrics.null_rate_metrics, previous, current, contract),
        )

    def describe(self, side: str, headers_df: DataFrame, typed_df: DataFrame) -> None:
        file_metrics_df = metrics.compute_file_metrics(
            headers_df, self.contract, side
        ).union(metrics.compute_ragged_line_metrics(typed_df, side))
        self._write(
            **{
                side: lambda: file_metrics_df.union(
                    metrics.compute_value_metrics(typed_df, self.contract, side)
                )
            }
        )

    def read_metrics(self) -> DataFrame:
        reader = self.spark.read.schema(metrics.METRIC_SCHEMA)
        return reader.json(escape_glob(f"{self.folder}/metrics"), mode="FAILFAST").drop(
            "part"
        )

    def _write(self, **metric_builders: Callable[[], DataFrame]) -> None:
        def write_partition(name: str) -> None:
            metric_builders[name]().write.json(
                f"{self.folder}/metrics/part={name}", ignoreNullFields=False
            )

        run_concurrently(
            self.spark,
            {name: partial(write_partition, name) for name in metric_builders},
        )
