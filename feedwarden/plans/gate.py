"""Quality gate for scheduled delivery runs, with exit codes for the scheduler."""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import share
from feedwarden.operators.layout import check_schema
from feedwarden.operators.routing import (
    QualityThresholds,
    route_rows,
    summarize_split_from_failures,
)
from feedwarden.operators.rules import (
    check_release,
    validate_rule_conditions,
    count_failures,
    compute_failure_rates,
)
from feedwarden.operators.skew import join_lookup
from feedwarden.plans.metrics import add_missing_columns
from feedwarden.plans.release import (
    NOTES,
    DeliveredFiles,
    ReleaseRejectedError,
    ValidationResult,
    validate_release,
)
from feedwarden.plans.split import write_split
from feedwarden.sources.files import NoFilesError, stored_names
from feedwarden.sources.tables import empty_table, write_table
from feedwarden.sources.versions import VersionedFolder
from feedwarden.sources.workspace import create_scratch_folder

BREACH_MESSAGE_TEMPLATE = "%.4f%% of the rows are %s, and the limit is %.4f%%"
OUTCOME_SCHEMA = """release_tag string, missing_required string, row_count bigint, quarantined bigint, flagged bigint,
    quarantine_breach boolean, flagged_breach boolean, exit_code int, breaches array<string>"""


class ExitCode(IntEnum):
    PASSED = 0
    REFUSED = 1
    STOPPED_AT_GATE = 2
    FAILED = 3


@dataclass(frozen=True)
class DeliveryOutcome:
    """The result of a delivery run. `breaches` maps each metric that exceeded its threshold to a message."""

    validation: ValidationResult | None = None
    refusal: ReleaseRejectedError | None = None
    breaches: dict[str, str] = field(default_factory=dict)

    @property
    def exit_code(self) -> ExitCode:
        if self.refusal:
            return ExitCode.REFUSED
        return ExitCode.STOPPED_AT_GATE if self.breaches else ExitCode.PASSED


def run_delivery(
    spark: SparkSession,
    contract: Contract,
    current: str,
    out: str,
    previous: str | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DeliveryOutcome:
    """Run `validate_release`, then check the result against the quality thresholds.

    Outputs are published first, so a delivery that fails the quality gate can still be inspected.
    """
    try:
        validation = validate_release(spark, contract, current, out, previous)
    except ReleaseRejectedError as error:
        return DeliveryOutcome(refusal=error)
    breaches = {
        metric: BREACH_MESSAGE_TEMPLATE % (100 * rate, metric, 100 * threshold)
        for metric, threshold in thresholds.by_metric().items()
        if threshold is not None
        and (rate := validation.split[metric] / max(validation.split["rows"], 1))
        > threshold
    }
    return DeliveryOutcome(validation, breaches=breaches)


def gate_inbox(
    spark: SparkSession,
    contract: Contract,
    pattern: str,
    out: str,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Validate and gate multiple deliveries in one pass, and return one `OUTCOME_SCHEMA` row per delivery.

    Each folder of matching files is a delivery with its own row IDs and key counts. The next version of `out` contains
    `rows/release_name=<folder>/destination=<table>` and `reports/release_name=<folder>` for each delivery that is not
    rejected; the `outcomes` table is written last. Malformed file content cannot fail the run or affect other deliveries.
    """
    validate_rule_conditions(spark, contract)
    try:
        files = DeliveredFiles(spark, contract, pattern)
    except NoFilesError:
        return empty_table(spark, OUTCOME_SCHEMA)
    with create_scratch_folder(spark, "inbox") as scratch_dir, VersionedFolder(
        spark, out
    ).new_version() as version:
        deliveries_df = write_table(
            _find_missing_columns(files.headers, contract), f"{scratch_dir}/deliveries"
        )
        accepted_df = deliveries_df.filter(F.size("missing_required") == 0)
        typed_df = files.ingest("current", f"{scratch_dir}/rows", per_folder=True).drop(
            *NOTES
        )
        typed_df = join_lookup(
            typed_df,
            accepted_df.select("_folder", "_delivery"),
            ["_folder"],
            row_bytes=512,
        )
        checked_df = check_release(
            add_missing_columns(typed_df, contract), contract, ["_folder"]
        )
        routed_df = (
            route_rows(checked_df, contract)
            .drop("_folder")
            .withColumnRenamed("_delivery", "release_name")
        )
        write_split(routed_df, f"{version.path}/rows", within=["release_name"])

        failures_df = write_table(
            count_failures(checked_df, contract, ["_folder"]), f"{scratch_dir}/failures"
        )
        rule_struct = F.struct(
            "rule_id", "severity", "description", "failed", "fail_rate", "first_row_id"
        )
        rates_by_folder = compute_failure_rates(
            failures_df, contract, ["_folder"]
        ).groupBy("_folder")
        counts_df = deliveries_df.join(
            summarize_split_from_failures(failures_df, contract, ["_folder"]),
            "_folder",
            "left",
        ).fillna(0)
        reports_df = counts_df.join(
            rates_by_folder.agg(
                F.array_sort(F.collect_list(rule_struct)).alias("rules")
            ),
            "_folder",
            "left",
        )
        reports_df = reports_df.withColumnsRenamed(
            {"_folder": "release_tag", "_delivery": "release_name"}
        )
        reports_df.filter(F.size("missing_required") == 0).write.partitionBy(
            "release_name"
        ).json(f"{version.path}/reports")
        return write_table(
            _build_outcomes(counts_df, thresholds), f"{version.path}/outcomes"
        )


def _find_missing_columns(headers_df: DataFrame, contract: Contract) -> DataFrame:
    """Return each `_folder` with a path-safe name and the required and optional columns missing from all its files."""
    missing_aggs = (
        F.array_sort(
            F.collect_list(F.when(F.col("status") == status, F.col("column_name")))
        ).alias(status)
        for status in ("missing_required", "missing_optional")
    )
    folders_df = (
        check_schema(headers_df, contract, ["folder"])
        .groupBy(F.col("folder").alias("_folder"))
        .agg(*missing_aggs)
    )
    return folders_df.withColumn("_delivery", stored_names(F.col("_folder")))


def _build_outcomes(counts_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    def format_breach(metric: str, threshold: float | None) -> Column:
        percent = 100 * share(F.col(metric), F.col("row_count"))
        message = F.format_string(
            BREACH_MESSAGE_TEMPLATE,
            percent,
            F.lit(metric),
            F.lit(100.0 * (threshold or 0)),
        )
        return F.when(thresholds.breached(metric), message)

    is_rejected = F.size("missing_required") > 0
    breaches = F.array_compact(
        F.array(*(format_breach(*item) for item in thresholds.by_metric().items()))
    )
    gate_exit_code = F.when(
        F.size(breaches) > 0, ExitCode.STOPPED_AT_GATE.value
    ).otherwise(ExitCode.PASSED.value)
    metric_columns = {
        name: F.col(name) for name in ("row_count", "quarantined", "flagged")
    }
    metric_columns |= {
        "quarantine_breach": thresholds.breached("quarantined"),
        "flagged_breach": thresholds.breached("flagged"),
    }
    return counts_df.select(
        F.col("_folder").alias("release_tag"),
        F.when(is_rejected, F.array_join("missing_required", ",")).alias(
            "missing_required"
        ),
        *(
            F.when(~is_rejected, col).alias(name)
            for name, col in metric_columns.items()
        ),
        F.when(is_rejected, ExitCode.REFUSED.value)
        .otherwise(gate_exit_code)
        .alias("exit_code"),
        breaches.alias("breaches"),
    )
