"""Route rows to the clean or quarantine table based on rule failures, and evaluate the release quality gate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract, Rule
from feedwarden.contracts.model import VALIDATION_RESULT_COLUMNS
from feedwarden.functions.measures import (
    any_of,
    unpivot_to_rows,
    share,
    string_array_literal,
    total,
)
from feedwarden.functions.text import split_labels
from feedwarden.operators.plan_hints import add_codegen_barrier, filter_without_pushdown
from feedwarden.operators.rules import apply_rules, failed_rules, fails, flag_name

CLEAN, QUARANTINE = "clean", "quarantine"


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed rates of quarantined and flagged rows. An unset threshold is never breached."""

    max_quarantine_rate: float | None = None
    max_flagged_rate: float | None = None

    def by_metric(self) -> dict[str, float | None]:
        return {
            "quarantined": self.max_quarantine_rate,
            "flagged": self.max_flagged_rate,
        }

    def breached(self, metric: str, row_count_col: str = "row_count") -> Column:
        """Return whether the count in column `metric`, as a fraction of all rows, strictly exceeds its threshold."""
        threshold = self.by_metric()[metric]
        return (
            F.lit(False)
            if threshold is None
            else share(F.col(metric), F.col(row_count_col)) > threshold
        )


def add_row_status(checked_df: DataFrame, contract: Contract) -> DataFrame:
    """Add validation status columns. `flagged` means clean but with a warning; info rules do not affect the status."""
    has_error, has_warning = (
        any_of(map(fails, contract.rules_of(severity)))
        for severity in ("error", "warning")
    )
    status_columns = {
        "has_error": has_error,
        "has_warning": has_warning,
        "destination": F.when(has_error, QUARANTINE).otherwise(CLEAN),
        "flagged": has_warning & ~has_error,
        "error_rules": F.when(has_error, failed_rules(contract, "error")),
        "warning_rules": F.when(has_warning, failed_rules(contract, "warning")),
    }
    return add_codegen_barrier(checked_df.withColumns(status_columns))


def verdict(has_error: Column, has_warning: Column) -> Column:
    return (
        F.when(has_error, "quarantined")
        .when(has_warning, "flagged")
        .otherwise("passed")
    )


def drop_pii(df: DataFrame, contract: Contract) -> DataFrame:
    return df.drop(*contract.personal_columns)


def route_rows(checked_df: DataFrame, contract: Contract) -> DataFrame:
    """Prepare rows for publishing: add the destination and failed rule IDs, and drop PII columns."""
    public_df = drop_pii(add_row_status(checked_df, contract), contract)
    return public_df.drop("has_error", "has_warning", *map(flag_name, contract.rules))


def reapply_rules(
    routed: DataFrame, contract: Contract, settled: Sequence[Rule]
) -> DataFrame:
    """Run `apply_rules` on previously routed rows, reusing the results of the `settled` error and warning rules."""

    def previously_failed(rule: Rule) -> Column:
        contains_rule = (
            F.array_contains(F.split(ids_col, ","), rule.id)
            for ids_col in ("error_rules", "warning_rules")
        )
        return any_of(contains_rule).eqNullSafe(True)

    with_flags_df = routed.withColumns(
        {flag_name(rule): previously_failed(rule) for rule in settled}
    )
    return apply_rules(
        with_flags_df, contract.without_rules(*(rule.id for rule in settled))
    )


def count_routed_failures(routed: DataFrame, contract: Contract) -> DataFrame:
    """Compute `count_failures` for routed rows, reusing recorded errors and warnings and evaluating only info rules."""
    info_contract = contract.without_rules(
        *(rule.id for rule in contract.rules_of("error", "warning"))
    )
    failed_rule_ids = F.concat_ws(
        ",", "error_rules", "warning_rules", failed_rules(info_contract)
    )
    failures_df = add_codegen_barrier(
        apply_rules(routed, info_contract).select(
            "row_id", failed_rule_ids.alias("_failed")
        )
    )
    return failures_df.groupBy("_failed").agg(
        F.count("*").alias("_rows"), F.min("row_id").alias("_first")
    )


def clean_rows(routed: DataFrame) -> DataFrame:
    """Return the clean table: rows without errors, including flagged rows."""
    return filter_without_pushdown(routed, F.col("destination") == CLEAN).select(
        *_data_columns(routed), "flagged", "warning_rules"
    )


def quarantine_rows(routed: DataFrame) -> DataFrame:
    """Return the quarantine table: rows with errors, with the failed rule IDs as the leading columns."""
    quarantined_df = filter_without_pushdown(routed, F.col("destination") == QUARANTINE)
    return quarantined_df.select("error_rules", "warning_rules", *_data_columns(routed))


def verdict_count_aggs(row_count_col: str = "row_count") -> list[Column]:
    """Return aggregate expressions for the total, quarantined and flagged counts of routed rows."""
    return [
        F.count("*").alias(row_count_col),
        F.count_if(F.col("destination") == QUARANTINE).alias("quarantined"),
        F.count_if("flagged").alias("flagged"),
    ]


def summarize_split(routed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return `(row_count, quarantined, flagged, clean)`. The clean count includes flagged rows."""
    counts_df = routed.groupBy(*within).agg(*verdict_count_aggs())
    return counts_df.withColumn("clean", F.col("row_count") - F.col("quarantined"))


def summarize_split_from_failures(
    failure_counts_df: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the `summarize_split` counts from the output of `count_failures` or `count_release_failures`."""
    has_error, has_warning = (
        F.arrays_overlap(
            split_labels(F.col("_failed")),
            string_array_literal(rule.id for rule in contract.rules_of(severity)),
        )
        for severity in ("error", "warning")
    )
    return failure_counts_df.groupBy(*within).agg(
        total("_rows").alias("row_count"),
        total("_rows", where=has_error).alias("quarantined"),
        total("_rows", where=has_warning & ~has_error).alias("flagged"),
        total("_rows", where=~has_error).alias("clean"),
    )


def evaluate_quality_gate(
    summary_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Check `summarize_split` output against the thresholds. Return one row per metric with its rate and breach flag."""
    row_count = F.col("row_count")
    metrics = (
        (
            metric,
            F.col(metric),
            row_count,
            F.col("clean"),
            share(F.col(metric), row_count),
            threshold,
            thresholds.breached(metric),
        )
        for metric, threshold in thresholds.by_metric().items()
    )
    schema = "metric string, n bigint, row_count bigint, clean bigint, rate double, threshold double, breached boolean"
    return summary_df.select(unpivot_to_rows(schema, metrics))


def _data_columns(routed: DataFrame) -> list[str]:
    key_columns = [
        name for name in ("snapshot_key", "key_count") if name in routed.columns
    ]
    return [
        name
        for name in routed.columns
        if name not in (*VALIDATION_RESULT_COLUMNS, *key_columns)
    ] + key_columns
