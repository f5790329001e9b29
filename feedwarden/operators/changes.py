"""Change detection for records present in both releases, based on the ledger produced by `match_records`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Comparison
from feedwarden.functions.measures import any_of, unpivot_to_rows
from feedwarden.functions.text import format_value
from feedwarden.operators.matching import (
    SIDES,
    is_matched,
    match_count_aggs,
    get_side_columns,
)
from feedwarden.operators.ordering import add_row_numbers
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.sources.workspace import stage

MAX_REPORTED_TRANSITIONS = 8


def has_changes(*columns: str) -> Column:
    """Return whether a pair is matched and differs in any of the given columns, using null-safe comparison."""
    return is_matched() & any_of(
        ~F.equal_null(f"previous_{name}", f"current_{name}") for name in columns
    )


def is_reopen_transition(
    previous_status: Column, current_status: Column, comparison: Comparison
) -> Column:
    """Return whether a status changed from resolved back to active. The result is never null."""
    return F.coalesce(
        previous_status.isin(*comparison.resolved)
        & current_status.isin(*comparison.reopened),
        F.lit(False),
    )


def is_reopened(comparison: Comparison) -> Column:
    if not comparison.tracks_reopening:
        return F.lit(False)
    previous_status, current_status = (
        F.col(f"{side}_{comparison.status_field}") for side in SIDES
    )
    return is_matched() & is_reopen_transition(
        previous_status, current_status, comparison
    )


def changed_fields(ledger: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `(field_name, n)`: the number of matched pairs that differ in each field, including zero counts."""
    counts = ledger.agg(
        F.count("*"), *(F.count_if(has_changes(name)).alias(name) for name in fields)
    )
    return counts.select(
        unpivot_to_rows(
            "field_name string, n bigint", ((name, F.col(name)) for name in fields)
        )
    )


def field_change_log(ledger: DataFrame, comparison: Comparison) -> DataFrame:
    """Return one row per matched pair and changed tracked field, with the old and new values as strings."""

    def build_change_row(name: str) -> tuple:
        data_type = ledger.schema[f"current_{name}"].dataType
        old_value, new_value = (
            format_value(F.col(f"{side}_{name}"), data_type) for side in SIDES
        )
        return (
            name,
            old_value,
            new_value,
            name in comparison.expected_changes,
            has_changes(name),
        )

    schema = "field_name string, old_value string, new_value string, expected boolean, changed boolean"
    changed_pairs = filter_without_pushdown(
        ledger, has_changes(*comparison.tracked_fields)
    )
    unpivoted = changed_pairs.select(
        "previous_row_id",
        "current_row_id",
        unpivot_to_rows(schema, map(build_change_row, comparison.tracked_fields)),
    )
    return unpivoted.filter("changed").drop("changed")


def status_transitions(ledger: DataFrame, status_field: str) -> DataFrame:
    """Count status changes in matched pairs as `(previous_status, current_status, n)`. Null is a distinct status."""
    status_columns = (
        F.col(f"{side}_{status_field}").alias(f"{side}_status") for side in SIDES
    )
    return (
        ledger.filter(has_changes(status_field))
        .groupBy(*status_columns)
        .agg(F.count("*").alias("n"))
    )


def changes_by_status(ledger: DataFrame, field: str, status_field: str) -> DataFrame:
    """Return `(status_now, n)`: the number of matched pairs where `field` changed, grouped by current status."""
    current_status = F.col(f"current_{status_field}").alias("status_now")
    return (
        ledger.filter(has_changes(field))
        .groupBy(current_status)
        .agg(F.count("*").alias("n"))
    )


def rank_by_count(counts: DataFrame) -> DataFrame:
    """Add a row number column `place`, ordering by `n` descending and breaking ties on the other columns."""
    counts = stage(counts, "counts")
    ranked = add_row_numbers(
        counts, _count_desc_ordering(counts), "place", row_count=counts.count()
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def top_transitions(
    transitions: DataFrame, k: int = MAX_REPORTED_TRANSITIONS
) -> DataFrame:
    """Return the `k` most common status transitions."""
    return transitions.orderBy(*_count_desc_ordering(transitions)).limit(k)


def resolved_reopened(ledger: DataFrame, comparison: Comparison) -> DataFrame:
    """Return the count `n` of matched records that changed from a resolved status back to an active one."""
    return ledger.agg(F.count_if(is_reopened(comparison)).alias("n"))


def reopened_records(
    ledger: DataFrame, comparison: Comparison, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the reopened pairs with their previous resolution date and the given columns from the current row."""
    previous_status = F.col(f"previous_{comparison.status_field}")
    dates = (
        F.when(previous_status == status, F.col(f"previous_{name}"))
        for status, name in comparison.resolved_dates.items()
    )
    return ledger.filter(is_reopened(comparison)).select(
        "previous_row_id",
        "current_row_id",
        *(
            F.col(f"{side}_{comparison.status_field}").alias(f"{side}_status")
            for side in SIDES
        ),
        F.coalesce(*dates, F.lit(None).cast("date")).alias("resolved_on"),
        *get_side_columns(ledger, "current", columns),
    )


def count_overlap_by(
    ledger: DataFrame, key_column: str, tracked_fields: Sequence[str]
) -> DataFrame:
    """Return match counts per non-null value of `key_column`, with the number of changed pairs in `edited`."""
    edited_count = F.count_if(has_changes(*tracked_fields)).alias("edited")
    counts = (
        ledger.groupBy(key_column)
        .agg(*match_count_aggs(), edited_count)
        .filter(F.isnotnull(key_column))
        .drop("row_change")
    )
    return counts.withColumn(
        "in_both", (F.col("rows_previous") > 0) & (F.col("rows_current") > 0)
    )


def _count_desc_ordering(counts: DataFrame) -> list[Column]:
    return [
        F.desc("n"),
        *(F.asc_nulls_last(name) for name in counts.columns if name != "n"),
    ]
