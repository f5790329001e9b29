"""Release metrics in a single long format, so they can all be stored and queried together.

A metric is `(section, subject, metric, amount, detail)`, where `detail` is text such as a date or an example. Metrics
never contain NaN or values from PII columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.csv_text import header_style
from feedwarden.functions.measures import unpivot_to_rows
from feedwarden.functions.text import format_value
from feedwarden.operators import changes
from feedwarden.operators.conform import FIXES_COLUMN, sum_fixes
from feedwarden.operators.drift import (
    NULL_LABELS_COLUMN,
    add_null_labels,
    null_rate_drift,
)
from feedwarden.operators.layout import layout_findings, summarize_releases
from feedwarden.operators.matching import (
    SIDES,
    is_matched,
    match_records,
    match_count_aggs,
    new_by_group,
)
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.operators.revisions import probable_revisions, summarize_revisions
from feedwarden.operators.routing import summarize_split_from_failures
from feedwarden.operators.rules import (
    check_release,
    count_failures,
    compute_failure_rates,
    add_rule_examples,
)
from feedwarden.session import run_concurrently
from feedwarden.sources.csv_release import BROKEN, RAGGED
from feedwarden.sources.tables import empty_table
from feedwarden.sources.workspace import StagingArea, stage

METRIC_SCHEMA = (
    "section string, subject string, metric string, amount double, detail string"
)


def is_unbounded_metric() -> Column:
    """Return a predicate for metrics whose row count depends on the data rather than on the contract."""
    section = F.col("section")
    is_list_section = section.isin(
        "files_previous",
        "files_current",
        "transition",
        "new_by_group",
        "changes_by_status",
    )
    return is_list_section | (
        section.startswith("layout_") & (F.col("subject") == "unexpected")
    )


def compute_quality_metrics(
    previous: DataFrame, current: DataFrame, contract: Contract
) -> DataFrame:
    """Compute all metrics for two `conform_with_fix_labels` outputs, staging each temporarily so it is cast only once."""
    spark = current.sparkSession
    with StagingArea(spark, "metrics") as staging:
        staging_jobs = {
            side: partial(
                staging.stage,
                labeled_df.select(
                    "row_id",
                    *get_columns_to_store(contract, side),
                    FIXES_COLUMN,
                    NULL_LABELS_COLUMN,
                ),
            )
            for side, labeled_df in zip(
                SIDES,
                (
                    add_null_labels(previous, contract),
                    add_null_labels(current, contract),
                ),
            )
        }
        previous, current = run_concurrently(spark, staging_jobs).values()
        checked_df = check_release(add_missing_columns(current, contract), contract)
        failures_df = staging.stage(count_failures(checked_df, contract))
        differences = staging.stage(diff_releases(previous, current, contract))
        metric_dfs = [
            compute_value_metrics(previous, contract, "previous"),
            compute_value_metrics(current, contract, "current"),
            compute_rule_metrics(failures_df, checked_df, contract),
            compute_split_metrics(summarize_split_from_failures(failures_df, contract)),
            null_rate_metrics(previous, current, contract),
            compute_change_metrics(differences, contract, current.count()),
            revision_metrics(differences, contract),
        ]
        return stage(reduce(DataFrame.union, metric_dfs), "metrics")


def get_columns_to_store(contract: Contract, side: str) -> list[str]:
    """Return the columns to stage, omitting PII that no rule reads and previous-release columns that are not compared."""
    if side == "current":
        return [
            field.name
            for field in contract.fields
            if not field.pii or contract.rules_reading(field.name)
        ]
    compared_columns = {*contract.key, *contract.compare.columns, contract.as_of}
    return [name for name in contract.public_columns if name in compared_columns]


def add_missing_columns(df: DataFrame, contract: Contract) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None) for name in contract.columns if name not in df.columns}
    )


def compute_file_metrics(
    headers_df: DataFrame, contract: Contract, side: str
) -> DataFrame:
    """Return each file's size and header style, plus file counts by style, unexpected header and missing column."""
    size_metric = (
        f"files_{side}",
        F.col("file_name"),
        "bytes",
        F.col("size_bytes"),
        header_style(F.col("header_line")),
    )
    layout_metric = (f"layout_{side}", F.col("item"), F.col("detail"), F.col("files"))
    return _metrics(headers_df, [size_metric]).union(
        _metrics(layout_findings(headers_df, contract), [layout_metric])
    )


def compute_ragged_line_metrics(lines_df: DataFrame, side: str) -> DataFrame:
    counts_df = lines_df.agg(
        F.count_if(RAGGED).alias("ragged_lines"),
        F.count_if(BROKEN).alias("broken_records"),
    )
    return _metrics(
        counts_df, ((name, "all", side, F.col(name)) for name in counts_df.columns)
    )


def compute_value_metrics(
    labeled_df: DataFrame, contract: Contract, side: str
) -> DataFrame:
    """Return a release's row count, as-of date and counts of the fixes applied to its values."""
    summary_metrics = [
        ("rows", "all", side, F.col("row_count")),
        ("as_of", "all", side, None, F.col("as_of")),
    ]
    fix_metric = (f"fixes_{side}", F.col("column_name"), F.col("kind"), F.col("n"))
    return _metrics(summarize_releases(labeled_df, contract), summary_metrics).union(
        _metrics(sum_fixes(labeled_df), [fix_metric])
    )


def compute_rule_metrics(
    failures_df: DataFrame, checked_df: DataFrame, contract: Contract
) -> DataFrame:
    rule_id = F.col("rule_id")
    failure_metrics = [
        ("rule", rule_id, name, F.col(name)) for name in ("failed", "fail_rate")
    ]
    example_metric = (
        "example",
        rule_id,
        "row_id",
        F.col("first_row_id"),
        F.col("example"),
    )
    return _metrics(
        add_rule_examples(
            compute_failure_rates(failures_df, contract), checked_df, contract
        ),
        [*failure_metrics, example_metric],
    )


def compute_split_metrics(summary_df: DataFrame) -> DataFrame:
    metric_specs = (
        ("split", "all", name, F.col(name))
        for name in ("quarantined", "flagged", "clean")
    )
    return _metrics(summary_df, metric_specs)


def null_rate_metrics(
    previous: DataFrame, current: DataFrame, contract: Contract
) -> DataFrame:
    columns = {
        "previous": "null_previous",
        "current": "null_current",
        "change": "rate_change",
    }
    metric_specs = (
        ("null_rate", F.col("column_name"), metric, F.col(name))
        for metric, name in columns.items()
    )
    return _metrics(null_rate_drift(previous, current, contract), metric_specs)


def diff_releases(
    previous: DataFrame, current: DataFrame, contract: Contract
) -> DataFrame:
    """Match records across two releases and drop the unchanged pairs, which are usually the vast majority."""
    compared_columns = contract.compare.columns
    matches_df = match_records(previous, current, contract.key, compared_columns)
    return filter_without_pushdown(
        matches_df, ~is_matched() | changes.has_changes(*compared_columns)
    )


def compute_change_metrics(
    differences: DataFrame, contract: Contract, current_row_count: int
) -> DataFrame:
    """Compute the comparison metrics configured in the contract from the materialized output of `diff_releases`."""
    compare = contract.compare
    metric_dfs = [_compute_matching_metrics(differences, contract, current_row_count)]
    if compare.group_field:
        groups_df = _cast_groups_to_string(
            new_by_group(differences, compare.group_field)
        )
        metric_dfs.append(
            _metrics(
                groups_df,
                [("new_by_group", F.col(compare.group_field), "n", F.col("n"))],
            )
        )
    if compare.status_field:
        transitions_df = _cast_groups_to_string(
            changes.status_transitions(differences, compare.status_field)
        )
        metric_dfs.append(
            _metrics(
                transitions_df, [("transition", *map(F.col, transitions_df.columns))]
            )
        )
    if compare.status_field and compare.breakdown_field:
        statuses_df = _cast_groups_to_string(
            changes.changes_by_status(
                differences, compare.breakdown_field, compare.status_field
            )
        )
        metric_dfs.append(
            _metrics(
                statuses_df,
                [("changes_by_status", F.col("status_now"), "n", F.col("n"))],
            )
        )
    return reduce(DataFrame.union, metric_dfs)


def revision_metrics(differences: DataFrame, contract: Contract) -> DataFrame:
    if not contract.revisable_key:
        return empty_table(differences.sparkSession, METRIC_SCHEMA)
    summary_df = summarize_revisions(
        probable_revisions(differences, contract), contract
    )
    metric_specs = [
        ("revisions", "all", "n", F.col("records")),
        ("revised", F.col("field_name"), "n", F.col("n")),
    ]
    return _metrics(summary_df, metric_specs).distinct()


def _compute_matching_metrics(
    differences: DataFrame, contract: Contract, current_row_count: int
) -> DataFrame:
    tracked_columns = contract.compare.tracked_fields
    counts_df = differences.agg(
        *match_count_aggs(),
        F.count_if(changes.is_reopened(contract.compare)).alias("reopened"),
        *(
            F.count_if(changes.has_changes(name)).alias(f"changed_{name}")
            for name in tracked_columns
        ),
    )
    unmatched_columns = (
        "only_previous",
        "only_current",
        "ambiguous_previous",
        "ambiguous_current",
    )
    metric_specs = [
        ("rows", "all", "change", F.col("row_change")),
        (
            "matching",
            "all",
            "matched",
            current_row_count - F.col("only_current") - F.col("ambiguous_current"),
        ),
        *(("matching", "all", name, F.col(name)) for name in unmatched_columns),
        *(("changed", name, "n", F.col(f"changed_{name}")) for name in tracked_columns),
    ]
    if contract.compare.tracks_reopening:
        metric_specs.append(("reopened", "all", "n", F.col("reopened")))
    return _metrics(counts_df, metric_specs)


def _cast_groups_to_string(counts_df: DataFrame) -> DataFrame:
    """Format the grouping columns of a counts table as strings, replacing nulls with ''."""
    group_fields = [field for field in counts_df.schema if field.name != "n"]
    return counts_df.withColumns(
        {
            field.name: format_value(F.col(field.name), field.dataType)
            for field in group_fields
        }
    ).fillna("")


def _metrics(df: DataFrame, metric_specs: Iterable[Sequence[Any]]) -> DataFrame:
    """Unpivot each input row into one metric row per spec. `detail` is null if a spec omits it."""
    return df.select(
        unpivot_to_rows(METRIC_SCHEMA, ([*spec, None][:5] for spec in metric_specs))
    )
