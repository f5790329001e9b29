"""Aggregate row-level validation results by reporter, dimension or parent document."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import string_array_literal, total
from feedwarden.functions.text import join_labels_or_null
from feedwarden.operators.changes import is_reopened
from feedwarden.operators.matching import is_new, match_records
from feedwarden.operators.routing import add_row_status, verdict, verdict_count_aggs
from feedwarden.operators.rules import check_release, fails


def build_reporter_scorecard(
    previous_df: DataFrame, current_df: DataFrame, contract: Contract, reporter_col: str
) -> DataFrame:
    """Summarize verdicts, the most failed rule, and new and reopened rows by string column `reporter_col` (null as '')."""
    rules = contract.rules_of("error", "warning")
    status_df = add_row_status(check_release(current_df, contract), contract).fillna(
        {reporter_col: ""}
    )
    failure_counts = F.array(*(F.count_if(fails(rule)) for rule in rules)).alias(
        "_failures"
    )
    verdict_counts_df = status_df.groupBy(reporter_col).agg(
        *verdict_count_aggs(), failure_counts
    )
    max_failures = F.array_max("_failures")
    top_rule = F.get(
        string_array_literal(rule.id for rule in rules),
        (F.array_position("_failures", max_failures) - 1).cast("int"),
    )

    ledger_df = match_records(
        previous_df,
        current_df,
        contract.key,
        [reporter_col, *contract.compare.status_columns],
    )
    change_counts_df = ledger_df.groupBy(
        F.coalesce(f"current_{reporter_col}", F.lit("")).alias(reporter_col)
    ).agg(
        F.count_if(is_new()).alias("new_rows"),
        F.count_if(is_reopened(contract.compare)).alias("reopened"),
    )
    return (
        verdict_counts_df.join(change_counts_df, reporter_col, "left")
        .fillna(0, ["new_rows", "reopened"])
        .select(
            reporter_col,
            "row_count",
            "quarantined",
            "flagged",
            ((F.col("quarantined") + F.col("flagged")) / F.col("row_count")).alias(
                "problem_rate"
            ),
            F.when(max_failures > 0, top_rule).alias("top_rule"),
            "new_rows",
            "reopened",
        )
    )


def build_quality_rollup(
    checked_df: DataFrame,
    contract: Contract,
    dimensions: Mapping[str, str],
    amount_col: str,
) -> DataFrame:
    """Aggregate verdict counts and the quarantined amount for every combination of dimensions, plus a grand total.

    `dimensions` maps a short name to a column. `grain` concatenates the names of the grouped dimensions, which
    distinguishes a group with a null value from a subtotal.
    """
    grain = F.concat_ws(
        "_",
        *(F.when(F.grouping(column) == 0, name) for name, column in dimensions.items()),
    )
    cube_df = (
        add_row_status(checked_df, contract)
        .cube(*dimensions.values())
        .agg(
            F.when(grain == "", "total").otherwise(grain).alias("grain"),
            *verdict_count_aggs(),
            total(amount_col, where=F.col("has_error")).alias("quarantined_amount"),
        )
    )
    return cube_df.select("grain", *cube_df.drop("grain").columns)


def aggregate_document_verdicts(
    checked_df: DataFrame,
    contract: Contract,
    document_col: str,
    shared_cols: Sequence[str],
) -> DataFrame:
    """Roll up line-level verdicts to their parent document (such as an invoice).

    A document is `incomplete` if some but not all of its lines are quarantined. `conflicts` lists the `shared_cols`
    whose values differ between its lines.
    """
    conflicts = join_labels_or_null(
        {name: F.min(name) != F.max(name) for name in shared_cols}
    ).alias("conflicts")
    documents_df = (
        add_row_status(checked_df, contract)
        .groupBy(document_col)
        .agg(*verdict_count_aggs("line_count"), conflicts)
    )
    quarantined_count = F.col("quarantined")
    return documents_df.filter(F.isnotnull(document_col)).select(
        document_col,
        "line_count",
        "quarantined",
        "flagged",
        verdict(quarantined_count > 0, F.col("flagged") > 0).alias("verdict"),
        ((quarantined_count > 0) & (quarantined_count < F.col("line_count"))).alias(
            "incomplete"
        ),
        "conflicts",
    )
