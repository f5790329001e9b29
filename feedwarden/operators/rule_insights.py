"""Analyze rule failures: co-occurrence, trends, regressions and the impact of contract changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import total
from feedwarden.functions.text import split_labels
from feedwarden.operators.matching import (
    SIDES,
    union_releases,
    is_matched,
    match_records,
    is_side,
)
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.operators.routing import add_row_status, verdict
from feedwarden.operators.rules import (
    apply_rules,
    check_release,
    failed_rules,
    compute_failure_rates,
    count_release_failures,
)
from feedwarden.sources.tables import create_string_table
from feedwarden.sources.workspace import stage


def count_failure_patterns(checked_df: DataFrame, contract: Contract) -> DataFrame:
    """Return `(failed_rules, verdict, n)` for each observed combination of failed rules; '' means no failures."""
    pattern = F.coalesce(failed_rules(contract), F.lit("")).alias("failed_rules")
    row_verdict = verdict(F.col("has_error"), F.col("has_warning")).alias("verdict")
    return (
        add_row_status(checked_df, contract)
        .groupBy(pattern, row_verdict)
        .agg(F.count("*").alias("n"))
    )


def compute_rule_cooccurrence(typed_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the shared failure count and Jaccard similarity (`overlap`) for each pair of rules that fail together.

    Pairs are generated from the aggregated failure combinations rather than from individual rows.
    """
    exploded_rule_id = F.explode(split_labels(F.col("_failed")))
    pairs_df = (
        count_release_failures(typed_df, contract)
        .withColumn("rule_a", exploded_rule_id)
        .withColumn("rule_b", exploded_rule_id)
    )
    pair_counts_df = pairs_df.groupBy("rule_a", "rule_b").agg(
        F.sum("_rows").alias("n_both")
    )
    # A rule's largest pair count is its self-pair, which equals its total failure count.
    rule_totals = {
        f"n_{side}": F.max("n_both").over(Window.partitionBy(f"rule_{side}"))
        for side in "ab"
    }
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return (
        pair_counts_df.withColumns(rule_totals)
        .filter(F.col("rule_a") < F.col("rule_b"))
        .withColumn("overlap", jaccard)
    )


def compute_rule_trend(
    typed_df: DataFrame, contract: Contract, release_col: str
) -> DataFrame:
    """Return each rule's failure rate per release, with the previous release's rate and a `new_high` flag."""
    rates_df = compute_failure_rates(
        count_release_failures(typed_df, contract, [release_col]),
        contract,
        [release_col],
    )
    rule_window = Window.partitionBy("rule_id").orderBy(release_col)
    max_prior_rate = F.max("fail_rate").over(
        rule_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return rates_df.select(
        release_col,
        "rule_id",
        "failed",
        "row_count",
        "fail_rate",
        F.lag("fail_rate").over(rule_window).alias("earlier_rate"),
        F.coalesce(F.col("fail_rate") > max_prior_rate, F.lit(False)).alias("new_high"),
    )


def count_rule_regressions(
    previous_df: DataFrame, current_df: DataFrame, contract: Contract
) -> DataFrame:
    """Count each rule's new, fixed and persistent failures in matched records, and its failures in unmatched rows."""
    combined_df = union_releases(
        previous_df, current_df, ["row_id", *contract.checked_columns]
    )
    combined_df = check_release(combined_df, contract, ["release_name"])
    staged_df = stage(
        combined_df.select(
            "release_name",
            "row_id",
            *contract.key,
            failed_rules(contract).alias("_ids"),
        ),
        "failed",
    )
    ledger_df = match_records(
        *(staged_df.filter(is_side(side)) for side in SIDES), contract.key, ["_ids"]
    )

    previous_ids, current_ids = (split_labels(F.col(f"{side}__ids")) for side in SIDES)
    pair_counts_df = (
        ledger_df.filter(is_matched()).groupBy("previous__ids", "current__ids").count()
    )
    was_failing, is_failing = (
        F.array_contains(ids, F.col("rule_id")) for ids in (previous_ids, current_ids)
    )
    matched_df = (
        pair_counts_df.withColumn(
            "rule_id", F.explode(F.array_union(previous_ids, current_ids))
        )
        .groupBy("rule_id")
        .agg(
            total("count", where=~was_failing).alias("newly_failing"),
            total("count", where=~is_failing).alias("mended"),
            total("count", where=was_failing & is_failing).alias("still_failing"),
        )
    )
    failures_df = (
        staged_df.groupBy("release_name", "_ids")
        .count()
        .withColumn("rule_id", F.explode(split_labels(F.col("_ids"))))
    )
    totals_df = failures_df.groupBy("rule_id").agg(
        *(total("count", where=is_side(side)).alias(side) for side in SIDES)
    )

    all_rules_df = create_string_table(
        staged_df.sparkSession, rule_id=[rule.id for rule in contract.rules]
    )
    return (
        all_rules_df.join(matched_df, "rule_id", "left")
        .join(totals_df, "rule_id", "left")
        .fillna(0)
        .select(
            *matched_df.columns,
            (F.col("previous") - F.col("mended") - F.col("still_failing")).alias(
                "unmatched_previous"
            ),
            (F.col("current") - F.col("newly_failing") - F.col("still_failing")).alias(
                "unmatched_current"
            ),
        )
    )


def compute_contract_change_impact(
    typed_df: DataFrame, old: Contract, new: Contract
) -> DataFrame:
    """Return rows whose failed error and warning rules differ between two contracts with the same parsing and key."""
    if (list(old.fields), list(old.key), old.spellings) != (
        list(new.fields),
        list(new.key),
        new.spellings,
    ):
        raise ValueError(
            "the two contracts must have the same columns, spellings and key"
        )

    def build_result_columns(contract: Contract, prefix: str) -> dict[str, Column]:
        return {
            f"{prefix}_verdict": verdict(F.col("has_error"), F.col("has_warning")),
            f"{prefix}_rules": failed_rules(contract, "error", "warning"),
        }

    old_results_df = add_row_status(check_release(typed_df, old), old).withColumns(
        build_result_columns(old, "old")
    )
    all_results_df = add_row_status(apply_rules(old_results_df, new), new).withColumns(
        build_result_columns(new, "new")
    )
    comparison_df = all_results_df.select(
        "row_id", "old_verdict", "new_verdict", "old_rules", "new_rules"
    )
    return filter_without_pushdown(
        comparison_df, ~F.equal_null("old_rules", "new_rules")
    )
