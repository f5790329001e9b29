"""Detection of new records that are probably removed records with a revised key field. They are reported, never merged.

A removed row is a *candidate* for a new row if both have the same loose key; nulls never match. Thousands of rows may
share a loose key, so pairs are never materialized. Instead, the removed rows are aggregated into one summary per loose
key, which is enough to determine whether a value differs from that of any candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import any_of, unpivot_to_rows, total
from feedwarden.operators.matching import is_new, is_removed, get_side_columns
from feedwarden.operators.skew import attach_facts, aggregate_groups
from feedwarden.sources.workspace import stage


def has_loose_key(contract: Contract) -> Column:
    """Check that every loose key field is non-null. Always false if the contract has no loose key."""
    return (
        ~any_of(map(F.isnull, contract.loose_key))
        if contract.loose_key
        else F.lit(False)
    )


def probable_revisions(match_df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per new record with candidates; `changed_<field>` flags a difference from at least one of them."""
    if not contract.revisable_key:
        raise ValueError(
            "probable revisions need a loose key that is a proper part of the key"
        )
    unmatched_df = _stage_unmatched_rows(
        match_df.filter(has_loose_key(contract)), contract.key
    )
    aggs = [
        F.count_if(is_removed()).alias("candidates"),
        F.min(_value_if_removed("row_id")).alias("_first"),
    ]
    for name in contract.revisable_key:
        value = _value_if_removed(name)
        stats = F.struct(
            F.count(value).alias("filled"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        aggs.append(stats.alias(f"_spread_{name}"))
    aggs.append(F.bool_or(is_new()).alias("_wanted"))
    candidate_stats_df = aggregate_groups(
        unmatched_df,
        contract.loose_key,
        aggs,
        (F.col("candidates") > 0) & F.col("_wanted"),
    )
    return attach_facts(
        unmatched_df.filter(is_new()), candidate_stats_df, contract.loose_key, "inner"
    ).select(
        "row_id",
        "candidates",
        F.col("_first").alias("first_candidate_row_id"),
        *(
            _differs_from_any_candidate(name).alias(f"changed_{name}")
            for name in contract.revisable_key
        ),
    )


def summarize_revisions(revisions_df: DataFrame, contract: Contract) -> DataFrame:
    """For each revisable key field, count all probable revisions (`records`) and those that changed the field (`n`)."""
    fields = contract.revisable_key
    counts_df = revisions_df.agg(
        F.count("*").alias("_all"),
        *(F.count_if(f"changed_{name}").alias(name) for name in fields),
    )
    rows = ((name, F.col("_all"), F.col(name)) for name in fields)
    return counts_df.select(
        unpivot_to_rows("field_name string, records bigint, n bigint", rows)
    )


def count_revisions(
    match_df: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Count the `probable_revisions` without a join."""
    unmatched_df = match_df.filter((is_new() | is_removed()) & has_loose_key(contract))
    groups_df = unmatched_df.groupBy(*within, *contract.loose_key).agg(
        F.count_if(is_new()).alias("_new"),
        F.bool_or(is_removed()).alias("_has_candidate"),
    )
    return groups_df.groupBy(*within).agg(
        total("_new", where=F.col("_has_candidate")).alias("probable_revisions")
    )


def unexplained_removals(
    match_df: DataFrame, contract: Contract, columns: Sequence[str] = ()
) -> DataFrame:
    """Return removed records that are not a candidate for any new record, with the given key or `carry` columns.

    `reason` is `now_ambiguous` if the key is duplicated in the current release, and `vanished` otherwise.
    """
    non_key_cols = get_side_columns(
        match_df, "previous", [name for name in columns if name not in contract.key]
    )
    unmatched_df = _stage_unmatched_rows(match_df, [*contract.key, *non_key_cols])
    removed_df = unmatched_df.filter(is_removed())
    if contract.loose_key:
        has_new_and_removed = (F.bool_or(is_new()) & F.bool_or(is_removed())).alias(
            "_revised"
        )
        revised_keys_df = aggregate_groups(
            unmatched_df.filter(has_loose_key(contract)),
            contract.loose_key,
            [has_new_and_removed],
            F.col("_revised"),
        )
        removed_df = attach_facts(
            removed_df, revised_keys_df, contract.loose_key, "left_anti"
        )
    reason = F.when(F.col("current_key_count") > 1, "now_ambiguous").otherwise(
        "vanished"
    )
    return removed_df.select("row_id", reason.alias("reason"), *columns)


def _stage_unmatched_rows(
    match_df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Stage the new and removed rows so that the releases are matched only once."""
    row_id = F.coalesce("previous_row_id", "current_row_id").alias("row_id")
    unmatched_df = match_df.filter(is_new() | is_removed()).select(
        row_id, "previous_key_count", "current_key_count", *columns
    )
    return stage(unmatched_df, "unmatched")


def _value_if_removed(column_name: str) -> Column:
    return F.when(is_removed(), F.col(column_name))


def _differs_from_any_candidate(column_name: str) -> Column:
    value = F.col(column_name)
    stats = F.col(f"_spread_{column_name}")
    all_equal = (
        (stats["filled"] == F.col("candidates"))
        & (stats["least"] == value)
        & (stats["greatest"] == value)
    )
    return F.when(value.isNull(), stats["filled"] > 0).otherwise(~all_equal)
