"""Record-level matching between two releases.

The releases are unioned and aggregated into a *match table* with one row per key. It holds the key's row count in each
release and, where that count is 1, the row's id and values. This needs one shuffle and no join, and partial aggregation
collapses hot keys before the shuffle. Every comparison is then a filter or an aggregation over the match table.

A key that occurs once in each release is *matched*. Rows with a duplicate key within their release are *ambiguous*. Any
other row is *removed* (previous release) or *new* (current release).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.measures import unpivot_to_rows, total

SIDES = ("previous", "current")


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending a column with each one's label."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def union_releases(
    previous: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of both releases, labeling each row with its `release_name`."""
    unique_columns = list(dict.fromkeys(columns))
    return union_with_label(
        "release_name",
        {
            "previous": previous.select(*unique_columns),
            "current": current.select(*unique_columns),
        },
    )


def is_side(side: str) -> Column:
    return F.col("release_name") == side


def side_count_aggs(alias_template: str = "{}_key_count") -> list[Column]:
    """Return aggregate expressions that count each release's rows in the output of `union_releases`."""
    return [
        F.count_if(is_side(side)).alias(alias_template.format(side)) for side in SIDES
    ]


def match_records(
    previous: DataFrame,
    current: DataFrame,
    key: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the match table, with one row per key.

    It contains the key, `<side>_key_count` and, where that count is 1, `<side>_row_id` and `<side>_<carry column>`.
    The `carry` columns are packed into one struct, which is much cheaper than aggregating them individually.
    """
    carry = list(dict.fromkeys(carry))
    releases_df = union_releases(previous, current, [*key, "row_id", *carry])
    aggs, output_cols = side_count_aggs(), []
    for side in SIDES:
        is_unique = F.col(f"{side}_key_count") == 1
        aggs.append(F.max(F.when(is_side(side), F.col("row_id"))).alias(f"_{side}_id"))
        output_cols.append(
            F.when(is_unique, F.col(f"_{side}_id")).alias(f"{side}_row_id")
        )
        if carry:
            releases_df = releases_df.withColumn(
                f"_{side}", F.when(is_side(side), F.struct(*carry))
            )
            aggs.append(F.first(f"_{side}", ignorenulls=True).alias(f"_{side}"))
            output_cols += [
                F.when(is_unique, F.col(f"_{side}.{name}")).alias(f"{side}_{name}")
                for name in carry
            ]
    # Spark uses sort-based aggregation for structs; a leading hash resolves nearly every comparison in that sort.
    grouped = (
        releases_df.groupBy(F.xxhash64(*key), *key)
        if carry
        else releases_df.groupBy(*key)
    )
    return grouped.agg(*aggs).select(
        *key, "previous_key_count", "current_key_count", *output_cols
    )


def is_matched() -> Column:
    return (F.col("previous_key_count") == 1) & (F.col("current_key_count") == 1)


def is_removed() -> Column:
    return (F.col("previous_key_count") == 1) & (F.col("current_key_count") != 1)


def is_new() -> Column:
    return (F.col("current_key_count") == 1) & (F.col("previous_key_count") != 1)


def is_ambiguous(side: str) -> Column:
    return F.col(f"{side}_key_count") > 1


def get_side_columns(
    match_df: DataFrame, side: str, columns: Sequence[str]
) -> list[Column]:
    """Return one side's key or `carry` columns, aliased to their original names."""
    available_columns = match_df.columns
    return [
        F.col(
            f"{side}_{name}" if f"{side}_{name}" in available_columns else name
        ).alias(name)
        for name in columns
    ]


def get_removed_records(match_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows that are unique in the previous release and have no unique match in the current one."""
    return match_df.filter(is_removed()).select(
        *get_side_columns(match_df, "previous", ["row_id", *columns])
    )


def get_new_records(match_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows that are unique in the current release and have no unique match in the previous one."""
    return match_df.filter(is_new()).select(
        *get_side_columns(match_df, "current", ["row_id", *columns])
    )


def get_match_outcomes(
    previous: DataFrame, current: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return every row of both releases with its `outcome`, `partner_row_id` (if matched) and key.

    The match table provides the outcome of each unique row and is joined back on the row id, which cannot be skewed.
    Rows whose id is not in the match table are ambiguous.
    """
    previous_id = F.col("previous_row_id")
    current_id = F.col("current_row_id")
    outcome_rows = [
        (
            "previous",
            previous_id,
            F.when(is_matched(), "matched").otherwise("removed"),
            current_id,
        ),
        (
            "current",
            current_id,
            F.when(is_matched(), "matched").otherwise("new"),
            previous_id,
        ),
    ]
    schema = "release_name string, row_id bigint, outcome string, partner_row_id bigint"
    outcomes_df = (
        match_records(previous, current, key)
        .select(unpivot_to_rows(schema, outcome_rows))
        .filter(F.isnotnull("row_id"))
    )
    releases_df = union_releases(previous, current, ["row_id", *key])
    releases_df = releases_df.join(
        outcomes_df.hint("merge"), ["row_id", "release_name"], "left"
    )
    outcome = F.coalesce("outcome", F.lit("ambiguous")).alias("outcome")
    return releases_df.select("release_name", "row_id", outcome, "partner_row_id", *key)


def match_count_aggs() -> list[Column]:
    """Return count aggregates for a match table. On each side, rows = matched + only + ambiguous."""
    return [
        *(total(f"{side}_key_count").alias(f"rows_{side}") for side in SIDES),
        (total("current_key_count") - total("previous_key_count")).alias("row_change"),
        F.count_if(is_matched()).alias("matched"),
        F.count_if(is_removed()).alias("only_previous"),
        F.count_if(is_new()).alias("only_current"),
        *(
            total(f"{side}_key_count", where=is_ambiguous(side)).alias(
                f"ambiguous_{side}"
            )
            for side in SIDES
        ),
    ]


def summarize_matches(match_df: DataFrame) -> DataFrame:
    return match_df.agg(*match_count_aggs())


def compare_row_counts(previous: DataFrame, current: DataFrame) -> DataFrame:
    counts_df = union_releases(previous, current, []).agg(*side_count_aggs("rows_{}"))
    return counts_df.withColumn(
        "row_change", F.col("rows_current") - F.col("rows_previous")
    )


def new_by_group(match_df: DataFrame, group_col: str) -> DataFrame:
    """Count new records per non-null value of a key or `carry` column."""
    return (
        get_new_records(match_df, [group_col])
        .filter(F.isnotnull(group_col))
        .groupBy(group_col)
        .agg(F.count("*").alias("n"))
    )


def reconcile_amounts(
    match_df: DataFrame, amount_col: str, group_by: Column
) -> DataFrame:
    """Split each release's total of `amount` by outcome, per `by` group. Both must be part of the key.

    All copies of a key then have the same amount, so the ledger is enough to account for ambiguous rows too.
    """
    amount_by_side = {
        side: F.col(amount_col) * F.col(f"{side}_key_count") for side in SIDES
    }
    return match_df.groupBy(group_by).agg(
        *(total(amount_by_side[side]).alias(f"total_{side}") for side in SIDES),
        total(amount_col, where=is_matched()).alias("matched_amount"),
        total(amount_col, where=is_removed()).alias("removed_amount"),
        total(amount_col, where=is_new()).alias("new_amount"),
        *(
            total(amount_by_side[side], where=is_ambiguous(side)).alias(
                f"ambiguous_{side}"
            )
            for side in SIDES
        ),
    )
