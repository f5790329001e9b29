"""Infer a draft contract for a new feed by profiling two of its raw releases."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedwarden.contracts import Contract, Field, Rule, Spellings
from feedwarden.contracts.model import RESERVED_COLUMNS
from feedwarden.functions.csv_text import clean_name
from feedwarden.operators.conform import conform
from feedwarden.operators.key_search import suggest_key
from feedwarden.operators.profiling import infer_types_from_counts, value_counts
from feedwarden.session import wide_row_settings
from feedwarden.sources.workspace import StagingArea, stage

# Infer allowed values for a string column if at most this many, each at least 0.1% of its non-blank rows, cover 99%.
MAX_LISTED_VALUES = 60
MAX_KEY_FIELDS = 7
MAX_KEY_CANDIDATES = 14


def profile_columns(
    releases: Sequence[DataFrame], spellings: Spellings, pii_cols: Collection[str] = ()
) -> DataFrame:
    """Profile each string column across all releases. Columns in `pii_cols` are not read.

    A column is `required` if every release has it. Its `missing_severity` is error if at most 0.1% of rows are
    blank, and warning up to 5%. `chance_equal` is the probability that two rows have the same value in the column.
    """
    string_cols_by_release = [
        [
            name
            for name, dtype in raw_df.dtypes
            if dtype == "string" and name not in pii_cols
        ]
        for raw_df in releases
    ]
    columns = list(
        dict.fromkeys(name for names in string_cols_by_release for name in names)
    )
    spark = releases[0].sparkSession
    with wide_row_settings(spark), StagingArea(spark, "profile") as staging:
        counts_df = staging.stage(
            value_counts(
                *(
                    raw_df.select(*names)
                    for raw_df, names in zip(releases, string_cols_by_release)
                )
            )
        )
        types_df = staging.stage(infer_types_from_counts(counts_df, columns, spellings))
        counts_df = counts_df.withColumnRenamed("column_name", "source_name")
        counts_df = counts_df.join(
            F.broadcast(types_df.select("source_name", "filled")), "source_name"
        )
        value_count = F.col("count")
        is_frequent = (F.col("value") != "") & (
            F.col("count") * 1000 >= F.col("filled")
        )
        distribution_df = counts_df.groupBy("source_name").agg(
            F.sum(value_count).alias("rows"),
            (F.sum(F.pow(value_count, 2)) / F.pow(F.sum(value_count), 2)).alias(
                "chance_equal"
            ),
            F.array_sort(F.collect_list(F.when(is_frequent, F.col("value")))).alias(
                "common"
            ),
            F.sum(F.when(is_frequent, value_count)).alias("covered"),
        )
        row_count = F.col("rows")
        blank_count = F.col("rows") - F.col("filled")
        is_low_cardinality = (F.size("common") <= MAX_LISTED_VALUES) & (
            F.col("covered") * 100 >= F.col("filled") * 99
        )
        severity = (
            F.when(blank_count * 1000 <= row_count, "error")
            .when(blank_count * 20 <= row_count, "warning")
            .otherwise("info")
        )
        profile_df = types_df.join(distribution_df, "source_name", "left").select(
            "source_name",
            F.col("source_name")
            .isin(*set(columns).intersection(*string_cols_by_release))
            .alias("required"),
            "proposed_type",
            F.when(
                (F.col("proposed_type") == "string") & is_low_cardinality,
                F.col("common"),
            ).alias("allowed_values"),
            severity.alias("missing_severity"),
            F.coalesce("chance_equal", F.lit(1.0)).alias("chance_equal"),
        )
        return stage(profile_df, "profile")


def draft_contract(
    dataset: str,
    previous_df: DataFrame,
    current_df: DataFrame,
    profile_df: DataFrame,
    spellings: Spellings,
) -> Contract:
    """Draft a contract from `profile_columns` output and infer its key. Unprofiled string columns are marked as PII."""
    profiles = {_safe_column_name(row.source_name): row for row in profile_df.collect()}
    source_names = dict.fromkeys(
        name
        for raw_df in (current_df, previous_df)
        for name, dtype in raw_df.dtypes
        if dtype == "string"
    )
    fields = [
        _field(source_name, profiles.get(_safe_column_name(source_name)))
        for source_name in source_names
    ]
    public_fields = [field for field in fields if not field.pii]
    rules = [
        Rule(
            f"C{number}",
            profiles[name].missing_severity,
            "completeness",
            f'"{name}" IS NULL',
            [name],
            f"No {name}",
        )
        for number, name in enumerate((field.name for field in public_fields), start=1)
    ]
    allowed_values = {
        field.name: profiles[field.name].allowed_values
        for field in public_fields
        if field.allowed
    }
    rules += [
        Rule(
            f"V{number}",
            "warning",
            "validity",
            f'"{name}" NOT IN ({{{name}}})',
            [name],
            f"Unlisted {name}",
        )
        for number, name in enumerate(allowed_values, start=1)
    ]
    rules.append(
        Rule(
            "U1",
            "warning",
            "uniqueness",
            "key_count > 1",
            [],
            "Shares its key with another row",
        )
    )
    collision_probs = {
        field.name: profiles[field.name].chance_equal
        for field in public_fields
        if field.required
    }
    draft = Contract(
        dataset,
        fields,
        list(collision_probs),
        rules,
        version="draft",
        spellings=spellings,
        allowed=allowed_values,
    )
    return replace(
        draft, key=_search_key(previous_df, current_df, draft, collision_probs)
    )


def _search_key(
    previous_df: DataFrame,
    current_df: DataFrame,
    draft: Contract,
    collision_probs: dict[str, float],
) -> list[str]:
    """Search the most selective columns for a key, seeding it with those that together are still far from unique."""
    candidates = sorted(
        collision_probs, key=lambda name: (collision_probs[name], name)
    )[:MAX_KEY_CANDIDATES]
    row_count, seed_cols = current_df.count(), []
    for name in candidates[: MAX_KEY_FIELDS - 1]:
        if (
            row_count
            * math.prod(collision_probs[column] for column in [*seed_cols, name])
            < 100
        ):
            break
        seed_cols.append(name)
    typed_dfs = (
        conform(raw_df, draft, only=candidates) for raw_df in (previous_df, current_df)
    )
    steps = sorted(
        suggest_key(*typed_dfs, candidates, seed_cols, MAX_KEY_FIELDS).collect()
    )
    return [*seed_cols, *(step.column_name for step in steps)] or candidates[
        :MAX_KEY_FIELDS
    ]


def _field(source_name: str, profile: Row | None) -> Field:
    name = _safe_column_name(source_name)
    if profile is None:
        return Field(name, source_name, pii=True)
    value_list = name if profile.allowed_values else None
    return Field(
        name, source_name, profile.proposed_type, profile.required, allowed=value_list
    )


def _safe_column_name(source_name: str) -> str:
    name = clean_name(source_name)
    return (
        name
        if name[:1].isalpha() and name not in RESERVED_COLUMNS
        else f"source_{name}"
    )
