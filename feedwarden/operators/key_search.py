"""Score candidate keys by the number of records they match between two releases."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedwarden.contracts import Contract
from feedwarden.functions.measures import any_of, unpivot_to_rows, total
from feedwarden.operators.conform import select_typed_and_raw, published
from feedwarden.operators.matching import (
    SIDES,
    union_releases,
    is_matched,
    match_records,
    is_side,
    side_count_aggs,
)
from feedwarden.operators.plan_hints import add_codegen_barrier
from feedwarden.operators.screening import build_duplicate_key_filter
from feedwarden.operators.skew import with_group_facts
from feedwarden.session import run_concurrently, wide_row_settings
from feedwarden.sources.workspace import StagingArea, stage


def count_key_matches(both: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return one row whose `matched` array counts, for each key, the values that occur exactly once in each release.

    Grouping sets evaluate all keys in a single scan of the `union_releases` output.
    """
    columns = list(dict.fromkeys(name for key in keys for name in key))
    distinct_keys = sorted({tuple(sorted(key)) for key in keys})

    def get_grouping_id(key: Sequence[str]) -> int:
        return sum(
            1 << index
            for index, name in enumerate(reversed(columns))
            if name not in key
        )

    groups = both.groupingSets(distinct_keys, *columns).agg(
        F.grouping_id().alias("_tried"), *side_count_aggs()
    )
    match_counts = (F.count_if(F.col("_tried") == get_grouping_id(key)) for key in keys)
    return groups.filter(is_matched()).agg(F.array(*match_counts).alias("matched"))


def normalization_match_gain(
    previous_raw: DataFrame, current_raw: DataFrame, contract: Contract
) -> DataFrame:
    """Count the matches retained and `lost` when `none`, one or `all` of the key fields are compared as raw strings.

    Equal raw strings parse to equal values, so a variant can only split the typed key's groups. Matched pairs are
    scored by which raw values agree, and only rows with ambiguous keys are regrouped for each variant.
    """
    raw_columns = [published(name) for name in contract.key]
    variants = {"none": list(contract.key), "all": raw_columns}
    variants |= {
        field: [published(name) if name == field else name for name in contract.key]
        for field in contract.key
    }
    releases = (
        select_typed_and_raw(raw, contract, ["row_id"], contract.key)
        for raw in (previous_raw, current_raw)
    )
    match_counts = F.col("matched")
    rows = (
        (name, match_counts[index], match_counts[0] - match_counts[index])
        for index, name in enumerate(variants)
    )
    with StagingArea(previous_raw.sparkSession, "match-gain") as staging:
        both = staging.stage(
            union_releases(*releases, ["row_id", *contract.key, *raw_columns]).fillna(
                "", raw_columns
            )
        )
        agreements = _count_agreement_patterns(
            _nullify_redundant_raw_values(both, contract.key), contract.key, raw_columns
        )
        # An ambiguous key has at least three rows: one in each release, plus a duplicate in at least one of them.
        prefilter = build_duplicate_key_filter(both, contract.key, staging, at_least=3)
        ambiguous_df = _find_ambiguous_rows(
            both if prefilter is None else both.filter(prefilter), contract.key
        )
        counts = _count_total_matches(agreements, ambiguous_df, list(variants.values()))
        return stage(
            counts.select(
                unpivot_to_rows("raw_field string, matched bigint, lost bigint", rows)
            ),
            "match-gain",
        )


def suggest_key(
    previous: DataFrame,
    current: DataFrame,
    candidates: Sequence[str],
    start: Sequence[str] = (),
    max_fields: int | None = None,
) -> DataFrame:
    """Build a key greedily from `start`, adding the best candidate until the match count stops improving.

    Each step scores all remaining candidates at once and collects only the scores to the driver. Whenever most of the
    remaining rows are matched, the pairs are reduced to agreement counts, so later steps group only the ambiguous rows.
    """
    spark = previous.sparkSession
    steps: list[tuple[int, str, int]] = []
    selected = list(start)
    remaining = sorted(set(candidates) - set(start))
    best_score = 0
    new_matches = 0
    agreement_dfs: list[DataFrame] = []
    with wide_row_settings(spark), StagingArea(spark, "key-search") as staging:
        rows = staging.stage(union_releases(previous, current, ["row_id", *candidates]))
        while remaining and len(selected) != max_fields:
            if new_matches and 2 * new_matches > rows.count() / 2:
                splits = {
                    "pairs": _count_agreement_patterns(rows, selected, remaining),
                    "rows": _find_ambiguous_rows(rows, selected),
                }
                staged_dfs = run_concurrently(
                    spark,
                    {name: partial(staging.stage, df) for name, df in splits.items()},
                )
                staging.release(rows)
                agreement_dfs.append(staged_dfs["pairs"])
                rows = staged_dfs["rows"]
            scoring_tasks = [
                partial(_count_matches_per_candidate, rows, selected, remaining)
            ]
            scoring_tasks += [
                partial(
                    _count_retained_pairs_per_candidate, agreements, selected, remaining
                )
                for agreements in agreement_dfs
            ]
            row_scores, *pair_scores = run_concurrently(
                spark, dict(enumerate(scoring_tasks))
            ).values()
            scores = list(map(sum, zip(row_scores, *pair_scores)))
            if max(scores) <= best_score:
                break
            best_score = max(scores)
            new_matches = row_scores[scores.index(best_score)]
            selected.append(remaining.pop(scores.index(best_score)))
            steps.append((len(selected), selected[-1], best_score))
    return spark.range(1, numPartitions=1).select(
        unpivot_to_rows("step_no int, column_name string, matched bigint", steps)
    )


def _nullify_redundant_raw_values(both: DataFrame, key: Sequence[str]) -> DataFrame:
    """Set raw values to null where they equal the typed value cast to string, to reduce shuffle size.

    The input raw values must be non-null. Rows with the same key share typed values, so their agreement is unaffected.
    """

    def nullify_if_redundant(name: str) -> Column:
        raw_value = F.col(published(name))
        return F.when(
            raw_value != F.coalesce(F.col(name).cast("string"), F.lit("")), raw_value
        )

    return both.withColumns(
        {published(name): nullify_if_redundant(name) for name in key}
    )


def _count_matches_per_candidate(
    both: DataFrame, key: Sequence[str], others: Sequence[str]
) -> list[int]:
    """For each candidate column in `others`, count the records matched when it is added to the key.

    Each row is grouped once per candidate, using only the key and that candidate's value. Candidates of the same type
    share a column, so the grouped rows stay narrow regardless of the number of candidates.
    """
    dtypes = {name: both.schema[name].dataType for name in others}
    alias_by_type = {
        dtype: f"_value_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def select_candidate_value(dtype: DataType) -> Column:
        values = (
            F.when(F.col("_tried") == others.index(name), F.col(name))
            for name in others
            if dtypes[name] == dtype
        )
        return F.coalesce(*values).alias(alias_by_type[dtype])

    flagged_df = both.select(
        *key, *others, *(is_side(side).alias(f"_{side}") for side in SIDES)
    )
    exploded_df = add_codegen_barrier(flagged_df).withColumn(
        "_tried", F.explode(F.lit(list(range(len(others)))))
    )
    count_aggs = (F.count_if(f"_{side}").alias(f"{side}_key_count") for side in SIDES)
    groups = exploded_df.groupBy(
        "_tried", *key, *map(select_candidate_value, alias_by_type)
    ).agg(*count_aggs)
    match_counts = dict(groups.filter(is_matched()).groupBy("_tried").count().collect())
    return [match_counts.get(index, 0) for index in range(len(others))]


def _count_retained_pairs_per_candidate(
    agreements: DataFrame, key: Sequence[str], others: Sequence[str]
) -> list[int]:
    """Like `_count_matches_per_candidate`, but for matched pairs already reduced to agreement counts."""
    return list(
        agreements.agg(
            *(_count_agreeing_pairs(agreements, [*key, name]) for name in others)
        ).first()
    )


def _count_total_matches(
    agreements: DataFrame, ambiguous_df: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Like `count_key_matches`, but summed over the already matched pairs and the ambiguous rows."""
    retained_counts = agreements.agg(
        F.array(*(_count_agreeing_pairs(agreements, key) for key in keys))
    )
    sums = (F.sum(F.col("matched")[index]) for index in range(len(keys)))
    return (
        count_key_matches(ambiguous_df, keys)
        .union(retained_counts)
        .agg(F.array(*sums).alias("matched"))
    )


def _count_agreement_patterns(
    both: DataFrame, key: Sequence[str], others: Sequence[str]
) -> DataFrame:
    """Count the pairs matched on `key`, grouped by which columns in `others` they agree on."""
    matched_pairs = match_records(
        *(both.filter(is_side(side)) for side in SIDES), key, others
    ).filter(is_matched())
    agreement_flags = (
        F.equal_null(f"previous_{name}", f"current_{name}").alias(name)
        for name in others
    )
    return matched_pairs.groupBy(*agreement_flags).agg(F.count("*").alias("_pairs"))


def _count_agreeing_pairs(agreements: DataFrame, key: Sequence[str]) -> Column:
    """Count the pairs that still match on an extended key."""
    return total(
        "_pairs",
        where=~any_of(~F.col(name) for name in key if name in agreements.columns),
    )


def _find_ambiguous_rows(both: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears in both releases and is duplicated in at least one."""
    in_both = F.least("previous_key_count", "current_key_count") > 0
    return with_group_facts(
        both, key, side_count_aggs(), in_both & ~is_matched(), "left_semi"
    )
