"""Record linkage suggestions for rows with unmatched or ambiguous keys. No step generates all pairs within a group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.components import connected_components
from feedwarden.operators.key_search import count_key_matches
from feedwarden.operators.matching import (
    SIDES,
    union_releases,
    is_matched,
    is_side,
    side_count_aggs,
)
from feedwarden.operators.ordering import add_row_numbers
from feedwarden.operators.skew import with_group_facts
from feedwarden.sources.storage import escape_glob
from feedwarden.sources.tables import write_table
from feedwarden.sources.workspace import StagingArea, stage, new_workspace_path


def leave_one_out_field_sets(
    fields: Sequence[str], fields_to_omit: Sequence[str]
) -> list[list[str]]:
    """Return one copy of `fields` per entry in `fields_to_omit`, with that entry removed."""
    return [[name for name in fields if name != omitted] for omitted in fields_to_omit]


def find_unique_pairs(releases_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `(previous_row_id, current_row_id)` for rows whose `fields` values occur exactly once in each release."""
    groups_df = releases_df.groupBy(*fields).agg(
        *side_count_aggs(), *_row_id_aggs_by_side()
    )
    return groups_df.filter(is_matched()).select("previous_row_id", "current_row_id")


def generate_candidate_pairs(
    releases_df: DataFrame,
    blocking_keys: Sequence[Sequence[str]],
    sort_keys: Sequence[Sequence[str]],
    staging_area: StagingArea,
) -> DataFrame:
    """Generate candidate pairs among rows that share a blocking key, regardless of block size.

    A block with one row per release yields a pair directly. For each of the `sort_keys`, larger blocks are subdivided
    column by column until their rows can no longer be separated. Two rows that form a sub-block at any depth are
    adjacent when the block is sorted by those columns, so one sort covers all depths and gives each row at most two
    candidates (sorted neighborhood).
    """
    block_hashes = F.array(
        *(
            F.xxhash64(F.lit(index), *fields)
            for index, fields in enumerate(blocking_keys)
        )
    )
    blocks_df = releases_df.select(
        "release_name", "row_id", F.explode(block_hashes).alias("_block")
    )
    in_both_releases = F.least("previous_key_count", "current_key_count") > 0
    blocks_df = staging_area.stage(
        with_group_facts(
            blocks_df, ["_block"], side_count_aggs(), in_both_releases, "inner"
        )
    )

    sort_hashes = F.array(*(F.array(*map(F.hash, columns)) for columns in sort_keys))
    ambiguous_df = blocks_df.filter(~is_matched()).join(
        releases_df, ["release_name", "row_id"]
    )
    ambiguous_df = ambiguous_df.select(
        "_block",
        F.posexplode(sort_hashes).alias("_split", "_path"),
        "row_id",
        "release_name",
    )
    ambiguous_df = staging_area.stage(ambiguous_df)
    numbered_df = add_row_numbers(
        ambiguous_df, ambiguous_df.columns, "_place", row_count=ambiguous_df.count()
    )
    neighbors_df = numbered_df.withColumn(
        "_gap", F.explode(F.array("_place", F.col("_place") + 1))
    )
    return find_unique_pairs(blocks_df.filter(is_matched()), ["_block"]).union(
        find_unique_pairs(neighbors_df, ["_gap", "_block", "_split"])
    )


def _row_id_aggs_by_side() -> list[Column]:
    return [
        F.max(F.when(is_side(side), F.col("row_id"))).alias(f"{side}_row_id")
        for side in SIDES
    ]


def match_in_passes(
    previous: DataFrame,
    current: DataFrame,
    key: Sequence[str],
    fallback_keys: Sequence[Sequence[str]],
    required_fields: Sequence[str] = (),
) -> DataFrame:
    """Match rows on `key` (pass 1), then match the rest on each fallback key in turn until no new pairs are found.

    A pass pairs two rows whose values occur once among each release's unmatched rows. Removing a pair can make other
    rows unique, so the fallback passes repeat; `round_no` is the iteration number. Fallback passes skip rows with a
    null in any of the `required_fields`.
    """
    spark = previous.sparkSession

    def run_pass(
        df: DataFrame, fields: Sequence[str], round_no: int, pass_no: int
    ) -> DataFrame:
        return find_unique_pairs(df, fields).withColumns(
            {"round_no": F.lit(round_no), "pass_no": F.lit(pass_no)}
        )

    releases_df = union_releases(
        previous,
        current,
        [
            "row_id",
            *key,
            *required_fields,
            *(name for fields in fallback_keys for name in fields),
        ],
    )
    key_pairs_df = stage(run_pass(releases_df, key, 0, 1), "key-pairs")
    remaining_df = stage(
        _exclude_paired_rows(releases_df, key_pairs_df), "leftovers"
    ).dropna(subset=list(required_fields))

    pairs_path = new_workspace_path(spark, "later-pairs")
    fallback_pairs_df, step = key_pairs_df.limit(0), 0
    while fallback_keys:
        round_index, pass_index = divmod(step, len(fallback_keys))
        unmatched_df = _exclude_paired_rows(remaining_df, fallback_pairs_df)
        new_pairs_df = write_table(
            run_pass(
                unmatched_df, fallback_keys[pass_index], round_index + 1, pass_index + 2
            ),
            f"{pairs_path}/step-{step}",
        )
        if not new_pairs_df.isEmpty():
            fallback_pairs_df = spark.read.schema(key_pairs_df.schema).parquet(
                escape_glob(pairs_path), recursiveFileLookup=True
            )
            step += 1
            continue
        # The unmatched rows only change when a pass finds pairs, so one job can identify the next such pass, if any.
        match_counts = count_key_matches(unmatched_df, fallback_keys).first()["matched"]
        if not any(match_counts):
            break
        step = next(
            next_step
            for next_step in count(step)
            if match_counts[next_step % len(fallback_keys)]
        )
    return key_pairs_df.union(fallback_pairs_df)


def find_near_duplicate_groups(
    typed_df: DataFrame,
    entity_col: str,
    fields: Sequence[str],
    required_fields: Sequence[str] = (),
) -> DataFrame:
    """Cluster each entity's near-duplicate rows and return `(row_id, group_id, group_size)`.

    Rows that differ in at most one field share a bucket and are grouped transitively. Each row is linked only to the
    minimum row id in its bucket, so a bucket of n rows produces n - 1 edges. Rows with a null in `entity_col` or any
    of the `required_fields` are excluded.
    """
    df = stage(
        typed_df.select(
            *dict.fromkeys(["row_id", entity_col, *fields, *required_fields])
        ),
        "lookalike-rows",
    )
    df = df.dropna(subset=[entity_col, *required_fields])
    has_duplicates = F.col("_copies") > 1
    count_agg = F.count("*").alias("_copies")

    # Near-duplicates match exactly on at least one half of the fields. Most rows share neither half and can be pruned.
    field_halves = fields[: len(fields) // 2], fields[len(fields) // 2 :]
    hashed_df = df.select(
        "row_id",
        F.explode(
            F.array(*(F.xxhash64(entity_col, *half) for half in field_halves))
        ).alias("_half"),
    )
    hash_matches_df = with_group_facts(
        hashed_df, ["_half"], [count_agg], has_duplicates, "left_semi"
    )
    candidates_df = stage(
        df.join(hash_matches_df, "row_id", "left_semi"), "lookalike-suspects"
    )

    exploded_df = candidates_df.withColumn("_ignored", F.explode(F.lit(list(fields))))
    buckets_df = exploded_df.withColumns(
        {name: F.when(F.col("_ignored") != name, F.col(name)) for name in fields}
    )
    min_row_id = F.min("row_id").alias("_lowest")
    edges_df = with_group_facts(
        buckets_df,
        ["_ignored", entity_col, *fields],
        [count_agg, min_row_id],
        has_duplicates,
        "inner",
    )
    return connected_components(edges_df.select("row_id", "_lowest")).toDF(
        "row_id", "group_id", "group_size"
    )


def _exclude_paired_rows(releases_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    paired_ids_df = (
        pairs_df.select("previous_row_id", "current_row_id")
        .toDF(*SIDES)
        .unpivot([], SIDES, "release_name", "row_id")
    )
    return releases_df.join(paired_ids_df, ["row_id", "release_name"], "left_anti")
