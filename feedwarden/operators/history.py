"""Track records across a series of full releases, identified by `release_no`.

Rows are first aggregated to one per key and release, so a window partitioned by key has at most one row per release
regardless of duplicates. `releases` is the sorted list of release numbers; adjacent entries count as consecutive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import nested_literal
from feedwarden.operators.changes import is_reopen_transition
from feedwarden.operators.matching import is_matched, match_records
from feedwarden.operators.revisions import has_loose_key
from feedwarden.sources.workspace import StagingArea, stage

RELEASE_COLUMN = "release_no"


def collect_release_numbers(df: DataFrame) -> list[int]:
    return sorted(df.agg(F.collect_set(RELEASE_COLUMN)).first()[0])


def next_release_number(release: Column, releases: Sequence[int]) -> Column:
    """Return the next release number, or null for the last release."""
    earlier, later = releases[:-1], releases[1:]
    return F.try_element_at(
        F.map_from_arrays(
            *(nested_literal(part, "array<int>") for part in (earlier, later))
        ),
        release,
    )


def build_consecutive_ledger(
    typed_df: DataFrame, contract: Contract, releases: Sequence[int]
) -> DataFrame:
    """Build one match ledger for all consecutive release pairs, labelling each pair with its later `release_no`."""
    release = F.col(RELEASE_COLUMN)
    previous = typed_df.filter(release.isin(*releases[:-1])).withColumn(
        RELEASE_COLUMN, next_release_number(release, releases)
    )
    current = typed_df.filter(release.isin(*releases[1:]))
    return match_records(
        previous,
        current,
        [RELEASE_COLUMN, *contract.key],
        contract.compare.status_columns,
    )


def build_key_timeline(
    typed_df: DataFrame, key: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `key_count` and minimum `row_id` per key and release.

    `value_cols` are aggregated with `max`, so they are only guaranteed to come from one row when `key_count` is 1.
    """
    key_aggs = F.count("*").alias("key_count"), F.min("row_id").alias("row_id")
    value_aggs = (
        F.max(name).alias(name) for name in dict.fromkeys(value_cols) if name not in key
    )
    return (
        typed_df.groupBy(F.xxhash64(*key).alias("_hash"), *key, RELEASE_COLUMN)
        .agg(*key_aggs, *value_aggs)
        .drop("_hash")
    )


def build_version_history(
    typed_df: DataFrame,
    contract: Contract,
    releases: Sequence[int],
    existing_history: DataFrame | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version.

    A version is a maximal run of consecutive releases in which a key is unique and its tracked fields are unchanged.
    `existing_history` is the history of the releases before those in `typed_df`. If given, `releases` must cover both.
    """
    tracked_cols = [
        name for name in contract.compare.tracked_fields if name not in contract.key
    ]
    record_cols = [*contract.key, *tracked_cols]
    unique_rows = build_key_timeline(typed_df, contract.key, tracked_cols).filter(
        F.col("key_count") == 1
    )
    intervals = unique_rows.select(
        "row_id", RELEASE_COLUMN, RELEASE_COLUMN, *record_cols
    )
    intervals = intervals.toDF(
        "first_row_id", "from_release", "to_release", *record_cols
    )
    if existing_history is not None:
        intervals = intervals.unionByName(existing_history.select(*intervals.columns))

    key_window = Window.partitionBy(*contract.key).orderBy("from_release")
    state = F.struct(F.lit(True), *tracked_cols)
    is_consecutive = next_release_number(
        F.lag("to_release").over(key_window), releases
    ) == F.col("from_release")
    flagged_df = intervals.withColumn(
        "_starts",
        F.when(is_consecutive & (F.lag(state).over(key_window) == state), 0).otherwise(
            1
        ),
    )
    versioned_df = flagged_df.withColumn(
        "version_no", F.sum("_starts").over(key_window).cast("int")
    )
    versions = versioned_df.groupBy(*record_cols, "version_no").agg(
        F.min_by("first_row_id", "from_release").alias("first_row_id"),
        F.min("from_release").alias("from_release"),
        F.max("to_release").alias("to_release"),
    )
    is_current = F.col("to_release").isin(*releases[-1:]).alias("is_current")
    return versions.select(
        "first_row_id",
        "version_no",
        "from_release",
        "to_release",
        is_current,
        *record_cols,
    )


def find_recurring_changes(
    typed_df: DataFrame, contract: Contract, releases: Sequence[int]
) -> DataFrame:
    """Count reopenings, breakdown field changes and reappearances after a gap per key, omitting keys with none."""
    status = contract.compare.status_field
    field = contract.compare.breakdown_field
    state = F.struct(RELEASE_COLUMN, "key_count", status, field)
    transitions = build_key_timeline(
        typed_df, contract.key, [status, field]
    ).withColumn(
        "_before",
        F.lag(state).over(Window.partitionBy(*contract.key).orderBy(RELEASE_COLUMN)),
    )
    previous = F.col("_before")
    is_consecutive = next_release_number(previous[RELEASE_COLUMN], releases) == F.col(
        RELEASE_COLUMN
    )
    matched = is_consecutive & (previous["key_count"] == 1) & (F.col("key_count") == 1)
    change_counts = transitions.groupBy(*contract.key).agg(
        F.min("row_id").alias("first_row_id"),
        F.count("*").alias("releases_seen"),
        F.count_if(
            matched
            & is_reopen_transition(previous[status], F.col(status), contract.compare)
        ).alias("reopenings"),
        F.count_if(matched & ~previous[field].eqNullSafe(F.col(field))).alias(
            "rewrites"
        ),
        F.count_if(~is_consecutive).alias("comebacks"),
    )
    max_count = F.greatest("reopenings", "rewrites", "comebacks")
    return (
        change_counts.filter(max_count > 0)
        .withColumn("recurring", max_count >= 2)
        .drop(*contract.key)
    )


def build_record_lineage(
    typed_df: DataFrame, contract: Contract, releases: Sequence[int]
) -> DataFrame:
    """Assign each row a stable record ID by following key matches and unambiguous key revisions.

    `link` is `key` for a match with the previous release, `loose` if the row's loose key is shared by exactly one added
    and one removed row, and `start` otherwise. `lineage_id` is the `row_id` at the start of the chain.
    Runs of consecutive matches are found with a window, so only the few revisions between runs require joins.
    """
    runs = stage(_find_match_runs(typed_df, contract, releases), "runs")
    run_ends = runs.filter(F.col("ends_run") & has_loose_key(contract))
    run_starts = runs.filter(
        (F.col("row_id") == F.col("run_id")) & has_loose_key(contract)
    )
    shifted_ends = run_ends.withColumn(
        RELEASE_COLUMN, next_release_number(F.col(RELEASE_COLUMN), releases)
    )
    revisions = match_records(
        shifted_ends,
        run_starts,
        [RELEASE_COLUMN, *contract.loose_key],
        ["run_id", "run_length"],
    )
    links = revisions.filter(is_matched()).select(
        F.col("current_run_id").alias("run_id"),
        F.col("current_run_length").alias("length"),
        F.struct(
            F.col("previous_run_id").alias("id"),
            F.col("previous_run_length").alias("length"),
        ).alias("origin"),
    )
    descendant_runs = _resolve_root_origins(links)
    root_runs = descendant_runs.select(
        "origin.id", "origin.length", "origin"
    ).distinct()
    chain_length = F.sum("length").over(Window.partitionBy("origin.id")).alias("length")
    chains = descendant_runs.union(root_runs).select(
        "run_id", F.col("origin.id").alias("origin_id"), chain_length
    )

    run_id = F.col("run_id")
    link_type = (
        F.when(run_id != F.col("row_id"), "key")
        .when(run_id != F.col("origin_id"), "loose")
        .otherwise("start")
    )
    unique_rows = runs.select("row_id", "run_id", "run_length").join(
        chains, "run_id", "left"
    )
    return (
        typed_df.select("row_id", RELEASE_COLUMN)
        .join(unique_rows, "row_id", "left")
        .select(
            "row_id",
            RELEASE_COLUMN,
            link_type.alias("link"),
            F.coalesce("origin_id", "run_id", "row_id").alias("lineage_id"),
            F.coalesce("length", "run_length", F.lit(1)).alias("chain_length"),
        )
    )


def _find_match_runs(
    typed_df: DataFrame, contract: Contract, releases: Sequence[int]
) -> DataFrame:
    """Label each unique-key row with the first row ID (`run_id`) and length of its run of consecutive releases."""
    release = F.col(RELEASE_COLUMN)
    key_window = Window.partitionBy(*contract.key).orderBy(RELEASE_COLUMN)
    unique_rows = build_key_timeline(typed_df, contract.key).filter(
        F.col("key_count") == 1
    )
    is_run_start = ~next_release_number(
        F.lag(release).over(key_window), releases
    ).eqNullSafe(release)
    flagged_df = unique_rows.withColumn("run_id", F.when(is_run_start, F.col("row_id")))
    run_window = Window.partitionBy(*contract.key, "run_id")
    return flagged_df.withColumn(
        "run_id", F.last("run_id", ignorenulls=True).over(key_window)
    ).select(
        "row_id",
        RELEASE_COLUMN,
        "run_id",
        F.count("*").over(run_window).alias("run_length"),
        (F.max(release).over(run_window) == release).alias("ends_run"),
        *contract.loose_key,
    )


def _resolve_root_origins(links: DataFrame) -> DataFrame:
    """Resolve each link's origin to its root by pointer jumping, doubling the distance covered in each iteration."""
    with StagingArea(links.sparkSession, "links") as staging:
        links = staging.stage(links)
        while True:
            parent_links = links.select(
                F.col("run_id").alias("_via"), F.col("origin").alias("_further")
            )
            joined_df = links.withColumn("_via", F.col("origin.id")).join(
                parent_links, "_via", "left"
            )
            if joined_df.filter(F.isnotnull("_further")).isEmpty():
                return stage(links, "origins")
            origin = F.coalesce("_further", "origin").alias("origin")
            links = staging.replace(links, joined_df.select("run_id", "length", origin))
