"""Low-cost approximate statistics from sketches and samples. Nothing larger than a sketch is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.operators.cells import cells
from feedwarden.operators.keys import add_snapshot_key
from feedwarden.operators.rules import apply_rules, summarize_rules

# Log2 of the sketch sizes, giving standard errors of about 0.8% (HyperLogLog) and 0.55% (theta).
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 15
QUANTILE_ACCURACY = 10_000


def approx_distinct_profile(
    typed_df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the exact non-null count (`filled`) and approximate distinct count per release and column."""
    aggs = []
    for name in columns:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), HLL_LG_CONFIG_K
        )
        aggs.append(F.array(F.count(name), F.hll_sketch_estimate(sketch)).alias(name))
    non_null_count = F.col("value")[0]
    estimate = F.col("value")[1]
    return cells(typed_df.groupBy(*within).agg(*aggs), columns, within).select(
        *within,
        "column_name",
        non_null_count.alias("filled"),
        F.least(non_null_count, estimate).alias("distinct_estimate"),
    )


def approx_quantiles(
    typed_df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles for each numeric column, with a relative rank error of at most `1 / QUANTILE_ACCURACY`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    aggs = (
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias("at"),
        ).alias(name)
        for name in columns
    )
    summaries = cells(typed_df.agg(*aggs), columns).select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct")
    )
    return summaries.select(
        "column_name", "pct", "value.n", F.get("value.at", "at").alias("estimate")
    )


def key_sketches(
    typed_df: DataFrame, key: Sequence[str], release_col: str
) -> DataFrame:
    """Build a bounded-size theta `sketch` of the distinct keys in each release."""
    # xxhash64 skips nulls, so include null flags to distinguish keys with nulls in different positions.
    key_hash = F.xxhash64(*key, *map(F.isnull, key))
    return typed_df.groupBy(release_col).agg(
        F.theta_sketch_agg(key_hash, THETA_LG_NOM_ENTRIES).alias("sketch")
    )


def estimate_release_overlap(sketches: DataFrame, release_col: str) -> DataFrame:
    """Estimate the individual, union and intersection key counts for each pair of releases from their sketches."""
    following_window = Window.orderBy(release_col).rowsBetween(
        1, Window.unboundedFollowing
    )
    releases = sketches.select(
        F.col(release_col).alias("release_a"),
        F.collect_list(release_col).over(following_window).alias("later"),
    )
    pairs = releases.select("release_a", F.explode("later").alias("release_b"))
    for side in "ab":
        pairs = pairs.join(
            sketches.select(release_col, "sketch").toDF(f"release_{side}", side),
            f"release_{side}",
        )
    estimate = F.theta_sketch_estimate
    return pairs.select(
        "release_a",
        "release_b",
        estimate("a").alias("keys_a"),
        estimate("b").alias("keys_b"),
        F.greatest(
            estimate(F.theta_union("a", "b", THETA_LG_NOM_ENTRIES)),
            estimate("a"),
            estimate("b"),
        ).alias("keys_either"),
        F.least(
            estimate(F.theta_intersection("a", "b")), estimate("a"), estimate("b")
        ).alias("keys_both"),
    )


def sample_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample rows with probability `fraction` using a seeded hash of `row_id`, so partitioning has no effect."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 11) / float(
        2**53
    )
    return df.filter(uniform_hash < fraction)


def estimate_rule_failure_rates(
    typed_df: DataFrame, contract: Contract, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each rule's failure rate from a sample. Duplicate-key rules need the full data and are skipped."""
    contract = contract.row_by_row()
    checked_df = apply_rules(
        add_snapshot_key(sample_rows(typed_df, fraction, seed), contract.key), contract
    )
    summary = summarize_rules(checked_df, contract).select(
        "rule_id", "row_count", "failed", "fail_rate"
    )
    return summary.toDF("rule_id", "sample_rows", "sample_failed", "rate_estimate")
