"""Join group aggregates back to their rows, using salting to handle skewed keys.

A window over a group would send all of its rows to one task. Instead, the aggregates are computed first, which Spark
does map-side, and each row is assigned to one of 64 salt buckets by its ID. The aggregation records the buckets each
group uses in a bitmask, and the aggregates are replicated only to those buckets. A hot key is therefore joined in 64
tasks (which adaptive execution can split further), and no group's aggregates have more copies than it has rows.

When most groups have aggregates to join, salting them all would cost about one copy per row. In that case only hot
keys are salted. The rest are shuffled by their unsalted key, so later steps on that key can reuse the partitioning.

Keys are compared with null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.sources.workspace import stage

SALT_BUCKETS = 64
HOT_KEY_THRESHOLD = 4096
ROW_ID_COLUMNS = ("row_id",)

BROADCAST_BYTES = 64 * 1024 * 1024
KEY_BYTES = 128


def aggregate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    facts: Sequence[Column],
    having: Column | None = None,
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Aggregate `facts` per group, filter by `having`, and replicate to each used salt bucket for `attach_facts`."""
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _slice(identity))
    groups_df = rows.groupBy(*keys).agg(*facts, F.bit_or(salt_bit).alias("_slices"))
    if having is not None:
        groups_df = groups_df.filter(having)
    replicated_df = groups_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    used_buckets_df = replicated_df.filter(F.getbit("_slices", F.col("_slice")) == 1)
    return _add_salted_key(used_buckets_df, keys, F.col("_slice")).drop(
        "_slices", "_slice", *keys
    )


def attach_facts(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Join the output of `aggregate_groups` back to its source rows, or to a subset of them."""
    return (
        _add_salted_key(rows, keys, _slice(identity))
        .join(facts, ["_address", "_group"], how)
        .drop("_address", "_group")
    )


def with_group_facts(
    rows: DataFrame,
    keys: Sequence[str],
    facts: Sequence[Column],
    having: Column | None = None,
    how: str = "left",
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Add group-level aggregates to each row. The input is read twice."""
    return attach_facts(
        rows, aggregate_groups(rows, keys, facts, having, identity), keys, how, identity
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    identity: Sequence[str] = ROW_ID_COLUMNS,
    row_bytes: int = 128,
) -> DataFrame:
    """Join a materialized lookup table with up to `row_bytes` per non-null key: broadcast if small, else sort-merge.

    Only keys with more than `HOT_KEY_THRESHOLD` rows are salted.
    """
    if fits_broadcast(lookup_df.count(), row_bytes):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    hot_key_counts_df = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_crowd"))
        .filter(F.col("_crowd") > HOT_KEY_THRESHOLD)
    )
    hot_keys_df = stage(
        hot_key_counts_df.select(F.struct(*keys).alias("_group"), "_crowd"), "crowds"
    )
    if not (num_hot_keys := hot_keys_df.count()):
        return rows.join(lookup_df.hint("merge"), list(keys), how)
    hot_keys_df = broadcast_if_small(hot_keys_df, num_hot_keys, KEY_BYTES)
    salts = F.sequence(
        F.lit(0), F.when(F.isnull("_crowd"), 0).otherwise(SALT_BUCKETS - 1)
    )
    replicated_df = (
        _join_hot_key_counts(lookup_df, hot_keys_df, keys)
        .withColumn("_slice", F.explode(salts))
        .drop("_crowd")
    )
    salted_df = (
        _join_hot_key_counts(rows, hot_keys_df, keys)
        .withColumn("_slice", _hot_key_salt(identity))
        .drop("_crowd")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_slice"], how).drop(
        "_slice"
    )


def add_group_size(
    rows: DataFrame,
    counts_df: DataFrame,
    size_col: str,
    keys: Sequence[str],
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Add each row's group size as `size_col`, given staged `aggregate_groups` counts covering at least the hot keys.

    Only hot keys are looked up. Other groups are counted with a window, so rows that are already partitioned by a
    subset of the key are not shuffled again. A hot key is never concentrated in a single window partition.
    """
    hot_keys_df = (
        counts_df.filter(F.col(size_col) > HOT_KEY_THRESHOLD)
        .select("_group", F.col(size_col).alias("_crowd"))
        .distinct()
    )
    if not (num_hot_keys := hot_keys_df.count()):
        return rows.withColumn(size_col, F.count("*").over(Window.partitionBy(*keys)))
    joined_df = _join_hot_key_counts(
        rows, broadcast_if_small(hot_keys_df, num_hot_keys, KEY_BYTES), keys
    )
    salt = F.when(F.isnotnull("_crowd"), F.hash(*identity))
    group_size = F.coalesce(
        "_crowd", F.count("*").over(Window.partitionBy(*keys, salt))
    )
    return joined_df.withColumn(size_col, group_size).drop("_crowd")


def fits_broadcast(row_count: int, row_bytes: int) -> bool:
    return row_count * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_count: int, row_bytes: int) -> DataFrame:
    """Hint a broadcast join if `df` is known to be small, or a sort-merge join so that neither side is broadcast."""
    return df.hint("broadcast" if fits_broadcast(row_count, row_bytes) else "merge")


def _slice(identity: Sequence[str]) -> Column:
    return F.hash(*identity).bitwiseAND(SALT_BUCKETS - 1)


def _hot_key_salt(identity: Sequence[str]) -> Column:
    return F.when(F.isnull("_crowd"), 0).otherwise(_slice(identity))


def _join_hot_key_counts(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `_crowd`: the group size for rows with a hot key, and null otherwise."""
    return (
        rows.withColumn("_group", F.struct(*keys))
        .join(hot_keys_df, "_group", "left")
        .drop("_group")
    )


def _add_salted_key(rows: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
    """Add a salted key hash, which distributes the rows and makes sorting cheap, followed by the exact group key."""
    return rows.withColumns(
        {"_address": F.xxhash64(*keys).bitwiseXOR(salt), "_group": F.struct(*keys)}
    )
