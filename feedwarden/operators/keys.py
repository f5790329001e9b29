"""Identify records across releases by key and detect duplicate keys. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import total
from feedwarden.operators.skew import (
    KEY_BYTES,
    ROW_ID_COLUMNS,
    attach_facts,
    add_group_size,
    fits_broadcast,
    aggregate_groups,
    with_group_facts,
)
from feedwarden.sources.workspace import stage


def add_snapshot_key(typed_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `snapshot_key`, a hash of the typed key values that downstream consumers can use as a join key.

    Values are serialized as JSON before hashing, so a string cannot be mistaken for a delimiter or a null. The library
    itself always compares the key values, never the hash.
    """
    return typed_df.withColumn(
        "snapshot_key", F.md5(F.to_json(F.struct(*key), {"ignoreNullFields": "false"}))
    )


def repeated_keys(
    typed_df: DataFrame, key: Sequence[str], identity: Sequence[str] = ROW_ID_COLUMNS
) -> DataFrame:
    """The `key_count` of each key that occurs more than once, laid out for `attach_facts`."""
    return aggregate_groups(
        typed_df,
        key,
        [F.count("*").alias("key_count")],
        F.col("key_count") > 1,
        identity,
    )


def add_key_count(
    typed_df: DataFrame,
    key: Sequence[str],
    identity: Sequence[str] = ROW_ID_COLUMNS,
    wide: bool = False,
) -> DataFrame:
    """Add `key_count`, the number of rows sharing each row's key, without deduplicating.

    For `wide` rows, the duplicate keys are staged first so that Spark knows their size. If they are small enough, Spark
    broadcasts them and avoids shuffling the rows. Otherwise, the counts are computed in place instead of being joined.
    """
    duplicate_keys = repeated_keys(typed_df, key, identity)
    if wide:
        duplicate_keys = stage(duplicate_keys, "repeated-keys")
        if not fits_broadcast(duplicate_keys.count(), KEY_BYTES):
            return add_group_size(typed_df, duplicate_keys, "key_count", key, identity)
    joined_df = attach_facts(typed_df, duplicate_keys, key, "left", identity)
    return joined_df.withColumn("key_count", F.coalesce("key_count", F.lit(1)))


def key_membership(
    typed_df: DataFrame, key: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return each row's key hash, along with the row count and first row ID for that key."""
    aggs = [F.count("*").alias("key_count"), F.min("row_id").alias("first_row_id")]
    joined_df = with_group_facts(
        typed_df, [*within, *key], aggs, having=F.col("key_count") > 1
    )
    return add_snapshot_key(joined_df, key).select(
        *within,
        "row_id",
        "snapshot_key",
        F.coalesce("key_count", F.lit(1)).alias("key_count"),
        F.coalesce("first_row_id", "row_id").alias("first_row_id"),
    )


def find_duplicate_key_records(typed_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with duplicate keys and their `key_count`. These rows are reported but never matched."""
    return attach_facts(
        typed_df, stage(repeated_keys(typed_df, key), "repeated-keys"), key, "inner"
    )


def ambiguous_keys(
    previous: DataFrame, current: DataFrame, contract: Contract
) -> DataFrame:
    """Return one row per duplicate key in the current release. `variants == 1` indicates exact duplicates."""
    variants = (
        find_duplicate_key_records(current, contract.key)
        .groupBy(*contract.public_columns)
        .agg(
            F.min("row_id").alias("_first"),
            F.max("row_id").alias("_last"),
            F.count("*").alias("_copies"),
        )
        .select(*contract.key, "_first", "_last", "_copies")
    )
    combined_df = variants.unionByName(
        previous.select(*contract.key), allowMissingColumns=True
    )
    key_stats = combined_df.groupBy(*contract.key).agg(
        F.min("_first").alias("first_row_id"),
        F.max("_last").alias("last_row_id"),
        total("_copies").alias("key_count"),
        F.count("_copies").alias("variants"),
        F.count_if(F.isnull("_copies")).alias("previous_count"),
    )
    return key_stats.filter(F.col("variants") > 0).drop(*contract.key)
