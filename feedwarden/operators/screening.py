"""Prefilter rows that may have duplicate keys, without shuffling the full rows.

Only key hashes are shuffled and counted. Frequent hashes are added to Spark's Bloom filter, which, unlike a list of
keys, has a fixed size for any table. It can produce false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.sources.workspace import StagingArea

# A 2 MB filter. With FILTER_KEYS entries, the false positive rate is about one in seven.
FILTER_BITS = 2**24
FILTER_KEYS = 4_000_000


def build_duplicate_key_filter(
    rows: DataFrame, key: Sequence[str], staging: StagingArea, at_least: int = 2
) -> Column | None:
    """Build a predicate matching every row whose key occurs `at_least` times or more, plus a few false positives.

    The predicate has the same value for all rows with the same key, is never null, and is valid until `staging` is
    removed. Return None if the number of frequent keys exceeds the filter's capacity.
    """
    key_hash = F.xxhash64(*key)
    hash_counts_df = rows.groupBy(key_hash.alias("hash")).count()
    frequent_hashes_df = staging.stage(
        hash_counts_df.filter(F.col("count") >= at_least).select("hash")
    )
    if frequent_hashes_df.count() > FILTER_KEYS:
        return None
    return _bloom_might_contain(key_hash, frequent_hashes_df)


def _bloom_might_contain(value: Column, hashes_df: DataFrame) -> Column:
    """Test `value` against a Bloom filter of the `hash` column. PySpark has no wrappers for these two built-ins."""
    spark = hashes_df.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql

    def build_catalyst_expr(expr_class, *args: Column):
        return expr_class(*(spark._jsparkSession.expression(arg._jc) for arg in args))

    size_args = (F.lit(number).cast("bigint") for number in (FILTER_KEYS, FILTER_BITS))
    bloom_agg = build_catalyst_expr(
        jvm_sql.catalyst.expressions.aggregate.BloomFilterAggregate,
        F.col("hash"),
        *size_args,
    ).toAggregateExpression()
    bloom_df = hashes_df.coalesce(1).agg(
        Column(jvm_sql.classic.ExpressionUtils.column(bloom_agg)).alias("bloom")
    )
    might_contain = build_catalyst_expr(
        jvm_sql.catalyst.expressions.BloomFilterMightContain, bloom_df.scalar(), value
    )
    return Column(jvm_sql.classic.ExpressionUtils.column(might_contain)).eqNullSafe(
        True
    )
