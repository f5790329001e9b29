"""Verification of delivered files against the checksums in the publisher's manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.sources.file_tasks import sha256
from feedwarden.sources.files import NoFilesError, inspect_files, scan_files
from feedwarden.sources.tables import empty_table


def file_digests(spark: SparkSession, pattern: str) -> DataFrame:
    """Return `(file_name, actual_sha256, size_bytes)` for each matching file, hashed in chunks on the executors."""
    _, paths_df = scan_files(spark, pattern, "binaryFile")
    digest = F.coalesce("found", F.raise_error(F.col("error"))).alias("actual_sha256")
    return inspect_files(paths_df, sha256).select("file_name", digest, "size_bytes")


def verify_manifest(
    spark: SparkSession, pattern: str, manifest_df: DataFrame
) -> DataFrame:
    """Report each listed or delivered file as `ok`, `changed`, `missing` or `unlisted`. Mismatches do not raise."""
    try:
        actual_df = file_digests(spark, pattern)
    except NoFilesError:
        actual_df = empty_table(
            spark, "file_name string, actual_sha256 string, size_bytes bigint"
        )
    expected_df = manifest_df.select(
        "file_name", F.col("sha256").alias("expected_sha256")
    )
    status = (
        F.when(F.isnull("actual_sha256"), "missing")
        .when(F.isnull("expected_sha256"), "unlisted")
        .when(F.col("actual_sha256") == F.col("expected_sha256"), "ok")
        .otherwise("changed")
    )
    return expected_df.join(actual_df, "file_name", "full").withColumn("status", status)
