"""Detection of files redelivered under a different name, whose rows would be double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.csv_text import record_count
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.operators.skew import with_group_facts
from feedwarden.sources.archive import BYTE_ORDER_MARK
from feedwarden.sources.workspace import stage

FILE_KEY = ["file_name"]


def find_redelivered_files(files_df: DataFrame) -> DataFrame:
    """Find archived files that duplicate an earlier file. The original is the first by landing time, then name.

    The comparison ignores a byte-order mark, line ending style and trailing newlines; `same_bytes` flags byte-identical
    files. `same_delivery` flags files with an earlier copy in the same delivery. Files without data records are never
    treated as duplicates. Contents are hashed to SHA-256 digests as they are read and are never shuffled.
    """
    content, text = F.col("content"), F.col("text")
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    normalized_df = files_df.withColumn(
        "text", F.rtrim(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), F.lit("\n"))
    )
    header_count = F.when(text.startswith("\n"), 0).otherwise(1)
    digests_df = normalized_df.select(
        "file_name",
        "feed",
        "release_tag",
        "landed_at",
        F.sha2(content, 256).alias("bytes_digest"),
        F.sha2(text, 256).alias("text_digest"),
        (record_count(text) - header_count).cast("bigint").alias("doubled_rows"),
    )
    digests_df = stage(
        filter_without_pushdown(digests_df, F.col("doubled_rows") > 0), "file-digests"
    )

    earliest_file = F.min(F.struct("landed_at", "file_name", "bytes_digest"))
    aggs = [earliest_file.alias("original"), F.count("*").alias("copies")]
    duplicates_df = stage(
        with_group_facts(
            digests_df, ["text_digest"], aggs, F.col("copies") > 1, "inner", FILE_KEY
        ),
        "copies",
    )
    delivery_key = ["text_digest", "feed", "release_tag"]
    duplicates_df = with_group_facts(
        duplicates_df,
        delivery_key,
        [earliest_file.alias("first_here")],
        how="inner",
        identity=FILE_KEY,
    )
    return duplicates_df.filter("file_name != original.file_name").select(
        "file_name",
        "feed",
        "release_tag",
        F.col("original.file_name").alias("original_file_name"),
        F.expr("bytes_digest = original.bytes_digest").alias("same_bytes"),
        F.expr("file_name != first_here.file_name").alias("same_delivery"),
        "doubled_rows",
    )
