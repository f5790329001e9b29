"""Streaming sources for folders of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwarden.sources.storage import Storage, escape_glob
from feedwarden.sources.workspace import new_workspace_path

BATCH_BYTES = 64 * 1024**3


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, in micro-batches of up to `batch_bytes`.

    Batches contain whole files, so a larger file gets a batch of its own. The schema is explicit, never inferred.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(escape_glob(input_path))


def replay_table(
    spark: SparkSession, path: str, columns: Sequence[str], min_batches: int = 3
) -> DataFrame:
    """Stream the given columns of an existing table in bounded micro-batches to backfill a job.

    Batches contain whole files, so a table with too few files is first repartitioned into the shared folder.
    """
    df = spark.read.parquet(path).select(*columns)
    file_count, size_bytes = Storage(spark, path).files_and_bytes(path)
    if file_count < min_batches:
        path = new_workspace_path(spark, "inbox")
        df.repartition(min_batches).write.parquet(path)
        _, size_bytes = Storage(spark, path).files_and_bytes(path)
    return read_file_stream(
        spark, path, df.schema, min(BATCH_BYTES, size_bytes // min_batches + 1)
    )
