"""Helpers for reading and writing Parquet tables and creating small constant DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.sources.storage import escape_glob

LINEAGE_COLUMNS = ("source_file", "source_row")


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    return spark.read.load(table_path(folder, name), "parquet", schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def with_lineage(df: DataFrame) -> DataFrame:
    """Add source file and row index columns to identify the rows of a Parquet table that has no ID column."""
    lineage_exprs = (F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, lineage_exprs)))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
    )


def create_string_table(
    spark: SparkSession, **columns: Sequence[str | None]
) -> DataFrame:
    """Create a DataFrame from the given string columns, such as a contract's column names."""
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )
