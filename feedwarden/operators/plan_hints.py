"""Query plan workarounds that keep Spark fast on DataFrames with many derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PARTITIONS = 2**31 - 1


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `df.where(condition)`, but prevent predicate pushdown.

    A predicate such as "fails any error rule" cannot prune a scan. If pushed down, it would re-parse a column for every
    reference, and the number of constraints Spark infers from it would double with each referenced column.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    Otherwise a downstream sort or aggregation fuses the type casts and all rules into its own loop, which the JVM then
    runs less than half as fast.
    """
    return df.coalesce(MAX_PARTITIONS)
