"""Running totals and ranks that avoid shuffling a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.sources.workspace import stage

ONE_RANGE_ROWS = 100_000


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add `<col>_so_far` (including the current row) and `<col>_total` for each count column, per `within` group.

    The rows are range-partitioned and staged so that both downstream reads see the same partition boundaries. Each
    partition is summed independently, and only the subtotals are summed across partitions. `order_by` must be unique
    within a group, and the `within` columns must not be null. Inputs with a known small `row_count` use one partition.
    """
    if row_count is not None and row_count <= ONE_RANGE_ROWS:
        group_window = Window.partitionBy(*within)
        windows = {"so_far": group_window.orderBy(*order_by), "total": group_window}
        sums = {
            f"{name}_{suffix}": F.sum(name).over(window)
            for name in count_cols
            for suffix, window in windows.items()
        }
        return df.coalesce(1).withColumns(sums)

    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    staged_df = stage(partitioned_df, "ranges")
    subtotal_window = Window.partitionBy(*within).orderBy("_range")
    preceding_window = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = subtotal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = staged_df.groupBy(*within, "_range").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets_df = subtotals_df.select(
        *within,
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_so_far"
            )
            for name in count_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in count_cols
        ),
    )
    partition_window = (
        Window.partitionBy(*within, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in count_cols
    }
    return (
        staged_df.join(offsets_df, [*within, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Prepend a column of consecutive 1-based row numbers per group, in the given order."""
    numbered_df = add_running_totals(
        df.withColumn("_rows", F.lit(1)), order_by, ["_rows"], within, row_count
    )
    return numbered_df.select(
        F.col("_rows_so_far").alias(output_col),
        *(column for column in df.columns if column != output_col),
    )


def exact_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Aggregate a histogram with running totals to the smallest value whose cumulative share reaches `percent`."""
    meets_threshold = (F.col(count_col) > 0) & (
        F.col(f"{count_col}_so_far") * 100 >= F.col(f"{count_col}_total") * percent
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))
