"""Detect drift between releases in null rates, value formats, categories and numeric distributions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import string_array_literal, total
from feedwarden.functions.text import join_labels, split_labels
from feedwarden.operators.cells import cells, fill_missing_column_stats
from feedwarden.operators.conform import select_typed_and_raw, published
from feedwarden.operators.matching import (
    SIDES,
    union_releases,
    is_side,
    side_count_aggs,
    union_with_label,
)
from feedwarden.operators.ordering import exact_percentile, add_running_totals

NULL_RATE_THRESHOLD = 0.01
NULL_LABELS_COLUMN = "_nulls"

# Maps each character class to its placeholder in a value pattern.
SHAPE_SYMBOLS = {
    string.digits: "9",
    string.ascii_uppercase: "A",
    string.ascii_lowercase: "a",
}


def null_rates(typed_df: DataFrame, contract: Contract) -> DataFrame:
    """Return `(column_name, null_rate)` for each non-PII column. The rate is null if there are no rows.

    If `add_null_labels` has been applied, the original columns are not required.
    """
    columns = contract.public_columns
    if NULL_LABELS_COLUMN in typed_df.columns:
        # Add a zero-count placeholder so that an empty release still yields a row per column.
        combinations = (
            typed_df.groupBy(NULL_LABELS_COLUMN)
            .count()
            .union(typed_df.sparkSession.sql("SELECT '', 0"))
        )
        null_count = total(
            "count",
            where=F.array_contains(
                split_labels(F.col(NULL_LABELS_COLUMN)), F.col("column_name")
            ),
        )
        per_column = combinations.withColumn(
            "column_name", F.explode(string_array_literal(columns))
        ).groupBy("column_name")
        return per_column.agg(
            F.try_divide(null_count, F.sum("count")).alias("null_rate")
        )
    counts = _count_non_nulls(typed_df, columns).select(
        "rows", F.explode_outer("filled").alias("column_name", "filled")
    )
    return counts.select(
        "column_name",
        F.try_divide(F.col("rows") - F.col("filled"), "rows").alias("null_rate"),
    )


def add_null_labels(typed_df: DataFrame, contract: Contract) -> DataFrame:
    """Add a column listing each row's null columns, which is much cheaper to store and scan than the full row."""
    return typed_df.withColumn(
        NULL_LABELS_COLUMN,
        join_labels({name: F.isnull(name) for name in contract.public_columns}),
    )


def null_rate_drift(
    previous: DataFrame,
    current: DataFrame,
    contract: Contract,
    threshold: float = NULL_RATE_THRESHOLD,
) -> DataFrame:
    """Compare the `null_rates` of two releases, flagging changes larger than the threshold as `shifted`."""
    combined_df = union_releases(
        null_rates(previous, contract),
        null_rates(current, contract),
        ["column_name", "null_rate"],
    )
    rates = (
        F.max(F.when(is_side(side), F.col("null_rate"))).alias(f"null_{side}")
        for side in SIDES
    )
    change = F.col("null_current") - F.col("null_previous")
    shifted = F.coalesce(F.abs(change) > threshold, F.lit(False))
    return (
        combined_df.groupBy("column_name")
        .agg(*rates)
        .withColumns({"rate_change": change, "shifted": shifted})
    )


def null_rate_shifts(
    drift: DataFrame, threshold: float = NULL_RATE_THRESHOLD
) -> DataFrame:
    """Filter a `null_rate_drift` result to columns whose absolute rate change strictly exceeds the threshold."""
    return drift.filter(F.abs("rate_change") > threshold).drop("shifted")


def null_shifts_by_group(
    previous: DataFrame,
    current: DataFrame,
    contract: Contract,
    group_col: str,
    min_rows: int = 30,
    threshold_pct: int = 1,
) -> DataFrame:
    """Return the groups and columns whose null rate changed by more than `threshold_pct` percentage points.

    Only groups with at least `min_rows` rows in each release are evaluated. Rates are compared as exact fractions.
    """

    def count_by_group(typed_df: DataFrame, side: str) -> DataFrame:
        per_group = _count_non_nulls(typed_df, contract.public_columns, group_col)
        return per_group.filter(F.col("rows") >= min_rows).toDF(
            group_col, f"rows_{side}", f"filled_{side}"
        )

    eligible_groups = count_by_group(previous, "previous").join(
        count_by_group(current, "current"), group_col
    )
    counts = eligible_groups.withColumn(
        "column_name", F.explode(F.map_keys("filled_current"))
    ).select(
        group_col,
        "column_name",
        *(f"rows_{side}" for side in SIDES),
        *(
            (F.col(f"rows_{s}") - F.col(f"filled_{s}")[F.col("column_name")]).alias(
                f"nulls_{s}"
            )
            for s in SIDES
        ),
    )
    prev_rows, curr_rows, prev_nulls, curr_nulls = (
        F.col(name).cast("decimal(16)") for name in counts.columns[2:]
    )
    scaled_change = curr_nulls * prev_rows - prev_nulls * curr_rows
    shifts = counts.filter(
        F.abs(scaled_change) * 100 > prev_rows * curr_rows * threshold_pct
    )
    return shifts.withColumn(
        "direction", F.when(scaled_change > 0, "up").otherwise("down")
    )


def format_drift(previous_fixes: DataFrame, current_fixes: DataFrame) -> DataFrame:
    """Compare two `count_fixes` results, using 0 where a release did not need a fix."""
    fixes = union_releases(
        previous_fixes, current_fixes, ["column_name", "kind", "n"]
    ).groupBy("column_name", "kind")
    return fixes.agg(
        *(total("n", where=is_side(side)).alias(f"n_{side}") for side in SIDES)
    )


def value_pattern_drift(
    previous_raw: DataFrame, current_raw: DataFrame, contract: Contract
) -> DataFrame:
    """Count raw value patterns (`7/14/2019` becomes `9/99/9999`) per release for each non-string column."""
    raw_dfs = {"previous": previous_raw, "current": current_raw}
    combined_df = union_with_label(
        "release_name",
        {side: select_typed_and_raw(raw, contract) for side, raw in raw_dfs.items()},
    )
    raw_columns = {
        field.name: F.col(published(field.name))
        for field in contract.public_fields
        if field.type != "string"
    }
    symbols = "".join(
        symbol * len(characters) for characters, symbol in SHAPE_SYMBOLS.items()
    )
    pattern = F.coalesce(
        F.translate(F.trim("value"), "".join(SHAPE_SYMBOLS), symbols), F.lit("")
    )
    return (
        cells(combined_df, raw_columns, ["release_name"])
        .groupBy("column_name", pattern.alias("shape"))
        .agg(*side_count_aggs("n_{}"))
    )


def category_drift(
    previous: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count categories that `appeared` or `vanished` and compute the total variation `distance` per string column."""
    prev_count = F.col("n_previous")
    curr_count = F.col("n_current")
    is_not_null = F.isnotnull("value")
    freq_diff = F.abs(
        F.try_divide(prev_count, F.lit(previous.count()))
        - F.try_divide(curr_count, F.lit(current.count()))
    )
    drift = (
        _compute_histograms(previous, current, columns)
        .groupBy("column_name")
        .agg(
            F.count_if(is_not_null & (prev_count == 0)).alias("appeared"),
            F.count_if(is_not_null & (curr_count == 0)).alias("vanished"),
            (F.sum(freq_diff) / 2).alias("distance"),
        )
    )
    capped_distance = F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance"))
    return fill_missing_column_stats(
        drift.withColumn("distance", capped_distance),
        columns,
        zero=["appeared", "vanished"],
    )


def number_drift(
    previous: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute both releases' exact medians and exact Kolmogorov-Smirnov distance (`max_gap`) per numeric column."""
    count_cols = [f"n_{side}" for side in SIDES]
    histograms = _compute_histograms(previous, current, columns).filter(
        F.isnotnull("value")
    )
    prev_cdf, curr_cdf = (
        F.try_divide(f"{name}_so_far", f"{name}_total") for name in count_cols
    )
    drift = (
        add_running_totals(histograms, ["value"], count_cols, ["column_name"])
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(
                exact_percentile("value", f"n_{side}", 50).alias(f"median_{side}")
                for side in SIDES
            ),
            F.max(F.abs(prev_cdf - curr_cdf)).alias("max_gap"),
        )
    )
    return fill_missing_column_stats(drift, columns, zero=count_cols)


def _compute_histograms(
    previous: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    values = cells(
        union_releases(previous, current, columns), columns, ["release_name"]
    )
    return values.groupBy("column_name", "value").agg(*side_count_aggs("n_{}"))


def _count_non_nulls(
    typed_df: DataFrame, columns: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return each group's row count (`rows`) and a map of column name to non-null count (`filled`)."""
    non_null_counts = F.map_from_arrays(
        string_array_literal(columns), F.array(*map(F.count, columns))
    )
    return typed_df.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), non_null_counts.alias("filled")
    )
