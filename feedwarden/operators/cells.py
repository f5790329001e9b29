"""Unpivot DataFrames to long format so that many columns can be analysed in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.measures import string_array_literal
from feedwarden.sources.tables import create_string_table


def cells(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one `(column_name, value)` row per input row and column, keeping nulls. Values must share a type."""
    names = list(values)
    value_array = F.array(*(values.values() if isinstance(values, Mapping) else names))
    exploded = df.select(
        *id_columns, F.posexplode(value_array).alias("_place", "value")
    )
    return exploded.select(
        *id_columns,
        F.get(string_array_literal(names), "_place").alias("column_name"),
        "value",
    )


def fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Return a row for each of `columns`, even if absent from `stats`. Null counts listed in `zero` become 0."""
    column_names = create_string_table(stats.sparkSession, column_name=columns)
    return column_names.join(stats, "column_name", "left").fillna(0, list(zero))
