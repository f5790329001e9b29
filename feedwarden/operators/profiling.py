"""Data profiling for a release, used to write contracts, rules and thresholds."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract, Field, Spellings
from feedwarden.functions.measures import any_of, string_array_literal, total
from feedwarden.functions.text import number_text
from feedwarden.operators.cells import cells, fill_missing_column_stats
from feedwarden.operators.conform import parse_typed_value
from feedwarden.operators.plan_hints import add_codegen_barrier, filter_without_pushdown

# The types to propose for a new column, narrowest first.
CANDIDATE_TYPES = ("boolean", "date", "integer", "number")

# Columns are counted in batches to keep each task's hash table of distinct values small and its lookups fast.
COLUMNS_PER_BATCH = 7


def compute_column_profile(typed_df: DataFrame, contract: Contract) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mode (smallest on a tie) of each non-PII column."""
    string_cols = {
        field.name: F.col(field.name)
        for field in contract.public_fields
        if field.spark_type == "string"
    }
    numeric_cols = {
        field.name: _to_sortable_double(field)
        for field in contract.public_fields
        if field.name not in string_cols
    }
    string_counts_df, numeric_counts_df = (
        cells(add_codegen_barrier(typed_df), columns)
        .groupBy("column_name", F.col("value").cast(data_type).alias(output_col))
        .count()
        for output_col, data_type, columns in (
            ("text", "string", string_cols),
            ("number", "double", numeric_cols),
        )
    )
    histogram_df = string_counts_df.unionByName(
        numeric_counts_df, allowMissingColumns=True
    )
    is_not_null = F.isnotnull("number") | F.isnotnull("text")
    value = F.when(is_not_null, F.struct("number", "text"))
    summary_df = histogram_df.groupBy("column_name").agg(
        F.sum(F.when(~is_not_null, F.col("count"))).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.min(
            F.when(
                is_not_null,
                F.struct((-F.col("count")).alias("minus_count"), "number", "text"),
            )
        ).alias("top"),
    )
    profile_df = summary_df.select(
        "column_name",
        "null_count",
        "distinct_count",
        *(
            _format_cell(F.col(stat), contract).alias(f"{stat}_value")
            for stat in ("min", "max", "top")
        ),
        (-F.col("top.minus_count")).alias("top_count"),
    )
    return fill_missing_column_stats(
        profile_df,
        contract.public_columns,
        zero=["null_count", "distinct_count", "top_count"],
    )


def infer_column_types(
    raw_df: DataFrame,
    columns: Sequence[str],
    spellings: Spellings,
    min_percent: int = 99,
) -> DataFrame:
    """Infer the narrowest type that parses at least `min_percent` of each raw column's non-blank values."""
    return infer_types_from_counts(
        value_counts(raw_df.select(*columns)), columns, spellings, min_percent
    )


def value_counts(*dfs: DataFrame) -> DataFrame:
    """Return `(column_name, value, count)` for all-string DataFrames. Values are trimmed and nulls count as blank."""

    def count_values(df: DataFrame) -> DataFrame:
        # Group by column position so that the name lookup and trimming run once per distinct value.
        exploded_df = df.select(
            F.posexplode(F.array(*df.columns)).alias("_place", "_text")
        )
        raw_counts_df = exploded_df.groupBy(
            "_place", F.coalesce("_text", F.lit("")).alias("_text")
        ).count()
        column_name = F.get(string_array_literal(df.columns), "_place")
        return raw_counts_df.select(
            column_name.alias("column_name"), F.trim("_text").alias("value"), "count"
        )

    batch_dfs = (
        df.select(*columns)
        for df in dfs
        for columns in batched(df.columns, COLUMNS_PER_BATCH)
    )
    counts_df = reduce(DataFrame.union, map(count_values, list(batch_dfs) or dfs))
    return counts_df.groupBy("column_name", "value").agg(total("count").alias("count"))


def infer_types_from_counts(
    value_counts_df: DataFrame,
    columns: Sequence[str],
    spellings: Spellings,
    min_percent: int = 99,
) -> DataFrame:
    """Infer types as in `infer_column_types` from `value_counts` output, so that each distinct value is parsed once."""
    parsed_cols = {
        data_type: parse_typed_value(F.col("value"), data_type, spellings)
        for data_type in ("boolean", "date", "number")
    }
    type_counts_df = (
        value_counts_df.filter(F.col("value") != "")
        .withColumns(parsed_cols)
        .groupBy("column_name")
        .agg(
            total("count").alias("filled"),
            total("count", where=F.isnotnull("boolean")).alias("as_boolean"),
            total("count", where=F.isnotnull("date")).alias("as_date"),
            total(
                "count", where=F.col("number").try_cast("int") == F.col("number")
            ).alias("as_integer"),
            total("count", where=F.isnotnull("number")).alias("as_number"),
        )
    )
    non_blank_count = F.col("filled")
    matching_types = (
        F.when(
            (non_blank_count > 0)
            & (F.col(f"as_{data_type}") * 100 >= non_blank_count * min_percent),
            data_type,
        )
        for data_type in CANDIDATE_TYPES
    )
    stats_df = fill_missing_column_stats(
        type_counts_df, columns, zero=type_counts_df.columns[1:]
    ).withColumnRenamed("column_name", "source_name")
    return stats_df.withColumn(
        "proposed_type", F.coalesce(*matching_types, F.lit("string"))
    )


def find_attribute_conflicts(
    typed_df: DataFrame, entity_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Find entities (such as lenders) with multiple values for a string attribute that should have only one."""
    combinations_df = typed_df.groupBy(entity_col, *attributes).count()
    values_df = cells(combinations_df, attributes, [entity_col, "count"]).dropna(
        subset=[entity_col, "value"]
    )
    histogram_df = values_df.groupBy(entity_col, "column_name", "value").agg(
        F.sum("count").alias("rows")
    )
    summary_df = histogram_df.groupBy(entity_col, "column_name").agg(
        F.count("*").alias("variants"),
        F.min_by("value", F.struct(-F.col("rows"), "value")).alias("usual_value"),
        F.max("rows").alias("usual_rows"),
        (F.sum("rows") - F.max("rows")).alias("other_rows"),
    )
    return summary_df.filter(F.col("variants") > 1)


def find_pii_leaks(
    typed_df: DataFrame, contract: Contract, min_length: int = 8
) -> DataFrame:
    """Return `(row_id, personal_column, found_in)` where a published string contains a PII value from the same row.

    The search is a literal substring match that ignores ASCII case. PII values shorter than `min_length` are skipped
    because they cause false positives. The PII values themselves are never returned.
    """
    string_cols = contract.columns_of_type("string")
    pii_cols = contract.personal_columns
    pii_values = {name: F.col(name).cast("string") for name in pii_cols}

    # A cheap prefilter on the concatenated row eliminates nearly all rows and has no false negatives.
    row_text = F.upper(F.concat_ws("\n", *string_cols))
    candidates_df = filter_without_pushdown(
        typed_df,
        any_of(
            row_text.contains(F.upper(pii_value)) for pii_value in pii_values.values()
        ),
    )

    pii_df = cells(candidates_df, pii_values, ["row_id", *string_cols]).filter(
        F.length("value") >= min_length
    )
    pii_df = pii_df.withColumnsRenamed(
        {"column_name": "personal_column", "value": "_secret"}
    )
    comparisons_df = cells(
        pii_df, string_cols, ["row_id", "personal_column", "_secret"]
    )
    value, pii_value = (
        F.translate(name, string.ascii_lowercase, string.ascii_uppercase)
        for name in ("value", "_secret")
    )
    leaks_df = comparisons_df.filter(value.contains(pii_value))
    return leaks_df.select(
        "row_id", "personal_column", F.col("column_name").alias("found_in")
    )


def _to_sortable_double(field: Field) -> Column:
    """Cast a numeric, date or boolean field to a double that preserves its sort order."""
    return (
        F.unix_date(field.name) if field.type == "date" else F.col(field.name)
    ).cast("double")


def _format_cell(cell: Column, contract: Contract) -> Column:
    def has_type(data_type: str) -> Column:
        return F.col("column_name").isin(contract.columns_of_type(data_type))

    int_value = cell["number"].try_cast("int")
    return (
        F.when(has_type("number"), number_text(cell["number"]))
        .when(has_type("integer"), int_value.cast("string"))
        .when(has_type("date"), F.date_from_unix_date(int_value).cast("string"))
        .when(has_type("boolean"), (int_value == 1).cast("string"))
        .otherwise(cell["text"])
    )
