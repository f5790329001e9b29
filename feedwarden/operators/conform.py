"""Conform raw string columns to a contract's typed schema and track the fixes applied."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from feedwarden.contracts import Contract, Field, Spellings
from feedwarden.functions import parsing
from feedwarden.functions.csv_text import clean_name
from feedwarden.functions.measures import unpivot_to_rows, built_once
from feedwarden.functions.text import join_labels, split_labels

PARSED_TYPES = ("date", "number", "integer", "boolean")
US_DATE_PATTERN = r"^\d\d?/\d\d?/\d{4}\z"
FIXES_COLUMN = "_fixes"


def clean_column_names(raw: DataFrame) -> DataFrame:
    """Normalize column names, keeping the first of any duplicates and dropping unnamed columns."""
    positions: dict[str, int] = {}
    for index, header in enumerate(raw.columns):
        positions.setdefault(clean_name(header), index)
    positional_df = raw.toDF(*(f"_{index}" for index in range(len(raw.columns))))
    return positional_df.select(
        *(F.col(f"_{index}").alias(name) for name, index in positions.items() if name)
    )


def union_by_name(raw_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union raw DataFrames by cleaned column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(clean_column_names, raw_dfs),
    )


def parse_typed_value(
    raw_value: Column, declared_type: str, spellings: Spellings
) -> Column:
    match declared_type:
        case "date":
            return parsing.parse_date(raw_value, spellings.date_formats)
        case "number":
            return parsing.parse_number(raw_value)
        case "integer":
            return parsing.parse_integer(raw_value)
        case "boolean":
            return parsing.parse_boolean(
                raw_value, spellings.boolean_true, spellings.boolean_false
            )
        case "zip":
            return parsing.repair_zip(raw_value)
        case "status":
            return parsing.normalize_spelling(raw_value, spellings.status_map)
        case _:
            return parsing.clean_string(raw_value)


def published(name: str) -> str:
    """Return the name of the column where `select_typed_and_raw` stores a typed column's raw value."""
    return f"_published_{name}"


def select_typed_and_raw(
    raw: DataFrame,
    contract: Contract,
    keep: Sequence[str] = (),
    only: Collection[str] | None = None,
) -> DataFrame:
    """Select the typed and raw values of the contract's columns, optionally limited to those in `only`."""
    source_columns = {clean_name(name): name for name in reversed(raw.columns)}
    fields = [field for field in contract.fields if only is None or field.name in only]
    text_df = raw.select(
        *keep,
        *(
            _raw_text_column(source_columns.get(field.header), field.name)
            for field in fields
        ),
    )
    return text_df.select("*", *(_typed_column(contract, field) for field in fields))


def conform(
    raw: DataFrame,
    contract: Contract,
    keep: Sequence[str] = ("row_id",),
    only: Collection[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns followed by the contract's typed columns.

    Missing columns are null and extra columns are dropped. Spark already prunes unused columns, so listing the needed
    ones in `only` just speeds up query planning.
    """
    parsed_df = select_typed_and_raw(raw, contract, keep, only)
    return parsed_df.drop(
        *(name for name in parsed_df.columns if name.startswith(published("")))
    )


def conform_with_fix_labels(
    raw: DataFrame, contract: Contract, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Like `conform`, but add a column listing each row's fixes for `sum_fixes`."""
    # The labels depend only on the raw columns, so values and labels are computed in a single projection.
    parsed_df = select_typed_and_raw(raw, contract, keep)
    return parsed_df.withColumn(FIXES_COLUMN, _fix_labels(contract)).drop(
        *map(published, contract.columns)
    )


def conform_typed_table(df: DataFrame, contract: Contract) -> DataFrame:
    """Conform an already typed table, replacing NaN with null and leaving other values unchanged."""
    missing = [field for field in contract.fields if field.name not in df.columns]
    missing_required = [field.name for field in missing if field.required]
    if missing_required:
        raise ValueError(
            f"the table lacks required columns: {', '.join(missing_required)}"
        )
    float_fields = [
        f for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    nan_to_null = {
        f.name: F.when(~F.isnan(f.name), F.col(f.name) + 0).cast(f.dataType)
        for f in float_fields
    }
    return df.withColumns(
        nan_to_null
        | {field.name: F.lit(None).cast(field.spark_type) for field in missing}
    )


def sum_fixes(labelled_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return `(column_name, kind, n)` for each fix recorded by `conform_with_fix_labels`.

    There are few distinct combinations of fixes, so they are counted before being exploded.
    """
    combinations = labelled_df.groupBy(*within, FIXES_COLUMN).count()
    fixes = combinations.select(
        *within, "count", F.explode(split_labels(F.col(FIXES_COLUMN))).alias("fix")
    )
    column_name = F.substring_index("fix", ":", 1)
    kind = F.substring_index("fix", ":", -1)
    return fixes.groupBy(
        *within, column_name.alias("column_name"), kind.alias("kind")
    ).agg(F.sum("count").alias("n"))


def count_fixes(
    raw: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Count fixed and unparseable values by column and kind of fix, omitting zero counts.

    Whitespace trimming and ZIP+4 truncation are not counted.
    """
    return sum_fixes(conform_with_fix_labels(raw, contract, keep=within), within)


def count_unparseable(
    raw: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Count the non-blank values that fail to parse in each column, omitting zero counts."""
    return (
        _find_unparseable_cells(raw, contract, within)
        .groupBy(*within, "column_name")
        .agg(F.count("*").alias("n"))
    )


def find_unparseable_values(raw: DataFrame, contract: Contract) -> DataFrame:
    """Return each column's distinct unparseable values with their row count and first row ID."""
    cells = _find_unparseable_cells(raw, contract, ["row_id"])
    return cells.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_row_id")
    )


def _find_unparseable_cells(
    raw: DataFrame, contract: Contract, keep: Sequence[str]
) -> DataFrame:
    unparsed = (
        (name, F.when(F.isnull(name), F.trim(published(name))))
        for name in contract.columns_of_type(*PARSED_TYPES)
    )
    cells = select_typed_and_raw(raw, contract, keep).select(
        *keep, unpivot_to_rows("column_name string, raw_value string", unparsed)
    )
    return cells.filter(F.col("raw_value") != "")


@built_once
def _raw_text_column(source: str | None, name: str) -> Column:
    raw_value = (
        F.lit(None) if source is None else F.col("`" + source.replace("`", "``") + "`")
    )
    return raw_value.cast("string").alias(published(name))


@built_once
def _typed_column(contract: Contract, field: Field) -> Column:
    return parse_typed_value(
        F.col(published(field.name)), field.type, contract.spellings
    ).alias(field.name)


@built_once
def _fix_labels(contract: Contract) -> Column:
    return join_labels(
        {
            f"{field.name}:{kind}": condition
            for field in contract.public_fields
            for kind, condition in _fix_conditions(field, contract.spellings).items()
        }
    )


def _fix_conditions(field: Field, spellings: Spellings) -> dict[str, Column]:
    raw_value = F.col(published(field.name))
    conditions = {}
    match field.type:
        case "date":
            conditions["us_date_format"] = raw_value.contains("/") & raw_value.rlike(
                US_DATE_PATTERN
            )
        case "boolean":
            conditions["true_false_coding"] = F.upper(F.trim(raw_value)).isin(
                "TRUE", "FALSE"
            )
        case "zip":
            conditions["lost_leading_zero"] = parsing.lost_leading_zero(raw_value)
        case "status" if spellings.status_map:
            conditions["respelled"] = F.trim(raw_value).isin(*spellings.status_map)
    if field.type in PARSED_TYPES:
        conditions["unparseable"] = F.isnull(
            parse_typed_value(raw_value, field.type, spellings)
        ) & (F.trim(raw_value) != "")
    return conditions
