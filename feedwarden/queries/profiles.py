"""Exact and approximate data profiling queries for releases."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from feedwarden.contracts import LOANS
from feedwarden.operators import estimates, profiling
from feedwarden.operators.history import RELEASE_COLUMN
from feedwarden.operators.matching import SIDES, union_with_label
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql
from feedwarden.sources.versions import VersionedFolder
from feedwarden.sources.workspace import new_workspace_path

LENDER_ATTRIBUTES = (
    "bank_name",
    "bank_fdic_number",
    "bank_ncua_number",
    "bank_street",
    "bank_city",
    "bank_state",
    "bank_zip",
)
PERCENTILES = (1, 25, 50, 75, 99)

_CURRENT_SQL = (
    f"WITH c AS MATERIALIZED {sql.typed(LOANS, 'loans_current', personal=True)} "
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null count, distinct count, min, max and most frequent value of each public loan column."""
    return profiling.compute_column_profile(inputs.typed(spark, folder, "loans"), LOANS)


COLUMN_PROFILE_SQL = _CURRENT_SQL + sql.union(
    f"""SELECT '{name}' AS column_name, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_count,
        count(v) AS distinct_count, CAST(min(v) AS VARCHAR) AS min_value, CAST(max(v) AS VARCHAR) AS max_value,
        CAST(first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS VARCHAR) AS top_value,
        coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {name} AS v, count(*) AS n FROM c GROUP BY 1)"""
    for name in LOANS.public_columns
)


def personal_data_leak_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find borrower names and street addresses that have leaked into public columns."""
    return profiling.find_pii_leaks(inputs.typed(spark, folder, "loans"), LOANS)


_ASCII_LOWER_SQL = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

PERSONAL_DATA_LEAK_SCAN_SQL = _CURRENT_SQL + sql.union(
    f"""SELECT row_id, '{pii_col}' AS personal_column, '{name}' AS found_in FROM c
    WHERE length({pii_col}) >= 8 AND contains({_ASCII_LOWER_SQL.format(name)}, {_ASCII_LOWER_SQL.format(pii_col)})"""
    for pii_col in LOANS.personal_columns
    for name in LOANS.columns_of_type("string")
)


def lender_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find lenders whose name, FDIC/NCUA number or address is inconsistent across loans."""
    return profiling.find_attribute_conflicts(
        inputs.typed(spark, folder, "loans"), "lender_id", LENDER_ATTRIBUTES
    )


LENDER_ATTRIBUTE_CONFLICTS_SQL = _CURRENT_SQL + sql.union(
    f"""SELECT lender_id, '{name}' AS column_name, count(*) AS variants, first(v ORDER BY n DESC, v) AS usual_value,
        max(n) AS usual_rows, CAST(sum(n) - max(n) AS BIGINT) AS other_rows
    FROM (SELECT lender_id, {name} AS v, count(*) AS n FROM c GROUP BY 1, 2)
    WHERE lender_id IS NOT NULL AND v IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
    for name in LENDER_ATTRIBUTES
)


def draft_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a type for each raw non-PII column of the previous loan release, as a first draft of a contract."""
    pii_headers = (field.header for field in LOANS.fields if field.pii)
    raw_df = inputs.table(spark, folder, "loans_previous").drop(*pii_headers)
    return profiling.infer_column_types(
        raw_df,
        [name for name, dtype in raw_df.dtypes if dtype == "string"],
        LOANS.spellings,
    )


DRAFT_COLUMN_TYPES_SQL = f"""
    SELECT *, CASE WHEN filled = 0 THEN 'string'
        {sql.listed(profiling.CANDIDATE_TYPES, "WHEN 100 * as_{0} >= 99 * filled THEN '{0}'", " ")}
        ELSE 'string' END AS proposed_type
    FROM (
        SELECT source_name, count({sql.parse_column("v", "string", LOANS)}) AS filled,
            count({sql.parse_column("v", "boolean", LOANS)}) AS as_boolean,
            count({sql.parse_column("v", "date", LOANS)}) AS as_date,
            count(*) FILTER ({sql.parse_column("v", "integer", LOANS)} = {sql.parse_column("v", "number", LOANS)}) AS as_integer,
            count({sql.parse_column("v", "number", LOANS)}) AS as_number
        FROM (SELECT p.* EXCLUDE (row_id, borrname, borrstreet) FROM (SELECT 1) LEFT JOIN loans_previous p ON true)
        UNPIVOT INCLUDE NULLS (v FOR source_name IN (COLUMNS(*)))
        GROUP BY 1)"""


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts per release and loan column, to cheaply detect drops or spikes in cardinality."""
    return estimates.approx_distinct_profile(
        inputs.read_typed_history(spark, folder), LOANS.public_columns, [RELEASE_COLUMN]
    )


def approx_number_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each `number`-typed loan column in both releases, as a basis for range limits."""
    columns = LOANS.columns_of_type("number")
    releases = zip(SIDES, inputs.read_typed_pair(spark, folder, "loans"))
    return union_with_label(
        "release_name",
        {
            side: estimates.approx_quantiles(df, columns, PERCENTILES)
            for side, df in releases
        },
    )


def approx_release_overlap(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Estimate the key overlap between each pair of releases from one compact stored sketch per release."""
    sketches_df = estimates.key_sketches(
        inputs.read_typed_history(spark, folder), LOANS.key, RELEASE_COLUMN
    )
    sketch_store = VersionedFolder(
        spark, store or new_workspace_path(spark, "key-sketches")
    )
    return estimates.estimate_release_overlap(
        sketch_store.write("sketches", sketches_df), RELEASE_COLUMN
    )


def sampled_rule_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the loan rules' failure rates from a reproducible 10% random sample."""
    return estimates.estimate_rule_failure_rates(
        inputs.typed(spark, folder, "loans"), LOANS, fraction=0.1
    )
