"""Queries that measure data drift between the previous and current releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwarden.contracts import LOANS, Contract
from feedwarden.operators import drift
from feedwarden.operators.conform import count_fixes
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql

CATEGORY_COLUMNS = (
    "loan_status",
    "business_type",
    "business_age",
    "processing_method",
    "project_state",
    "naics_code",
    "lender_id",
)

_SIDE_COUNTS_SQL = """
    count(*) FILTER (release_name = 'previous') AS n_previous,
    count(*) FILTER (release_name = 'current') AS n_current"""


def _per_column_sql(
    feed: str, contract: Contract, columns: Sequence[str], template: str
) -> str:
    """Build SQL that unions `template` for each column `{name}`, exposing both typed releases as the `stacked` CTE."""
    releases_sql = sql.each_side(lambda side: sql.typed(contract, f"{feed}_{side}"))
    return f"WITH stacked AS MATERIALIZED ({releases_sql}) {sql.union(template.format(name=name) for name in columns)}"


def null_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each column's null rate between releases and flag shifts of more than one percentage point."""
    return inputs.union_feeds(
        spark,
        lambda feed, contract: drift.null_rate_drift(
            *inputs.read_typed_pair(spark, folder, feed), contract
        ),
    )


_NULL_RATES_SQL = """
    SELECT '{name}' AS column_name, avg(if({name} IS NULL, 1, 0)) FILTER (release_name = 'previous') AS null_previous,
        avg(if({name} IS NULL, 1, 0)) FILTER (release_name = 'current') AS null_current,
        null_current - null_previous AS rate_change, coalesce(abs(rate_change) > 0.01, false) AS shifted
    FROM stacked"""

NULL_RATE_DRIFT_SQL = sql.each_feed(
    lambda feed, contract: _per_column_sql(
        feed, contract, contract.public_columns, _NULL_RATES_SQL
    )
)


def null_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Return columns whose null rate changed by more than one percentage point."""
    return drift.null_rate_shifts(null_rate_drift(spark, folder))


NULL_RATE_SHIFTS_SQL = (
    f"SELECT * EXCLUDE (shifted) FROM ({NULL_RATE_DRIFT_SQL}) WHERE shifted"
)


def null_shifts_by_lender(spark: SparkSession, folder: str) -> DataFrame:
    """Find null rate shifts per lender, such as when a lender stops or starts populating a column."""
    return drift.null_shifts_by_group(
        *inputs.read_typed_pair(spark, folder, "loans"), LOANS, "lender_id"
    )


_LENDER_NULLS_SQL = """
    SELECT *, if(nulls_current * rows_previous > nulls_previous * rows_current, 'up', 'down') AS direction
    FROM (
        SELECT lender_id, '{name}' AS column_name, count(*) FILTER (release_name = 'previous') AS rows_previous,
            count(*) FILTER (release_name = 'current') AS rows_current,
            count(*) FILTER (release_name = 'previous' AND {name} IS NULL) AS nulls_previous,
            count(*) FILTER (release_name = 'current' AND {name} IS NULL) AS nulls_current
        FROM stacked WHERE lender_id IS NOT NULL GROUP BY 1)
    WHERE least(rows_previous, rows_current) >= 30
        AND 100 * abs(nulls_current * rows_previous - nulls_previous * rows_current) > rows_previous * rows_current"""

NULL_SHIFTS_BY_LENDER_SQL = _per_column_sql(
    "loans", LOANS, LOANS.public_columns, _LENDER_NULLS_SQL
)


def format_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare format normalization counts between each feed's releases."""

    def compare_fix_counts(feed: str, contract: Contract) -> DataFrame:
        return drift.format_drift(
            *(
                count_fixes(raw_df, contract)
                for raw_df in inputs.read_raw_pair(spark, folder, feed)
            )
        )

    return inputs.union_feeds(spark, compare_fix_counts)


FORMAT_DRIFT_SQL = sql.each_feed(
    lambda feed, contract: f"""
        SELECT column_name, kind, coalesce(p.n, 0) AS n_previous, coalesce(c.n, 0) AS n_current
        FROM ({sql.fix_counts(contract, f"{feed}_previous")}) p
        FULL JOIN ({sql.fix_counts(contract, f"{feed}_current")}) c USING (column_name, kind)"""
)


def value_shape_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare raw loan value patterns between releases to detect format changes that normalization counts miss."""
    return drift.value_pattern_drift(
        *inputs.read_raw_pair(spark, folder, "loans"), LOANS
    )


_RAW_TEXTS_SQL = sql.each_side(
    lambda side: sql.union(
        f"SELECT '{field.name}' AS column_name, coalesce(trim({field.header}, ' '), '') AS spelling FROM loans_{side}"
        for field in LOANS.fields
        if field.type != "string"
    )
)

VALUE_SHAPE_DRIFT_SQL = f"""
    SELECT column_name,
        regexp_replace(regexp_replace(regexp_replace(spelling, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'),
            '[a-z]', 'a', 'g') AS shape,
        {_SIDE_COUNTS_SQL}
    FROM ({_RAW_TEXTS_SQL}) GROUP BY 1, 2"""


def category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift and count added and removed categories for each categorical loan column."""
    return drift.category_drift(
        *inputs.read_typed_pair(spark, folder, "loans"), CATEGORY_COLUMNS
    )


_CODE_MIX_SQL = f"""
    SELECT '{{name}}' AS column_name, count(code) FILTER (n_previous = 0) AS appeared,
        count(code) FILTER (n_current = 0) AS vanished,
        sum(abs(n_previous / (SELECT nullif(count(*), 0) FROM loans_previous)
            - n_current / (SELECT nullif(count(*), 0) FROM loans_current))) / 2 AS distance
    FROM (SELECT {{name}} AS code, {_SIDE_COUNTS_SQL} FROM stacked GROUP BY 1)"""

CATEGORY_DRIFT_SQL = _per_column_sql("loans", LOANS, CATEGORY_COLUMNS, _CODE_MIX_SQL)


def number_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift in each numeric loan column to detect changes in units or scale."""
    return drift.number_drift(
        *inputs.read_typed_pair(spark, folder, "loans"), LOANS.columns_of_type("number")
    )


_DISTRIBUTIONS_SQL = f"""
    SELECT '{{name}}' AS column_name, {_SIDE_COUNTS_SQL},
        quantile_disc(x, 0.5) FILTER (release_name = 'previous') AS median_previous,
        quantile_disc(x, 0.5) FILTER (release_name = 'current') AS median_current, max(abs(gap)) AS max_gap
    FROM (
        SELECT release_name, {{name}} AS x,
            count(*) FILTER (release_name = 'previous') OVER (ORDER BY {{name}})
                / nullif(count(*) FILTER (release_name = 'previous') OVER (), 0)
            - count(*) FILTER (release_name = 'current') OVER (ORDER BY {{name}})
                / nullif(count(*) FILTER (release_name = 'current') OVER (), 0) AS gap
        FROM stacked WHERE {{name}} IS NOT NULL)"""

NUMBER_DRIFT_SQL = _per_column_sql(
    "loans", LOANS, LOANS.columns_of_type("number"), _DISTRIBUTIONS_SQL
)
