"""Queries that return the failures of one rule family across both feeds, as `(feed, row_id, rule_id, severity)`.

They avoid the cost of a full validation when investigating one type of failure: only the columns referenced by the
family's rules are scanned, and key counts are computed only for the family that needs them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedwarden.contracts import FEEDS
from feedwarden.operators.matching import union_with_label
from feedwarden.operators.rules import apply_rules, check_release, get_rule_failures
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql

# Maps each feed name to the family's rule IDs.
RuleFamily = Mapping[str, Sequence[str]]

COMPLETENESS_RULES = {
    "loans": ["C1", "C2", "C3", "C4", "C5"],
    "retail": ["C1", "C2", "C3"],
}
CONDITIONAL_COMPLETENESS_RULES = {"loans": ["C6", "X4"]}
DOMAIN_RULES = {"loans": ["V1", "V2", "V10"]}
PATTERN = {"loans": ["V3", "V9"], "retail": ["V4"]}
RANGE_RULES = {"loans": ["V4", "V5", "V6", "V7", "V8"], "retail": ["V1", "V2"]}
AMOUNT_ORDER_RULES = {"loans": ["X1", "X6"]}
DATE_ORDER_RULES = {"loans": ["X5", "X7", "X8"]}
FISCAL_YEAR_RULES = {"loans": ["X2"]}
STATUS_DATE_RULES = {"loans": ["X3"]}
SIGN_RULES = {"retail": ["V3", "X1", "X2"]}
KNOWN_ISSUE_RULES = {"loans": ["K1"], "retail": ["K1"]}
UNIQUENESS_RULES = {"loans": ["U1"], "retail": ["U1"]}


def _failures(spark: SparkSession, folder: str, family: RuleFamily) -> DataFrame:
    def get_feed_failures(feed: str) -> DataFrame:
        contract = replace(
            FEEDS[feed],
            rules=[rule for rule in FEEDS[feed].rules if rule.id in family[feed]],
        )
        check_fn = (
            check_release
            if contract.rules_reading("key_count", "snapshot_key")
            else apply_rules
        )
        return get_rule_failures(
            check_fn(inputs.typed(spark, folder, feed), contract), contract
        )

    return union_with_label("feed", {feed: get_feed_failures(feed) for feed in family})


def _failures_sql(family: RuleFamily) -> str:
    return sql.union(
        f"""SELECT '{feed}' AS feed, * FROM ({sql.failures(FEEDS[feed], f"{feed}_current")})
        WHERE rule_id IN ({sql.quoted(rule_ids)})"""
        for feed, rule_ids in family.items()
    )


def completeness_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with missing required values."""
    return _failures(spark, folder, COMPLETENESS_RULES)


def conditional_completeness_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows missing a value that is required for their year or status."""
    return _failures(spark, folder, CONDITIONAL_COMPLETENESS_RULES)


def domain_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with codes outside the allowed values."""
    return _failures(spark, folder, DOMAIN_RULES)


def pattern_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with identifiers that do not match the expected pattern."""
    return _failures(spark, folder, PATTERN)


def range_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with numeric values that are out of bounds or in a suspicious range."""
    return _failures(spark, folder, RANGE_RULES)


def amount_order_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows where a component amount exceeds its total."""
    return _failures(spark, folder, AMOUNT_ORDER_RULES)


def date_order_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with dates that are out of order or later than the release's as-of date."""
    return _failures(spark, folder, DATE_ORDER_RULES)


def fiscal_year_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows where the fiscal year is inconsistent with the approval date."""
    return _failures(spark, folder, FISCAL_YEAR_RULES)


def status_date_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with a charge-off status but no charge-off date, or vice versa."""
    return _failures(spark, folder, STATUS_DATE_RULES)


def sign_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows where the sign of the quantity conflicts with the price or invoice type."""
    return _failures(spark, folder, SIGN_RULES)


def known_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with known source data issues, which are counted but never flag or quarantine a row."""
    return _failures(spark, folder, KNOWN_ISSUE_RULES)


def uniqueness_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with duplicate keys."""
    return _failures(spark, folder, UNIQUENESS_RULES)


COMPLETENESS_FAILURES_SQL = _failures_sql(COMPLETENESS_RULES)
CONDITIONAL_COMPLETENESS_FAILURES_SQL = _failures_sql(CONDITIONAL_COMPLETENESS_RULES)
DOMAIN_FAILURES_SQL = _failures_sql(DOMAIN_RULES)
PATTERN_FAILURES_SQL = _failures_sql(PATTERN)
RANGE_FAILURES_SQL = _failures_sql(RANGE_RULES)
AMOUNT_ORDER_FAILURES_SQL = _failures_sql(AMOUNT_ORDER_RULES)
DATE_ORDER_FAILURES_SQL = _failures_sql(DATE_ORDER_RULES)
FISCAL_YEAR_FAILURES_SQL = _failures_sql(FISCAL_YEAR_RULES)
STATUS_DATE_FAILURES_SQL = _failures_sql(STATUS_DATE_RULES)
SIGN_FAILURES_SQL = _failures_sql(SIGN_RULES)
KNOWN_ISSUES_SQL = _failures_sql(KNOWN_ISSUE_RULES)
UNIQUENESS_FAILURES_SQL = _failures_sql(UNIQUENESS_RULES)
