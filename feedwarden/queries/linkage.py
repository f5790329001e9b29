"""Queries that evaluate the loan key and suggest matches and near-duplicate groups where exact matching fails."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from feedwarden.contracts import LOANS
from feedwarden.operators import key_search, linkage
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql

KEY_CANDIDATES = (*LOANS.key, "lender_id", "naics_code", "term_months")

# A loan missing any of these fields has too little identifying information to be matched.
IDENTIFYING_FIELDS = ("lender_id", "approval_date", "gross_approval")

# Unmatched records are retried on the extended key, then with one field of KEY_RELAXATION_ORDER left out per pass,
# starting with the most frequently revised.
EXTENDED_KEY = (*LOANS.key, "lender_id", "naics_code")
KEY_RELAXATION_ORDER = (
    "sba_guaranteed",
    "jobs_supported",
    "interest_rate",
    "gross_approval",
    "approval_date",
    "borrower_zip",
    "project_state",
)


def normalization_match_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matches lost when each key field is compared on its raw value instead of its typed value."""
    return key_search.normalization_match_gain(
        *inputs.read_raw_pair(spark, folder, "loans"), LOANS
    )


def _match_count_sql(raw_fields: Collection[str]) -> str:
    key_sql = sql.listed(
        (
            f"coalesce({field.header}, '')"
            if field.name in raw_fields
            else sql.parse_column(field.header, field.type, LOANS)
        )
        for field in LOANS.fields
        if field.name in LOANS.key
    )
    unique_key_queries = (
        f"SELECT {key_sql} FROM loans_{side} GROUP BY ALL HAVING count(*) = 1"
        for side in ("previous", "current")
    )
    return f"(SELECT count(*) FROM ({' INTERSECT '.join(unique_key_queries)}))"


_VARIANTS_SQL = sql.union(
    f"SELECT '{name}' AS raw_field, {_match_count_sql(raw_fields)} AS matched"
    for name, raw_fields in (
        {"none": (), "all": LOANS.key} | {name: [name] for name in LOANS.key}
    ).items()
)

NORMALIZATION_MATCH_GAIN_SQL = (
    f"SELECT *, {_match_count_sql(())} - matched AS lost FROM ({_VARIANTS_SQL})"
)


def suggest_snapshot_key(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a join key by greedily adding the non-PII fields that match the most loans between releases."""
    return key_search.suggest_key(
        *inputs.read_typed_pair(spark, folder, "loans", KEY_CANDIDATES), KEY_CANDIDATES
    )


def stepwise_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match ambiguous and revised loans in multiple passes, retrying unmatched records on alternative keys."""
    pass_keys = [
        EXTENDED_KEY,
        *linkage.leave_one_out_field_sets(EXTENDED_KEY, KEY_RELAXATION_ORDER),
    ]
    releases = inputs.read_typed_pair(spark, folder, "loans", EXTENDED_KEY)
    return linkage.match_in_passes(*releases, LOANS.key, pass_keys, IDENTIFYING_FIELDS)


def lookalike_loan_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible duplicates by grouping loans from the same lender that differ in at most one key field."""
    return linkage.find_near_duplicate_groups(
        inputs.typed(spark, folder, "loans"), "lender_id", LOANS.key, IDENTIFYING_FIELDS
    )
