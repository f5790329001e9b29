"""Queries that match two releases by key and compare them record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS, RETAIL, Contract
from feedwarden.operators import changes, keys, matching, revisions
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql

_LOANS_SQL = sql.feed_comparison_ctes("loans")
_LOAN_KEY_SQL = sql.listed(LOANS.key)

# CTE built on the feed comparison CTEs: every row of both releases with its match `outcome`.
_OUTCOMES_SQL = """
    outcomes AS (
        SELECT 'previous' AS release_name, p.*, now.row_id AS partner_row_id,
            CASE WHEN key_count > 1 THEN 'ambiguous' WHEN now IS NULL THEN 'removed' ELSE 'matched' END AS outcome
        FROM p LEFT JOIN pairs ON was.row_id = p.row_id
        UNION ALL
        SELECT 'current', c.*, was.row_id,
            CASE WHEN key_count > 1 THEN 'ambiguous' WHEN was IS NULL THEN 'new' ELSE 'matched' END
        FROM c LEFT JOIN pairs ON now.row_id = c.row_id)"""


def snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's snapshot key, with the row count and first row ID for that key in its release."""
    releases_df = matching.union_releases(
        *inputs.read_typed_pair(spark, folder, "loans", LOANS.key),
        ["row_id", *LOANS.key],
    )
    return keys.key_membership(releases_df, LOANS.key, ["release_name"])


SNAPSHOT_KEYS_SQL = sql.each_side(lambda side: f"""
        SELECT row_id, {sql.snapshot_key(LOANS)} AS snapshot_key, key_count,
            min(row_id) OVER (PARTITION BY {_LOAN_KEY_SQL}) AS first_row_id
        FROM {sql.with_key_count(LOANS, f"loans_{side}")}""")


def retail_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key hash of each current invoice line."""
    return keys.add_snapshot_key(
        inputs.typed(spark, folder, "retail"), RETAIL.key
    ).select("row_id", "snapshot_key")


RETAIL_LINE_KEYS_SQL = f"""
    SELECT row_id, {sql.snapshot_key(RETAIL)} AS snapshot_key FROM {sql.typed(RETAIL, "retail_current")}"""


def retail_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each current invoice line, count the lines with the same key."""
    return keys.add_key_count(inputs.typed(spark, folder, "retail"), RETAIL.key).select(
        "row_id", "key_count"
    )


RETAIL_KEY_COUNTS_SQL = (
    f"SELECT row_id, key_count FROM {sql.with_key_count(RETAIL, 'retail_current')}"
)


def match_records(spark: SparkSession, folder: str) -> DataFrame:
    """Label every row of both loan releases as matched, removed, new or ambiguous."""
    return matching.get_match_outcomes(
        *inputs.read_typed_pair(spark, folder, "loans", LOANS.key), LOANS.key
    )


MATCH_RECORDS_SQL = f"""
    WITH {_LOANS_SQL}, {_OUTCOMES_SQL}
    SELECT release_name, row_id, outcome, partner_row_id, {_LOAN_KEY_SQL} FROM outcomes"""

_LOAN_SUMMARY_COLUMNS = (*LOANS.key, "loan_status")


def removed_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return loans in the previous release that have no match in the current one."""
    return matching.get_removed_records(
        inputs.ledger(spark, folder, "loans", ["loan_status"]), _LOAN_SUMMARY_COLUMNS
    )


REMOVED_LOANS_SQL = (
    f"WITH {_LOANS_SQL} SELECT row_id, {sql.listed(_LOAN_SUMMARY_COLUMNS)} FROM removed"
)


def new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return loans in the current release that have no match in the previous one."""
    return matching.get_new_records(
        inputs.ledger(spark, folder, "loans", ["loan_status"]), _LOAN_SUMMARY_COLUMNS
    )


NEW_LOANS_SQL = (
    f"WITH {_LOANS_SQL} SELECT row_id, {sql.listed(_LOAN_SUMMARY_COLUMNS)} FROM added"
)


def ambiguous_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return current loans that cannot be matched because they have duplicate keys."""
    duplicates_df = keys.find_duplicate_key_records(
        inputs.typed(spark, folder, "loans"), LOANS.key
    )
    return duplicates_df.select("row_id", *_LOAN_SUMMARY_COLUMNS, "key_count")


AMBIGUOUS_LOANS_SQL = f"""
    SELECT row_id, {sql.listed(_LOAN_SUMMARY_COLUMNS)}, key_count FROM {sql.with_key_count(LOANS, "loans_current")}
    WHERE key_count > 1"""


def row_count_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feed's row counts between releases."""
    return inputs.union_feeds(
        spark,
        lambda feed, _: matching.compare_row_counts(
            *inputs.read_raw_pair(spark, folder, feed)
        ),
    )


ROW_COUNT_CHANGE_SQL = sql.each_feed(lambda feed, _: f"""
        SELECT *, rows_current - rows_previous AS row_change
        FROM (SELECT count(*) AS rows_previous FROM {feed}_previous),
            (SELECT count(*) AS rows_current FROM {feed}_current)""")


def matching_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched, removed, new and ambiguous records for each feed."""
    return inputs.union_feeds(
        spark,
        lambda feed, _: matching.summarize_matches(inputs.ledger(spark, folder, feed)),
    )


MATCHING_SUMMARY_SQL = sql.each_feed(lambda feed, _: f"""
        WITH {sql.feed_comparison_ctes(feed)}
        SELECT (SELECT count(*) FROM p) AS rows_previous, (SELECT count(*) FROM c) AS rows_current,
            (SELECT count(*) FROM c) - (SELECT count(*) FROM p) AS row_change, (SELECT count(*) FROM pairs) AS matched,
            (SELECT count(*) FROM removed) AS only_previous, (SELECT count(*) FROM added) AS only_current,
            (SELECT count(*) FROM p WHERE key_count > 1) AS ambiguous_previous,
            (SELECT count(*) FROM c WHERE key_count > 1) AS ambiguous_current""")


def ambiguous_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the current release, distinguishing exact duplicates from conflicting records."""
    return inputs.union_feeds(
        spark,
        lambda feed, contract: keys.ambiguous_keys(
            *inputs.read_typed_pair(spark, folder, feed), contract
        ),
    )


AMBIGUOUS_KEYS_SQL = sql.each_feed(lambda feed, contract: f"""
        SELECT min(c.row_id) AS first_row_id, max(c.row_id) AS last_row_id, count(*) AS key_count,
            count(DISTINCT row({sql.listed(contract.public_columns, "c.{0}")})) AS variants,
            coalesce(any_value(p.copies), 0) AS previous_count
        FROM {sql.typed(contract, f"{feed}_current")} c
        LEFT JOIN (
            SELECT {sql.listed(contract.key)}, count(*) AS copies FROM {sql.typed(contract, f"{feed}_previous")}
            GROUP BY ALL) p ON {sql.same(contract.key, "p", "c")}
        GROUP BY {sql.listed(contract.key, "c.{0}")} HAVING count(*) > 1""")


def new_by_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count new loans by approval fiscal year to separate recent approvals from late-arriving records."""
    return matching.new_by_group(
        inputs.ledger(spark, folder, "loans", ["approval_fy"]), "approval_fy"
    )


NEW_BY_FISCAL_YEAR_SQL = f"""
    WITH {_LOANS_SQL} SELECT approval_fy, count(*) AS n FROM added WHERE approval_fy IS NOT NULL GROUP BY 1"""


def new_lines_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count new invoice lines by country."""
    return matching.new_by_group(
        inputs.ledger(spark, folder, "retail", ["country"]), "country"
    )


NEW_LINES_BY_COUNTRY_SQL = f"""
    WITH {sql.feed_comparison_ctes("retail")} SELECT country, count(*) AS n FROM added WHERE country IS NOT NULL GROUP BY 1"""


def changed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """For each tracked field, count the matched records in which it changed."""

    def count_changes(feed: str, contract: Contract) -> DataFrame:
        tracked_fields = contract.compare.tracked_fields
        return changes.changed_fields(
            inputs.ledger(spark, folder, feed, tracked_fields), tracked_fields
        )

    return inputs.union_feeds(spark, count_changes)


CHANGED_FIELDS_SQL = sql.each_feed(
    lambda feed, contract: f"WITH {sql.feed_comparison_ctes(feed)} "
    + sql.union(
        f"SELECT '{name}' AS field_name, count(*) AS n FROM pairs WHERE {sql.changed(name)}"
        for name in contract.compare.tracked_fields
    )
)


def field_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change to a tracked field of a matched loan, with the old and new values."""
    return changes.field_change_log(
        inputs.ledger(spark, folder, "loans", LOANS.compare.tracked_fields),
        LOANS.compare,
    )


FIELD_CHANGE_LOG_SQL = f"WITH {_LOANS_SQL} " + sql.union(
    f"""SELECT was.row_id AS previous_row_id, now.row_id AS current_row_id, '{name}' AS field_name,
        CAST(was.{name} AS VARCHAR) AS old_value, CAST(now.{name} AS VARCHAR) AS new_value,
        '{name}' IN ('loan_status', 'charge_off_date', 'paid_in_full_date') AS expected
    FROM pairs WHERE {sql.changed(name)}"""
    for name in LOANS.compare.tracked_fields
)


def _get_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return changes.status_transitions(
        inputs.ledger(spark, folder, "loans", ["loan_status"]), "loan_status"
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all status transitions of matched loans by count and flag the most common for the report."""
    ranked_df = changes.rank_by_count(_get_status_transitions(spark, folder))
    return ranked_df.withColumn(
        "in_report", F.col("place") <= changes.MAX_REPORTED_TRANSITIONS
    )


STATUS_TRANSITIONS_SQL = f"""
    WITH {_LOANS_SQL}
    SELECT *, place <= 8 AS in_report FROM (
        SELECT CAST(row_number() OVER (ORDER BY n DESC, previous_status NULLS LAST, current_status NULLS LAST)
            AS INTEGER) AS place, *
        FROM (
            SELECT was.loan_status AS previous_status, now.loan_status AS current_status, count(*) AS n
            FROM pairs WHERE {sql.changed("loan_status")} GROUP BY 1, 2))"""


def top_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most common status transitions of matched loans."""
    return changes.top_transitions(_get_status_transitions(spark, folder))


TOP_TRANSITIONS_SQL = f"SELECT previous_status, current_status, n FROM ({STATUS_TRANSITIONS_SQL}) WHERE in_report"


def _count_changes_by_status(spark: SparkSession, folder: str, field: str) -> DataFrame:
    ledger = inputs.ledger(spark, folder, "loans", [field, "loan_status"])
    return changes.changes_by_status(ledger, field, "loan_status")


def term_changes_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans whose term changed, grouped by current status and ranked by count."""
    return changes.rank_by_count(_count_changes_by_status(spark, folder, "term_months"))


TERM_CHANGES_BY_STATUS_SQL = f"""
    WITH {_LOANS_SQL}
    SELECT CAST(row_number() OVER (ORDER BY n DESC, status_now NULLS LAST) AS INTEGER) AS place, *
    FROM (
        SELECT now.loan_status AS status_now, count(*) AS n FROM pairs WHERE {sql.changed("term_months")} GROUP BY 1)"""


def industry_changes_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """The current statuses of the loans whose industry code was changed."""
    return _count_changes_by_status(spark, folder, "naics_code")


INDUSTRY_CHANGES_BY_STATUS_SQL = f"""
    WITH {_LOANS_SQL}
    SELECT now.loan_status AS status_now, count(*) AS n FROM pairs WHERE {sql.changed("naics_code")} GROUP BY 1"""


def reopened_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return previously resolved loans that are active again, for follow-up with the publisher."""
    ledger = inputs.ledger(
        spark,
        folder,
        "loans",
        ["lender_id", "loan_status", *LOANS.compare.resolved_dates.values()],
    )
    return changes.reopened_records(
        ledger, LOANS.compare, ["lender_id", "approval_date", "gross_approval"]
    )


REOPENED_LOANS_SQL = f"""
    WITH {_LOANS_SQL}
    SELECT was.row_id AS previous_row_id, now.row_id AS current_row_id, was.loan_status AS previous_status,
        now.loan_status AS current_status,
        if(was.loan_status = 'PIF', was.paid_in_full_date, was.charge_off_date) AS resolved_on,
        now.lender_id, now.approval_date, now.gross_approval
    FROM pairs WHERE {sql.REOPENED}"""


def reopened_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count reopened loans."""
    return changes.resolved_reopened(
        inputs.ledger(spark, folder, "loans", ["loan_status"]), LOANS.compare
    )


REOPENED_COUNT_SQL = f"SELECT count(*) AS n FROM ({REOPENED_LOANS_SQL})"


def probable_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find new loans that are likely removed loans with a revised key field."""
    return revisions.probable_revisions(inputs.ledger(spark, folder, "loans"), LOANS)


PROBABLE_REVISIONS_SQL = f"WITH {_LOANS_SQL} SELECT * FROM {sql.REVISIONS}"


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count probable revisions, in total and per revised key field."""
    return revisions.summarize_revisions(probable_revisions(spark, folder), LOANS)


REVISION_SUMMARY_SQL = f"WITH {_LOANS_SQL} " + sql.union(
    f"SELECT '{name}' AS field_name, count(*) AS records, count(*) FILTER (changed_{name}) AS n FROM {sql.REVISIONS}"
    for name in LOANS.revisable_key
)


def unexplained_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Return removed loans that are not explained by a probable key revision."""
    ledger = inputs.ledger(spark, folder, "loans", ["lender_id", "loan_status"])
    columns = ["lender_id", "approval_date", "gross_approval", "loan_status"]
    return revisions.unexplained_removals(ledger, LOANS, columns)


UNEXPLAINED_REMOVALS_SQL = f"""
    WITH {_LOANS_SQL}
    SELECT row_id,
        if(EXISTS (SELECT 1 FROM c WHERE {sql.same(LOANS.key, "c", "r")}), 'now_ambiguous', 'vanished') AS reason,
        lender_id, approval_date, gross_approval, loan_status
    FROM removed r ANTI JOIN added USING ({sql.listed(LOANS.loose_key)})"""


def retail_overlap_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the overlap and differences between the two retail releases by invoice day."""
    tracked_fields = RETAIL.compare.tracked_fields
    daily_df = changes.count_overlap_by(
        inputs.ledger(spark, folder, "retail", tracked_fields),
        "invoice_ts",
        tracked_fields,
    )
    return daily_df.withColumnRenamed("invoice_ts", "invoice_day")


RETAIL_OVERLAP_BY_DAY_SQL = f"""
    WITH {sql.feed_comparison_ctes("retail")}, {_OUTCOMES_SQL}
    SELECT invoice_ts AS invoice_day, count(*) FILTER (release_name = 'previous') AS rows_previous,
        count(*) FILTER (release_name = 'current') AS rows_current,
        count(*) FILTER (outcome = 'matched' AND release_name = 'current') AS matched,
        count(*) FILTER (outcome = 'removed') AS only_previous, count(*) FILTER (outcome = 'new') AS only_current,
        count(*) FILTER (outcome = 'ambiguous' AND release_name = 'previous') AS ambiguous_previous,
        count(*) FILTER (outcome = 'ambiguous' AND release_name = 'current') AS ambiguous_current,
        count(*) FILTER (release_name = 'current'
            AND row_id IN (SELECT now.row_id FROM pairs WHERE {sql.changed("description", "country")})) AS edited,
        count(DISTINCT release_name) = 2 AS in_both
    FROM outcomes WHERE invoice_ts IS NOT NULL GROUP BY 1"""


def amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each state's total lending across releases by matched, removed, new and ambiguous loans."""
    state = F.coalesce("project_state", F.lit("")).alias("project_state")
    return matching.reconcile_amounts(
        inputs.ledger(spark, folder, "loans"), "gross_approval", state
    )


_AMOUNTS_SQL = {
    "total_previous": "release_name = 'previous'",
    "total_current": "release_name = 'current'",
    "matched_amount": "outcome = 'matched' AND release_name = 'current'",
    "removed_amount": "outcome = 'removed'",
    "new_amount": "outcome = 'new'",
    "ambiguous_previous": "outcome = 'ambiguous' AND release_name = 'previous'",
    "ambiguous_current": "outcome = 'ambiguous' AND release_name = 'current'",
}

AMOUNT_RECONCILIATION_SQL = f"""
    WITH {_LOANS_SQL}, {_OUTCOMES_SQL}
    SELECT coalesce(project_state, '') AS project_state,
        {sql.listed(f"coalesce(sum(gross_approval) FILTER ({predicate}), 0) AS {name}" for name, predicate in _AMOUNTS_SQL.items())}
    FROM outcomes GROUP BY 1"""
