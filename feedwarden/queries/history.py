"""Queries that maintain tables and track records across releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS, RETAIL
from feedwarden.operators import history
from feedwarden.operators.history import RELEASE_COLUMN, collect_release_numbers
from feedwarden.operators.matching import SIDES
from feedwarden.plans.backfill import COMPARISON_COUNT_COLUMNS, Backfill
from feedwarden.plans.merges import HistoryTable, LineTable, MasterTable
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql
from feedwarden.sources.workspace import new_workspace_path

_KEY_SQL = sql.listed(LOANS.key)
_VALUE_COLUMNS = (*LOANS.key, *LOANS.compare.tracked_fields)

# Shared CTEs: the validated history `h` with each release's sequence number (`step`), and the records matched,
# removed and added between consecutive releases.
_SERIES_SQL = f"""
    h AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY release_no) AS step FROM {sql.checked(LOANS, "loan_history", [RELEASE_COLUMN])}),
    pairs AS MATERIALIZED (
        SELECT p AS was, c AS now FROM h p JOIN h c ON c.step = p.step + 1 AND {sql.same(LOANS.key, "p", "c")}
        WHERE p.key_count = 1 AND c.key_count = 1),
    removed AS (
        SELECT * REPLACE (step + 1 AS step) FROM h
        WHERE key_count = 1 AND row_id NOT IN (SELECT was.row_id FROM pairs)),
    added AS (SELECT * FROM h WHERE key_count = 1 AND row_id NOT IN (SELECT now.row_id FROM pairs))"""


def backfill_release_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and compare the loan releases in two backfill runs, and return the run log.

    The first run stops after three releases. The second resumes using only the state in the output folder.
    """
    history_df = inputs.read_typed_history(spark, folder)
    output_path = new_workspace_path(spark, "backfill")
    Backfill(spark, output_path).run(history_df, LOANS, stop_after=3)
    resumed_backfill = Backfill(spark, output_path)
    resumed_backfill.run(history_df, LOANS)
    return resumed_backfill.log()


BACKFILL_RELEASE_HISTORY_SQL = f"""
    WITH {_SERIES_SQL},
    own AS (
        SELECT step, release_no, max(as_of_date) AS as_of, count(*) AS row_count,
            count(*) FILTER (h.quarantined) AS quarantined, count(*) FILTER (h.flagged) AS flagged,
            count(*) FILTER (key_count > 1) AS ambiguous
        FROM h GROUP BY 1, 2),
    revised AS (SELECT step FROM added SEMI JOIN removed USING (step, {sql.listed(LOANS.loose_key)}))
    SELECT * EXCLUDE (step) REPLACE ({sql.listed(COMPARISON_COUNT_COLUMNS, "if(step > 1, {0}, NULL) AS {0}")})
    FROM (
        SELECT *, (SELECT count(*) FROM pairs WHERE now.step = own.step) AS matched,
            (SELECT count(*) FROM removed WHERE removed.step = own.step) AS only_previous,
            (SELECT count(*) FROM added WHERE added.step = own.step) AS only_current,
            (SELECT count(*) FROM pairs WHERE now.step = own.step AND {sql.REOPENED}) AS reopened,
            (SELECT count(*) FROM revised WHERE revised.step = own.step) AS probable_revisions
        FROM own)"""


def upsert_loan_master(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a master table of uniquely keyed loans from the previous release, then upsert the current one."""
    master_table = MasterTable(spark, new_workspace_path(spark, "loan-master"))
    for side in SIDES:
        master_table.merge(
            inputs.typed(spark, folder, "loans", side, _VALUE_COLUMNS),
            LOANS,
            release_name=side,
        )
    return master_table.rows()


UPSERT_LOAN_MASTER_SQL = f"""
    WITH {sql.feed_comparison_ctes("loans")}
    SELECT 'current' AS release_name, now.row_id,
        if({sql.changed(*LOANS.compare.tracked_fields)}, 'updated', 'unchanged') AS action,
        was.row_id AS previous_row_id, {sql.listed(_VALUE_COLUMNS, "now.{0}")}
    FROM pairs
    UNION ALL SELECT 'current', row_id, 'inserted', NULL, {sql.listed(_VALUE_COLUMNS)} FROM added
    UNION ALL SELECT 'previous', row_id, 'retired', row_id, {sql.listed(_VALUE_COLUMNS)} FROM removed"""


def merge_retail_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the two retail releases into one stored table without double-counting the overlapping dates."""
    line_table = LineTable(spark, new_workspace_path(spark, "retail-lines"))
    for side in SIDES:
        line_table.merge(
            inputs.typed(spark, folder, "retail", side), RETAIL, release_name=side
        )
    return line_table.rows()


MERGE_RETAIL_RELEASES_SQL = f"""
    WITH p AS {sql.typed(RETAIL, "retail_previous")}, c AS {sql.typed(RETAIL, "retail_current")}
    SELECT 'current' AS release_name, * FROM c
    UNION ALL SELECT 'previous', * FROM p ANTI JOIN c ON {sql.same(RETAIL.key, "p", "c")}"""


def loan_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 loan history from the earlier releases, then incrementally merge the latest one."""
    history_df = inputs.read_typed_history(spark, folder, _VALUE_COLUMNS)
    is_latest = F.col(RELEASE_COLUMN).isin(collect_release_numbers(history_df)[-1:])
    history_table = HistoryTable(spark, new_workspace_path(spark, "loan-versions"))
    history_table.merge(history_df.filter(~is_latest), LOANS)
    history_table.merge(history_df.filter(is_latest), LOANS)
    return history_table.rows()


LOAN_VERSION_HISTORY_SQL = f"""
    WITH {_SERIES_SQL}
    SELECT arg_min(row_id, step) AS first_row_id,
        CAST(row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY min(step)) AS INTEGER) AS version_no,
        min(release_no) AS from_release, max(release_no) AS to_release,
        max(release_no) = (SELECT max(release_no) FROM h) AS is_current, {sql.listed(_VALUE_COLUMNS)}
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY {sql.listed(_VALUE_COLUMNS)} ORDER BY step) AS island
        FROM h WHERE key_count = 1)
    GROUP BY {sql.listed(_VALUE_COLUMNS)}, island"""


def recurring_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count reopenings, term rewrites and reappearances per loan, and flag loans where any of them recurs."""
    history_df = inputs.read_typed_history(spark, folder, _VALUE_COLUMNS)
    changes_df = history.find_recurring_changes(
        history_df, LOANS, collect_release_numbers(history_df)
    )
    return changes_df.withColumnRenamed("rewrites", "term_rewrites")


RECURRING_CHANGES_SQL = f"""
    WITH {_SERIES_SQL}
    SELECT first_row_id, len(steps) AS releases_seen, reopenings, term_rewrites,
        len(list_filter(steps, lambda s: NOT list_contains(steps, s - 1))) - 1 AS comebacks,
        greatest(reopenings, term_rewrites, comebacks) >= 2 AS recurring
    FROM (
        SELECT min(h.row_id) AS first_row_id, list(DISTINCT step) AS steps,
            count(*) FILTER ({sql.REOPENED}) AS reopenings,
            count(*) FILTER ({sql.changed("term_months")}) AS term_rewrites
        FROM h LEFT JOIN pairs ON now.row_id = h.row_id GROUP BY {_KEY_SQL})
    WHERE greatest(reopenings, term_rewrites, comebacks) > 0"""


def loan_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each loan a stable lineage ID across releases, using key matches and unambiguous key revisions."""
    history_df = inputs.read_typed_history(spark, folder, _VALUE_COLUMNS)
    return history.build_record_lineage(
        history_df, LOANS, collect_release_numbers(history_df)
    )


LOAN_LINEAGE_SQL = f"""
    WITH RECURSIVE {_SERIES_SQL},
    links AS MATERIALIZED (
        SELECT now.row_id, was.row_id AS parent, 'key' AS link FROM pairs
        UNION ALL
        SELECT min(a.row_id), min(r.row_id), 'loose'
        FROM added a JOIN removed r USING (step, {sql.listed(LOANS.loose_key)})
        GROUP BY step, {sql.listed(LOANS.loose_key)} HAVING count(*) = 1),
    chains AS (
        SELECT row_id, 'start' AS link, row_id AS lineage_id FROM h ANTI JOIN links USING (row_id)
        UNION ALL
        SELECT links.row_id, links.link, lineage_id FROM links JOIN chains ON chains.row_id = links.parent)
    SELECT row_id, release_no, link, lineage_id, count(*) OVER (PARTITION BY lineage_id) AS chain_length
    FROM chains JOIN h USING (row_id)"""
