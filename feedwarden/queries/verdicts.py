"""Validation result queries: the clean and quarantine tables, the quality gate, and results aggregated by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import FEEDS, LOANS, RETAIL, Contract
from feedwarden.contracts.loans import LOANS_V2
from feedwarden.functions.parsing import strip_float_suffix
from feedwarden.operators import routing, scorecards
from feedwarden.operators.history import RELEASE_COLUMN
from feedwarden.operators.reversals import find_unmatched_reversals
from feedwarden.operators.rules import count_release_failures
from feedwarden.plans.split import SplitTables
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql
from feedwarden.sources.workspace import new_workspace_path

_VERDICT_COUNTS_SQL = "count(*) FILTER (r.quarantined) AS quarantined, count(*) FILTER (r.flagged) AS flagged"


def _route_feed(
    spark: SparkSession, folder: str, feed: str, *extra_columns: str
) -> DataFrame:
    return routing.route_rows(
        inputs.checked(spark, folder, feed, extra_columns), FEEDS[feed]
    )


def _publish_feed(
    spark: SparkSession, folder: str, feed: str, contract: Contract
) -> SplitTables:
    tables = SplitTables(spark, new_workspace_path(spark, feed))
    tables.publish(inputs.typed(spark, folder, feed), contract, mostly_unique=True)
    return tables


def _table_sql(feed: str, select_template: str, destination: str) -> str:
    contract = FEEDS[feed]
    data_columns_sql = f"row_id, {sql.listed(contract.public_columns)}, {sql.snapshot_key(contract)} AS snapshot_key, key_count"
    validated_sql = sql.checked(contract, f"{feed}_current")
    return f"SELECT {select_template.format(data=data_columns_sql)} FROM {validated_sql} WHERE destination = '{destination}'"


def clean_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current loans and read the clean table back."""
    return _publish_feed(spark, folder, "loans", LOANS).clean()


CLEAN_LOANS_SQL = _table_sql("loans", "{data}, flagged, warning_rules", "clean")


def quarantine_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current loans and read the quarantine table back."""
    return _publish_feed(spark, folder, "loans", LOANS).quarantine()


QUARANTINE_LOANS_SQL = _table_sql(
    "loans", "error_rules, warning_rules, {data}", "quarantine"
)


def clean_retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current invoice lines that have no errors."""
    return routing.clean_rows(_route_feed(spark, folder, "retail", *RETAIL.columns))


CLEAN_RETAIL_LINES_SQL = _table_sql("retail", "{data}, flagged, warning_rules", "clean")


def quarantined_retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current invoice lines that have errors, with the rules they failed."""
    return routing.quarantine_rows(
        _route_feed(spark, folder, "retail", *RETAIL.columns)
    )


QUARANTINED_RETAIL_LINES_SQL = _table_sql(
    "retail", "error_rules, warning_rules, {data}", "quarantine"
)

_PUBLISHED_LINE_COLUMNS = (
    "row_id",
    *RETAIL.columns,
    "key_count",
    "destination",
    "flagged",
    "error_rules",
    "warning_rules",
)


def publish_retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current invoice lines and read both tables back."""
    return (
        _publish_feed(spark, folder, "retail", RETAIL)
        .rows()
        .select(*_PUBLISHED_LINE_COLUMNS)
    )


PUBLISH_RETAIL_LINES_SQL = f"SELECT {sql.listed(_PUBLISHED_LINE_COLUMNS)} FROM {sql.checked(RETAIL, 'retail_current')}"


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish loans under the v2 contract (fewer valid states), then replay the quarantine under the current one."""
    tables = _publish_feed(spark, folder, "loans", LOANS_V2)
    tables.replay(LOANS)
    columns = (
        "row_id",
        "destination",
        "released",
        "error_rules",
        "warning_rules",
        "key_count",
        "project_state",
    )
    return tables.rows().select(*columns)


REPLAY_QUARANTINE_SQL = f"""
    SELECT row_id, destination, NOT quarantined AND project_state IN ('MH', 'FM', 'PW') AS released, error_rules,
        warning_rules, key_count, project_state
    FROM {sql.checked(LOANS, "loans_current")}"""


def loan_row_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error and warning flags and the failed rules for each current loan."""
    status_df = routing.add_row_status(inputs.checked(spark, folder, "loans"), LOANS)
    return status_df.select(
        "row_id", "has_error", "has_warning", "error_rules", "warning_rules"
    )


LOAN_ROW_STATUS_SQL = f"""
    SELECT row_id, quarantined AS has_error, warning_rules IS NOT NULL AS has_warning, error_rules, warning_rules
    FROM {sql.checked(LOANS, "loans_current")}"""


def split_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined, flagged and clean rows for each release in the loan history."""
    failure_counts_df = count_release_failures(
        inputs.read_typed_history(spark, folder, LOANS.checked_columns),
        LOANS,
        [RELEASE_COLUMN],
    )
    return routing.summarize_split_from_failures(
        failure_counts_df, LOANS, [RELEASE_COLUMN]
    )


SPLIT_BY_RELEASE_SQL = f"""
    SELECT release_no, count(*) AS row_count, {_VERDICT_COUNTS_SQL}, count(*) FILTER (NOT r.quarantined) AS clean
    FROM {sql.checked(LOANS, "loan_history", [RELEASE_COLUMN])} r GROUP BY 1"""


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check the rates of quarantined and flagged rows in each current release against their thresholds."""

    def evaluate_feed(feed: str, contract: Contract) -> DataFrame:
        summary_df = routing.summarize_split_from_failures(
            inputs.count_current_failures(spark, folder, feed), contract
        )
        return routing.evaluate_quality_gate(summary_df, inputs.LIMITS)

    return inputs.union_feeds(spark, evaluate_feed)


QUALITY_GATE_SQL = sql.each_feed(lambda feed, contract: f"""
        SELECT metric, n, row_count, clean, n / greatest(row_count, 1) AS rate, threshold, rate > threshold AS breached
        FROM (
            SELECT unnest(['quarantined', 'flagged']) AS metric, unnest([quarantined, flagged]) AS n, row_count,
                row_count - quarantined AS clean, unnest([1e-3, 5e-2]) AS threshold
            FROM (
                SELECT count(*) AS row_count, {_VERDICT_COUNTS_SQL}
                FROM {sql.checked(contract, f"{feed}_current")} r))""")


def lender_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize validation results, the most frequently failed rule, and new and reopened loans per lender."""
    release_dfs = inputs.read_typed_pair(
        spark, folder, "loans", [*LOANS.checked_columns, "lender_id"]
    )
    return scorecards.build_reporter_scorecard(*release_dfs, LOANS, "lender_id")


LENDER_SCORECARD_SQL = f"""
    WITH {sql.feed_comparison_ctes("loans")},
    rule_counts AS (
        SELECT lender, rule_id, count(*) AS n
        FROM (SELECT coalesce(lender_id, '') AS lender, unnest(failed) AS rule_id FROM c)
        JOIN {sql.rules(LOANS)} USING (rule_id) WHERE severity <> 'info' GROUP BY 1, 2),
    top AS (SELECT lender, first(rule_id ORDER BY n DESC, rule_id) AS top_rule FROM rule_counts GROUP BY 1)
    SELECT coalesce(r.lender_id, '') AS lender_id, count(*) AS row_count, {_VERDICT_COUNTS_SQL},
        count(*) FILTER (r.quarantined OR r.flagged) / count(*) AS problem_rate, any_value(top_rule) AS top_rule,
        count(*) FILTER (row_id IN (SELECT row_id FROM added)) AS new_rows,
        count(*) FILTER (row_id IN (SELECT now.row_id FROM pairs WHERE {sql.REOPENED})) AS reopened
    FROM c r LEFT JOIN top ON top.lender = coalesce(r.lender_id, '') GROUP BY 1"""


def quality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quarantined and flagged loans and the quarantined amount by state and fiscal year, with subtotals."""
    dimensions = {"state": "project_state", "year": "approval_fy"}
    return scorecards.build_quality_rollup(
        inputs.checked(spark, folder, "loans"), LOANS, dimensions, "gross_approval"
    )


QUALITY_ROLLUP_SQL = f"""
    SELECT ['state_year', 'state', 'year', 'total'][grouping(project_state, approval_fy) + 1] AS grain, project_state,
        approval_fy, count(*) AS row_count, {_VERDICT_COUNTS_SQL},
        coalesce(sum(gross_approval) FILTER (r.quarantined), 0) AS quarantined_amount
    FROM {sql.checked(LOANS, "loans_current")} r GROUP BY CUBE (project_state, approval_fy) HAVING count(*) > 0"""

_INVOICE_LEVEL_COLUMNS = ("country", "customer_id", "invoice_ts")


def invoice_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate validation results per invoice, identifying partially quarantined invoices and conflicting lines."""
    lines_df = inputs.checked(spark, folder, "retail", _INVOICE_LEVEL_COLUMNS)
    return scorecards.aggregate_document_verdicts(
        lines_df, RETAIL, "invoice", _INVOICE_LEVEL_COLUMNS
    )


INVOICE_VERDICTS_SQL = f"""
    SELECT invoice, count(*) AS line_count, {_VERDICT_COUNTS_SQL},
        CASE WHEN bool_or(r.quarantined) THEN 'quarantined' WHEN bool_or(r.flagged) THEN 'flagged'
            ELSE 'passed' END AS verdict,
        count(DISTINCT destination) = 2 AS incomplete,
        nullif(concat_ws(',', {sql.listed(_INVOICE_LEVEL_COLUMNS, "if(count(DISTINCT {0}) > 1, '{0}', NULL)")}), '')
            AS conflicts
    FROM {sql.checked(RETAIL, "retail_current")} r WHERE invoice IS NOT NULL GROUP BY 1"""


_CANCELLED_LINE_COLUMNS = (
    "invoice",
    "customer_id",
    "stock_code",
    "invoice_ts",
    "quantity",
)


def unmatched_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger cancellations not covered by earlier sales of the same product to the same customer."""
    lines_df = inputs.typed(
        spark, folder, "retail", "ledger", _CANCELLED_LINE_COLUMNS
    ).select("row_id", *_CANCELLED_LINE_COLUMNS)
    lines_df = lines_df.withColumn(
        "customer_id", strip_float_suffix(F.col("customer_id"))
    )
    has_expected_sign = F.col("invoice").startswith("C") == (F.col("quantity") < 0)
    quantity_delta = F.when(has_expected_sign, F.col("quantity"))
    return find_unmatched_reversals(
        lines_df, ["customer_id", "stock_code"], "invoice_ts", quantity_delta
    )


UNMATCHED_CANCELLATIONS_SQL = rf"""
    WITH lines AS (
        SELECT * REPLACE (regexp_replace(customer_id, '\.0$', '') AS customer_id)
        FROM {sql.typed(RETAIL, "retail_ledger")}
        WHERE invoice LIKE 'C%' AND quantity < 0 OR invoice NOT LIKE 'C%' AND quantity > 0),
    earlier AS (
        SELECT *, customer_id IS NULL OR stock_code IS NULL OR invoice_ts IS NULL AS lost,
            list(CAST(quantity AS BIGINT)) OVER (
                PARTITION BY customer_id, stock_code ORDER BY invoice_ts, quantity < 0, row_id)[:-2] AS moves
        FROM lines QUALIFY quantity < 0)
    SELECT row_id, {sql.listed(_CANCELLED_LINE_COLUMNS)},
        -CAST(quantity AS BIGINT) - if(lost, 0, list_reduce([0] || moves, lambda held, move: greatest(held + move, 0)))
            AS unmatched_units,
        CASE WHEN lost THEN 'untraceable' WHEN list_max(moves) > 0 THEN 'exceeds_sales' ELSE 'no_sale' END AS reason
    FROM earlier WHERE unmatched_units > 0"""
