"""Queries that replay a table through a streaming job in several micro-batches and return the job's stored output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS, RETAIL
from feedwarden.operators.history import RELEASE_COLUMN
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql
from feedwarden.sources.tables import table_path
from feedwarden.sources.workspace import new_workspace_path
from feedwarden.streaming import jobs
from feedwarden.streaming.arrivals import replay_table

_ROUTED_LINE_COLUMNS = (
    "row_id",
    *RETAIL.columns,
    "destination",
    "error_rules",
    "warning_rules",
)

# Source columns read by the jobs. None of them contains PII.
_RAW_LINE_COLUMNS = ("row_id", *(field.header for field in RETAIL.fields))
_RAW_LOAN_COLUMNS = (
    "row_id",
    *(
        field.header
        for field in LOANS.fields
        if field.name in (*LOANS.key, *LOANS.compare.columns)
    ),
)


def _read_table_stream(
    spark: SparkSession, folder: str, table_name: str, columns: Sequence[str]
) -> DataFrame:
    return replay_table(spark, table_path(folder, table_name), columns)


def stream_route_retail(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate streaming invoice lines, routing each to the clean or quarantine table exactly once."""
    job = jobs.Router(spark, new_workspace_path(spark, "routing"), RETAIL)
    return job.catch_up(
        _read_table_stream(spark, folder, "retail_current", _RAW_LINE_COLUMNS)
    ).select(*_ROUTED_LINE_COLUMNS)


STREAM_ROUTE_RETAIL_SQL = f"""
    SELECT {sql.listed(_ROUTED_LINE_COLUMNS[:-1])},
        {sql.format_rule_ids(RETAIL.without_rules("U1"), "warning")} AS warning_rules
    FROM {sql.checked(RETAIL, "retail_current")}"""


def stream_daily_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return running quality counts per invoice day, flagging days that breach a quality gate threshold."""
    extra_count_conditions = {"no_customer": F.isnull("customer_id")}
    job = jobs.DailyGate(
        spark,
        new_workspace_path(spark, "daily-gate"),
        RETAIL,
        inputs.LIMITS,
        extra_count_conditions,
    )
    daily_counts_df = job.catch_up(
        _read_table_stream(spark, folder, "retail_current", _RAW_LINE_COLUMNS)
    )
    return daily_counts_df.withColumnsRenamed(
        {"day": "invoice_day", "row_count": "line_count"}
    )


STREAM_DAILY_GATE_SQL = f"""
    SELECT *, quarantined / line_count > 0.001 OR flagged / line_count > 0.05 AS breached
    FROM (
        SELECT invoice_ts AS invoice_day, count(*) AS line_count, count(error_rules) AS quarantined,
            count(warning_rules) FILTER (error_rules IS NULL) AS flagged, count(*) - count(customer_id) AS no_customer
        FROM ({STREAM_ROUTE_RETAIL_SQL}) WHERE invoice_ts IS NOT NULL GROUP BY 1)"""


def stream_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The uniqueness rule on a stream: the invoice lines that have arrived more than once."""
    job = jobs.RepeatedKeys(spark, new_workspace_path(spark, "repeated-lines"), RETAIL)
    return job.catch_up(
        _read_table_stream(spark, folder, "retail_current", _RAW_LINE_COLUMNS)
    )


STREAM_REPEATED_KEYS_SQL = f"""
    SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS key_count, {sql.listed(RETAIL.key)}
    FROM {sql.typed(RETAIL, "retail_current")} GROUP BY ALL HAVING count(*) > 1"""


def stream_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active alerts for changed and reopened loans, emitted while the current release streams in."""
    previous_df = inputs.typed(spark, folder, "loans", "previous")
    job = jobs.ChangeAlerts(
        spark, new_workspace_path(spark, "alerts"), LOANS, previous_df
    )
    return job.catch_up(
        _read_table_stream(spark, folder, "loans_current", _RAW_LOAN_COLUMNS)
    )


STREAM_CHANGE_ALERTS_SQL = f"""
    WITH {sql.feed_comparison_ctes("loans")}
    SELECT was.row_id AS previous_row_id, now.row_id AS current_row_id,
        array_to_string({sql.failed_rule_ids({name: sql.changed(name) for name in LOANS.compare.tracked_fields})}, ',')
            AS changed,
        {sql.REOPENED} AS reopened
    FROM pairs WHERE {sql.changed(*LOANS.compare.tracked_fields)}"""


def stream_delivery_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate files against the manifest as they land and report which expected releases are complete."""
    job = jobs.DeliveryIntake(
        spark,
        new_workspace_path(spark, "intake"),
        inputs.table(spark, folder, "feed_manifest"),
    )
    return job.catch_up(
        _read_table_stream(
            spark, folder, "feed_files", ("file_name", "landed_at", "content")
        )
    )


STREAM_DELIVERY_INTAKE_SQL = """
    SELECT m.feed, m.release_tag, count(*) AS listed, count(*) FILTER (sha256(content) = m.sha256) AS verified,
        count(*) FILTER (sha256(content) <> m.sha256) AS changed, count(*) - count(content) AS missing,
        verified = listed AS ready, max(landed_at) AS last_landed_at
    FROM feed_manifest m LEFT JOIN feed_files USING (file_name) GROUP BY 1, 2"""


def stream_latest_loan_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest known state of each loan from a stream of releases that may arrive out of order."""
    job = jobs.LatestState(spark, new_workspace_path(spark, "latest-state"), LOANS)
    return job.catch_up(
        _read_table_stream(
            spark, folder, "loan_history", (RELEASE_COLUMN, *_RAW_LOAN_COLUMNS)
        )
    ).drop(*LOANS.key)


STREAM_LATEST_LOAN_STATE_SQL = f"""
    SELECT row_id, min(release_no) OVER loan AS first_release, release_no AS last_release, key_count,
        {sql.listed(LOANS.compare.tracked_fields, "if(key_count = 1, {0}, NULL) AS {0}")}
    FROM {sql.with_key_count(LOANS, "loan_history", [RELEASE_COLUMN])}
    WINDOW loan AS (PARTITION BY {sql.listed(LOANS.key)})
    QUALIFY row_number() OVER (loan ORDER BY release_no DESC, row_id) = 1"""
