"""End-to-end queries that validate releases and tables and publish the results to the shared workspace."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import FEEDS, LOANS, ORDER_LINES, RETAIL, WAREHOUSE, Contract
from feedwarden.functions.measures import lookup
from feedwarden.operators.conform import (
    conform_typed_table,
    conform,
    conform_with_fix_labels,
)
from feedwarden.operators.matching import SIDES, union_with_label
from feedwarden.operators.plan_hints import add_codegen_barrier
from feedwarden.operators.routing import CLEAN, clean_rows, route_rows
from feedwarden.operators.rule_insights import count_failure_patterns
from feedwarden.operators.rules import (
    apply_rules,
    check_release,
    validate_rule_conditions,
)
from feedwarden.plans import metrics
from feedwarden.plans.export import prepare_release
from feedwarden.plans.gate import gate_inbox
from feedwarden.plans.related import validate_related
from feedwarden.plans.release import (
    ReleaseRejectedError,
    ValidationResult,
    validate_release,
)
from feedwarden.plans.split import POINTER_FILE, SplitTables
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql
from feedwarden.session import run_concurrently, wide_row_settings
from feedwarden.sources.storage import escape_glob
from feedwarden.sources.tables import LINEAGE_COLUMNS, empty_table, with_lineage
from feedwarden.sources.workspace import stage, new_workspace_path

log = logging.getLogger(__name__)

SUMMARY_SECTIONS = (
    "rows",
    "split",
    "rule",
    "fixes_previous",
    "fixes_current",
    "matching",
    "changed",
    "transition",
    "reopened",
    "revisions",
    "null_rate",
)
_VERDICT_COLUMNS = (
    "destination",
    "flagged",
    "error_rules",
    "warning_rules",
    "key_count",
)
_LOAN_VERDICT_COLUMNS = (
    "row_id",
    *_VERDICT_COLUMNS,
    "approval_date",
    "gross_approval",
    "borrower_zip",
    "loan_status",
)
_RETAIL_VERDICT_COLUMNS = ("row_id", *RETAIL.columns, *_VERDICT_COLUMNS)
_LOAN_TEXT_COLUMNS = (
    "row_id",
    "destination",
    "error_rules",
    "warning_rules",
    "key_count",
    "program",
    "borrower_city",
    "bank_street",
    "naics_description",
    "approval_date",
    "gross_approval",
    "loan_status",
)


def _land_and_validate(
    archive_df: DataFrame, feed: str, contract: Contract, *tags: str
) -> ValidationResult | None:
    """Land and validate a release, optionally comparing it with the previous one. Return None if it is rejected."""
    spark = archive_df.sparkSession
    validate_rule_conditions(spark, contract)
    with inputs.landed(
        archive_df.filter((F.col("feed") == feed) & F.col("release_tag").isin(*tags))
    ) as landing:
        current, *previous = (landing.pattern(feed, tag) for tag in tags)
        try:
            return validate_release(
                spark, contract, current, new_workspace_path(spark, feed), *previous
            )
        except ReleaseRejectedError as exc:
            log.warning("%s was refused: %s", feed, exc)
            return None


def _get_published_rows(
    archive_df: DataFrame, feed: str, contract: Contract, tag: str
) -> DataFrame:
    if validation := _land_and_validate(archive_df, feed, contract, tag):
        return validation.rows
    empty_df = conform(empty_table(archive_df.sparkSession, "row_id bigint"), contract)
    return route_rows(check_release(empty_df, contract), contract)


def _get_validated_rows(
    spark: SparkSession, folder: str, feed: str, columns: Sequence[str]
) -> DataFrame:
    _, current_tag = inputs.FULL_DELIVERIES[feed]
    return _get_published_rows(
        inputs.read_archive(spark, folder), feed, FEEDS[feed], current_tag
    ).select(*columns)


def _get_published_metrics(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    validation = _land_and_validate(
        inputs.read_archive(spark, folder),
        feed,
        FEEDS[feed],
        *reversed(inputs.FULL_DELIVERIES[feed]),
    )
    return (
        validation.metrics if validation else empty_table(spark, metrics.METRIC_SCHEMA)
    )


def _select_summary_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.filter(F.col("section").isin(*SUMMARY_SECTIONS)).drop("detail")


def _validated_rows_sql(feed: str, columns: Sequence[str]) -> str:
    tag = inputs.FULL_DELIVERIES[feed][1]
    return f"""
        WITH {sql.CSV_FILES}
        SELECT {sql.listed(columns)} FROM {sql.checked(FEEDS[feed], sql.delivered_rows(feed, tag))}
        WHERE {sql.is_release_accepted(feed, tag)}"""


def _summary_metrics_sql(contract: Contract, previous: str, current: str) -> str:
    count_sources = {
        "'rows', 'all', 'previous'": "p",
        "'rows', 'all', 'current'": "c",
        "'split', 'all', 'quarantined'": "c WHERE quarantined",
        "'split', 'all', 'flagged'": "c WHERE flagged",
        "'split', 'all', 'clean'": "c WHERE NOT quarantined",
        "'matching', 'all', 'matched'": "pairs",
        "'matching', 'all', 'only_previous'": "removed",
        "'matching', 'all', 'only_current'": "added",
        "'matching', 'all', 'ambiguous_previous'": "p WHERE key_count > 1",
        "'matching', 'all', 'ambiguous_current'": "c WHERE key_count > 1",
    } | {
        f"'changed', '{name}', 'n'": f"pairs WHERE {sql.changed(name)}"
        for name in contract.compare.tracked_fields
    }
    selects = [
        "SELECT 'rows', 'all', 'change', (SELECT count(*) FROM c) - (SELECT count(*) FROM p)",
        "SELECT 'rule', rule_id, 'failed', n FROM failing",
        "SELECT 'rule', rule_id, 'fail_rate', n / greatest((SELECT count(*) FROM c), 1) FROM failing",
        f"SELECT 'fixes_previous', * FROM ({sql.fix_counts(contract, 'raw_p')})",
        f"SELECT 'fixes_current', * FROM ({sql.fix_counts(contract, 'raw_c')})",
        "SELECT 'null_rate', name, unnest(['previous', 'current', 'change']), unnest([a, b, b - a]) FROM null_rates",
    ]
    if contract is LOANS:
        count_sources |= {
            "'reopened', 'all', 'n'": f"pairs WHERE {sql.REOPENED}",
            "'revisions', 'all', 'n'": sql.REVISIONS,
        }
        selects.append(f"""
            SELECT 'transition', coalesce(was.loan_status, ''), coalesce(now.loan_status, ''), count(*)
            FROM pairs WHERE {sql.changed("loan_status")} GROUP BY ALL""")
    selects += [
        f"SELECT {metric_key}, count(*) FROM {source}"
        for metric_key, source in count_sources.items()
    ]
    null_rate_template = "(SELECT avg(if({name} IS NULL, 1, 0)) FROM {side})"
    null_rates = sql.union(
        f"SELECT '{name}', "
        + sql.listed(null_rate_template.format(name=name, side=side) for side in "pc")
        for name in contract.public_columns
    )
    return f"""
        WITH raw_p AS MATERIALIZED (SELECT * FROM {previous}), raw_c AS MATERIALIZED (SELECT * FROM {current}),
        {sql.comparison_ctes(contract, "raw_p", "raw_c")},
        failing AS (
            SELECT rule_id, (SELECT count(*) FROM c WHERE list_contains(failed, rule_id)) AS n
            FROM {sql.rules(contract)}),
        null_rates(name, a, b) AS ({null_rates})
        SELECT section, subject, metric, CAST(amount AS DOUBLE) AS amount
        FROM ({sql.union(selects)}) AS t(section, subject, metric, amount)"""


def _compared_deliveries_sql(feed: str) -> str:
    tags = inputs.FULL_DELIVERIES[feed]
    return f"""
        WITH {sql.CSV_FILES}
        SELECT * FROM ({_summary_metrics_sql(FEEDS[feed], *(sql.delivered_rows(feed, tag) for tag in tags))})
        WHERE {" AND ".join(sql.is_release_accepted(feed, tag) for tag in tags)}"""


def validate_loan_release(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the current loan release from its CSV files and read back the clean and quarantine tables."""
    return _get_validated_rows(spark, folder, "loans", _LOAN_VERDICT_COLUMNS)


VALIDATE_LOAN_RELEASE_SQL = _validated_rows_sql("loans", _LOAN_VERDICT_COLUMNS)


def validate_retail_release(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the current retail release, using the same job as for loans with the retail contract."""
    return _get_validated_rows(spark, folder, "retail", _RETAIL_VERDICT_COLUMNS)


VALIDATE_RETAIL_RELEASE_SQL = _validated_rows_sql("retail", _RETAIL_VERDICT_COLUMNS)


def validate_multiline_release(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the inbox's half-year loan release, which has multiline quoted fields, and return the published rows."""
    contract = replace(LOANS, spellings=replace(LOANS.spellings, multiline=True))
    return _get_published_rows(
        inputs.table(spark, folder, "inbox_files"), "loans", contract, "2026h1"
    ).select(*_LOAN_TEXT_COLUMNS)


def compare_loan_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the current loan release, compare it with the previous one, and return the published summary metrics."""
    return _select_summary_metrics(_get_published_metrics(spark, folder, "loans"))


COMPARE_LOAN_RELEASES_SQL = _compared_deliveries_sql("loans")


def compare_retail_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the current and previous retail releases, which have few matching rows, and return summary metrics."""
    return _select_summary_metrics(_get_published_metrics(spark, folder, "retail"))


COMPARE_RETAIL_RELEASES_SQL = _compared_deliveries_sql("retail")


def all_release_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics from the loan release comparison, including files, layouts, examples and breakdowns."""
    return _get_published_metrics(spark, folder, "loans")


def table_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary metrics for two loan releases already loaded as raw tables, without publishing anything."""
    previous_df, current_df = (
        conform_with_fix_labels(raw_df, LOANS)
        for raw_df in inputs.read_raw_pair(spark, folder, "loans")
    )
    return _select_summary_metrics(
        metrics.compute_quality_metrics(previous_df, current_df, LOANS)
    )


TABLE_QUALITY_METRICS_SQL = _summary_metrics_sql(
    LOANS, "loans_previous", "loans_current"
)


def publish_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the loan comparison report and page, and return their metrics with display labels from the contract."""
    labels = {
        name: name.replace("_", " ") for name in LOANS.public_columns
    } | LOANS.report["labels"]
    labels |= {rule.id: rule.description for rule in LOANS.rules}
    return _get_published_metrics(spark, folder, "loans").withColumn(
        "label", lookup(F.col("subject"), labels)
    )


def publish_newest_release(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Publish to one path three times, interrupting the second run, and return what a consumer sees after each."""
    output_path = output_dir or new_workspace_path(spark, "newest-loans")

    def publish(side: str) -> None:
        validate_release(
            spark, LOANS, inputs.read_raw(spark, folder, "loans", side), output_path
        )

    def simulate_interrupted_publish() -> None:
        with wide_row_settings(spark), suppress(InterruptedError), SplitTables(
            spark, output_path
        ).new_version() as version:
            routed_df = route_rows(
                check_release(
                    add_codegen_barrier(inputs.typed(spark, folder, "loans")), LOANS
                ),
                LOANS,
            )
            clean_rows(routed_df).write.parquet(
                f"{version.path}/rows/destination={CLEAN}"
            )
            raise InterruptedError

    runs = (
        partial(publish, "previous"),
        simulate_interrupted_publish,
        partial(publish, "current"),
    )
    snapshots = []
    for run_no, run in enumerate(runs, start=1):
        run()
        snapshots.append(
            stage(
                _read_as_external_consumer(spark, output_path).select(
                    F.lit(run_no).alias("run_no"), "*"
                ),
                "seen",
            )
        )
    return reduce(DataFrame.union, snapshots)


def _read_as_external_consumer(spark: SparkSession, output_path: str) -> DataFrame:
    """Summarize the version referenced by the pointer file, using only built-in Spark readers."""
    root = escape_glob(output_path)
    pointer = spark.read.json(f"{root}/{POINTER_FILE}", multiLine=True).first()
    table_paths = (
        [f"{root}/{path}" for path in paths]
        for paths in (pointer.clean, pointer.quarantine)
    )
    clean_df, quarantine_df = (spark.read.parquet(*paths) for paths in table_paths)
    report_schema = "current struct<as_of date, split struct<rows bigint>>"
    dfs = (
        clean_df.select(F.lit(True).alias("clean"), "flagged"),
        quarantine_df.select(F.lit(True).alias("held")),
        spark.read.json(f"{root}/{pointer.report}", report_schema, multiLine=True),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).agg(
        F.count("clean").alias("clean_rows"),
        F.count_if("flagged").alias("flagged_rows"),
        F.count("held").alias("quarantine_rows"),
        F.max("current.split.rows").alias("report_rows"),
        F.max("current.as_of").alias("report_as_of"),
    )


PUBLISH_NEWEST_RELEASE_SQL = sql.union(
    f"""SELECT {run_no} AS run_no, count(*) FILTER (NOT quarantined) AS clean_rows,
        count(*) FILTER (flagged) AS flagged_rows, count(*) FILTER (quarantined) AS quarantine_rows,
        count(*) AS report_rows, max(as_of_date) AS report_as_of
    FROM {sql.checked(LOANS, f"loans_{side}")}"""
    for run_no, side in enumerate(("previous", "previous", "current"), start=1)
)


def gate_deliveries(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and publish every release of both feeds, apply the quality gate, and return each exit code."""
    output_path = output_dir or new_workspace_path(spark, "deliveries")

    def run_quality_gate(feed: str, contract: Contract) -> DataFrame:
        with inputs.landed(inputs.read_archive(spark, folder, feed)) as landing:
            return gate_inbox(
                spark,
                contract,
                landing.pattern(feed),
                f"{output_path}/{feed}",
                inputs.LIMITS,
            )

    return inputs.union_feeds(spark, run_quality_gate).drop("breaches")


def _gate_sql(feed: str, contract: Contract) -> str:
    def null_if_rejected(expr: str) -> str:
        return f"if(missing_required IS NULL, {expr}, NULL)"

    return f"""
        SELECT *, quarantined / greatest(row_count, 1) > 0.001 AS quarantine_breach,
            flagged / greatest(row_count, 1) > 0.05 AS flagged_breach,
            CASE WHEN row_count IS NULL THEN 1 WHEN quarantine_breach OR flagged_breach THEN 2 ELSE 0 END AS exit_code
        FROM (
            SELECT release_tag, missing_required, {null_if_rejected("count(row_id)")} AS row_count,
                {null_if_rejected("count(*) FILTER (r.quarantined)")} AS quarantined,
                {null_if_rejected("count(*) FILTER (r.flagged)")} AS flagged
            FROM {sql.missing_required(feed)}
            LEFT JOIN {sql.checked(contract, sql.delivered_rows(feed), ["release_tag"])} r USING (release_tag)
            GROUP BY 1, 2)"""


GATE_DELIVERIES_SQL = f"WITH {sql.CSV_FILES} {sql.each_feed(_gate_sql)}"


def prepare_retail_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the two spreadsheet exports as CSV releases with normalized customer IDs, and read them back."""
    schema = ", ".join(f"{field.header} string" for field in RETAIL.fields)

    def export_and_read(side: str) -> DataFrame:
        output_path = new_workspace_path(spark, f"retail-{side}")
        prepare_release(
            inputs.read_raw(spark, folder, "retail", side),
            RETAIL,
            output_path,
            decimal_ids=["customer_id"],
        )
        # Exported cells may contain line breaks, which are preserved only when reading with multiLine.
        reader = spark.read.options(
            header=True, escape='"', multiLine=True, lineSep="\n"
        )
        return reader.csv(escape_glob(output_path), schema)

    return union_with_label(
        "release_name",
        run_concurrently(
            spark, {side: partial(export_and_read, side) for side in SIDES}
        ),
    )


PREPARE_RETAIL_RELEASES_SQL = sql.each_side(lambda side: f"""
        SELECT {sql.listed((field.header for field in RETAIL.fields), "nullif({0}, '') AS {0}")}
        FROM (SELECT * REPLACE (if(ends_with(customer_id, '.0'), customer_id[:-3], customer_id) AS customer_id)
            FROM retail_{side})""")


def validate_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Split the typed order lines into clean and quarantine tables, and count rows per combination of failed rules."""
    order_lines_df = with_lineage(inputs.table(spark, folder, "lineitem"))
    tables = SplitTables(spark, new_workspace_path(spark, "order-lines"))
    tables.publish(
        conform_typed_table(order_lines_df, ORDER_LINES),
        ORDER_LINES,
        identity=LINEAGE_COLUMNS,
    )
    return count_failure_patterns(apply_rules(tables.rows(), ORDER_LINES), ORDER_LINES)


_ORDER_LINE_FAILURES_SQL = {
    "C1": "l_quantity IS NULL OR l_extendedprice IS NULL OR l_shipdate IS NULL",
    "V1": "least(l_quantity, l_extendedprice) <= 0",
    "X1": "l_returnflag = 'R' AND l_linestatus = 'O'",
    "V2": "l_discount < 0 OR l_discount > 0.095",
    "U1": "copies > 1",
    "K1": "l_tax = 0",
}

VALIDATE_TYPED_TABLE_SQL = f"""
    SELECT coalesce(array_to_string(failed, ','), '') AS failed_rules,
        CASE WHEN list_has_any(failed, ['C1', 'V1', 'X1']) THEN 'quarantined'
            WHEN list_has_any(failed, ['V2', 'U1']) THEN 'flagged' ELSE 'passed' END AS verdict,
        count(*) AS n
    FROM (
        SELECT {sql.failed_rule_ids(_ORDER_LINE_FAILURES_SQL)} AS failed
        FROM (
            SELECT * REPLACE ({sql.listed(ORDER_LINES.columns_of_type("number"), "if(isnan({0}), NULL, {0}) AS {0}")}),
                count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies
            FROM lineitem))
    GROUP BY ALL"""


def validate_related_tables(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Validate customers, orders and order lines, enforcing referential integrity, and count rows by error rules."""
    tables = {
        name: with_lineage(inputs.table(spark, folder, name)) for name in WAREHOUSE
    }
    published = validate_related(
        spark,
        tables,
        WAREHOUSE,
        output_dir or new_workspace_path(spark, "warehouse"),
        LINEAGE_COLUMNS,
    )
    errors_df = union_with_label(
        "table_name",
        {name: split.rows().select("error_rules") for name, split in published.items()},
    )
    return (
        errors_df.fillna("")
        .groupBy("table_name", "error_rules")
        .agg(F.count("*").alias("n"))
    )


def _related_errors_sql(amount_col: str, has_parent: bool = True) -> str:
    conditions = {
        "V1": f"{amount_col} IS NULL OR isnan({amount_col}) OR {amount_col} < 0"
    }
    conditions |= (
        {"X1": "parent.errors IS NULL", "X2": "parent.errors <> ''"}
        if has_parent
        else {}
    )
    return f"coalesce(array_to_string({sql.failed_rule_ids(conditions)}, ','), '') AS errors"


VALIDATE_RELATED_TABLES_SQL = f"""
    WITH c AS (SELECT c_custkey, {_related_errors_sql("c_acctbal", has_parent=False)} FROM customer),
    o AS (
        SELECT o_orderkey, {_related_errors_sql("o_totalprice")}
        FROM orders LEFT JOIN c parent ON o_custkey = c_custkey),
    l AS (SELECT {_related_errors_sql("l_extendedprice")} FROM lineitem LEFT JOIN o parent ON l_orderkey = o_orderkey)
    SELECT *, count(*) AS n
    FROM (
        SELECT 'customer', errors FROM c UNION ALL SELECT 'orders', errors FROM o
        UNION ALL SELECT 'lineitem', errors FROM l) AS t(table_name, error_rules)
    GROUP BY ALL"""
