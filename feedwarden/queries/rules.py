"""Queries for row-level rule failures, failure rates and trends across releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwarden.contracts import LOANS, RETAIL, Contract
from feedwarden.contracts.loans import LOANS_V1
from feedwarden.operators import rule_insights, rules
from feedwarden.operators.history import RELEASE_COLUMN
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql


def loan_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per loan and failed rule in the current release."""
    return rules.get_rule_failures(inputs.checked(spark, folder, "loans"), LOANS)


LOAN_RULE_FAILURES_SQL = sql.failures(LOANS, "loans_current")


def retail_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per invoice line and failed rule in the current release."""
    return rules.get_rule_failures(inputs.checked(spark, folder, "retail"), RETAIL)


RETAIL_RULE_FAILURES_SQL = sql.failures(RETAIL, "retail_current")


def history_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return row-level rule failures across the release history, with key counts computed per release."""
    return rules.get_rule_failures(
        rules.check_release(
            inputs.read_typed_history(spark, folder), LOANS, [RELEASE_COLUMN]
        ),
        LOANS,
    )


HISTORY_RULE_FAILURES_SQL = sql.failures(LOANS, "loan_history", [RELEASE_COLUMN])


def retail_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return one boolean failure column per rule for each current invoice line."""
    return inputs.checked(spark, folder, "retail").select(
        "row_id", *map(rules.fails, RETAIL.rules)
    )


RETAIL_RULE_FLAGS_SQL = f"""
    SELECT row_id, {sql.listed((rule.id for rule in RETAIL.rules), "list_contains(failed, '{0}') AS fails_{0}")}
    FROM {sql.checked(RETAIL, "retail_current")}"""


def rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the failure count and rate per rule for the current release of each feed."""
    summary_df = inputs.union_feeds(
        spark,
        lambda feed, contract: rules.compute_failure_rates(
            inputs.count_current_failures(spark, folder, feed), contract
        ),
    )
    return summary_df.drop("first_row_id")


RULE_SUMMARY_SQL = sql.each_feed(lambda feed, contract: f"""
        SELECT *, failed / greatest(row_count, 1) AS fail_rate FROM (
            SELECT r.*, count(f.row_id) AS failed, (SELECT count(*) FROM {feed}_current) AS row_count
            FROM {sql.rules(contract)} r LEFT JOIN ({sql.failures(contract, f"{feed}_current")}) f USING (rule_id)
            GROUP BY 1, 2, 3, 4)""")


def rule_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first failing row and its offending values for each rule."""

    def get_feed_examples(feed: str, contract: Contract) -> DataFrame:
        typed_df = inputs.typed(spark, folder, feed, only=contract.checked_columns)
        summary_df = rules.compute_failure_rates(
            rules.count_release_failures(typed_df, contract), contract
        )
        return rules.add_rule_examples(summary_df, typed_df, contract).select(
            "rule_id", "first_row_id", "example"
        )

    return inputs.union_feeds(spark, get_feed_examples).withColumnRenamed(
        "first_row_id", "row_id"
    )


def _rule_examples_sql(feed: str, contract: Contract) -> str:
    value_template = "'{0}=' || coalesce(CAST({0} AS VARCHAR), 'missing')"
    example_exprs = {
        rule.id: sql.listed(rule.columns, value_template, " || '; ' || ")
        or "NULL::VARCHAR"
        for rule in contract.rules
    }
    examples_sql = sql.union(
        f"""SELECT '{rule_id}' AS rule_id, min(c.row_id) AS row_id, arg_min({expr}, c.row_id) AS example
        FROM c WHERE list_contains(failed, '{rule_id}')"""
        for rule_id, expr in example_exprs.items()
    )
    return f"WITH c AS MATERIALIZED {sql.checked(contract, f'{feed}_current')} {examples_sql}"


RULE_EXAMPLES_SQL = sql.each_feed(_rule_examples_sql)


def rows_outside_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes outside the contract's allowed values for each current loan."""
    return rules.find_disallowed_values(inputs.typed(spark, folder, "loans"), LOANS)


ROWS_OUTSIDE_ALLOWED_VALUES_SQL = f"WITH c AS {sql.typed(LOANS, 'loans_current')} " + sql.union(
    f"""SELECT row_id, '{field.name}' AS column_name, {field.name} AS bad_value
    FROM c WHERE {field.name} NOT IN ({sql.quoted(LOANS.allowed[field.allowed])})"""
    for field in LOANS.fields
    if field.allowed
)


def allowed_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each disallowed code, to help correct the data or extend the allowed values."""
    return rules.summarize_disallowed_values(
        inputs.typed(spark, folder, "loans"), LOANS
    )


ALLOWED_VALUE_VIOLATIONS_SQL = f"""
    SELECT column_name, bad_value, count(*) AS n, min(row_id) AS first_row_id
    FROM ({ROWS_OUTSIDE_ALLOWED_VALUES_SQL}) GROUP BY 1, 2"""


def rule_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of loan rules that fail on the same rows, which suggests a common cause or a redundant rule."""
    return rule_insights.compute_rule_cooccurrence(
        inputs.typed(spark, folder, "loans", only=LOANS.checked_columns), LOANS
    )


RULE_COOCCURRENCE_SQL = f"""
    WITH f AS (SELECT *, count(*) OVER (PARTITION BY rule_id) AS n FROM ({LOAN_RULE_FAILURES_SQL}))
    SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
        count(*) / (a.n + b.n - count(*)) AS overlap
    FROM f a JOIN f b ON a.row_id = b.row_id AND a.rule_id < b.rule_id GROUP BY a.rule_id, b.rule_id, a.n, b.n"""


def rule_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, resolved and persistent failures per loan rule between the previous and current releases."""
    return rule_insights.count_rule_regressions(
        *inputs.read_typed_pair(spark, folder, "loans", LOANS.checked_columns), LOANS
    )


RULE_REGRESSIONS_SQL = f"""
    WITH {sql.feed_comparison_ctes("loans")},
    lists AS (SELECT was.failed AS earlier, now.failed AS later FROM pairs),
    lone_p AS (SELECT failed FROM p WHERE row_id NOT IN (SELECT was.row_id FROM pairs)),
    lone_c AS (SELECT failed FROM c WHERE row_id NOT IN (SELECT now.row_id FROM pairs))
    SELECT rule_id,
        (SELECT count(*) FROM lists WHERE rule_id NOT IN earlier AND rule_id IN later) AS newly_failing,
        (SELECT count(*) FROM lists WHERE rule_id IN earlier AND rule_id NOT IN later) AS mended,
        (SELECT count(*) FROM lists WHERE rule_id IN earlier AND rule_id IN later) AS still_failing,
        (SELECT count(*) FROM lone_p WHERE rule_id IN failed) AS unmatched_previous,
        (SELECT count(*) FROM lone_c WHERE rule_id IN failed) AS unmatched_current
    FROM {sql.rules(LOANS)}"""


def rule_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan rule's failure rate across the release history."""
    return rule_insights.compute_rule_trend(
        inputs.read_typed_history(spark, folder, LOANS.checked_columns),
        LOANS,
        RELEASE_COLUMN,
    )


RULE_TREND_SQL = f"""
    WITH rates AS (
        SELECT release_no, rule_id, count(*) FILTER (list_contains(h.failed, rule_id)) AS failed, count(*) AS row_count,
            count(*) FILTER (list_contains(h.failed, rule_id)) / count(*) AS fail_rate
        FROM {sql.checked(LOANS, "loan_history", [RELEASE_COLUMN])} h, {sql.rules(LOANS)} GROUP BY 1, 2)
    SELECT r.*, arg_max(e.fail_rate, e.release_no) AS earlier_rate,
        coalesce(r.fail_rate > max(e.fail_rate), false) AS new_high
    FROM rates r LEFT JOIN rates e ON e.rule_id = r.rule_id AND e.release_no < r.release_no GROUP BY 1, 2, 3, 4, 5"""


def contract_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loans whose validation results differ between contract v1 and the current contract."""
    return rule_insights.compute_contract_change_impact(
        inputs.typed(spark, folder, "loans"), LOANS_V1, LOANS
    )


_FIRST_VERSION_FAILING_SQL = sql.FAILURE_CONDITIONS[LOANS] | {
    "C6": "false",
    "V2": sql.FAILURE_CONDITIONS[LOANS]["V2"]
    + " OR project_state IN ('MH', 'FM', 'PW')",
}

CONTRACT_CHANGE_IMPACT_SQL = f"""
    SELECT row_id,
        CASE WHEN {sql.format_rule_ids(LOANS, "error", of="failed_then")} IS NOT NULL THEN 'quarantined'
            WHEN {sql.format_rule_ids(LOANS, "warning", of="failed_then")} IS NOT NULL THEN 'flagged'
            ELSE 'passed' END AS old_verdict,
        CASE WHEN quarantined THEN 'quarantined' WHEN flagged THEN 'flagged' ELSE 'passed' END AS new_verdict,
        {sql.format_rule_ids(LOANS, "error", "warning", of="failed_then")} AS old_rules,
        {sql.format_rule_ids(LOANS, "error", "warning")} AS new_rules
    FROM (
        SELECT *, {sql.failed_rule_ids(_FIRST_VERSION_FAILING_SQL)} AS failed_then
        FROM {sql.checked(LOANS, "loans_current")})
    WHERE old_rules IS DISTINCT FROM new_rules"""
