"""Evaluate a contract's rules in a single projection and count their failures in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.contracts import (
    Contract,
    ContractError,
    Fault,
    Rule,
    contract_from_dict,
)
from feedwarden.functions.measures import (
    unpivot_to_rows,
    built_once,
    explode_literal_rows,
    lookup,
    share,
    string_array_literal,
    total,
)
from feedwarden.functions.text import join_labels_or_null, split_labels, number_text
from feedwarden.operators.keys import add_key_count, add_snapshot_key
from feedwarden.operators.plan_hints import add_codegen_barrier
from feedwarden.operators.screening import build_duplicate_key_filter
from feedwarden.operators.skew import ROW_ID_COLUMNS
from feedwarden.sources.workspace import StagingArea

PII_MASK = "<personal>"


def parse_and_validate_contract(
    spark: SparkSession, document: Mapping[str, Any]
) -> Contract:
    """Parse a contract document, raising a single `ContractError` with all structural and rule errors if invalid."""
    try:
        contract = contract_from_dict(document)
    except ContractError as error:
        raise ContractError(
            [
                *error.faults,
                *(_find_condition_errors(spark, error.draft) if error.draft else ()),
            ]
        ) from None
    validate_rule_conditions(spark, contract)
    return contract


def validate_rule_conditions(spark: SparkSession, contract: Contract) -> None:
    """Raise `ContractError` unless every rule is a row-level predicate on the contract's columns. Reads no data."""
    if faults := list(_find_condition_errors(spark, contract)):
        raise ContractError(faults)


def _find_condition_errors(spark: SparkSession, contract: Contract) -> Iterator[Fault]:
    column_types = contract.readable_types
    select_list = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name.replace('`', '``')}`"
        for name, dtype in column_types.items()
    )
    schema_df = spark.sql(f"SELECT {select_list}")

    def get_analysis_error(*rules: Rule) -> str | None:
        try:
            schema_df.filter(
                " OR ".join(_failure_sql(contract, rule) for rule in rules)
            )
        except AnalysisException as error:
            return str(error).strip().splitlines()[0]
        return None

    all_compile = not contract.rules or not get_analysis_error(*contract.rules)
    for rule in contract.rules:
        if not all_compile and (message := get_analysis_error(rule)):
            yield Fault(
                "bad_condition", rule.id, f"rule {rule.id} does not compile: {message}"
            )
        elif not any(map(rule.reads, column_types)):
            yield Fault(
                "bad_condition",
                rule.id,
                f"rule {rule.id} reads no column, so it judges all rows alike",
            )


def flag_name(rule: Rule) -> str:
    return f"fails_{rule.id}"


def fails(rule: Rule) -> Column:
    """Return the rule's failure flag column, as added by `apply_rules`. Never null."""
    return F.col(f"`{flag_name(rule)}`")


@built_once
def failed_rules(contract: Contract, *severities: str) -> Column:
    """Return sorted, comma-separated failed rule IDs for these severities, or null. Requires `apply_rules` output."""
    return join_labels_or_null(
        {rule.id: fails(rule) for rule in contract.rules_of(*severities)}
    )


def apply_rules(keyed: DataFrame, contract: Contract) -> DataFrame:
    """Add a boolean `fails_<id>` column per rule. Invalid rules are rejected before any data is read."""
    validate_rule_conditions(keyed.sparkSession, contract)
    return _add_rule_flags(keyed, contract)


def check_release(
    typed: DataFrame,
    contract: Contract,
    within: Sequence[str] = (),
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Add the snapshot key and key count (per `within` group, for multi-release input), then apply the rules.

    Duplicate keys are staged first. If there are few of them, the input rows are not shuffled.
    """
    validate_rule_conditions(typed.sparkSession, contract)
    counted_df = add_key_count(typed, [*within, *contract.key], identity, wide=True)
    return _add_rule_flags(
        add_codegen_barrier(add_snapshot_key(counted_df, contract.key)), contract
    )


def check_release_with_key_prefilter(
    typed: DataFrame,
    contract: Contract,
    staging: StagingArea,
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Run `check_release`, optimized for input that is cheap to rescan and has mostly unique keys.

    Only candidate duplicates are written to `staging` and counted. The remaining rows are neither joined nor
    shuffled. PII columns that the checks do not need are dropped to keep them out of the staging area.
    """
    validate_rule_conditions(typed.sparkSession, contract)
    typed = typed.drop(*set(contract.personal_columns) - set(contract.checked_columns))
    maybe_duplicate = build_duplicate_key_filter(typed, contract.key, staging)
    if maybe_duplicate is None:
        return check_release(typed, contract, identity=identity)
    candidates_df = check_release(
        staging.stage(typed.filter(maybe_duplicate)), contract, identity=identity
    )
    unique_df = typed.filter(~maybe_duplicate).withColumn(
        "key_count", F.lit(1).cast("bigint")
    )
    return _add_rule_flags(
        add_codegen_barrier(add_snapshot_key(unique_df, contract.key)), contract
    ).unionByName(candidates_df)


def get_rule_failures(checked: DataFrame, contract: Contract) -> DataFrame:
    """Return `(row_id, rule_id, severity)` for every rule that a row fails, including info rules."""
    failures_df = checked.select(
        "row_id", F.explode(F.split(failed_rules(contract), ",")).alias("rule_id")
    )
    severity = lookup(
        F.col("rule_id"), {rule.id: rule.severity for rule in contract.rules}
    )
    return failures_df.withColumn("severity", severity)


def count_failures(
    checked: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Return `(_failed, _rows, _first)`: each combination of failed rule IDs, its row count and its lowest row ID.

    There are few distinct combinations, so all rule and verdict counts can be derived from this small table.
    """
    failures_df = add_codegen_barrier(
        checked.select(*within, "row_id", failed_rules(contract)).toDF(
            *within, "_id", "_failed"
        )
    )
    return failures_df.groupBy(*within, "_failed").agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first")
    )


def count_release_failures(
    typed: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the equivalent of `check_release` followed by `count_failures`, in one scan and without a join.

    Row-level rules are evaluated during the scan. Rows are then aggregated by key and failed rules, and the rules
    that depend on `key_count` are evaluated on the aggregated result.
    """
    validate_rule_conditions(typed.sparkSession, contract)
    row_contract = contract.row_by_row()
    key_contract = contract.without_rules(*(rule.id for rule in row_contract.rules))
    key_cols = [*within, *contract.key]
    extra_cols = [
        name
        for name in typed.columns
        if name not in key_cols and key_contract.rules_reading(name)
    ]
    groups_df = count_failures(
        _add_rule_flags(add_snapshot_key(typed, contract.key), row_contract),
        row_contract,
        [*key_cols, *extra_cols],
    )
    # Leading with a hash lets the window's sort resolve almost every comparison on the first column.
    counted_df = groups_df.withColumn(
        "key_count",
        F.sum("_rows").over(Window.partitionBy(F.xxhash64(*key_cols), *key_cols)),
    )
    failed_rule_ids = F.concat_ws(",", "_failed", failed_rules(key_contract)).alias(
        "_failed"
    )
    grouped = _add_rule_flags(
        add_snapshot_key(counted_df, contract.key), key_contract
    ).groupBy(*within, failed_rule_ids)
    return grouped.agg(F.sum("_rows").alias("_rows"), F.min("_first").alias("_first"))


def summarize_rules(
    checked: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Return each rule's failure count, failure rate and first failing row ID, including rules with no failures."""
    return compute_failure_rates(
        count_failures(checked, contract, within), contract, within
    )


def compute_failure_rates(
    failure_counts_df: DataFrame, contract: Contract, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the `summarize_rules` result from the output of `count_failures` or `count_release_failures`."""
    if not within:
        # Add a zero-count placeholder so that an empty release still produces one row per rule.
        failure_counts_df = failure_counts_df.union(
            failure_counts_df.sparkSession.sql("SELECT NULL, 0, NULL")
        )
    rule_metadata = explode_literal_rows(
        "rule_id string, check_kind string, severity string, description string",
        [
            (rule.id, rule.check, rule.severity, rule.description)
            for rule in contract.rules
        ],
    )
    is_failing = F.array_contains(split_labels(F.col("_failed")), F.col("rule_id"))
    grouped_by_rule = failure_counts_df.select("*", rule_metadata).groupBy(
        *within, "rule_id", "check_kind", "severity", "description"
    )
    return grouped_by_rule.agg(
        total("_rows", where=is_failing).alias("failed"),
        F.sum("_rows").alias("row_count"),
        share(total("_rows", where=is_failing), F.sum("_rows")).alias("fail_rate"),
        F.min(F.when(is_failing, F.col("_first"))).alias("first_row_id"),
    )


def add_rule_examples(
    summary_df: DataFrame, release_df: DataFrame, contract: Contract
) -> DataFrame:
    """Add an `example` column to `summarize_rules` output: the first failing row's values for the rule's columns.

    Only those rows are read from `release_df`, using a filter pushed down to the scan. PII values are masked.
    """
    summary_table = summary_df.toArrow()
    row_ids = sorted(set(summary_table["first_row_id"].drop_null().to_pylist()))
    columns_by_rule = {
        rule.id: [name for name in rule.columns if name != "snapshot_key"]
        for rule in contract.rules
    }
    value_map = _masked_value_map(
        release_df,
        {name for names in columns_by_rule.values() for name in names},
        contract.personal_columns,
    )
    examples_df = release_df.filter(F.col("row_id").isin(row_ids)).select(
        F.col("row_id").alias("first_row_id"), value_map.alias("_row")
    )

    def format_column_value(name: Column) -> Column:
        return F.concat_ws("=", name, F.coalesce(F.col("_row")[name], F.lit("missing")))

    rule_columns = lookup(
        F.col("rule_id"),
        {
            rule_id: ",".join(names)
            for rule_id, names in columns_by_rule.items()
            if names
        },
    )
    example = F.when(
        F.isnotnull("_row"),
        F.array_join(
            F.transform(F.split(rule_columns, ","), format_column_value), "; "
        ),
    )
    joined_df = release_df.sparkSession.createDataFrame(summary_table).join(
        examples_df, "first_row_id", "left"
    )
    return joined_df.select(*summary_df.columns, example.alias("example"))


def find_disallowed_values(typed: DataFrame, contract: Contract) -> DataFrame:
    """Return `(row_id, column_name, bad_value)` for each non-null value outside its column's allowed values."""

    def get_disallowed_value(name: str, value_list: str) -> Column:
        validity_rule = Rule(
            name, "info", "validity", f"`{name}` NOT IN ({{{value_list}}})"
        )
        return F.when(F.expr(contract.condition(validity_rule)), F.col(name))

    disallowed_values = (
        (field.name, get_disallowed_value(field.name, field.allowed))
        for field in contract.public_fields
        if field.allowed
    )
    unpivoted_df = typed.select(
        "row_id",
        unpivot_to_rows("column_name string, bad_value string", disallowed_values),
    )
    return unpivoted_df.filter(F.isnotnull("bad_value"))


def summarize_disallowed_values(typed: DataFrame, contract: Contract) -> DataFrame:
    """Return the row count and first row ID for each disallowed value in each column."""
    grouped_by_value = find_disallowed_values(typed, contract).groupBy(
        "column_name", "bad_value"
    )
    return grouped_by_value.agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_row_id")
    )


def _failure_sql(contract: Contract, rule: Rule) -> str:
    # The newline terminates any trailing SQL comment in the rule's condition.
    return f"(({contract.condition(rule)}\n) IS TRUE)"


def _add_rule_flags(keyed: DataFrame, contract: Contract) -> DataFrame:
    return keyed.withColumns(
        {
            flag_name(rule): F.expr(_failure_sql(contract, rule))
            for rule in contract.rules
        }
    )


def _masked_value_map(
    df: DataFrame, columns: set[str], pii_cols: Sequence[str]
) -> Column:
    """Build a map from column name to the row's value as a string, masking PII columns."""
    public_dtypes = df.select(*sorted(columns - set(pii_cols))).dtypes
    double_cols = [name for name, dtype in public_dtypes if dtype == "double"]
    other_cols = [name for name, dtype in public_dtypes if dtype != "double"]
    string_values = F.concat(
        F.transform(F.array(*double_cols).cast("array<double>"), number_text),
        F.array(*(F.col(name).cast("string") for name in other_cols)),
        string_array_literal(PII_MASK for _ in pii_cols),
    )
    return F.map_from_arrays(
        string_array_literal([*double_cols, *other_cols, *pii_cols]), string_values
    )
