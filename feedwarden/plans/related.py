"""Validate tables linked by foreign keys, preserving referential integrity between their clean tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import Contract, ContractError, Fault
from feedwarden.operators.conform import conform_typed_table
from feedwarden.operators.rules import validate_rule_conditions
from feedwarden.operators.skew import ROW_ID_COLUMNS, join_lookup
from feedwarden.plans.split import SplitTables
from feedwarden.sources.workspace import StagingArea


def validate_related(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    contracts: Mapping[str, Contract],
    out: str,
    id_columns: Sequence[str] = ROW_ID_COLUMNS,
) -> dict[str, SplitTables]:
    """Validate each typed table and publish it under `<out>/<name>`, parent tables first.

    For a column that `references` a table, rules can read `<column>_parent`: the destination of the parent row, or
    null if there is none. A duplicated parent key counts as clean if at least one of its rows is clean.
    """
    published: dict[str, SplitTables] = {}
    for name in _sort_tables_topologically(spark, contracts):
        df = conform_typed_table(tables[name], contracts[name])
        with StagingArea(spark, "parents") as staging:
            for field in contracts[name].references:
                (parent_key,) = contracts[field.references].key
                parents_df = (
                    published[field.references]
                    .rows()
                    .groupBy(parent_key)
                    .agg(F.min("destination"))
                    .dropna()
                )
                parents_df = staging.stage(
                    parents_df.toDF(field.name, field.parent_column)
                )
                df = join_lookup(df, parents_df, [field.name], "left", id_columns)
            published[name] = SplitTables(spark, f"{out}/{name}")
            published[name].publish(df, contracts[name], id_columns)
    return published


def _sort_tables_topologically(
    spark: SparkSession, contracts: Mapping[str, Contract]
) -> list[str]:
    faults = [
        Fault(
            "bad_reference",
            field.name,
            f"column {field.name} must refer to a table whose key is one column",
        )
        for contract in contracts.values()
        for field in contract.references
        if field.references not in contracts
        or len(contracts[field.references].key) != 1
    ]
    if faults:
        raise ContractError(faults)
    for contract in contracts.values():
        validate_rule_conditions(spark, contract)
    dependencies = {
        name: [field.references for field in contract.references]
        for name, contract in contracts.items()
    }
    return list(TopologicalSorter(dependencies).static_order())
