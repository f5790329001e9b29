"""Queries that infer a draft contract from data and validate edited contracts."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS, ContractError, Fault, contract_to_dict
from feedwarden.operators.matching import SIDES, union_with_label
from feedwarden.operators.rules import parse_and_validate_contract
from feedwarden.plans import drafting
from feedwarden.plans.release import validate_release
from feedwarden.queries import inputs
from feedwarden.sources.storage import to_strict_json
from feedwarden.sources.tables import create_string_table
from feedwarden.sources.versions import VersionedFolder
from feedwarden.sources.workspace import new_workspace_path

CONTRACT_FILE = "contract.json"
WATCHED_INDUSTRIES = [44120, 238110, 5413300]


def draft_contract(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Draft a contract from both loan releases as if the feed were new, save it, and validate the current release."""
    previous, current = (inputs.table(spark, folder, f"loans_{side}") for side in SIDES)
    pii_headers = [field.header for field in LOANS.fields if field.pii]
    profile = drafting.profile_columns(
        [previous, current], LOANS.spellings, pii_headers
    )
    draft = drafting.draft_contract(
        "Drafted loans", previous, current, profile, LOANS.spellings
    )

    drafts = VersionedFolder(spark, store or new_workspace_path(spark, "drafts"))
    with drafts.new_version() as version:
        drafts.storage.write_text(
            f"{version.path}/{CONTRACT_FILE}", to_strict_json(contract_to_dict(draft))
        )
    contract = parse_and_validate_contract(
        spark, json.loads(drafts.storage.read_text(f"{version.path}/{CONTRACT_FILE}"))
    )
    validate_release(spark, contract, current, f"{drafts.root}/validated")

    in_key = F.col("source_name").isin(
        [field.source for field in contract.fields if field.name in contract.key]
    )
    allowed_values = F.array_join("allowed_values", "|")
    return profile.drop("chance_equal").withColumns(
        {"allowed_values": allowed_values, "in_key": in_key}
    )


def run_user_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Run two edited loan contracts, reporting failures per rule for the valid one and all errors in the invalid one."""

    def evaluate_contract(document: dict[str, Any]) -> DataFrame:
        try:
            contract = parse_and_validate_contract(spark, document)
        except ContractError as error:
            errors_df = create_string_table(
                spark, **dict(zip(Fault._fields, zip(*error.faults)))
            )
            return errors_df.select(
                "finding", "subject", F.lit(None).cast("bigint").alias("n"), "message"
            )
        run = validate_release(
            spark,
            contract,
            inputs.read_raw(spark, folder, "loans"),
            new_workspace_path(spark, "loans"),
        )
        failures_df = run.metrics.filter("section = 'rule' AND metric = 'failed'")
        return failures_df.selectExpr(
            "section AS finding",
            "subject",
            "bigint(amount) AS n",
            "'failing rows' AS message",
        )

    return union_with_label(
        "contract_name",
        {
            "faulty": evaluate_contract(_build_invalid_contract()),
            "extended": evaluate_contract(_build_watch_list_contract()),
        },
    )


def _build_watch_list_contract() -> dict[str, Any]:
    """Build a loan contract that warns on watched industries, using numeric codes against a string column."""
    document = contract_to_dict(LOANS)
    document["allowed"]["watched"] = WATCHED_INDUSTRIES
    rule = {
        "id": "V11",
        "severity": "warning",
        "check": "validity",
        "columns": ["naics_code"],
    }
    document["rules"].append(
        rule
        | {"sql": "naics_code IN ({watched})", "description": "Industry under watch"}
    )
    return document


def _build_invalid_contract() -> dict[str, Any]:
    """Build a deliberately invalid loan contract with one example of each common mistake."""
    document = contract_to_dict(LOANS)
    rule = {
        "id": "C1",
        "severity": "fatal",
        "columns": ["nope"],
        "sql": "gross_approval >",
        "extra": None,
    }
    document["rules"].append(rule)
    document["snapshot_key"].append("missing_col")
    document["loose_key"].append("naics_code")
    document["compare"]["tracked_fields"].append("gone")
    document["as_of"] = {"column": "never"}
    return document
