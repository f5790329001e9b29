"""Tests for contract loading, serialization and validation."""

import copy
import json
from dataclasses import replace
from pathlib import Path

import pytest

from feedwarden.contracts import (
    LOANS,
    ORDER_LINES,
    RETAIL,
    Contract,
    ContractError,
    Field,
    Rule,
)
from feedwarden.contracts.loading import (
    contract_from_dict,
    contract_to_dict,
    load_contract,
)
from feedwarden.operators.conform import conform
from feedwarden.operators.rules import (
    apply_rules,
    validate_rule_conditions,
    parse_and_validate_contract,
    find_disallowed_values,
)
from feedwarden.sources.tables import create_string_table
from tests.samples import collect_tuples

CONTRACT_DOCUMENT = {
    "dataset": "Meter readings",
    "version": 1.5,
    "changelog": ["documentation is ignored"],
    "columns": {
        "meter": {"source": "_Meter No", "type": "string", "required": True},
        "owner": {"source": "owner", "type": "string", "pii": True},
        "as_of_date": {"source": "day", "type": "date"},
        "state": {"source": "state", "type": "status"},
    },
    "allowed": {"states": ["it's on", "back\\slash"]},
    "snapshot_key": ["meter", "as_of_date"],
    "loose_key": ["meter"],
    "compare": {
        "tracked_fields": ["state"],
        "status_field": "state",
        "breakdown": {"field": "state"},
    },
    "rules": [
        {
            "id": "shape",
            "severity": "error",
            "columns": ["meter"],
            "sql": r"NOT regexp_matches(meter, '^\d{3}$')",
        },
        {
            "id": "list.1",
            "severity": "warning",
            "sql": "state NOT IN ({states}) -- a remark",
        },
    ],
}


@pytest.mark.parametrize(
    "contract", [LOANS, RETAIL, ORDER_LINES], ids=lambda contract: contract.dataset
)
def test_builtin_contracts_compile(spark, contract):
    validate_rule_conditions(spark, contract)


def test_example_contract_compiles(spark):
    pytest.importorskip("yaml")
    validate_rule_conditions(
        spark, load_contract(Path(__file__).parents[1] / "examples/meter_readings.yaml")
    )


@pytest.mark.parametrize("suffix", [".json", ".yaml"])
def test_loads_contract_from_file(tmp_path, suffix):
    dump = json.dumps if suffix == ".json" else pytest.importorskip("yaml").safe_dump
    (tmp_path / f"meters{suffix}").write_text(dump(CONTRACT_DOCUMENT, sort_keys=False))
    contract = load_contract(tmp_path / f"meters{suffix}")
    assert (contract.version, contract.as_of, contract.compare.breakdown_field) == (
        "1.5",
        "as_of_date",
        "state",
    )
    assert (contract.public_columns, contract.revisable_key) == (
        ["meter", "as_of_date", "state"],
        ["as_of_date"],
    )


def test_regex_and_allowed_value_rules_handle_special_characters(spark):
    contract = contract_from_dict(CONTRACT_DOCUMENT)
    raw_df = create_string_table(
        spark, meter_no=["123", "123\n", "ddd"], state=["it's on", "back\\slash", "off"]
    )
    checked_df = apply_rules(conform(raw_df, contract, keep=[]), contract)
    assert collect_tuples(checked_df, "meter", "fails_shape", "`fails_list.1`") == [
        ("123", False, False),
        ("123\n", True, False),
        ("ddd", True, True),
    ]


@pytest.mark.parametrize(
    "spoil, problem",
    [
        (lambda d: d.pop("columns"), "no columns"),
        (lambda d: d.pop("snapshot_key"), "lacks `snapshot_key`"),
        (lambda d: d["columns"]["meter"].pop("type"), "column meter lacks `type`"),
        (lambda d: d["columns"]["meter"].update(type="decimal"), "unknown type"),
        (
            lambda d: d["columns"].update(row_id={"source": "id", "type": "string"}),
            "reserved",
        ),
        (lambda d: d["rules"][0].update({"or half a sentence": None}), "stray key"),
        (lambda d: d["rules"][1].update(id="shape"), "more than once"),
        (lambda d: d["rules"][0].update(severity="fatal"), "unknown severity"),
        (lambda d: d["rules"][0].update(columns=["metre"]), "unknown column metre"),
        (lambda d: d.update(snapshot_key=["meter", "serial"]), "unknown column serial"),
        (lambda d: d.update(snapshot_key=["meter", "owner"]), "personal column owner"),
        (lambda d: d.update(loose_key=["state"]), "part of the key"),
        (
            lambda d: d["compare"].update(breakdown={"field": "term"}),
            "unknown column term",
        ),
        (lambda d: d.update(as_of={"column": "when"}), "unknown column when"),
        (lambda d: d.update(as_of="day"), "wrong kind"),
        (
            lambda d: d.update(normalize={"date_formats": ["%Y-%j"]}),
            "unsupported code %j",
        ),
    ],
)
def test_rejects_invalid_contract_document(spoil, problem):
    document = copy.deepcopy(CONTRACT_DOCUMENT)
    spoil(document)
    with pytest.raises(ContractError, match=problem):
        contract_from_dict(document)


def test_reports_every_invalid_rule_condition(spark):
    invalid_conditions = [
        "colour = 'red'",
        "price <",
        "sum(price) > 0",
        "row_number() OVER (ORDER BY price) = 1",
        "invoice_ts",
    ]
    invalid_conditions += ["'price' IS NULL", '"colour" IS NULL', "price /"]
    rules = [
        Rule(f"bad{index}", "error", "validity", sql)
        for index, sql in enumerate(invalid_conditions)
    ]
    with pytest.raises(ContractError) as exc_info:
        validate_rule_conditions(spark, replace(RETAIL, rules=[*RETAIL.rules, *rules]))
    assert [problem.split()[1] for problem in exc_info.value.problems] == [
        rule.id for rule in rules
    ]


def test_reports_layout_structure_and_rule_errors_together(spark):
    document = copy.deepcopy(CONTRACT_DOCUMENT) | {
        "snapshot_key": ["serial"],
        "as_of": {"column": "when"},
    }
    del document["columns"]["state"]["type"]
    document["rules"].append(
        {"id": "shape", "severity": "fatal", "sql": "meter >", "oops": 1}
    )
    with pytest.raises(ContractError) as exc_info:
        parse_and_validate_contract(spark, document)
    assert sorted(fault[:2] for fault in exc_info.value.faults) == [
        ("bad_as_of", "when"),
        ("bad_condition", "shape"),
        ("bad_key", "serial"),
        ("bad_loose_key", "meter"),
        ("bad_severity", "shape"),
        ("duplicate_id", "shape"),
        ("missing_entry", "state"),
        ("stray_entry", "shape"),
    ]


def test_contract_round_trips_through_dict():
    assert contract_to_dict(
        contract_from_dict(contract_to_dict(LOANS))
    ) == contract_to_dict(LOANS)


def test_rules_follow_standard_sql_semantics(spark):
    expected_failures = {
        "code NOT IN ({codes})": [2, 3],
        "upper(code) IN ({codes})": [1],
        "a IN ({codes})": [1, 2],
        '"Code" IS NULL': [4],
        "a / b > 1": [1],
        "a/-abs(b) < -1 -- a / remark": [1],
        "a / (b - b) IS NULL AND a % b = 0 AND mod(a, b) = 0 AND int(a) DIV b = 5": [1],
        "a / CASE WHEN b < 3 THEN b END / 2.5e-1 = 20": [1],
        "code LIKE '%/%' OR 1 / (1 / b) = 2": [1],
    }
    fields = [
        Field("code", "code", allowed="codes"),
        Field("a", "a", "number"),
        Field("b", "b", "integer"),
    ]
    rules = [
        Rule(f"R{index}", "error", "validity", sql)
        for index, sql in enumerate(expected_failures)
    ]
    contract = Contract("Codes", fields, ["code"], rules, allowed={"codes": [10, 20]})
    raw_df = create_string_table(
        spark,
        row_id="1234",
        code=["10", "010", "XX", None],
        a=["10", "20.0", "1", None],
        b="2090",
    )
    typed_df = conform(
        raw_df.withColumn("row_id", raw_df.row_id.cast("bigint")), contract
    )
    checked_rows = apply_rules(typed_df, contract).orderBy("row_id").collect()
    assert {
        rule.sql: [row.row_id for row in checked_rows if row[f"fails_{rule.id}"]]
        for rule in rules
    } == expected_failures
    assert collect_tuples(find_disallowed_values(typed_df, contract), "bad_value") == [
        ("010",),
        ("XX",),
    ]
