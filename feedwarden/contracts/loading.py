"""Load and serialize contracts stored as YAML or JSON."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, fields
from pathlib import Path
from typing import Any

from feedwarden.contracts.model import (
    Comparison,
    Contract,
    ContractError,
    Fault,
    Field,
    Rule,
    Spellings,
)

DEFAULT_AS_OF_COLUMN = "as_of_date"


def load_contract(path: str | Path) -> Contract:
    """Read a contract from a `.json` file or, if PyYAML is installed, a YAML file."""
    return contract_from_dict(read_contract_file(path))


def read_contract_file(path: str | Path) -> Any:
    try:
        text = Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise _unreadable_contract_error(
            f"{path} cannot be read: {error.strerror}"
        ) from error
    return _parse_json(text) if Path(path).suffix == ".json" else _parse_yaml(text)


def contract_from_dict(document: Mapping[str, Any]) -> Contract:
    """Build a contract from a dict in the README's format, or raise `ContractError` with all structural errors.

    Unknown keys in a rule are errors, because an unquoted comma in YAML silently turns part of a description into a
    key. Top-level keys that only document the contract, such as a changelog, are ignored.
    """
    if not isinstance(document, Mapping) or not isinstance(
        document.get("columns"), Mapping
    ):
        raise ContractError(
            [Fault("missing_entry", "columns", "the contract declares no columns")]
        )
    faults: list[Fault] = []
    try:
        contract = _contract(document, faults)
    except ContractError as error:
        raise ContractError([*faults, *error.faults], error.draft) from None
    except (AttributeError, TypeError) as error:
        type_fault = Fault(
            "bad_value",
            "contract",
            f"a value in the contract is of the wrong kind: {error}",
        )
        raise ContractError([*faults, type_fault]) from error
    if faults:
        raise ContractError(faults, contract)
    return contract


def contract_to_dict(contract: Contract) -> dict[str, Any]:
    """Serialize a contract to plain, mutable dicts and lists."""
    compare = asdict(contract.compare)
    compare["breakdown"] = {"field": compare.pop("breakdown_field")}
    columns = (
        {key: value for key, value in asdict(item).items() if value}
        for item in contract.fields
    )
    document = {
        "dataset": contract.dataset,
        "version": contract.version,
        "columns": {column.pop("name"): column for column in columns},
        "normalize": asdict(contract.spellings),
        "allowed": contract.allowed,
        "as_of": {"column": contract.as_of},
        "snapshot_key": contract.key,
        "loose_key": contract.loose_key,
        "compare": compare,
        "rules": [asdict(rule) for rule in contract.rules],
        "report": contract.report,
    }
    return json.loads(json.dumps(document, default=str))


def _contract(document: Mapping[str, Any], faults: list[Fault]) -> Contract:
    """Build a best-effort contract, appending recoverable errors to `faults` so one error does not mask others."""

    def validate_spec(
        kind: str, subject: Any, spec: Any, known_keys: Collection[str], **defaults: Any
    ) -> dict[str, Any]:
        def add_fault(code: str, message: str) -> None:
            faults.append(Fault(code, str(subject), f"{kind} {subject} {message}"))

        if not isinstance(spec, Mapping):
            add_fault("bad_value", "must be a mapping")
            return defaults
        for key in (key for key in defaults if key not in spec):
            add_fault("missing_entry", f"lacks `{key}`")
        for key in (key for key in spec if key not in known_keys):
            add_fault("stray_entry", f"has stray key `{key}`")
        return defaults | {
            key: value for key, value in spec.items() if key in known_keys
        }

    def parse_field(name: str, spec: Any) -> Field:
        return Field(
            name,
            **validate_spec(
                "column",
                name,
                spec,
                _get_field_names(Field) - {"name"},
                source=name,
                type="string",
            ),
        )

    def parse_rule(position: int, spec: Any) -> Rule:
        rule_id = str(
            spec.get("id", position) if isinstance(spec, Mapping) else position
        )
        kwargs = validate_spec(
            "rule",
            rule_id,
            spec,
            _get_field_names(Rule),
            id=rule_id,
            severity="info",
            sql="row_id IS NULL",
        )
        return Rule(**{"check": "", **kwargs, "id": rule_id, "sql": str(kwargs["sql"])})

    root = validate_spec(
        "the", "contract", document, document, dataset="", snapshot_key=()
    )
    compare_keys = _get_field_names(Comparison) - {"breakdown_field"} | {"breakdown"}
    compare = validate_spec(
        "section", "compare", root.get("compare") or {}, compare_keys
    )
    breakdown = compare.pop("breakdown", None) or {}
    return Contract(
        dataset=root["dataset"],
        version=None if root.get("version") is None else str(root["version"]),
        fields=[parse_field(*entry) for entry in root["columns"].items()],
        key=root["snapshot_key"] or (),
        loose_key=root.get("loose_key") or (),
        as_of=(root.get("as_of") or {}).get(
            "column",
            DEFAULT_AS_OF_COLUMN if DEFAULT_AS_OF_COLUMN in root["columns"] else None,
        ),
        spellings=Spellings(
            **validate_spec(
                "section",
                "normalize",
                root.get("normalize") or {},
                _get_field_names(Spellings),
            )
        ),
        allowed=root.get("allowed") or {},
        compare=Comparison(**compare, breakdown_field=breakdown.get("field")),
        rules=[
            parse_rule(*entry) for entry in enumerate(root.get("rules") or (), start=1)
        ],
        report=root.get("report") or {},
    )


def _parse_json(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError as error:
        raise _unreadable_contract_error(
            f"the contract is not valid JSON: {error}"
        ) from error


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise _unreadable_contract_error(
            "YAML contracts need PyYAML; install it or use JSON"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise _unreadable_contract_error(
            f"the contract is not valid YAML: {error}"
        ) from error


def _unreadable_contract_error(message: str) -> ContractError:
    return ContractError([Fault("unreadable", "contract", message)])


def _get_field_names(dataclass_type: type) -> set[str]:
    return {item.name for item in fields(dataclass_type)}
