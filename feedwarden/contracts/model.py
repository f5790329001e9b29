"""Data contract model. A contract validates its own structure on construction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

from feedwarden.contracts.rule_text import to_spark_sql, names_in
from feedwarden.functions.csv_text import clean_name
from feedwarden.functions.parsing import date_format_to_regex

SPARK_TYPES = {
    "string": "string",
    "status": "string",
    "zip": "string",
    "number": "double",
    "integer": "int",
    "date": "date",
    "boolean": "boolean",
}
SEVERITIES = ("error", "warning", "info")
SEPARATORS = (",", ";", "|", "\t")

# Columns that the library adds to every row and that rules may reference.
DERIVED_COLUMNS = {"row_id": "bigint", "snapshot_key": "string", "key_count": "bigint"}
VALIDATION_RESULT_COLUMNS = (
    "has_error",
    "has_warning",
    "flagged",
    "error_rules",
    "warning_rules",
    "destination",
)
RESERVED_COLUMNS = (*DERIVED_COLUMNS, *VALIDATION_RESULT_COLUMNS, "release_name")


class Fault(NamedTuple):
    """A single contract validation error: an error code, the affected rule or name, and a message."""

    finding: str
    subject: str
    message: str


class ContractError(ValueError):
    """Raised for an invalid contract. `faults` lists all errors and `draft` is the partially built contract, if any."""

    def __init__(self, faults: Iterable[Fault], draft: Contract | None = None):
        self.faults, self.draft = list(faults), draft
        self.problems = [fault.message for fault in self.faults]
        super().__init__("; ".join(self.problems))


@dataclass(frozen=True)
class Field:
    """A column definition in the typed table's schema.

    `required` means the header must be present; values may still be null. A `pii` column is never written to any
    output. `allowed` names the contract's list of allowed values for the column. `references` names the parent table
    of a foreign key and applies when related tables are validated together.
    """

    name: str
    source: str
    type: str = "string"
    required: bool = False
    pii: bool = False
    allowed: str | None = None
    references: str | None = None

    @property
    def parent_column(self) -> str:
        """The name of the column that exposes the parent row's routing destination to rules."""
        return f"{self.name}_parent"

    @property
    def header(self) -> str:
        """The normalized source header used to look up the column."""
        return clean_name(self.source)

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.type]


@dataclass(frozen=True)
class Rule:
    """A Spark SQL predicate over typed columns that is true when a row FAILS; a null result passes.

    An `error` quarantines the row, a `warning` flags it, and `info` is only counted. `columns` lists the columns shown
    in the rule's example. `{name}` in the SQL is a placeholder for the contract's value list of that name.
    """

    id: str
    severity: str
    check: str
    sql: str
    columns: Sequence[str] = ()
    description: str = ""

    def reads(self, column: str) -> bool:
        return column.lower() in self._names

    @cached_property
    def _names(self) -> frozenset[str]:
        return names_in(self.sql)


@dataclass(frozen=True)
class Spellings:
    """Source parsing options: date formats (`strptime` syntax), boolean literals, status aliases and field delimiter.

    `multiline` allows line breaks inside quoted fields, but prevents Spark from splitting a file across tasks.
    """

    date_formats: Sequence[str] = ("%Y-%m-%d",)
    boolean_true: Sequence[str] = ("TRUE",)
    boolean_false: Sequence[str] = ("FALSE",)
    status_map: Mapping[str, str] = field(default_factory=dict)
    separator: str = ","
    multiline: bool = False


@dataclass(frozen=True)
class Comparison:
    """Change detection settings for records matched across two releases. All settings are optional.

    A record is reopened when `status_field` changes from a `resolved` status to a `reopened` one. New records are
    counted by `group_field`, and changes to `breakdown_field` by current status. `expected_changes` lists the tracked
    fields that may change during a record's normal lifecycle. `resolved_dates` maps each resolved status to its date
    column.
    """

    tracked_fields: Sequence[str] = ()
    expected_changes: Sequence[str] = ()
    status_field: str | None = None
    resolved: Sequence[str] = ()
    reopened: Sequence[str] = ()
    resolved_dates: Mapping[str, str] = field(default_factory=dict)
    group_field: str | None = None
    breakdown_field: str | None = None

    @property
    def columns(self) -> list[str]:
        """All columns the comparison reads in addition to the key."""
        optional_columns = [self.status_field, self.group_field, self.breakdown_field]
        return list(
            dict.fromkeys(
                [
                    *self.tracked_fields,
                    *filter(None, optional_columns),
                    *self.resolved_dates.values(),
                ]
            )
        )

    @property
    def status_columns(self) -> list[str]:
        """The status field as a single-element list, or an empty list if it is not set."""
        return [self.status_field] if self.status_field else []

    @property
    def tracks_reopening(self) -> bool:
        return bool(self.status_field and self.resolved and self.reopened)


@dataclass(frozen=True, eq=False)
class Contract:
    """The schema, parsing options, keys, quality rules and comparison settings for a feed.

    `key` identifies a record across releases using null-safe equality. `loose_key` is the subset of the key that is
    stable across revisions. `as_of` names the column whose maximum value is the release date, and `report` holds the
    report text.
    """

    dataset: str
    fields: Sequence[Field]
    key: Sequence[str]
    rules: Sequence[Rule] = ()
    version: str | None = None
    loose_key: Sequence[str] = ()
    as_of: str | None = None
    spellings: Spellings = field(default_factory=Spellings)
    allowed: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    compare: Comparison = field(default_factory=Comparison)
    report: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if faults := [*self._field_faults(), *self._key_faults(), *self._rule_faults()]:
            raise ContractError(faults, draft=self)

    @property
    def references(self) -> list[Field]:
        return [item for item in self.fields if item.references]

    @property
    def readable_types(self) -> dict[str, str]:
        """The Spark type of every column that a rule may reference."""
        declared_types = {
            item.name: SPARK_TYPES.get(item.type, "string") for item in self.fields
        }
        return (
            DERIVED_COLUMNS
            | {item.parent_column: "string" for item in self.references}
            | declared_types
        )

    @property
    def columns(self) -> list[str]:
        return [item.name for item in self.fields]

    @property
    def public_fields(self) -> list[Field]:
        return [item for item in self.fields if not item.pii]

    @property
    def public_columns(self) -> list[str]:
        return [item.name for item in self.public_fields]

    @property
    def personal_columns(self) -> list[str]:
        return [item.name for item in self.fields if item.pii]

    @property
    def revisable_key(self) -> list[str]:
        """The key columns that may differ in a probable revision; empty if there is no loose key."""
        return (
            [name for name in self.key if name not in self.loose_key]
            if self.loose_key
            else []
        )

    @property
    def checked_columns(self) -> list[str]:
        """The columns needed to validate a row: the key and any columns used in rule predicates or examples."""
        needed_columns = {
            *self.key,
            *(name for rule in self.rules for name in rule.columns),
        }
        return [
            name
            for name in self.columns
            if name in needed_columns or self.rules_reading(name)
        ]

    def fields_of_type(self, *types: str) -> list[Field]:
        """Return the non-PII fields declared with any of the given types."""
        return [item for item in self.public_fields if item.type in types]

    def columns_of_type(self, *types: str) -> list[str]:
        return [item.name for item in self.fields_of_type(*types)]

    def rules_of(self, *severities: str) -> list[Rule]:
        """Return the rules with the given severities (all by default), sorted lexicographically by ID."""
        return sorted(
            (
                rule
                for rule in self.rules
                if rule.severity in (severities or SEVERITIES)
            ),
            key=lambda r: r.id,
        )

    def rules_reading(self, *columns: str) -> list[Rule]:
        return [
            rule for rule in self.rules if any(rule.reads(name) for name in columns)
        ]

    def without_rules(self, *rule_ids: str) -> Contract:
        return replace(
            self, rules=[rule for rule in self.rules if rule.id not in rule_ids]
        )

    def row_by_row(self) -> Contract:
        """Return a copy without the rules that require the full release, for use on streams and samples."""
        return self.without_rules(
            *(rule.id for rule in self.rules_reading("key_count"))
        )

    def condition(self, rule: Rule) -> str:
        """Return the rule as Spark SQL with value lists expanded. Other braces, as in `[0-9]{5}`, are preserved."""
        spark_types = {
            name.lower(): data_type for name, data_type in self.readable_types.items()
        }
        return to_spark_sql(rule.sql, spark_types, self.allowed)

    def _field_faults(self) -> Iterator[Fault]:
        if not self.fields:
            yield Fault("missing_entry", "columns", "the contract declares no columns")
        for name in _find_duplicate_names(self.columns):
            yield Fault(
                "duplicate_column", name, f"column {name} is declared more than once"
            )
        for item in self.fields:
            name = item.name
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
                yield Fault(
                    "bad_name",
                    name,
                    f"column name {name!r} must be a letter, then letters, digits or _",
                )
            if name.lower() in RESERVED_COLUMNS:
                yield Fault("bad_name", name, f"column name {name} is reserved")
            if not item.header:
                yield Fault(
                    "bad_source", name, f"column {name} has no usable source header"
                )
            if item.type not in SPARK_TYPES:
                yield Fault(
                    "bad_type", name, f"column {name} has unknown type {item.type!r}"
                )
            if item.allowed and item.allowed not in self.allowed:
                yield Fault(
                    "bad_value_list",
                    name,
                    f"column {name} names unknown value list {item.allowed!r}",
                )
        if self.spellings.separator not in SEPARATORS:
            yield Fault(
                "bad_value", "separator", f"the separator must be one of {SEPARATORS}"
            )
        for date_format in self.spellings.date_formats:
            try:
                date_format_to_regex(date_format)
            except ValueError as error:
                yield Fault("bad_date_format", date_format, str(error))

    def _key_faults(self) -> Iterator[Fault]:
        if not self.key:
            yield Fault("bad_key", "", "the contract declares no key")
        yield from (
            Fault("bad_key", name, f"the key names {name} more than once")
            for name in _find_duplicate_names(self.key)
        )
        for name in self.loose_key:
            if name not in self.key:
                yield Fault(
                    "bad_loose_key",
                    name,
                    f"loose key field {name} must be part of the key",
                )
        tracked_fields = self.compare.tracked_fields
        column_roles = (
            ("bad_key", "key", self.key),
            ("bad_tracked_field", "comparison", tracked_fields),
            (
                "bad_comparison",
                "comparison",
                [name for name in self.compare.columns if name not in tracked_fields],
            ),
            ("bad_as_of", "as-of date", filter(None, [self.as_of])),
        )
        for code, role, names in column_roles:
            for name in names:
                if name not in self.columns:
                    yield Fault(code, name, f"the {role} names unknown column {name}")
                elif name in self.personal_columns:
                    yield Fault(
                        code, name, f"the {role} may not use personal column {name}"
                    )

    def _rule_faults(self) -> Iterator[Fault]:
        for name in _find_duplicate_names([rule.id for rule in self.rules]):
            yield Fault("duplicate_id", name, f"rule id {name} is used more than once")
        readable_types = self.readable_types
        for rule in self.rules:
            if not re.fullmatch(r"[^,`]+", rule.id):
                yield Fault(
                    "bad_id",
                    rule.id,
                    f"rule id {rule.id!r} must not be empty or hold a comma or backtick",
                )
            if rule.severity not in SEVERITIES:
                yield Fault(
                    "bad_severity",
                    rule.id,
                    f"rule {rule.id} has unknown severity {rule.severity!r}",
                )
            for name in rule.columns:
                if name not in readable_types:
                    yield Fault(
                        "unknown_column",
                        rule.id,
                        f"rule {rule.id} names unknown column {name}",
                    )


def _find_duplicate_names(names: Sequence[str]) -> list[str]:
    """Names that occur more than once, ignoring case as Spark does for columns."""
    counts = Counter(name.lower() for name in names)
    return sorted({name for name in names if counts[name.lower()] > 1})
