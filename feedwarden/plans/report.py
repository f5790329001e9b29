"""Build a run's nested quality report from its metrics table and the contract's metadata.

Metrics whose row count is bounded by the contract are collected to the driver. Lists that grow with the data (files,
unexpected headers, groups, transitions) are streamed to the file from a single sorted pass and are never truncated.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.operators.drift import NULL_RATE_THRESHOLD
from feedwarden.plans.metrics import is_unbounded_metric

Document = dict[str, Any]


@dataclass(frozen=True)
class LazyJsonObject:
    """A JSON object backed by an iterator of `(key, value)` pairs."""

    pairs: Iterator[tuple[str, Any]]


class ReportMetrics:
    """Access the rows of a metrics table by section, in a deterministic order."""

    def __init__(self, metrics: DataFrame):
        self._metrics = metrics
        self._sections: dict[str, list[Row]] = defaultdict(list)
        for row in sorted(
            metrics.filter(~is_unbounded_metric()).collect(),
            key=itemgetter("subject", "metric"),
        ):
            self._sections[row.section].append(row)
        self._lists: list[Column] = []
        self._listed: Iterator[Row] | None = None
        self._ahead: Row | None = None

    def listed(
        self, where: str, by_number: str = "NULL", by_text: str = "NULL"
    ) -> Iterator[Row]:
        """Return a lazy iterator over the rows matching the `where` predicate.

        Rows are sorted by `by_number` and `by_text` descending, then by subject and metric with blanks last.
        Create all iterators before consuming any, and consume them in creation order.
        """
        list_index = len(self._lists)
        sort_key = f"struct({list_index} AS list_no, double({by_number}) AS by_number, string({by_text}) AS by_text)"
        self._lists.append(F.when(F.expr(where), F.expr(sort_key)))
        return self._read_list(list_index)

    def _read_list(self, list_index: int) -> Iterator[Row]:
        if self._listed is None:
            entries = self._metrics.select(
                "*", F.inline(F.array_compact(F.array(*self._lists)))
            )
            tiebreakers = (
                F.nullif(F.col(name), F.lit("")).asc_nulls_last()
                for name in ("subject", "metric")
            )
            self._listed = entries.orderBy(
                "list_no", F.desc("by_number"), F.desc("by_text"), *tiebreakers
            ).toLocalIterator()
            self._ahead = next(self._listed, None)
        while self._ahead and self._ahead.list_no <= list_index:
            row, self._ahead = self._ahead, next(self._listed, None)
            if row.list_no == list_index:
                yield row

    def rows(self, section: str, subject: str | None = None) -> list[Row]:
        """Return the collected rows of a section, optionally filtered by subject."""
        return [
            row for row in self._sections[section] if subject in (None, row.subject)
        ]

    def get(self, section: str, subject: str, metric: str) -> Row:
        return next(row for row in self.rows(section, subject) if row.metric == metric)

    def count(self, section: str, subject: str = "all", metric: str = "n") -> int:
        return int(self.get(section, subject, metric).amount)

    def counts(self, section: str, *metrics: str) -> dict[str, int]:
        return {metric: self.count(section, "all", metric) for metric in metrics}


def quality_report(metrics: ReportMetrics, contract: Contract) -> Document:
    """Build the report document. Directory paths and run timestamps are omitted to keep it reproducible."""
    has_comparison = bool(metrics.rows("matching"))
    report = {
        "dataset": contract.dataset,
        "contract_version": contract.version,
        "report": dict(contract.report),
        "notes": list(contract.report.get("notes", [])),
    }
    if has_comparison:
        report["previous"] = _build_release_section(metrics, contract, "previous")
    report["current"] = _build_release_section(
        metrics, contract, "current"
    ) | _build_validation_section(metrics, contract)
    if has_comparison:
        report |= {
            "diff": _build_comparison_section(metrics, contract),
            "schema_drift": _build_drift_section(metrics, contract),
        }
    return report


def iter_json_chunks(value: Any, indent: str = "") -> Iterator[str]:
    """Serialize a document to strict JSON in chunks, without materializing its iterators."""
    if isinstance(value, (Mapping, LazyJsonObject)):
        pairs = value.items() if isinstance(value, Mapping) else value.pairs
        brackets = "{}"
        items = (
            (json.dumps(str(key), ensure_ascii=False) + ": ", item)
            for key, item in pairs
        )
    elif isinstance(value, (list, tuple, Iterator)):
        brackets = "[]"
        items = (("", item) for item in value)
    else:
        yield json.dumps(value, ensure_ascii=False, allow_nan=False, default=str)
        return
    has_items = False
    for prefix, item in items:
        yield f"{',' if has_items else brackets[0]}\n{indent}  {prefix}"
        yield from iter_json_chunks(item, f"{indent}  ")
        has_items = True
    yield f"\n{indent}{brackets[1]}" if has_items else brackets


def status_transitions(metrics: ReportMetrics) -> Iterator[Document]:
    """Return status transitions in descending order of count."""
    rows = metrics.listed("section = 'transition'", by_number="amount")
    return (
        {
            "previous": row.subject or None,
            "current": row.metric or None,
            "n": int(row.amount),
        }
        for row in rows
    )


def iter_layout_drift(metrics: ReportMetrics) -> Iterator[Document]:
    return _pivot_counts_by_side(
        metrics.listed("section IN ('layout_previous', 'layout_current')"),
        "item",
        "detail",
    )


def _pivot_counts_by_side(
    sorted_rows: Iterable[Row], *key_names: str
) -> Iterator[Document]:
    for group_key, rows in groupby(sorted_rows, itemgetter("subject", "metric")):
        counts = {row.section.rpartition("_")[2]: int(row.amount) for row in rows}
        yield dict(zip(key_names, group_key)) | {"previous": 0, "current": 0} | counts


def _build_release_section(
    metrics: ReportMetrics, contract: Contract, side: str
) -> Document:
    files_filter = f"section = 'files_{side}'"
    unexpected_filter = f"section = 'layout_{side}' AND subject = 'unexpected'"
    file_count = int(
        sum(row.amount for row in metrics.rows(f"layout_{side}", "header_style"))
    )
    missing_counts = {
        row.metric: int(row.amount) for row in metrics.rows(f"layout_{side}", "missing")
    }
    missing_fields = [
        field
        for field in contract.fields
        if missing_counts.get(field.name) == file_count
    ]
    return {
        "files": (row.subject for row in metrics.listed(files_filter)),
        "as_of": metrics.get("as_of", "all", side).detail,
        "schema": {
            "files": (row.subject for row in metrics.listed(files_filter)),
            "file_count": file_count,
            "rows": metrics.count("rows", "all", side),
            "ragged_lines": metrics.count("ragged_lines", "all", side),
            "broken_records": metrics.count("broken_records", "all", side),
            "header_style": (
                f"{row.subject}: {row.detail}" for row in metrics.listed(files_filter)
            ),
            "missing_required": [
                field.name for field in missing_fields if field.required
            ],
            "missing_optional": [
                field.name for field in missing_fields if not field.required
            ],
            "missing_in_some_files": {
                name: n for name, n in missing_counts.items() if n < file_count
            },
            "unexpected": (row.metric for row in metrics.listed(unexpected_filter)),
        },
        "normalizations": {
            f"{row.subject}__{row.metric}": int(row.amount)
            for row in metrics.rows(f"fixes_{side}")
        },
    }


def _build_validation_section(metrics: ReportMetrics, contract: Contract) -> Document:
    row_count = metrics.count("rows", "all", "current")
    rules = [
        {
            "rule_id": rule.id,
            "check": rule.check,
            "severity": rule.severity,
            "description": rule.description,
            "failed": metrics.count("rule", rule.id, "failed"),
            "rows": row_count,
            "fail_rate": metrics.get("rule", rule.id, "fail_rate").amount,
            "example": metrics.get("example", rule.id, "row_id").detail,
        }
        for rule in contract.rules
    ]
    split_counts = metrics.counts("split", "quarantined", "flagged", "clean")
    return {
        "rules": rules,
        "split": {
            "rows": row_count,
            **split_counts,
            "pii_columns_dropped": contract.personal_columns,
        },
    }


def _build_comparison_section(metrics: ReportMetrics, contract: Contract) -> Document:
    compare_config = contract.compare
    outcomes = (
        "matched",
        "only_previous",
        "only_current",
        "ambiguous_previous",
        "ambiguous_current",
    )
    diff = {
        "key_fields": list(contract.key),
        "rows": metrics.counts("rows", "previous", "current", "change"),
        "matching": metrics.counts("matching", *outcomes),
    }
    if compare_config.group_field:
        sort_param = (
            "by_number"
            if compare_config.group_field
            in contract.columns_of_type("number", "integer")
            else "by_text"
        )
        groups = metrics.listed("section = 'new_by_group'", **{sort_param: "subject"})
        diff["new_by_group"] = LazyJsonObject(
            (row.subject, int(row.amount)) for row in groups
        )
    if compare_config.tracked_fields:
        diff["changed_fields"] = {
            name: metrics.count("changed", name)
            for name in compare_config.tracked_fields
        }
    if compare_config.status_field:
        diff["status_transitions"] = status_transitions(metrics)
    if compare_config.status_field and compare_config.breakdown_field:
        statuses = metrics.listed("section = 'changes_by_status'", by_number="amount")
        rows = (
            {"status_now": row.subject or None, "n": int(row.amount)}
            for row in statuses
        )
        diff["changes_by_status"] = {
            "field": compare_config.breakdown_field,
            "rows": rows,
        }
    if compare_config.tracks_reopening:
        diff["resolved_reopened"] = metrics.count("reopened")
    if contract.revisable_key:
        diff["probable_key_revisions"] = {
            "records": metrics.count("revisions"),
            "loose_key": list(contract.loose_key),
            "changed": {
                name: metrics.count("revised", name) for name in contract.revisable_key
            },
        }
    return diff


def _build_drift_section(metrics: ReportMetrics, contract: Contract) -> Document:
    fixes = metrics.rows("fixes_previous") + metrics.rows("fixes_current")
    report_keys = {
        "previous": "null_previous",
        "current": "null_current",
        "change": "change",
    }
    null_rates = [
        {"column": column}
        | {
            key: metrics.get("null_rate", column, metric).amount
            for metric, key in report_keys.items()
        }
        for column in contract.public_columns
    ]
    shifts = [
        rate for rate in null_rates if abs(rate["change"] or 0) > NULL_RATE_THRESHOLD
    ]
    return {
        "layout": iter_layout_drift(metrics),
        "formats": list(
            _pivot_counts_by_side(
                sorted(fixes, key=itemgetter("subject", "metric")), "column", "kind"
            )
        ),
        "null_rate_shifts": ", ".join(
            map(
                "{column} ({null_previous:.1%} to {null_current:.1%})".format_map,
                shifts,
            )
        ),
        "null_rates": null_rates,
    }
