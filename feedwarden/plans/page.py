"""Render the quality report as a self-contained HTML page, using the labels and text from the contract."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from html import escape
from itertools import chain, islice

from feedwarden.operators.changes import MAX_REPORTED_TRANSITIONS
from feedwarden.plans.report import (
    Document,
    ReportMetrics,
    iter_layout_drift,
    status_transitions,
)

STYLE = """
    body { font: 15px/1.5 system-ui, sans-serif; max-width: 64rem; margin: 2rem auto; padding: 0 1rem; }
    table { border-collapse: collapse; margin: 1rem 0; }
    th, td { border-bottom: 1px solid #8884; padding: .25rem .75rem; text-align: left; overflow-wrap: anywhere; }
    td.figure { text-align: right; font-variant-numeric: tabular-nums; white-space: nowrap; }
"""


def render_report_page(
    report: Document, report_metrics: ReportMetrics
) -> Iterator[str]:
    """Return the page's lines. It streams its own lists from `report_metrics`, so consume the report's lists first."""
    report_config = report["report"]

    def get_label(column: str) -> str:
        return report_config.get("labels", {}).get(column, column.replace("_", " "))

    title = f"{report_config.get('title', 'Release quality')}: {report['dataset']}"
    head = (
        f'<meta charset="utf-8">{_render_element("title", title)}<style>{STYLE}</style>'
    )
    sections = [
        [
            "<!doctype html>",
            f'<html lang="en"><head>{head}</head><body>',
            _render_element("h1", title),
        ]
    ]
    sections.append(_render_validation(report["current"]))
    if "diff" in report:
        transitions = islice(
            status_transitions(report_metrics), MAX_REPORTED_TRANSITIONS
        )
        sections += [
            _render_changes(report["diff"], transitions, report_config, get_label),
            _render_drift(report, iter_layout_drift(report_metrics), get_label),
        ]
    notes = (
        _render_element("p", note)
        for note in [*report["notes"], report_config.get("privacy_note")]
        if note
    )
    return (f"{line}\n" for line in chain(*sections, notes, ["</body></html>"]))


def _render_validation(release: Document) -> Iterator[str]:
    counts = [
        release["split"][name] for name in ("rows", "quarantined", "clean", "flagged")
    ]
    yield from _table(
        ["As of", "Rows", "Quarantined", "Clean", "Clean but flagged"],
        [[release["as_of"], *counts]],
    )
    if ragged_count := release["schema"]["ragged_lines"]:
        broken_count = release["schema"]["broken_records"]
        yield _render_element(
            "p",
            f"Lines that do not fit their header: {ragged_count:,}, of which {broken_count:,} have broken quoting.",
        )
    yield _render_element("h2", "Rules")
    display_fields = (
        "rule_id",
        "severity",
        "check",
        "description",
        "failed",
        "fail_rate",
        "example",
    )
    rows = ([rule[name] for name in display_fields] for rule in release["rules"])
    yield from _table(
        ["Rule", "Severity", "Kind", "Fails when", "Rows", "Share", "First example"],
        rows,
    )


def _render_changes(
    diff: Document,
    transitions: Iterable[Document],
    report_config: Document,
    get_label: Callable[[str], str],
) -> Iterator[str]:
    entity_label = report_config.get("entity", "records").capitalize()
    counts = diff["matching"]
    key_description = report_config.get(
        "match_description", ", ".join(map(get_label, diff["key_fields"]))
    )
    yield _render_element("h2", "Since the previous release")
    yield _render_element(
        "p",
        f"{entity_label} are paired by {key_description}. {report_config.get('expected_change', '')}",
    )
    yield from _table(
        [entity_label, "Previous", "Current"],
        [
            ["All", diff["rows"]["previous"], diff["rows"]["current"]],
            ["Matched", counts["matched"], counts["matched"]],
            ["Removed or new", counts["only_previous"], counts["only_current"]],
            ["Ambiguous", counts["ambiguous_previous"], counts["ambiguous_current"]],
        ],
    )
    changed_fields = diff.get("changed_fields", {})
    yield from _table(
        ["Changed field", entity_label],
        ([get_label(name), n] for name, n in changed_fields.items()),
    )
    yield from _table(
        ["Status before", "Status now", entity_label],
        (list(transition.values()) for transition in transitions),
    )
    if "resolved_reopened" in diff:
        yield _render_element(
            "p",
            f"{diff['resolved_reopened']:,} {report_config.get('reopen_note', 'were reopened.')}",
        )
    if revisions := diff.get("probable_key_revisions"):
        yield _render_element(
            "p",
            f"{revisions['records']:,} of the new ones are probably removed ones with a revised key.",
        )
        yield from _table(
            ["Revised field", entity_label],
            ([get_label(name), n] for name, n in revisions["changed"].items()),
        )


def _render_drift(
    report: Document, layout_drift: Iterable[Document], get_label: Callable[[str], str]
) -> Iterator[str]:
    drift = report["schema_drift"]
    date_headings = [
        f"{side.capitalize()} ({report[side]['as_of'] or 'undated'})"
        for side in ("previous", "current")
    ]
    yield _render_element("h2", "How the files changed")
    layout_rows = (
        [get_label(row["item"]), row["detail"], row["previous"], row["current"]]
        for row in layout_drift
    )
    yield from _table(["Files with", "", *date_headings], layout_rows)
    format_rows = (
        [
            get_label(row["column"]),
            get_label(row["kind"]),
            row["previous"],
            row["current"],
        ]
        for row in drift["formats"]
    )
    yield from _table(["Values of", "Repair", *date_headings], format_rows)
    yield _render_element(
        "p",
        f"Shifts in the share of missing values: {drift['null_rate_shifts'] or 'none'}.",
    )


def _table(headings: Sequence[str], rows: Iterable[Sequence[object]]) -> Iterator[str]:
    """Render an HTML table, or nothing if there are no rows. Integers are formatted as counts, floats as percentages."""

    def render_cell(value: object) -> str:
        if isinstance(value, (int, float)):
            return f'<td class="figure">{format(value, "," if isinstance(value, int) else ".3%")}</td>'
        return _render_element("td", "–" if value is None else value)

    lines = (f"<tr>{''.join(map(render_cell, row))}</tr>" for row in rows)
    if first_line := next(lines, None):
        yield f"<table><tr>{''.join(_render_element('th', heading) for heading in headings)}</tr>"
        yield from chain([first_line], lines, ["</table>"])


def _render_element(tag: str, text: object) -> str:
    return f"<{tag}>{escape(str(text))}</{tag}>"
