"""End-to-end tests for the release validation job and CLI, from CSV input to published outputs."""

import json
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from feedwarden import cli
from feedwarden.contracts import (
    LOANS,
    RETAIL,
    Comparison,
    Contract,
    ContractError,
    Field,
    Rule,
)
from feedwarden.plans import release
from feedwarden.plans.export import SUMMARY_FILE, prepare_release
from feedwarden.plans.release import ReleaseRejectedError, validate_release
from feedwarden.plans.split import PAGE_FILE, POINTER_FILE, REPORT_FILE, SplitTables
from feedwarden.queries.releases import publish_quality_report
from feedwarden.sources.storage import Storage
from feedwarden.sources.workspace import get_shared_folder
from tests.samples import (
    VALID_ROWS,
    csv_text,
    line,
    loan,
    make_raw_df,
    source_headers,
    collect_tuples,
    write_file,
)

OLD_FORMAT = {
    "as_of_date": "3/31/2026",
    "approval_date": "5/9/2018",
    "borrower_zip": "5401",
}
PREVIOUS = [
    loan(
        gross_approval="1000",
        loan_status="PIF",
        paid_in_full_date="1/31/2021",
        **OLD_FORMAT,
    ),
    loan(gross_approval="2000", **OLD_FORMAT),
    loan(gross_approval="3000", **OLD_FORMAT),
]
CURRENT = [
    loan(gross_approval="1000.0"),
    loan(gross_approval="2000.0", term_months="81", loan_status=""),
    loan(gross_approval="3000.0", jobs_supported="9", business_type="<b>TRUST</b>"),
    loan(gross_approval="4000.0"),
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    folder = tmp_path_factory.mktemp("inbox")
    headers = {
        name: source.title()
        for name, source in source_headers(LOANS, ("franchise_code",)).items()
    }
    partial_headers = {
        name: headers[name] for name in reversed(headers) if name != "bank_zip"
    }
    write_file(
        folder / "q1.csv",
        csv_text(PREVIOUS, source_headers(LOANS) | {"extra": "subprogram"}),
    )
    write_file(folder / "q2_a.csv", csv_text(CURRENT[:3], headers, quote_all=True))
    write_file(
        folder / "q2_b.csv", csv_text(CURRENT[3:], partial_headers, line_end="\r\n")
    )
    write_file(
        folder / "short.csv",
        csv_text(CURRENT, source_headers(LOANS, ("gross_approval", "program"))),
    )
    write_file(
        folder / "lines.csv",
        csv_text([line(), line(price="-1"), line(price="0")], source_headers(RETAIL)),
    )
    return folder


@pytest.fixture(scope="module")
def run(spark, inbox, tmp_path_factory):
    return validate_release(
        spark,
        LOANS,
        f"{inbox}/q2_*.csv",
        str(tmp_path_factory.mktemp("out")),
        f"{inbox}/q1.csv",
    )


def assert_no_pii(folder):
    for path in Path(folder).rglob("[!.]*.*"):
        text = (
            str(pq.read_table(path).to_pylist())
            if path.suffix == ".parquet"
            else path.read_text()
        )
        assert not [
            name for name in LOANS.personal_columns if VALID_ROWS[LOANS][name] in text
        ], path


def test_routes_each_row_to_exactly_one_table(run):
    assert collect_tuples(
        run.rows, "row_id", "destination", "error_rules", "warning_rules"
    ) == [
        (1, "clean", None, None),
        (2, "quarantine", "C3", None),
        (3, "clean", None, "V10"),
        (4, "clean", None, None),
    ]


def test_report_describes_both_releases(run):
    previous = run.report["previous"]
    current = run.report["current"]
    assert (previous["as_of"], current["as_of"]) == ("2026-03-31", "2026-06-30")
    assert previous["schema"]["unexpected"] == ["subprogram"]
    assert previous["normalizations"]["borrower_zip__lost_leading_zero"] == 3
    assert current["schema"]["header_style"] == [
        "q2_a.csv: quoted, CamelCase",
        "q2_b.csv: unquoted, CamelCase",
    ]
    assert current["schema"]["missing_optional"] == ["franchise_code"]
    assert current["schema"]["missing_in_some_files"] == {"bank_zip": 1}
    assert {
        rule["rule_id"]: rule["example"] for rule in current["rules"] if rule["failed"]
    } == {
        "C3": "loan_status=missing",
        "K1": "term_months=81.0; loan_status=missing",
        "V10": "business_type=<b>TRUST</b>",
    }


def test_report_includes_release_diff_and_schema_drift(run):
    diff = run.report["diff"]
    assert list(diff["matching"].values()) == [2, 1, 2, 0, 0]
    assert diff["new_by_group"] == {"2018": 2}
    assert diff["status_transitions"] == [
        {"previous": "EXEMPT", "current": None, "n": 1},
        {"previous": "PIF", "current": "EXEMPT", "n": 1},
    ]
    assert diff["changes_by_status"] == {
        "field": "term_months",
        "rows": [{"status_now": None, "n": 1}],
    }
    assert diff["resolved_reopened"] == 1
    assert diff["probable_key_revisions"]["changed"] == {
        "sba_guaranteed": 0,
        "jobs_supported": 1,
        "interest_rate": 0,
    }
    assert "bank_zip (0.0% to 25.0%)" in run.report["schema_drift"]["null_rate_shifts"]


def test_html_report_uses_contract_labels_and_escapes_values(run):
    page = Path(run.folder, PAGE_FILE).read_text()
    assert (
        "term in months" in page and "&lt;b&gt;TRUST" in page and "<b>TRUST" not in page
    )


def test_report_is_strict_json_and_outputs_contain_no_pii(run):
    assert (
        json.loads(
            Path(run.folder, REPORT_FILE).read_text(), parse_constant=pytest.fail
        )
        == run.report
    )
    assert_no_pii(run.folder)


def test_report_does_not_truncate_high_cardinality_groups_or_schema_findings(
    spark, tmp_path
):
    fields = [Field("id", "id", "integer"), Field("note", "note")]
    contract = Contract("Ids", fields, ["id"], compare=Comparison(group_field="id"))
    previous = write_file(tmp_path / "previous.csv", "id,note\n")
    current = write_file(
        tmp_path / "current.csv",
        "id,extra\n" + "".join(f"{n},\n" for n in range(60_000)),
    )
    report = validate_release(
        spark, contract, current, f"{tmp_path}/out", previous
    ).report
    assert list(report["diff"]["new_by_group"].items()) == [
        (str(n), 1) for n in reversed(range(60_000))
    ]
    schema = report["current"]["schema"]
    assert (schema["file_count"], schema["missing_optional"], schema["unexpected"]) == (
        1,
        ["note"],
        ["extra"],
    )
    assert [
        tuple(finding.values()) for finding in report["schema_drift"]["layout"]
    ] == [
        ("header_style", "unquoted, lowercase", 1, 1),
        ("missing", "note", 0, 1),
        ("unexpected", "extra", 0, 1),
    ]


@pytest.mark.parametrize(
    "multiline, verdicts", [(False, ["quarantine"] * 2), (True, ["clean"])]
)
def test_newline_in_borrower_name_does_not_leak_pii(
    spark, tmp_path, multiline, verdicts
):
    contract = replace(LOANS, spellings=replace(LOANS.spellings, multiline=multiline))
    text = csv_text(
        [loan(borrower_name="The\nQuillfeather Bakery")], source_headers(LOANS)
    )
    result = validate_release(
        spark, contract, write_file(tmp_path / "q.csv", text), f"{tmp_path}/out"
    )
    assert [row.destination for row in result.rows.collect()] == verdicts
    assert result.report["current"]["schema"]["broken_records"] == verdicts.count(
        "quarantine"
    )
    assert_no_pii(tmp_path / "out")


def test_prepared_export_round_trips_through_validation(spark, tmp_path):
    texts = ["TWO\nLINES", 'A "B",\r\nC', "PLAIN"]
    prepare_release(
        make_raw_df(spark, [line(description=text) for text in texts], RETAIL),
        RETAIL,
        f"{tmp_path}/in",
    )
    summary = json.loads((tmp_path / "in" / SUMMARY_FILE).read_text())
    contract = replace(
        RETAIL, spellings=replace(RETAIL.spellings, multiline=summary["multiline"])
    )
    validated_df = validate_release(
        spark, contract, f"{tmp_path}/in", f"{tmp_path}/out"
    ).rows
    assert [row[0] for row in collect_tuples(validated_df, "description")] == sorted(
        texts
    )


def test_rerun_is_idempotent_and_failed_run_preserves_outputs(
    spark, inbox, run, monkeypatch
):
    out_dir = str(Path(run.folder).parent)
    rerun = validate_release(
        spark, LOANS, f"{inbox}/q2_*.csv", out_dir, f"{inbox}/q1.csv"
    )
    for name in (REPORT_FILE, PAGE_FILE):
        assert (
            Path(rerun.folder, name).read_bytes() == Path(run.folder, name).read_bytes()
        )

    monkeypatch.setattr(release, "quality_report", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        validate_release(spark, LOANS, f"{inbox}/q1.csv", out_dir)
    assert SplitTables(spark, out_dir).current().path == rerun.folder
    pointer = json.loads(Path(out_dir, POINTER_FILE).read_text())
    assert [
        len(pq.read_table(Path(out_dir, *pointer[table])))
        for table in ("clean", "quarantine")
    ] == [3, 1]
    assert Path(out_dir, pointer["report"]) == Path(rerun.folder, REPORT_FILE)
    assert collect_tuples(
        SplitTables(spark, out_dir).rows(), *run.rows.columns
    ) == collect_tuples(run.rows)


def test_updates_pointer_when_filesystem_rename_cannot_overwrite(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    pointer = f"{tmp_path}/{POINTER_FILE}"
    storage.point(pointer, "first")
    storage._files = mock.Mock(wraps=storage._files, rename=lambda *_: False)
    storage.point(pointer, "second")
    assert storage.read_text(pointer) == "second"


def test_rule_can_read_pii_column_without_publishing_it(spark, inbox, tmp_path):
    pii_rule = Rule(
        "P1", "error", "validity", "borrower_name LIKE '%Bakery'", ["borrower_name"]
    )
    result = validate_release(
        spark, replace(LOANS, rules=[pii_rule]), f"{inbox}/q1.csv", str(tmp_path)
    )
    assert (
        result.report["current"]["split"]["quarantined"]
        == result.report["current"]["rules"][0]["failed"]
        == 3
    )
    assert_no_pii(tmp_path)


def test_writes_nothing_for_rejected_release_or_invalid_contract(
    spark, inbox, tmp_path
):
    with pytest.raises(ReleaseRejectedError) as exc_info:
        validate_release(
            spark,
            LOANS,
            f"{inbox}/q1.csv",
            f"{tmp_path}/out",
            previous=f"{inbox}/short.csv",
        )
    assert exc_info.value.missing_required == ["gross_approval", "program"]
    with pytest.raises(ContractError):
        validate_release(
            spark,
            replace(LOANS, rules=RETAIL.rules),
            f"{inbox}/absent.csv",
            f"{tmp_path}/out",
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "arguments, code, said, published",
    [
        ("--lint", 0, "no problems", False),
        ("--lint --contract absent.yaml", 1, "cannot be read", False),
        ("--current {inbox}/none*.csv", 1, "no file matches", False),
        ("--current {inbox}/lines.csv", 1, "lacks required columns", False),
        (
            "--contract retail --current {inbox}/lines.csv --max-quarantine-rate 0.9",
            0,
            "1 quarantined",
            True,
        ),
        (
            "--contract retail --current {inbox}/lines.csv --max-flagged-rate 0.3",
            2,
            "33.3333% of the rows are",
            True,
        ),
    ],
)
def test_cli_returns_expected_exit_code(
    spark, inbox, tmp_path, capsys, arguments, code, said, published
):
    assert (
        cli.run(
            spark,
            cli.parse_arguments(
                [*arguments.format(inbox=inbox).split(), "--out", str(tmp_path)]
            ),
        )
        == code
    )
    assert said in "".join(capsys.readouterr())
    assert bool(SplitTables(spark, str(tmp_path)).latest()) == published


def test_usage_error_exit_code_differs_from_threshold_breach():
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_arguments([])
    assert exc_info.value.code == 1


def test_cli_accepts_minimal_contract_and_counts_ragged_lines(spark, tmp_path):
    contract_spec = {
        "dataset": "Ids",
        "columns": {"order": {"source": "id", "type": "integer"}},
        "normalize": {"separator": ";"},
        "snapshot_key": ["order"],
    }
    contract_path = write_file(tmp_path / "ids.json", json.dumps(contract_spec))
    csv_path = write_file(tmp_path / "ids.csv", 'id;note\n1;a,b\n2;\n3\n4;a;\n5;"open')
    cli_args = [
        "--contract",
        contract_path,
        "--current",
        csv_path,
        "--previous",
        csv_path,
        "--out",
        f"{tmp_path}/out",
    ]
    assert cli.run(spark, cli.parse_arguments(cli_args)) == 0
    report = json.loads((tmp_path / "out/v000001" / REPORT_FILE).read_text())
    assert (
        report["diff"]["matching"]["matched"],
        report["current"]["schema"]["ragged_lines"],
    ) == (5, 3)


def test_published_metrics_use_contract_labels_and_landing_files_are_removed(
    spark, usual_folder
):
    labels = dict(
        publish_quality_report(spark, usual_folder).select("subject", "label").collect()
    )
    assert (labels["naics_code"], labels["V5"]) == ("industry code", "Impossible rate")
    assert not list(Path(get_shared_folder(spark)).glob("*/landing-*"))
