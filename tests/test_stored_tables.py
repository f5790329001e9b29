"""Tests for crash recovery and idempotent writes in persisted tables."""

from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from feedwarden.contracts import LOANS, RETAIL, Rule
from feedwarden.contracts.loans import LOANS_V2
from feedwarden.operators.history import build_record_lineage, build_version_history
from feedwarden.plans.backfill import Backfill
from feedwarden.plans.merges import HistoryTable, LineTable, MasterTable
from feedwarden.plans.split import SplitTables
from feedwarden.sources.storage import ManagedFolder
from feedwarden.sources.workspace import get_shared_folder
from tests.faults import SimulatedCrash, crash_before_commit
from tests.samples import line, loan, collect_tuples, typed


def test_published_files_are_sorted_by_row_id_and_empty_table_is_readable(
    spark, tmp_path
):
    rows = [
        loan(row_id=row_id, jobs_supported=str(row_id)) for row_id in (5, 3, 9, 1, 7, 2)
    ]
    tables = SplitTables(spark, str(tmp_path))
    tables.publish(typed(spark, rows).coalesce(2), LOANS)
    row_ids_by_file = [
        pq.read_table(path)["row_id"].to_pylist()
        for path in tmp_path.glob("*/rows/*clean/*.parquet")
    ]
    assert sorted(row_ids_by_file) == [[1, 2, 7], [3, 5, 9]]
    assert (
        spark.read.parquet(
            f"{tables.current().path}/rows/destination=quarantine"
        ).count()
        == 0
    )


def test_quarantine_replay_is_atomic_and_idempotent(spark, tmp_path):
    pii_rule = Rule("P1", "error", "completeness", "borrower_name IS NULL")
    rows = [
        loan(),
        loan(project_state="MH"),
        loan(project_state="MH", loan_status="?"),
        loan(project_state="FM", borrower_name=None),
    ]
    tables = SplitTables(spark, str(tmp_path))
    tables.publish(
        typed(spark, rows), replace(LOANS_V2, rules=[*LOANS.rules, pii_rule])
    )
    updated_contract = replace(LOANS, rules=[*LOANS.rules, pii_rule])
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        tables.replay(updated_contract)
    assert collect_tuples(tables.clean(), "row_id") == [(1,)]
    for _ in range(2):
        tables.replay(updated_contract)
        assert collect_tuples(
            tables.rows(),
            "row_id",
            "destination",
            "released",
            "error_rules",
            "key_count",
        ) == [
            (1, "clean", False, None, 1),
            (2, "clean", True, None, 2),
            (3, "quarantine", False, "V1", 2),
            (4, "quarantine", False, "P1", 1),
        ]


def test_master_table_merge_is_atomic_and_idempotent(spark, tmp_path):
    def make_release(*job_counts, **overrides):
        return typed(
            spark,
            [
                loan(jobs_supported=count, **(overrides if count == "2" else {}))
                for count in job_counts
            ],
        )

    master = MasterTable(spark, str(tmp_path))
    q2_df = make_release(*"12445", term_months="60")
    master.merge(make_release(*"1234"), LOANS, "q1")
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        master.merge(q2_df, LOANS, "q2")
    assert collect_tuples(master.rows(), "action") == [("inserted",)] * 4
    for _ in range(2):
        master.merge(q2_df, LOANS, "q2")
        assert collect_tuples(
            master.rows(), "jobs_supported", "release_name", "action", "previous_row_id"
        ) == [
            (1, "q2", "unchanged", 1),
            (2, "q2", "updated", 2),
            (3, "q1", "retired", 3),
            (4, "q1", "retired", 4),
            (5, "q2", "inserted", None),
        ]
    assert collect_tuples(master.ambiguous(), "row_id") == [(3,), (4,)]


def test_line_merge_replaces_all_matching_rows_with_latest_release(spark, tmp_path):
    table = LineTable(spark, str(tmp_path))
    table.merge(
        typed(spark, [line(), line(), line(price="9"), line(price="9")], RETAIL),
        RETAIL,
        "2024",
    )
    for _ in range(2):
        table.merge(typed(spark, [line(country="Elsewhere")], RETAIL), RETAIL, "2025")
        assert collect_tuples(table.rows(), "release_name", "row_id") == [
            ("2024", 3),
            ("2024", 4),
            ("2025", 1),
        ]


@pytest.fixture(scope="module")
def series(spark):
    """Return snapshots of two loans: one changes and skips release 7; the other's job count changes every release."""
    terms_by_release = {1: "84", 2: "84", 5: "60", 8: "60"}
    rows = [
        loan(release_no=release_no, term_months=term)
        for release_no, term in terms_by_release.items()
    ]
    rows += [
        loan(release_no=n, gross_approval="500", jobs_supported=str(n))
        for n in (1, 2, 5, 7, 8)
    ]
    return typed(spark, rows)


def test_incremental_history_matches_full_rebuild(spark, series, tmp_path):
    table = HistoryTable(spark, str(tmp_path))
    for last_release in (1, 2, 2, 7, 8):
        table.merge(series.filter(f"release_no <= {last_release}"), LOANS)
    assert collect_tuples(table.rows()) == collect_tuples(
        build_version_history(series, LOANS, [1, 2, 5, 7, 8])
    )
    versions = collect_tuples(
        table.rows().filter("gross_approval > 500"),
        "version_no",
        "from_release",
        "to_release",
        "is_current",
    )
    assert versions == [(1, 1, 2, False), (2, 5, 5, False), (3, 8, 8, True)]
    with pytest.raises(ValueError, match="older"):
        table.merge(typed(spark, [loan(release_no=3)]), LOANS)


def test_lineage_follows_key_revisions_and_restarts_after_release_gap(series):
    assert collect_tuples(
        build_record_lineage(series, LOANS, [1, 2, 5, 7, 8]),
        "row_id",
        "link",
        "lineage_id",
        "chain_length",
    ) == [
        (1, "start", 1, 3),
        (2, "key", 1, 3),
        (3, "key", 1, 3),
        (4, "start", 4, 1),
        (5, "start", 5, 5),
        *((row_id, "loose", 5, 5) for row_id in range(6, 10)),
    ]


def test_resumed_backfill_matches_uninterrupted_run(spark, series, tmp_path):
    baseline = Backfill(spark, f"{tmp_path}/unbroken")
    resumed = Backfill(spark, f"{tmp_path}/broken")
    baseline.run(series, LOANS, step_size=9)
    assert resumed.run(series, LOANS, stop_after=1) == [1]
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        resumed.run(series, LOANS)
    assert resumed.finished() == {1}
    assert resumed.run(series, LOANS) == [2, 5, 7, 8]
    assert resumed.run(series, LOANS) == []
    assert (collect_tuples(resumed.log()), collect_tuples(resumed.rows())) == (
        collect_tuples(baseline.log()),
        collect_tuples(baseline.rows()),
    )
    assert not set(LOANS.personal_columns) & set(resumed.rows().columns)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
