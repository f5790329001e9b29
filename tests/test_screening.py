"""Tests that prefiltering possible duplicate keys avoids shuffling other rows without changing results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedwarden.contracts import LOANS
from feedwarden.operators import key_search, keys, screening
from feedwarden.plans.split import SplitTables
from feedwarden.queries import linkage, verdicts
from feedwarden.sources.workspace import StagingArea, get_shared_folder
from tests.compare import assert_matches_sql
from tests.samples import loan, make_raw_df, make_raw_table, collect_tuples, typed

FILTER_CONFIGS = {
    "roomy": {},
    "saturated": {"FILTER_BITS": 64},
    "outgrown": {"FILTER_KEYS": 1},
}


@pytest.fixture(params=FILTER_CONFIGS)
def any_filter(request, monkeypatch):
    for name, value in FILTER_CONFIGS[request.param].items():
        monkeypatch.setattr(screening, name, value)


def make_distinct_loans(count, **overrides):
    return [loan(jobs_supported=str(100 + i), **overrides) for i in range(count)]


@pytest.mark.parametrize(
    "at_least, passing", [(2, [0, 1, 2, 3, 4, 5, 6]), (3, [0, 1, 2]), (4, [])]
)
def test_filter_selects_frequent_keys_and_negation_selects_remaining_rows(
    spark, at_least, passing
):
    values = "NULL, NULL, NULL, double('0'), double('-0.0'), double('NaN'), double('NaN'), 1d, 2d"
    df = spark.sql(f"SELECT posexplode(array({values})) AS (row_id, key)")
    with StagingArea(spark, "screen") as staging:
        maybe_duplicate = screening.build_duplicate_key_filter(
            df, ["key"], staging, at_least
        )
        assert collect_tuples(df.filter(maybe_duplicate), "row_id") == [
            (i,) for i in passing
        ]
        assert collect_tuples(df.filter(~maybe_duplicate), "row_id") == [
            (i,) for i in range(9) if i not in passing
        ]


def test_joins_only_duplicate_key_rows_and_removes_staged_data(
    spark, tmp_path, as_if_large, monkeypatch
):
    join_inputs = []
    original_attach_facts = keys.attach_facts

    def spy_attach_facts(df, *args):
        join_inputs.append((df.count(), set(df.columns) & set(LOANS.personal_columns)))
        return original_attach_facts(df, *args)

    monkeypatch.setattr(keys, "attach_facts", spy_attach_facts)
    rows = [
        loan(loan_status="?"),
        loan(),
        loan(project_state="??"),
        *make_distinct_loans(200),
    ]
    pq.write_table(make_raw_table(rows), tmp_path / "loans_current.parquet")
    quarantined_df = verdicts.quarantine_loans(spark, str(tmp_path))
    assert collect_tuples(quarantined_df, "row_id", "warning_rules", "key_count") == [
        (1, "U1", 2),
        (3, None, 1),
    ]
    assert join_inputs == [(2, set())]
    assert not list(Path(get_shared_folder(spark)).glob("*/shared-keys-*"))


def test_split_tables_are_unaffected_by_filter_false_positives(
    spark, tmp_path, as_if_large, any_filter
):
    null_rows = [{}] * 3
    same_id = [loan(row_id=7), loan(row_id=7), loan(row_id=7, project_state="NY")]
    # Hashing skips nulls, so these two distinct keys collide.
    same_hash = [
        loan(jobs_supported="5", interest_rate=None),
        loan(jobs_supported=None, interest_rate="5"),
    ]
    release_df = typed(
        spark,
        [
            *null_rows,
            *same_id,
            *same_hash,
            *make_distinct_loans(120),
            *make_distinct_loans(60),
        ],
    )
    prefiltered, baseline = (
        SplitTables(spark, f"{tmp_path}/{name}") for name in ("screened", "whole")
    )
    prefiltered.publish(release_df, LOANS, mostly_unique=True)
    baseline.publish(release_df, LOANS)
    assert prefiltered.rows().dtypes == baseline.rows().dtypes and collect_tuples(
        prefiltered.rows()
    ) == collect_tuples(baseline.rows())


def test_empty_release_publishes_two_readable_tables(spark, tmp_path):
    tables = SplitTables(spark, str(tmp_path))
    tables.publish(typed(spark, [loan()]).limit(0), LOANS, mostly_unique=True)
    assert tables.clean().count() == tables.quarantine().count() == 0


def test_duplicate_key_join_excludes_one_to_one_matches(spark, monkeypatch):
    join_row_counts = []
    original_with_group_facts = key_search.with_group_facts

    def spy_with_group_facts(df, *args):
        join_row_counts.append(df.count())
        return original_with_group_facts(df, *args)

    monkeypatch.setattr(key_search, "with_group_facts", spy_with_group_facts)
    previous_df, current_df = (
        make_raw_df(spark, [*make_distinct_loans(100), *[loan()] * copies])
        for copies in (1, 2)
    )
    assert set(
        collect_tuples(
            key_search.normalization_match_gain(previous_df, current_df, LOANS),
            "matched",
            "lost",
        )
    ) == {(100, 0)}
    assert join_row_counts == [3]


def test_match_gain_is_unaffected_by_filter_false_positives(
    spark, tmp_path, as_if_large, any_filter
):
    same_hash = [
        loan(jobs_supported="5", interest_rate=None),
        loan(jobs_supported=None, interest_rate="5"),
    ]
    same_id = [
        loan(row_id=7, gross_approval=amount) for amount in ("5", "5.0", "6", "6")
    ]
    previous = [
        {},
        {"approval_date": "never"},
        loan(),
        *make_distinct_loans(80, borrower_zip="5401"),
    ]
    current = [
        {},
        loan(),
        loan(project_state=" VT"),
        *make_distinct_loans(80),
        *make_distinct_loans(40, borrower_zip="5401"),
    ]
    for side, rows in {"previous": previous, "current": current}.items():
        pq.write_table(
            make_raw_table([*rows, *same_hash, *same_id]),
            tmp_path / f"loans_{side}.parquet",
        )
    actual_df = linkage.normalization_match_gain(spark, str(tmp_path))
    assert_matches_sql(actual_df, linkage.NORMALIZATION_MATCH_GAIN_SQL, tmp_path)
