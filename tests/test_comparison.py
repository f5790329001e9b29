"""Tests for release comparison, using two hand-written releases that cover each change scenario."""

from dataclasses import replace
from datetime import date

import pytest

from feedwarden.contracts import LOANS, RETAIL
from feedwarden.operators import changes, keys, matching, revisions
from tests.samples import line, loan, collect_tuples, typed

PAID = {"loan_status": "PIF", "paid_in_full_date": "2021-01-31"}

# Loan amount -> (previous release rows, current release rows). Each row ID is the amount plus the row's index.
CHANGE_SCENARIOS = {
    1000: ([{"borrower_zip": "5401", **PAID}], [PAID | {"loan_status": "P I F"}]),
    2000: ([{}], [PAID]),
    3000: ([PAID], [{}]),
    4000: ([{"interest_rate": None}], [{"interest_rate": "", "term_months": "81"}]),
    5000: ([{}], [{}, {}]),
    6000: ([{}, {}], [{}]),
    7000: ([{}], []),
    8000: (
        [{"jobs_supported": "5"}, {"jobs_supported": "7", "interest_rate": None}],
        [{"jobs_supported": "7"}],
    ),
    9000: ([{"borrower_zip": None}], [{"borrower_zip": None, "jobs_supported": "7"}]),
}


@pytest.fixture(scope="module")
def releases(spark):
    def generate_rows(side):
        for amount, scenario in CHANGE_SCENARIOS.items():
            for index, overrides in enumerate(scenario[side]):
                yield loan(
                    row_id=amount + index, gross_approval=str(amount), **overrides
                )

    return [typed(spark, list(generate_rows(side))) for side in (0, 1)]


@pytest.fixture(scope="module")
def ledger(releases):
    return matching.match_records(*releases, LOANS.key, LOANS.compare.columns)


def test_every_row_has_exactly_one_outcome(ledger):
    assert matching.summarize_matches(ledger).first().asDict() == {
        "rows_previous": 11,
        "rows_current": 9,
        "row_change": -2,
        "matched": 4,
        "only_previous": 5,
        "only_current": 3,
        "ambiguous_previous": 2,
        "ambiguous_current": 2,
    }


def test_change_log_ignores_formatting_differences(ledger):
    assert collect_tuples(
        changes.field_change_log(ledger, LOANS.compare).drop("previous_row_id")
    ) == [
        (2000, "loan_status", "EXEMPT", "PIF", True),
        (2000, "paid_in_full_date", None, "2021-01-31", True),
        (3000, "loan_status", "PIF", "EXEMPT", True),
        (3000, "paid_in_full_date", "2021-01-31", None, True),
        (4000, "term_months", "84.0", "81.0", False),
    ]


def test_only_resolved_loans_are_reported_as_reopened(ledger):
    assert collect_tuples(changes.reopened_records(ledger, LOANS.compare)) == [
        (3000, 3000, "PIF", "EXEMPT", date(2021, 1, 31))
    ]


def test_revisions_compare_all_candidates_and_skip_null_keys(ledger):
    assert collect_tuples(revisions.probable_revisions(ledger, LOANS)) == [
        (8000, 2, 8000, False, True, True)
    ]
    assert collect_tuples(revisions.count_revisions(ledger, LOANS)) == [(1,)]


def test_unexplained_removals_include_reason(ledger):
    expected = [(5000, "now_ambiguous"), (7000, "vanished"), (9000, "vanished")]
    assert collect_tuples(revisions.unexplained_removals(ledger, LOANS)) == expected
    assert (
        revisions.unexplained_removals(ledger, replace(LOANS, loose_key=())).count()
        == 5
    )


def test_repartitioned_release_has_no_changes(releases):
    ledger = matching.match_records(
        releases[0], releases[0].repartition(7), LOANS.key, LOANS.compare.columns
    )
    assert collect_tuples(
        matching.summarize_matches(ledger), "matched", "only_previous", "only_current"
    ) == [(9, 0, 0)]
    assert (
        changes.changed_fields(ledger, LOANS.compare.tracked_fields)
        .filter("n > 0")
        .isEmpty()
    )


def test_delimiters_and_nulls_do_not_cause_key_collisions(spark):
    pairs = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ('a","stock_code":"c', None),
    ]
    lines_df = typed(
        spark,
        [line(invoice=invoice, stock_code=code) for invoice, code in pairs],
        RETAIL,
    )
    keyed_rows = keys.key_membership(lines_df, RETAIL.key).collect()
    assert len({row.snapshot_key for row in keyed_rows}) == len(pairs)
    assert {row.key_count for row in keyed_rows} == {1}
